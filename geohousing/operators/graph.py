"""Connected components with DataFrame joins, for graphs of any size and depth.

The edge list is rewired until every component is a star around its smallest node
(the alternating large-star and small-star steps of Kiveris et al., 2014):

1. large star: every node links its larger neighbours to the smallest node it sees;
2. small star: every node links its smaller neighbours to the smallest of them;
3. the round is checkpointed in the shared checkpoint folder, and rounds go on until
   the edge list no longer changes, which takes a logarithmic number of rounds even
   for long chains.

The edge list never grows beyond its first size. The minimum per node is aggregated
before the shuffle, and the joins on a star's centre are plain equi-joins whose large
side adaptive execution splits, so one giant component isn't handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every node that has an edge to another node.

    ``edges`` holds undirected links between columns ``a`` and ``b`` of one orderable
    type; rows with a null end, loops and repeats are ignored. Returns (``node``,
    ``label``), the label being the smallest node of the component.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(edges[a].isNotNull() & edges[b].isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before, now = None, _digest(links)
    while before != now:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _digest(links)
    centres = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(centres.withColumn("label", F.col("node"))))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return (both.where(F.col("v") > F.col("u")).join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    others = (links.join(lowest, "u").where(F.col("v") != F.col("low"))
              .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return others.unionAll(lowest.select("u", F.col("low").alias("v"))).distinct()


def _digest(links: DataFrame) -> tuple:
    """Order-free digest of an edge list, to see whether a round changed it."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Component label of every ``node`` of (node, via) edges; two nodes share a
    component when a chain of shared ``via`` values links them.

    Every ``via`` links its nodes to the smallest of them, so a value shared by many
    nodes adds as many edges, not all pairs. Returns (node, ``label``), the label being
    the smallest node of the component.
    """
    checkpoint_dir(edges.sparkSession)
    e = (edges.select(F.col(node).alias("n"), F.col(via).alias("v"))
         .where(F.col("n").isNotNull() & F.col("v").isNotNull()).distinct().checkpoint())
    stars = e.join(e.groupBy("v").agg(F.min("n").alias("low")), "v")
    labels = connected_components(stars, "n", "low")
    return (e.select("n").distinct().join(labels, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("label", "n").alias("label")))


def parcel_groups(sales: DataFrame) -> DataFrame:
    """Groups of parcels linked by being sold together, directly or through chains.

    One row per parcel: its group (smallest parcel id of the group), the group's
    number of parcels and number of distinct sales.
    """
    edges = sales.select("id_parcelle", "id_mutation")
    labels = bipartite_components(edges, "id_parcelle", "id_mutation").withColumnRenamed("label", "groupe")
    sizes = labels.groupBy("groupe").agg(F.count(F.lit(1)).alias("nb_parcelles"))
    sales_per_group = (edges.join(labels, "id_parcelle").select("groupe", "id_mutation").distinct()
                       .groupBy("groupe").agg(F.count(F.lit(1)).alias("nb_mutations")))
    return labels.join(sizes, "groupe").join(sales_per_group, "groupe").select(
        "id_parcelle", "groupe", "nb_parcelles", "nb_mutations")

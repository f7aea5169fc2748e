"""Connected components on long chains, stars and unlinked nodes."""

from __future__ import annotations

from geohousing.operators.graph import bipartite_components, connected_components


def test_long_chain_is_one_component(spark):
    n = 700
    edges = spark.range(n).selectExpr("(id * 389) % 701 AS a", "((id + 1) * 389) % 701 AS b")
    got = {r.node: r.label for r in connected_components(edges, "a", "b").collect()}
    assert len(got) == n + 1 and set(got.values()) == {0}


def test_loops_nulls_and_separate_components(spark):
    rows = [(5, 3), (3, 5), (9, 9), (None, 2), (7, 8), (8, 10)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.label) for r in got} == {(3, 3), (5, 3), (7, 7), (8, 7), (10, 7)}
    assert len(got) == 5


def test_bipartite_keeps_single_nodes(spark):
    rows = [("a", 1), ("b", 1), ("c", 2), ("b", 3), ("d", 3)]
    got = bipartite_components(spark.createDataFrame(rows, "n string, v int"), "n", "v").collect()
    assert {(r.n, r.label) for r in got} == {("a", "a"), ("b", "a"), ("d", "a"), ("c", "c")}

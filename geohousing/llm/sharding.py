"""Shards of nearly equal bytes by a k-d tree over document metadata.

Each node of the tree is split along the dimension in which its documents spread widest,
at the weighted quantile that leaves either side as many bytes as its shards need. The
quantiles of all nodes of a level are found together, by histograms that narrow around
them: tasks add up bytes by bin, and only these bounded sums reach Spark's driver.

A document's place depends on its text alone, so equal texts share a shard, unless they
are so many that the shards' sizes would suffer; then such a group is split by id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geohousing.session import checkpoint_dir

BINS = 1024
#: bytes that may end on the wrong side of a split, as a share of what its smaller side gets
SLACK = 0.002
ROW_BYTES = 16


@dataclass
class Node:
    """Documents of some shards. ``at`` splits ``dimension``: smaller coordinates go left, and
    of equal ones those whose id hash is below ``id_at``."""

    first: int
    shards: int
    dimension: int = 0
    at: int = 0
    id_at: int = 0
    left: Node | None = None
    right: Node | None = None


def _coordinates(size: np.ndarray, chars: np.ndarray, text_hash: np.ndarray) -> np.ndarray:
    """Bytes and bytes per character as 62-bit numbers, ties told apart by the text's hash."""
    ties = (text_hash >> 2) & ((1 << 31) - 1)
    wide = np.minimum(np.log2(size) * (1 << 25), (1 << 31) - 1).astype(np.int64)
    dense = np.minimum((size / np.maximum(chars, 1)) * (1 << 20), (1 << 31) - 1).astype(np.int64)
    return np.stack([(wide << 31) + ties, (dense << 31) + ties], axis=1)


def _route(root: Node, places: np.ndarray, ids: np.ndarray) -> dict[int, np.ndarray]:
    """Row numbers of each leaf of the tree as it stands, by the leaf's first shard."""
    found, waiting = {}, [(root, np.arange(len(places)))]
    while waiting:
        node, rows = waiting.pop()
        if node.left is None:
            found[node.first] = rows
            continue
        value = places[rows, node.dimension]
        left = (value < node.at) | ((value == node.at) & (ids[rows] < node.id_at))
        waiting += [(node.left, rows[left]), (node.right, rows[~left])]
    return found


def _sums(points: DataFrame, root: Node, windows: dict[int, list[tuple]]) -> dict[tuple[int, int], np.ndarray]:
    """Bytes of each leaf by bin of its windows (coordinate or -1 for the id hash, low, high, and
    the coordinate that must have one value, if any),
    with the smallest and largest value met in each bin."""
    shared = points.sparkSession.sparkContext.broadcast((root, windows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, wanted = shared.value
        for part in batches:
            size, ids = part["size"].to_numpy(), part["id_hash"].to_numpy()
            places = _coordinates(size, part["chars"].to_numpy(), part["text_hash"].to_numpy())
            out = []
            for leaf, rows in _route(tree, places, ids).items():
                for k, (column, low, high, only) in enumerate(wanted.get(leaf, ())):
                    kept = rows if only is None else rows[places[rows, only[0]] == only[1]]
                    value = ids[kept] if column < 0 else places[kept, column]
                    kept, value = kept[(value >= low) & (value <= high)], value[(value >= low) & (value <= high)]
                    if len(value):
                        bins = (value - low) // ((high - low) // BINS + 1)
                        out.append(pd.DataFrame({"leaf": leaf, "k": k, "bin": bins, "size": size[kept], "low": value, "high": value}).groupby(
                            ["leaf", "k", "bin"], as_index=False).agg({"size": "sum", "low": "min", "high": "max"}))
            yield pd.concat(out) if out else pd.DataFrame(columns=["leaf", "k", "bin", "size", "low", "high"]).astype("int64")

    rows = (points.mapInPandas(run, "leaf int, k int, bin long, size long, low long, high long").groupBy("leaf", "k", "bin")
            .agg(F.sum("size").alias("size"), F.min("low").alias("low"), F.max("high").alias("high")).collect())
    found = defaultdict(list)
    for r in sorted(rows):
        found[r.leaf, r.k].append((r.size, r.low, r.high))
    return {key: np.array(bins) for key, bins in found.items()}


def _narrowed(points: DataFrame, root: Node, wanted: dict[int, tuple], goal: dict[int, float], slack: dict[int, float]) -> dict[int, tuple]:
    """For each leaf the value up to which its window holds ``goal`` bytes, as (value, bytes
    below it, bytes at it)."""
    below, done = {leaf: 0 for leaf in wanted}, {}
    while wanted:
        sums = _sums(points, root, {leaf: [w] for leaf, w in wanted.items()})
        for leaf, (column, _, _, only) in list(wanted.items()):
            bins = sums[leaf, 0]
            ends = below[leaf] + np.cumsum(bins[:, 0])
            i = min(int(np.searchsorted(ends, goal[leaf])), len(bins) - 1)
            size, low, high = map(int, bins[i])
            below[leaf] = int(ends[i]) - size
            if low == high or size <= slack[leaf]:
                done[leaf] = (low, below[leaf], size if low == high else 0)
                del wanted[leaf]
            else:
                wanted[leaf] = (column, low, high, only)
    return done


def shard_tree(points: DataFrame, shards: int) -> Node:
    """Tree over ``points`` (``size``, ``chars``, ``text_hash``, ``id_hash``) with ``shards`` leaves."""
    everything = (0, (1 << 62) - 1)
    root = Node(0, shards)
    leaves = [root]
    while leaves := [n for n in leaves if n.shards > 1]:
        spread = _sums(points, root, {n.first: [(d, *everything, None) for d in (0, 1)] for n in leaves})
        wanted, goal, slack = {}, {}, {}
        for n in leaves:
            if (n.first, 0) not in spread:
                continue  # no documents: any split will do
            bounds = [(int(s[:, 1].min()), int(s[:, 2].max())) for s in (spread[n.first, 0], spread[n.first, 1])]
            n.dimension = int(bounds[1][1] - bounds[1][0] > bounds[0][1] - bounds[0][0])
            total = int(spread[n.first, 0][:, 0].sum())
            wanted[n.first] = (n.dimension, *bounds[n.dimension], None)
            goal[n.first] = total * (n.shards // 2) / n.shards
            slack[n.first] = SLACK * total * (n.shards // 2) / n.shards
        found = _narrowed(points, root, wanted, goal, slack)
        heavy, rest = {}, {}
        for n in leaves:
            if n.first not in found:
                continue
            n.at, below, size = found[n.first]
            if size > slack[n.first] and slack[n.first] < min(goal[n.first] - below, below + size - goal[n.first]):
                heavy[n.first], rest[n.first] = (-1, *everything, (n.dimension, n.at)), goal[n.first] - below
            elif below + size - goal[n.first] < goal[n.first] - below:
                n.id_at = 1 << 62
        for leaf, (value, _, _) in _narrowed(points, root, heavy, rest, slack).items():
            next(n for n in leaves if n.first == leaf).id_at = value
        for n in leaves:
            n.left, n.right = Node(n.first, n.shards // 2), Node(n.first + n.shards // 2, n.shards - n.shards // 2)
        leaves = [side for n in leaves for side in (n.left, n.right)]
    return root


def assign_shards(docs: DataFrame, shards: int | None = None, shard_bytes: int = 256 << 20) -> DataFrame:
    """Shard and place of every document.

    ``shards`` is derived from ``shard_bytes`` unless given. Returns one row per input row:
    ``doc_id``, ``size`` (UTF-8 bytes of the text and 16 for the row), ``text_crc32``, ``shard``
    (from 0) and ``slot`` (gapless from 0 in each shard). Null texts count as empty; shards
    may be empty only if there are fewer documents than shards.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    points = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.length(text).cast("long").alias("chars"), F.xxhash64(text).alias("text_hash"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.monotonically_increasing_id()), 2).alias("id_hash")).checkpoint()
    if shards is None:
        shards = max(1, -(-(points.agg(F.sum("size")).first()[0] or 0) // shard_bytes))
    tree = docs.sparkSession.sparkContext.broadcast(shard_tree(points, shards))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for part in batches:
            places = _coordinates(part["size"].to_numpy(), part["chars"].to_numpy(), part["text_hash"].to_numpy())
            shard, nth = np.zeros((2, len(part)), dtype=np.int64)
            for leaf, rows in _route(tree.value, places, part["id_hash"].to_numpy()).items():
                shard[rows], nth[rows] = leaf, seen[leaf] + np.arange(len(rows))
                seen[leaf] += len(rows)
            yield part[["doc_id", "size", "text_crc32"]].assign(shard=shard, task=task, nth=nth)

    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = points.mapInPandas(run, f"doc_id {kind}, size long, text_crc32 long, shard int, task int, nth long").checkpoint()
    counts = placed.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(firsts, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"))

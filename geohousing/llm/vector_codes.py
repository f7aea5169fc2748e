"""Vectors compressed to a few bytes: each part of a vector becomes the index of a codebook entry.

The codebooks (one for each position of a part) are learnt by Lloyd's algorithm over all
rows, with members that stay where they are. Parts lie with the owner of their entry, a
task named by (position, entry, salt); entries with many members have several owners. In each
round the owners sum their own members, only these sums travel to give the new entries, and
then only parts whose nearest entry is another one move to its owner. All arithmetic
is in whole numbers, so the result doesn't depend on how the rows are dealt out.

A lost executor costs time only: what it held is derived anew from the rows, and every step
gives the same blocks again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.llm.vectors import blocks, matrix, usable_vectors
from geohousing.session import checkpoint_dir

#: components count in steps of 1/1024; beyond 65,536 either way they count as that
STEPS, FARTHEST = 1024, 1 << 26
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: parts that are compared with a codebook at once
AT_ONCE = 1 << 14
#: sums by label up to this number of rows go along with every task, more are joined by shuffle
BROADCAST_LABELS = 100_000


class Members(NamedTuple):
    """Parts of vectors that lie together; ``spread`` picks one of their entry's owners."""

    position: np.ndarray
    entry: np.ndarray
    spread: np.ndarray
    part: np.ndarray

    def only(self, which: np.ndarray) -> Members:
        return Members(*(column[which] for column in self))


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(STEPS * vectors), -FARTHEST, FARTHEST).astype(np.int32)


def nearest_entries(codebook: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the lower one of equals) and its squared distance, exactly."""
    largest = max(int(np.abs(codebook).max(initial=0)), int(np.abs(parts).max(initial=0)))
    exact = np.float64 if 4 * largest ** 2 * codebook.shape[1] < 1 << 53 else np.int64
    codebook, index, distance = codebook.astype(exact), [], []
    for at in range(0, len(parts), AT_ONCE):
        some = parts[at:at + AT_ONCE].astype(exact)
        beyond = (codebook ** 2).sum(1) - 2 * (some @ codebook.T)
        index.append(beyond.argmin(1))
        distance.append(beyond[np.arange(len(some)), index[-1]] + (some ** 2).sum(1))
    return (np.concatenate(index or [np.zeros(0)]).astype(np.int64), np.concatenate(distance or [np.zeros(0)]).astype(np.int64))


def _assigned(members: Members, codebooks: np.ndarray) -> Members:
    entry = np.zeros(len(members.entry), np.int16)
    for position, codebook in enumerate(codebooks):
        own = members.position == position
        entry[own] = nearest_entries(codebook, members.part[own])[0]
    return members._replace(entry=entry)


def _sums(members: Iterator[Members], shape: tuple[int, int, int]) -> Iterator[np.ndarray]:
    """Sum and, last, number of the members of every (position, entry)."""
    total = np.zeros((shape[0] * shape[1], shape[2] + 1), np.int64)
    for some in members:
        key = some.position.astype(np.int64) * shape[1] + some.entry
        order = np.argsort(key, kind="stable")
        keys, starts, counts = np.unique(key[order], return_index=True, return_counts=True)
        if len(keys):
            total[keys, :-1] += np.add.reduceat(some.part[order], starts, axis=0, dtype=np.int64)
            total[keys, -1] += counts
    yield total.reshape(shape[0], shape[1], shape[2] + 1)


def _to_owner(owner: int) -> int:
    return owner


def _owners(members: Members, owners: np.ndarray, tasks: int) -> np.ndarray:
    """Each member's task: entries follow one another over the tasks, and each has as many as its share asks for."""
    entries = owners.shape[1]
    first = (members.position.astype(np.int64) * entries + members.entry) * tasks // owners.size
    return (first + members.spread % owners[members.position, members.entry]) % tasks


def _by_owner(members: Members, owner: np.ndarray) -> Iterator[tuple[int, Members]]:
    order = np.argsort(owner, kind="stable")
    names, starts = np.unique(owner[order], return_index=True)
    for name, which in zip(names.tolist(), np.split(order, starts[1:])):
        yield name, members.only(which)


def _joined(held: Iterator[tuple[int, Members]]) -> Iterator[Members]:
    """Small blocks put together, up to some size."""
    waiting, size = [], 0
    for _, members in held:
        waiting.append(members)
        size += len(members.entry)
        if size >= AT_ONCE:
            yield Members(*map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if waiting:
        yield Members(*map(np.concatenate, zip(*waiting)))


def _new_entries(codebooks: np.ndarray, sums: np.ndarray) -> np.ndarray:
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def _moved(held: RDD, codebooks: np.ndarray, sums: np.ndarray, tasks: int) -> tuple[RDD, RDD]:
    """Members beside those of their new nearest entry: unchanged ones stay in their task. Also what
    was worked out to decide it, which is kept until the next round has read it."""
    share = tasks * sums[:, :, -1] / max(int(sums[:, :, -1].sum()), 1)
    now = held.context.broadcast((codebooks, np.maximum(np.ceil(share), 1).astype(np.int64)))

    def decide(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple[bool, int, Members]]:
        codebooks, owners = now.value
        for before in _joined(blocks):
            after = _assigned(before, codebooks)
            stays = after.entry == before.entry
            if stays.any():
                yield True, 0, after.only(stays)
            leaving = after.only(~stays)
            for owner, some in _by_owner(leaving, _owners(leaving, owners, tasks)):
                yield False, owner, some

    decided = held.mapPartitions(decide, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    leaving = decided.filter(lambda x: not x[0]).map(lambda x: x[1:]).partitionBy(tasks, _to_owner)
    if held.partitioner is None:  # nobody has an owner yet
        return leaving, decided
    # Both are partitioned alike, so Spark joins them task by task and only the leaving are shuffled.
    staying = decided.filter(lambda x: x[0]).mapPartitions(lambda xs: (x[1:] for x in xs), preservesPartitioning=True)
    return staying.union(leaving), decided


def learn_codebooks(vectors: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Entries (position, index, component) after ``rounds`` rounds over all ``vectors`` (``id``, ``vector``), from the
    parts of the ``entries`` smallest ids. With fewer rows there are fewer entries; unused entries stay as they are."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = whole_steps(np.array([r.vector for r in first], float)).reshape(len(first), parts, length // parts)
    codebooks = codebooks.transpose(1, 0, 2).astype(np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Members]]:
        for rows in batches:
            part = whole_steps(matrix(rows["vector"], length)).reshape(-1, length // parts)
            yield 0, Members(np.tile(np.arange(parts, dtype=np.int16), rows.num_rows), np.full(len(part), -1, np.int16),
                             np.repeat(rows["spread"].to_numpy(), parts), part)

    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = blocks(vectors.select(F.pmod(F.xxhash64("id"), F.lit(1 << 31)).alias("spread"), "vector"), cut)
    # The first sums are taken where the rows lie: they tell how many owners each entry needs.
    start, kept = codebooks, None
    sums = held.mapPartitions(lambda xs: _sums((_assigned(m, start) for m in _joined(xs)), start.shape)).treeReduce(np.add)
    codebooks = _new_entries(codebooks, sums)
    for _ in range(rounds - 1):
        held, decided = _moved(held, codebooks, sums, tasks)
        sums = held.mapPartitions(lambda xs: _sums(_joined(xs), start.shape)).treeReduce(np.add)
        codebooks = _new_entries(codebooks, sums)
        if kept:
            kept.unpersist()
        kept = decided
    if kept:
        kept.unpersist()
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` (with a column ``vector``) and their ``entries`` (array by position) and ``error`` (squared distance)."""
    parts, _, width = codebooks.shape
    known = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def run(column: pa.Array) -> pa.Array:
        rows = whole_steps(matrix(column, parts * width)).reshape(-1, parts, width)
        found = [nearest_entries(codebook, rows[:, i]) for i, codebook in enumerate(known.value)]
        index = np.stack([i for i, _ in found], 1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(np.arange(0, index.size + 1, parts, dtype=np.int32), index.ravel()),
             pa.array(sum(d for _, d in found))], ["entries", "error"])

    coded = F.arrow_udf(run, "entries array<int>, error long")("vector")
    return vectors.withColumn("coded", coded).select(*vectors.columns, "coded.entries", "coded.error")


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id``, ``code`` (two hex digits for each of 4 parts), ``error`` (squared distance to the code's vector, in
    steps of 1/1024), ``label_error`` (summed over all rows of the label, nulls together) and ``codebooks_sha256``.

    Vectors that are null, or hold a null or an entry that isn't finite, are dropped, and so are those of another length
    than the smallest id's. The length must be a multiple of 4. Repeated rows count, and come back, as
    often as they stand there; rows without an id count last when the first entries are chosen. An empty table gives
    an empty result. Other columns are ignored, whatever their names.
    """
    checkpoint_dir(table.sparkSession)
    vectors, length = usable_vectors(table, id_col, vector_col, F.col(label_col).alias("label"))
    if length % PARTS:
        raise ValueError(f"vectors of {length} entries can't be cut into {PARTS} equal parts")
    codebooks = learn_codebooks(vectors, length) if length else np.zeros((PARTS, 0, 0), np.int64)
    if not length:
        vectors = vectors.limit(0)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = encode(vectors, codebooks).select(
        "id", "label", "error", F.lower(F.array_join(F.transform("entries", lambda i: F.lpad(F.hex(i), 2, "0")), "")).alias("code")).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    if by_label.count() <= BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Tables of vectors as matrices inside tasks, and small results combined over all of them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: str) -> tuple[DataFrame, int]:
    """(``id``, ``vector``, ``others``) of the rows whose vector is there and has only finite entries, and the
    vectors' length. That is the length of the smallest id's vector; rows with another one are left out."""
    inf = float("inf")
    kept = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *others).where(
        F.forall("vector", lambda x: x.isNotNull() & (x > -inf) & (x < inf)))
    length = kept.agg(F.min(F.struct(F.col("id").isNull(), "id", F.size("vector").alias("length"))).alias("first")).first().first
    length = length.length if length else 0
    return kept.where(F.size("vector") == length), length


def matrix(column: pa.Array, length: int, dtype: type = np.float64) -> np.ndarray:
    """The lists of an Arrow column as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), length)


def blocks(table: DataFrame, of_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[T]]) -> RDD[T]:
    """What ``of_batches`` makes of each task's rows: a few large objects, not one for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in of_batches(batches):
            yield pa.record_batch({"block": pa.array([pickle.dumps(made)], pa.binary())})

    return table.mapInArrow(run, "block binary").rdd.map(lambda row: pickle.loads(row.block))

"""Vectors whitened: projected on their leading components, each scaled to variance 1.

The components come from every distinct vector once, so that copies have no more weight than
others. Tasks reduce centred rows block by block to small triangular matrices (QR), which are
combined in a tree; the covariance itself is never formed, and nothing of its precision lost.
The last triangle's singular values and directions come from its bidiagonal form, see
:mod:`geohousing.llm.bidiagonal`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geohousing.llm.bidiagonal import EPS, leading_directions
from geohousing.llm.vectors import blocks, matrix, usable_vectors
from geohousing.session import checkpoint_dir

#: entries count in steps of 1/64 from -1,000,000 steps on; beyond 2**40 steps either way they count as that
STEPS, ZERO, FARTHEST = 64, 1_000_000, float(1 << 40)
COMPONENTS = 16
#: rows reduced to a triangle at once, as a multiple of the vectors' length
TALL = 32


class Whitening(NamedTuple):
    """Fitted on ``n`` distinct vectors whose entries add up to ``sums``."""

    n: int
    sums: np.ndarray
    #: (component, entry), scaled to variance 1; all 0 where the vectors don't vary
    directions: np.ndarray
    #: share of the whole variance by component
    explained: np.ndarray

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact in whole steps."""
        return self.n * rows - self.sums

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.deviations(rows) / self.n @ self.directions.T


def _in_steps(vector: str) -> Column:
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(STEPS * c.cast("double"), F.lit(FARTHEST)), F.lit(-FARTHEST)))
                       + F.lit(ZERO))


def _rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield matrix(batch["steps"], length, np.int64)


def _triangle(rows: np.ndarray, above: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([above, rows]), mode="r")


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """From distinct ``vectors`` (a column ``steps``), at least one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        yield sum((np.append(rows.sum(0), len(rows)) for rows in _rows(batches, length)), np.zeros(length + 1, np.int64))

    total = blocks(vectors, add).treeReduce(np.add)
    whitening = Whitening(int(total[-1]), total[:-1], np.zeros((0, length)), np.zeros(0))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        triangle = np.zeros((length, length))
        for rows in _rows(batches, length):
            centred = whitening.deviations(rows) / whitening.n
            for at in range(0, len(centred), TALL * length):
                triangle = _triangle(centred[at:at + TALL * length], triangle)
        yield triangle

    triangle = blocks(vectors, reduce).treeReduce(_triangle)
    squares, directions = leading_directions(triangle, components)
    varies = squares > (EPS * length) ** 2 * squares[:1]
    scale = np.sqrt(np.where(varies, squares / whitening.n, np.inf))
    whole = (triangle ** 2).sum()
    return whitening._replace(directions=directions / scale[:, None], explained=squares / whole if whole else squares)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest entry, without sign, of the whitened vectors' covariance less the identity, over components that vary."""
    varies = whitening.directions.any(axis=1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        size = varies.sum()
        total = np.zeros((size + 1, size))
        for rows in _rows(batches, whitening.directions.shape[1]):
            white = whitening.whiten(rows)[:, varies]
            total += np.vstack([white.T @ white, white.sum(0)])
        yield total

    total = blocks(vectors, multiply).treeReduce(np.add) / whitening.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(varies.sum())).max(initial=0))


def whitened_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each vector and component (from 1, up to 16): ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean, of ``n``-fold vectors in steps of 1/64), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Vectors that are null, or hold a null or an entry that isn't finite, are dropped, and so are those of another length
    than the smallest id's. Repeated rows, and rows without an id, come back as often as they stand there. Where the
    vectors don't vary in 16 directions, ``whitened`` is null for the components left over. A
    ``deviation`` too large for a long is null. An empty table gives an empty result. Other columns are ignored.
    """
    checkpoint_dir(table.sparkSession)
    vectors, length = usable_vectors(table, id_col, vector_col)
    placed = vectors.select("id", _in_steps("vector").alias("steps"))
    if length:
        distinct = placed.select("steps").distinct().checkpoint()
        fitted = fit_whitening(distinct, length)
        error = identity_error(distinct, fitted)
    else:
        placed, fitted, error = placed.limit(0), Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0)), 0.0
    known = table.sparkSession.sparkContext.broadcast(fitted)

    def run(column: pa.Array) -> pa.Array:
        model = known.value
        rows = matrix(column, length, np.int64)
        away, white = model.deviations(rows), model.whiten(rows)
        fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 62
        varies = np.broadcast_to(model.directions.any(axis=1), white.shape)
        return pa.StructArray.from_arrays(
            [pa.array((away ** 2).sum(1), mask=~fits),
             pa.ListArray.from_arrays(np.arange(0, white.size + 1, max(white.shape[1], 1), dtype=np.int32)[:len(rows) + 1],
                                      pa.array(white.ravel(), mask=~varies.ravel()))], ["deviation", "whitened"])

    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return (placed.select("id", F.arrow_udf(run, "deviation long, whitened array<double>")("steps").alias("made"))
            .select("id", "made.deviation", F.posexplode("made.whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))

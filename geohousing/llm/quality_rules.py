"""Quality of texts by counting rules and by a learnt verdict on their wording.

The rules reject texts that are very short or repeat themselves. What they let pass is judged by
a logistic regression on hashed n-grams: single words, neighbouring words, and runs of a few
characters. It is trained on labelled documents, and a second regression on documents held
back from the first turns its margins into probabilities, so that one fixed threshold
means the same whatever the training rows were.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.session import checkpoint_dir

#: labelled documents that the regression is trained on, at most
FITTED_ROWS = 10_000
LEAST_WORDS, WINDOW, MOST_REPEATED_PERCENT = 20, 8, 30
#: texts less likely to be good than this are rejected
LEAST_PROBABILITY = 0.5
#: code points in a run, and how many bits number the buckets of each kind of n-gram
RUN, BITS = 4, 16
#: code points that are looked at together
PIECE = 1 << 20
_SPACES = " \t\n\r\v\f"
_SYMBOL = re.compile(r"[#*$%&|<>]")
_SPREAD = np.uint32(0x9E3779B1)


def word_numbers(text: str) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number, and the distinct words by number. Words are parted by ASCII white space only."""
    numbers: dict[bytes, int] = {}
    found = [numbers.setdefault(word, len(numbers)) for word in text.encode("utf-8", "surrogatepass").split()]
    return np.array(found, np.int64), list(numbers)


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """Words that stand in a window of ``window`` (a power of 2) words found more than once."""
    spans, width = numbers, 1
    while width < window:  # spans of twice the width get numbers of their own
        if len(spans) <= width:
            return 0
        pairs = spans[:-width] * len(numbers) + spans[width:]
        spans, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    again = np.bincount(spans)[spans] > 1
    edges = np.zeros(len(numbers) + 1, np.int64)
    edges[:len(again)] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _SPREAD) >> np.uint32(32 - BITS)


def _grams(text: str, numbers: np.ndarray, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Buckets of the text's n-grams, by kind (0 words, 1 characters) and piece, each with how many n-grams that kind has."""
    one = np.fromiter(map(crc32, words), np.uint32, len(words))[numbers]
    yield 0, max(2 * len(one) - 1, 1), _buckets(np.concatenate([one, one[:-1] * np.uint32(31) + one[1:]]))
    for at in range(0, max(len(text) - RUN + 1, 0), PIECE):
        points = np.frombuffer(text[at:at + PIECE + RUN - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        runs = np.zeros(len(points) - RUN + 1, np.uint32)
        for i in range(RUN):
            runs = (runs + points[i:len(runs) + i]) * _SPREAD
            runs ^= runs >> np.uint32(15)
        yield 1, len(text) - RUN + 1, _buckets(runs) + np.uint32(1 << BITS)


def gram_vector(text: str | None) -> SparseVector:
    """How often each bucket occurs, over the root of the number of n-grams, so that long texts compare with short ones."""
    total = np.zeros(2 << BITS)
    for _, count, buckets in _grams(text or "", *word_numbers(text or "")):
        total += np.bincount(buckets, minlength=len(total)) / np.sqrt(count)
    used = np.flatnonzero(total)
    return SparseVector(len(total), used, total[used])


class QualityModel(NamedTuple):
    """Weights of the buckets, then slope and offset from margins to log odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, text: str, numbers: np.ndarray, words: list[bytes]) -> float:
        margin = sum(float(self.weights[buckets].sum()) / np.sqrt(count) for _, count, buckets in _grams(text, numbers, words))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> QualityModel | None:
    """Trained on ``rows`` labelled documents at most, those whose ids have the smallest hashes; a fifth of them only
    set the probabilities. Contradictory labels of one document don't count. None without labels of both kinds."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.avg("quality").alias("label")).where("label IN (0, 1)")
    found = docs.select("doc_id", "text").join(known, "doc_id", "left_semi").select("doc_id").distinct()
    chosen = known.join(found, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).checkpoint()
    grams = F.udf(lambda text: gram_vector(text), VectorUDT())
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("label", (F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(5)) == 0).alias("held"), grams("text").alias("features"))
              .checkpoint())
    kinds = {(r.held, r.label) for r in sample.select("held", "label").distinct().collect()}
    if len({label for _, label in kinds}) < 2:
        return None
    both = [held for held in (False, True) if {(held, 0.0), (held, 1.0)} <= kinds]
    training = sample.where(~F.col("held")) if False in both else sample
    regression = LogisticRegression(regParam=1e-4, maxIter=60, standardization=False).fit(training)
    weights = regression.coefficients.toArray()
    if True not in both:
        return QualityModel(weights, 1.0, regression.intercept)
    margin = F.udf(lambda v: float(weights[v.indices] @ v.values), "double")
    held = sample.where("held").select("label", array_to_vector(F.array(margin("features"))).alias("features"))
    probability = LogisticRegression(regParam=1e-3).fit(held)
    return QualityModel(weights, float(probability.coefficients[0]), probability.intercept)


def judge_texts(docs: DataFrame, labels: DataFrame, fitted_rows: int = FITTED_ROWS) -> DataFrame:
    """``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (by the
    rules), ``probability`` (of being good, learnt from ``labels``) and ``kept`` of every row of ``docs``.

    Null texts count as empty and fail the rules. Repeated rows are judged each. Without labels of both kinds there is
    no probability, and the rules alone decide. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, fitted_rows))

    def judged(text: str) -> tuple:
        numbers, words = word_numbers(text)
        repeated = repeated_words(numbers)
        failed = len(numbers) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(numbers)
        probability = model.value and model.value.probability(text, numbers, words)
        return (len(numbers), len(text) - sum(map(text.count, _SPACES)), len(_SYMBOL.findall(text)), repeated_lines(text), repeated, failed,
                probability, not failed and (probability is None or probability >= LEAST_PROBABILITY))

    kinds = dict(n_words=pa.int64(), word_chars=pa.int64(), n_symbols=pa.int64(), n_dup_lines=pa.int64(), n_repeat_words=pa.int64(),
                 base_failed=pa.bool_(), probability=pa.float64(), kept=pa.bool_())

    def run(texts: pa.Array) -> pa.Array:
        found = [judged(text.as_py() or "") for text in texts]
        return pa.array([dict(zip(kinds, row)) for row in found], pa.struct(list(kinds.items())))

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, probability double, kept boolean"
    return docs.select("doc_id", F.arrow_udf(run, schema)("text").alias("judged")).select("doc_id", "judged.*")

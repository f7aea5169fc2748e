"""Toxicity of texts: a learnt lexicon, misspelled forms included, weighed by context.

Terms are stems that occur in toxic documents more than chance allows. Words are matched to
them by :class:`~geohousing.llm.fuzzy_lexicon.FuzzyLexicon`, together with the digits and symbols
that may stand for letters. A match inside quotation marks or
near a reporting word counts for little, since quoting isn't abusing, and windows of words
around the matches show whether they stand close together. A small classifier turns this into
a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geohousing.llm.additive_model import AdditiveModel
from geohousing.llm.batches import in_small_batches
from geohousing.llm.fuzzy_lexicon import FuzzyLexicon

#: labelled documents that terms and weights are learnt from
FITTED_ROWS = 12_000
#: every beginning of a word from 4 letters on is a stem; of longer words, those up to 14 letters and the whole word
SHORTEST_STEM, LONGEST_STEM = 4, 14
TOXIC_SCORE = 0.7
WINDOW_WORDS = 50
QUOTED_WEIGHT = 0.2
REPORTING = frozenset("said says say called calls wrote writes quote quoted quotes according reported".split())
LETTERS = re.compile(r"[^\W\d_]+")
#: letters with the digits before them, and digits and symbols between them, that may stand for others
WORD = re.compile(r"(?:(?<![\d@$])[\d@$]++)?[^\W\d_](?:[@$!*|+]*+[^\W_])*+")
QUOTED = re.compile(r'"[^"\n]+"|“[^“”\n]+”|«[^«»\n]+»|„[^„“”\n]+[“”]')
#: toxic documents that a term must occur in
FEWEST_DOCUMENTS = 3
#: words whose result each Python worker keeps
MOST_WORDS = 500_000


def _stems(text: str | None) -> set[str]:
    words = set(LETTERS.findall((text or "").lower()))
    return {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)} | {w for w in words if len(w) > LONGEST_STEM}


def learn_terms(labelled: DataFrame) -> list[str]:
    """Stems that are far more frequent in toxic documents of ``labelled``
    (``text``, ``label``) than chance would have it, given how many stems there are. Where too few
    examples prove none, the stems with the strongest evidence stand in, so texts can still be ranked."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for part in batches:
            for text, label in zip(part["text"], part["label"]):
                counts[int(label)].update(_stems(text))
        stems = list(counts[1])  # the others can't be terms
        yield pd.DataFrame({"stem": stems, "toxic": [counts[1][s] for s in stems]}).astype({"stem": "str", "toxic": "int64"})

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for part in batches:
            for text in part["text"]:
                counts.update(s for s in _stems(text) if s in candidates.value)
        yield pd.DataFrame({"stem": list(counts), "clean": list(counts.values())}).astype({"stem": "str", "clean": "int64"})

    sizes = {int(r.label): r["count"] for r in labelled.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return []
    share = sizes[1] / (sizes[0] + sizes[1])
    frequent = (labelled.where("label = 1").mapInPandas(run, "stem string, toxic long").groupBy("stem").agg(F.sum("toxic").alias("toxic"))
                .where(F.col("toxic") >= FEWEST_DOCUMENTS).toPandas())  # as many as the sample's size allows
    toxic = dict(zip(frequent["stem"], frequent["toxic"]))
    candidates = labelled.sparkSession.sparkContext.broadcast(frozenset(toxic))
    seen = {r.stem: r.clean for r in labelled.where("label = 0").mapInPandas(clean, "stem string, clean long")
            .groupBy("stem").agg(F.sum("clean").alias("clean")).collect()}

    def evidence(stem: str) -> float:
        a, b = toxic[stem], seen.get(stem, 0)
        p = a / (a + b)
        return a * log(p / share) + (b * log((1 - p) / (1 - share)) if b else 0) if p > max(share, 0.8) else 0.0

    told = {s: e for s in toxic if (e := evidence(s)) > 0}
    tested = sum(a * -log(share) > log(1000) for a in toxic.values())
    good = {s for s, e in told.items() if tested and e > log(tested) + 3} or {s for s, e in told.items() if e == max(told.values())}
    terms = []
    for stem in sorted(good, key=lambda s: (len(s), s)):
        if any(stem[:n] in good for n in range(SHORTEST_STEM, len(stem))):
            continue  # a shorter stem covers it
        while longer := [s for s in good if len(s) == len(stem) + 1 and s.startswith(stem) and toxic[s] >= 0.9 * toxic[stem]]:
            stem = longer[0]  # the whole word, if nearly all occurrences have it
        terms.append(stem)
    return sorted(terms, key=lambda s: (-toxic[s], s))


class Context:
    """Matches of a lexicon in a text, as numbers for the classifier."""

    def __init__(self, terms: list[str]):
        self._lexicon, self._known = FuzzyLexicon(terms), {}

    def __getstate__(self) -> dict:
        return {"_lexicon": self._lexicon, "_known": {}}

    def _matches(self, word: str) -> tuple[int, ...]:
        """Edits of each match in a word: of its runs of letters, or else of the word as a whole."""
        parts = LETTERS.findall(word)
        found = tuple(e for e in map(self._lexicon.edits, parts) if e is not None)
        if found or parts == [word]:
            return found
        edits = self._lexicon.edits(word)
        return () if edits is None else (edits,)

    def _edits(self, words: list[str]) -> list[tuple[int, ...]]:
        known = self._known
        if len(known) > MOST_WORDS:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = self._matches(word)
        return [known[w] for w in words]

    def numbers(self, text: str | None) -> list[float]:
        """Weight of exact and of misspelled matches, the heaviest window, matches per word, and
        the share of quoted ones."""
        text = text or ""
        words = [word.lower() for word in WORD.findall(text)]
        hits = [(i, e) for i, found in enumerate(self._edits(words)) if found for e in found]
        if not hits:
            return [0.0] * 5
        spans = [m.span() for m in WORD.finditer(text)]
        quotes = [m.span() for m in QUOTED.finditer(text)]
        weights, quoted = [], 0
        for i, edits in hits:
            a, b = spans[i]
            apart = any(x < a and b < y for x, y in quotes) or not REPORTING.isdisjoint(words[max(i - 5, 0):i])
            quoted += apart
            weights.append((QUOTED_WEIGHT if apart else 1.0) / (1 + edits))
        at, total = np.array([i for i, _ in hits]), np.concatenate([[0], np.cumsum(weights)])
        window = (total[np.searchsorted(at, at + WINDOW_WORDS)] - total[:-1]).max()
        exact = sum(w for w, (_, e) in zip(weights, hits) if not e)
        return [exact, total[-1] - exact, window, total[-1] / len(words), quoted / len(hits)]


def toxicity_scores(docs: DataFrame, labelled: DataFrame, fitted_rows: int = FITTED_ROWS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7 on) of every row.

    ``labelled`` (``text``, ``label`` 0 or 1) is what may be learnt from; the ``fitted_rows`` rows
    with the smallest hashes are used. Scores depend on the text alone; null and empty texts
    have no match and score like any clean text. Without toxic or without clean examples all
    scores are the share of toxic ones.
    """
    sample = (labelled.select("text", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
              .orderBy(F.xxhash64("text", "label")).limit(fitted_rows)
              .repartition(docs.sparkSession.sparkContext.defaultParallelism).persist())
    spark = docs.sparkSession
    context = spark.sparkContext.broadcast(Context(learn_terms(sample)))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"label": part["label"], "numbers": [context.value.numbers(t) for t in part["text"]]})

    found = sample.mapInPandas(described, "label int, numbers array<double>").toPandas()
    sample.unpersist()
    labels = found["label"].to_numpy(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = spark.sparkContext.broadcast(AdditiveModel(np.array(found["numbers"].tolist(), dtype=float).reshape(-1, 5), labels))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            numbers = np.array([context.value.numbers(t) for t in part["text"]], dtype=float).reshape(-1, 5)
            # between texts of one piece of the model, more matches score higher
            odds = model.value.evidence(numbers) + log(share / (1 - share)) + 1e-3 * np.log1p(numbers[:, 2])
            score = 1 / (1 + np.exp(-odds))
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": score, "predicted": (score >= TOXIC_SCORE).astype(int)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of their id, that labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learnt from labels of those that aren't held out."""
    known = (labels.where("toxic IN (0, 1)").where(~held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg(F.avg("toxic").alias("label")).where("label IN (0, 1)"))
    chosen = (known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id")).limit(FITTED_ROWS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    scores = toxicity_scores(docs, labelled)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")

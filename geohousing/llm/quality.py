"""Document quality from the text itself and from what is known of its site.

Sites are a hierarchy: everything, hosts, and paths within hosts. The share of good
documents of a host is shrunk toward the global share, and that of a path toward its
host's, each as far as the beta-binomial prior of that level says; the prior's strength is
estimated from the grouped counts (method of moments). Sparse sites so stay near what is
known of their parents. A classifier on the text adds its log odds to those of the path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.llm.additive_model import AdditiveModel
from geohousing.llm.batches import in_small_batches
from geohousing.llm.names import unused_name
from geohousing.llm.shrinkage import overall_share, prior_strength, shrunk
from geohousing.session import checkpoint_dir

#: labelled documents that the text classifier is fitted on; site counts use all of them
FITTED_ROWS = 20_000
LEAST_QUALITY = 0.5
#: site tables up to this size go along with every task, larger ones are joined by shuffle
BROADCAST_CHARS = 20_000_000
_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()\-]")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGITS = re.compile(r"[0-9]")
FEATURES = ("words", "word length", "repeated neighbours", "distinct words", "symbols", "capitals", "digits", "repeated lines",
            "line length")


def text_features(text: str | None) -> list[float]:
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, chars = max(len(words), 1), max(len(text), 1)
    return [np.log1p(len(words)), chars / n, sum(map(eq, words, words[1:])) / n, len(set(words)) / n ** 0.8,
            len(_SYMBOLS.findall(text)) / n, len(_CAPITALS.findall(text)) / chars, len(_DIGITS.findall(text)) / chars,
            1 - len(set(lines)) / len(lines), np.log1p(chars / len(lines))]


def _feature_rows(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def fit_text_model(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> AdditiveModel:
    """Fitted on ``rows`` labelled documents at most: those whose ids have the smallest hashes.
    ``labels`` holds ``doc_id`` and ``label`` of documents that exist."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"label": part["label"], "features": list(_feature_rows(part["text"]))})

    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
             .mapInPandas(run, "label double, features array<double>").toPandas())
    return AdditiveModel(np.array(found["features"].tolist(), dtype=float).reshape(-1, len(FEATURES)), found["label"].to_numpy())


def site_shares(counts: DataFrame) -> DataFrame:
    """Posterior share of good documents of each site (``host``, ``path``), from its ``n``
    labelled documents, ``good`` of them good. A site without labels has its host's share, a
    host without labels that of all."""
    hosts = (counts.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
             .withColumn("all_share", F.lit(overall_share(counts))))
    hosts = hosts.select("host", shrunk("all_share", prior_strength(hosts, "all_share")).alias("host_share"))
    paths = counts.join(hosts, "host")
    return paths.select("host", "path", shrunk("host_share", prior_strength(paths, "host_share")).alias("site_share"))


def with_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 fitted_rows: int = FITTED_ROWS, name: str = "_quality") -> DataFrame:
    """``docs`` with a struct column ``name``, which they must not have yet, learnt from ``labels`` (``doc_id``, ``quality``
    0 or 1): ``site_share`` (posterior of the site), ``text_evidence`` (log odds from the text),
    ``score`` (posterior, 0 to 1) and ``keep`` (score of at least 0.5).

    Null and empty texts are judged like any other, and a missing host or path is a site of
    its own. Contradictory labels of one document don't count. Without labels of both kinds
    the text has no say.
    """
    checkpoint_dir(in_small_batches(docs).sparkSession)
    sites = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (path, "path"))]
    known = (labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.avg("quality").alias("label"))
             .where("label IN (0, 1)"))
    placed = docs.select("doc_id", *sites).join(known, "doc_id", "left").checkpoint()
    counts = placed.groupBy("host", "path").agg(
        F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).checkpoint()
    model = docs.sparkSession.sparkContext.broadcast(
        fit_text_model(docs, placed.where("label IS NOT NULL").select("doc_id", "label").distinct(), fitted_rows))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.value.evidence(_feature_rows(texts)))

    host_name, path_name, share, evidence = (unused_name(n, docs) for n in ("_host", "_path", "_share", "_evidence"))
    shares = site_shares(counts).toDF(host_name, path_name, share)
    size = counts.agg(F.sum(F.length("host") + F.length("path") + 40)).first()[0] or 0
    if size <= BROADCAST_CHARS:
        shares = F.broadcast(shares)
    judged = docs.withColumn(evidence, F.pandas_udf(run, "double")("text")).join(
        shares, (sites[0] == F.col(host_name)) & (sites[1] == F.col(path_name)))
    score = 1 / (1 + F.exp(-F.ln(F.col(share) / (1 - F.col(share))) - F.col(evidence)))
    return judged.select(*[docs[c] for c in docs.columns], F.struct(
        F.col(share).alias("site_share"), F.col(evidence).alias("text_evidence"), score.alias("score"),
        (score >= LEAST_QUALITY).alias("keep")).alias(name))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``site_share``, ``text_evidence``, ``score`` and ``keep`` of every row."""
    name = unused_name("_quality", docs)
    return with_quality(docs, labels, name=name).select("doc_id", f"{name}.*")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents worth keeping, with their columns."""
    name = unused_name("_quality", docs)
    return with_quality(docs, labels, name=name).where(F.col(name)["keep"]).select(docs.columns)

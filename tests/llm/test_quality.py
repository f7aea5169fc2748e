"""Quality: shrunk site shares, held-out accuracy, and rows that lack something."""

from __future__ import annotations

import math
import random

import pytest
from plain_shrinkage import overall, strength

from geohousing.llm import quality as Q


def made_up(rng, n):
    """Invented rows: bad texts repeat words; host c is bad whatever its texts look like."""
    rows, labels = [], []
    for i in range(n):
        host = rng.choice("aabbc")
        good = rng.random() < (0.9 if host != "c" else 0.1)
        words = ["".join(rng.choices("aeioubcd", k=rng.randint(2, 8))) for _ in range(60)]
        text = " ".join(words if good else [w for w in words[:12] for _ in range(5)])
        rows.append((i, text, "en", host, len(text)))
        labels.append((i, int(good), 0))
    return rows, labels


SCHEMA = "doc_id long, text string, lang string, source string, keep long"


def test_held_out_documents(spark):
    rows, labels = made_up(random.Random(3), 500)
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels[:250] + labels[:5], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in Q.quality_scores(docs, known).collect()}
    assert len(got) == 500
    assert sum(got[i].keep == bool(y) for i, y, _ in labels[250:]) >= 245
    share = {r[3]: got[r[0]].site_share for r in rows}
    assert share["c"] < 0.4 < 0.8 < min(share["a"], share["b"])


def test_sparse_sites_stay_near_their_parents(spark):
    counts = [("big", "x", 1000, 900.0), ("bad", "x", 1000, 100.0), ("big", "new", 0, 0.0), ("big", "one", 1, 0.0), ("none", "x", 0, 0.0)]
    got = {(r.host, r.path): r.site_share for r in
           Q.site_shares(spark.createDataFrame(counts, "host string, path string, n long, good double")).collect()}
    assert got["big", "x"] == pytest.approx(0.9, abs=0.02) and got["bad", "x"] == pytest.approx(0.1, abs=0.02)
    assert got["big", "new"] == pytest.approx(0.9, abs=0.02) and got["big", "one"] > 0.3
    assert got["none", "x"] == pytest.approx(0.5, abs=0.05)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, "", "en", "a", None), (None, "x " * 100_000, "en", "a", 2), (2, "Some words.", None, "b", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    none = spark.createDataFrame([(1, None, 0), (2, 1, 0), (2, 0, 0), (None, 1, 0), (77, 1, 1)], "doc_id long, quality int, toxic int")
    kept = Q.good_documents(docs, none)
    assert kept.schema == docs.schema and kept.count() == 4
    assert Q.good_documents(docs.limit(0), none).count() == 0


def test_scores_against_plain_python(spark):
    rows, labels = made_up(random.Random(8), 300)
    rows = [(i, text, "en" if i % 3 else "de", host, n) for i, text, _, host, n in rows]
    label = {i: y for i, y, _ in labels[:200]}
    hosts, paths = {}, {}
    for i, _, lang, host, _ in rows:
        for sums, key in ((hosts, host), (paths, (host, lang))):
            n, good = sums.get(key, (0, 0))
            sums[key] = (n + (i in label), good + label.get(i, 0))
    everywhere = overall(hosts.values())
    prior = strength([(n, good, everywhere) for n, good in hosts.values()])
    of_host = {h: (good + prior * everywhere) / (n + prior) for h, (n, good) in hosts.items()}
    prior = strength([(n, good, of_host[h]) for (h, _), (n, good) in paths.items()])
    got = Q.quality_scores(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels[:200], "doc_id long, quality int, toxic int")).collect()
    for r in got:
        host, lang = rows[r.doc_id][3], rows[r.doc_id][2]
        n, good = paths[host, lang]
        share = (good + prior * of_host[host]) / (n + prior)
        assert r.site_share == pytest.approx(share)
        assert r.score == pytest.approx(1 / (1 + (1 - share) / share * math.exp(-r.text_evidence)))


def test_clashing_columns(spark):
    names = ["_quality", "_host", "_path", "_share", "_evidence", "__EVIDENCE", "host", "path", "label", "n"]
    docs = spark.createDataFrame([(1, "Some words here.", "en", "a", *names)], f"doc_id long, text string, lang string, source string, {' string, '.join(names)} string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert Q.good_documents(docs, labels).collect() == docs.collect()
    assert Q.quality_scores(docs, labels).columns == ["doc_id", "site_share", "text_evidence", "score", "keep"]

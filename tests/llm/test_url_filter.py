"""Url rules and host reputation on made-up pages."""

from __future__ import annotations

import math
import random

import pytest
from plain_shrinkage import overall, strength

from geohousing.llm import url_filter as U

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_parts(spark):
    urls = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "x://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "x://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://a.org?u=http://b.net/en/": ("a.org", "", None, "allow"),
        "http://a.net#x": ("a.net", "", None, "allow"),
        "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a\nb://É.org/fr/x\ny": ("É.org", "/fr/x\ny", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "h") for i, u in enumerate(urls)] * 2, "page_id int, url string, outcome int, host string")
    got = U.judge_urls(pages, RULES).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == list(urls.values())[r.page_id]
    assert U.judge_urls(pages.limit(0), RULES).count() == 0


def test_reputation_needs_evidence(spark):
    rows = []
    for host, good, bad in (("a.fine.com", 40, 2), ("b.fine.com", 0, 1), ("x.spam.com", 1, 60), ("y.spam.com", 0, 50), ("new.com", 0, 0),
                            ("z.co.uk", 30, 0), ("w.co.uk", 30, 1)):
        rows += [(f"http://{host}/", o) for o in [1] * good + [0] * bad + [None]]
    pages = spark.createDataFrame([(i, u, o) for i, (u, o) in enumerate(rows)], "page_id int, url string, outcome int")
    got = {r.host: r.verdict for r in U.judge_urls(pages, {}).collect()}
    assert {h for h, v in got.items() if v == "block"} == {"x.spam.com", "y.spam.com"}


def test_outcomes(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(
        ["http://a/en/12", "http://a/en/13.html?page=2", "http://a/en/12/#top", "http://a/12/en", None, "http://a/" + "9" * 30])],
        "page_id int, url string")
    labels = spark.createDataFrame([(12, 1), (12, 1), (13, 0), (14, 0), (None, 1)], "doc_id long, quality int")
    assert {r.page_id: r.outcome for r in U.outcomes_from_labels(pages, labels).collect()} == {
        0: 1, 1: 0, 2: 1, 3: None, 4: None, 5: None}


def test_posteriors_against_plain_python(spark):
    """Each level in turn: suffix, domain, host."""
    rng = random.Random(2)
    levels = {"a.x.com": ("com", "x.com"), "b.x.com": ("com", "x.com"), "b.x.com:81": ("com", "x.com"), "y.com": ("com", "y.com"),
              "a.b.z.co.uk": ("co.uk", "z.co.uk"), "z.co.uk": ("co.uk", "z.co.uk"), "co.uk": ("uk", "co.uk"), "p.or.jp": ("or.jp", "p.or.jp"),
              "me.github.io": ("github.io", "me.github.io"), "you.github.io": ("github.io", "you.github.io"), "github.io": ("io", "github.io"),
              "10.0.0.1": ("", "10.0.0.1"), "10.0.0.1:80": ("", "10.0.0.1"), "10.9.0.1": ("", "10.9.0.1"), "": ("", ""), "local": ("local", "local")}
    rows = [(h, rng.choice([None, int(rng.random() < p)])) for h in levels for p in [rng.random()] for _ in range(rng.randint(1, 60))]
    rows += [("silent.org", None)]
    levels["silent.org"] = ("org", "silent.org")

    def counts(key):
        sums = {}
        for host, outcome in rows:
            n, good = sums.get(key(host), (0, 0))
            sums[key(host)] = (n + (outcome is not None), good + (outcome or 0))
        return sums

    known = {None: (overall(counts(lambda h: h).values()), 0.0)}
    for key, parent in ((lambda h: levels[h][:1], lambda k: None), (lambda h: levels[h], lambda k: k[:1]), (lambda h: (*levels[h], h), lambda k: k[:2])):
        groups = counts(key)
        prior = strength([(n, good, known[parent(k)][0]) for k, (n, good) in groups.items()])
        for k, (n, good) in groups.items():
            share, variance = known[parent(k)]
            mean = (good + prior * share) / (n + prior)
            known[k] = mean, mean * (1 - mean) / (n + prior + 1) + (prior / (n + prior)) ** 2 * variance
    got = {r.host: (r.good_share, r.upper_bound) for r in U.host_reputation(spark.createDataFrame(rows, "host string, outcome long")).collect()}
    assert set(got) == set(levels)
    for host, (share, bound) in got.items():
        mean, variance = known[*levels[host], host]
        assert (share, bound) == pytest.approx((mean, mean + 2 * math.sqrt(variance)))

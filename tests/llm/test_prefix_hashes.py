"""Prefix hashes against plain comparison of texts."""

from __future__ import annotations

import random

import pytest

from geohousing.llm import prefix_hashes as P


def test_spans_and_extensions():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 60))) for _ in range(12)] + ["a" * 500, "a" * 499 + "b"]
    hashes = [P.PrefixHashes(t) for t in texts]
    for _ in range(1500):
        i, j = rng.randrange(len(texts)), rng.randrange(len(texts))
        a, b = rng.randint(0, len(texts[i])), rng.randint(0, len(texts[j]))
        want = 0
        while a + want < len(texts[i]) and b + want < len(texts[j]) and texts[i][a + want] == texts[j][b + want]:
            want += 1
        assert hashes[i].common_extension(a, hashes[j], b) == want
    for t, h in zip(texts, hashes):
        if len(t) >= 3:
            assert h.spans(3).tolist() == [h.span(k, k + 3)[0] for k in range(len(t) - 2)]


def true_likeness(a, b):
    x, y = ({t[i:i + P.SPAN] for i in range(max(1, len(t) - P.SPAN + 1))} for t in (a, b))
    return len(x & y) / len(x | y)


def test_likeness_estimates_common_spans():
    rng = random.Random(5)
    for _ in range(40):
        text = "".join(rng.choices("abcdefgh ", k=rng.randint(200, 5000)))
        other = text[:rng.randint(0, len(text))] + "".join(rng.choices("abcdefgh ", k=1000))
        assert P.likeness(P.fingerprint(text), P.fingerprint(other)) == pytest.approx(true_likeness(text, other), abs=0.22)
    assert P.fingerprint(None) == P.fingerprint("") != P.fingerprint("a")
    assert P.likeness(P.fingerprint(""), P.fingerprint("")) == 1 and P.likeness(P.fingerprint(""), P.fingerprint("abc")) == 0
    assert P.fingerprint("word " * 30_000) != P.fingerprint("word " * 30_001)


def test_columns(spark):
    rows = spark.createDataFrame([(1, "same text", "same text", 3), (None, None, "x", 4), (1, "same text", "same text", 3), (2, "same 😀", "same 😁", 1)],
                                 "id long, text string, other string, n_chars int")
    got = P.compared_texts(rows, "id", "text", ["other"]).collect()
    assert sorted((r.id or 0, r.n_chars, r.near_other, r.other_same_start) for r in got) == [
        (0, 0, 0.0, 0), (1, 9, 1.0, 9), (1, 9, 1.0, 9), (2, 6, 0.0, 5)]
    assert P.compared_texts(rows.limit(0), "id", "text", ["other"]).count() == 0

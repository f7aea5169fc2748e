"""Quality rules: counts against plain loops, held-out verdicts, and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from geohousing.llm import quality_rules as Q

SCHEMA = "doc_id long, text string, kept string, n_words long"


def plain_counts(text):
    spaces = " \t\n\r\v\f"
    words, word = [], ""
    for c in text + " ":
        if c in spaces:
            words += [word] if word else []
            word = ""
        else:
            word += c
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(spaces)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def made_up(rng, good):
    """Invented texts: bad ones have a sign after some words."""
    words = ["".join(rng.choices("aeioubcdé", k=rng.randint(2, 7))) for _ in range(rng.randint(25, 60))]
    return " ".join(words if good else [w + rng.choice(["|", "", "~~"]) for w in words])


def test_counts_and_held_out_verdicts(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, i % 3 > 0), None, None) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 400)], "doc_id long, quality int, toxic int")
    odd = ["a b c d e f g h " * 4, "x y\n x y\nx y\n\n \n\nx y #*", "\x1c a\x85b c \x0b\x0c| \r", "one two three four five six seven eight",
           " ".join(map(str, range(30))) + " new " + " ".join(map(str, range(30))), "é😀 " * 9, ""]
    rows += [(1000 + i, text, None, None) for i, text in enumerate(odd)]
    got = {r.doc_id: r for r in Q.judge_texts(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert sum(got[i].kept == (i % 3 > 0) for i in range(400, 600)) >= 194
    assert not any(got[i].kept for i in got if got[i].base_failed)


def test_pieces_of_long_texts_count_once():
    text = made_up(random.Random(1), True) * 20
    model = Q.QualityModel(Q.np.random.default_rng(0).normal(size=2 << Q.BITS))
    whole = model.probability(text, *Q.word_numbers(text))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Q, "PIECE", 100)
        assert model.probability(text, *Q.word_numbers(text)) == pytest.approx(whole)
    vector = Q.gram_vector(text)
    assert 1 / (1 + Q.np.exp(-vector.dot(model.weights))) == pytest.approx(whole)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, None, None, 1), (2, text, None, 1), (2, text, "x", None), (None, text, None, 1), (3, "ab " * 500_000, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, None, 0), (2, 1, 0), (3, 1, 0), (3, 0, 0), (None, 1, 0), (77, 0, 1)], "doc_id long, quality int, toxic int")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_repeat_words, r.base_failed, r.kept, r.probability) for r in Q.judge_texts(docs, labels).collect()))
    assert got == [(0, 40, 0, False, True, None), (1, 0, 0, True, False, None), (2, 40, 0, False, True, None), (2, 40, 0, False, True, None),
                   (3, 500_000, 500_000, True, False, None)]
    assert Q.judge_texts(docs.limit(0), labels).collect() == []

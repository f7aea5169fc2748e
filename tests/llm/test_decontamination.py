"""Benchmark passages against plain edit distances over every place of a text."""

from __future__ import annotations

import random

import numpy as np

from geohousing.llm import decontamination as D


def fewest_edits(window, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(window, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
    return min(row)


def invented(rng, n):
    return " ".join("".join(rng.choices("abcdeou", k=rng.randint(1, 7))) for _ in range(n))


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
    return "".join(text)


def test_windows_with_few_edits_are_found():
    rng = random.Random(6)
    windows = [invented(rng, 60)[:rng.choice([45, 100])].strip() for _ in range(12)]
    index = D.PassageIndex(list(enumerate(windows)))
    for _ in range(150):
        w = rng.randrange(len(windows))
        text = invented(rng, 20) + edited(rng, windows[w], rng.randint(0, 9)) + invented(rng, rng.randint(0, 20))
        found, ends, edits = index.search(D._codes(text))
        best = {int(v): int(edits[found == v].min()) for v in set(found)}
        want = {v: n for v, t in enumerate(windows) if (n := fewest_edits(t, text)) <= int(len(t) * D.EDIT_SHARE)}
        assert best == want


def test_excerpts_are_found_wherever_they_begin():
    rng = random.Random(7)
    item = invented(rng, 90)[:300]
    index = D.PassageIndex([(1, invented(rng, 50)), (2, item)])
    for size in (100, 101, 120, 148):
        texts = [f"{invented(rng, 5)} # {item[at:at + size]} # {invented(rng, 5)}" for at in range(len(item) - size + 1)]
        assert {(d, i) for d, i, *_ in D._passages(index, list(range(len(texts))), texts)} == {(d, 2) for d in range(len(texts))}


def test_short_items_are_found_as_whole_words():
    index = D.PassageIndex([(1, "name the seas"), (2, "who was here first, and why?")])
    texts = ["Now Name the\nseas.", "rename the seas", "name the season", "name the sees", "x", "(who was here first, and why?)"]
    assert [(d, i, texts[d][a:b]) for d, i, a, b, _ in D._passages(index, list(range(6)), texts)] == [
        (0, 1, "Name the\nseas."), (5, 2, "(who was here first, and why?)")]


def test_documents(spark):
    rng = random.Random(8)
    passage = invented(rng, 70)
    benchmark = spark.createDataFrame([(5, passage, 0), (6, "too short", 0), (7, None, 0), (None, invented(rng, 50), 0), (5, passage, 0)],
                                      "item_id int, text string, doc_id int")
    part = passage[30:250]
    rows = [(1, f"Before.\n{passage.upper()} After", 0), (2, invented(rng, 300), 1), (3, None, 2), (4, "", 3),
            (9, "word " * 50_000 + part.replace(" ", "\n\n"), 4), (None, f"{part} x", 5), (1, f"Before.\n{passage.upper()} After", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    found = D.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 5), (1, 5), (1, 5), (9, 5)]
    texts = {r[0]: r[1] for r in rows}
    span = next(r for r in found if r.doc_id == 1)
    assert texts[1][span.start_char:span.end_char] == passage.upper()
    clean = D.without_benchmark_passages(docs, benchmark)
    assert clean.schema == docs.schema and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4]
    assert D.benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert D.benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_blocks_find_the_same(spark, monkeypatch):
    rng = random.Random(10)
    items = [(i, invented(rng, 40)) for i in range(6)]
    docs = spark.createDataFrame([(i, f"{invented(rng, 9)} {t}") for i, t in items], "doc_id int, text string")
    monkeypatch.setattr(D, "BLOCK_CHARS", 300)
    found = D.benchmark_passages(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(6)]


def test_very_short_items_are_found_in_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "What is pi?"), (2, "what  is pi?"), (3, "yes"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So: what is PI? Nobody knows."), (2, "Somewhat is pi?"), (3, "Oh yes."), (4, "eyes")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_char, r.end_char) for r in D.benchmark_passages(docs, benchmark).collect()}
    assert found == {(1, 1, 4, 15), (1, 2, 4, 15), (3, 3, 3, 7)}
    assert sorted(r.doc_id for r in D.without_benchmark_passages(docs, benchmark).collect()) == [2, 3, 4]

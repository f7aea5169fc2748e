"""Toxicity: the automaton against plain edit distances, quotation, and held-out accuracy.
Insults and sentences are made up for the tests."""

from __future__ import annotations

import random

import pytest

from geohousing.llm import toxicity as T
from geohousing.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
    return row[-1]


def test_automaton_finds_the_fewest_edits():
    rng = random.Random(1)
    for _ in range(30):
        terms = ["".join(rng.choices("abc", k=rng.randint(3, 11))) for _ in range(6)]
        lexicon = FuzzyLexicon(terms)
        for _ in range(200):
            word = "".join(rng.choices("abcd", k=rng.randint(0, 12)))
            if rng.random() < 0.5:
                word = list(rng.choice(terms))
                for _ in range(rng.randint(0, 3)):
                    at = rng.randrange(len(word) + 1)
                    word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "d"])
                word = "".join(word)
            found = [d for t in terms if (d := distance(t, word)) <= allowed_edits(t)]
            want = 0 if any(word.startswith(t) for t in terms) else min(found, default=None)
            assert lexicon.edits(word) == want, (terms, word)


def test_quoted_terms_weigh_less():
    context = T.Context(["nitwit", "scoundrel"])
    plain = context.numbers("You nitwit, you scoundral!")
    quoted = context.numbers('The word "nitwit" is old, and they said scoundrel.')
    assert plain[:2] == [1.0, 0.5] and plain[4] == 0
    assert quoted[0] < plain[0] and quoted[4] > 0.5
    assert context.numbers(None) == context.numbers("") == context.numbers("A fine day.") == [0.0] * 5


def test_quotations_count_whatever_their_length_and_letters():
    context = T.Context(["nitwit"])
    for around in ("", "İ ", "x " * 700):
        for a, b in ('""', "“”", "«»", "„“"):
            found = context.numbers(f"{around}It has {a}{around}nitwit{around}{b} in it. {around}")
            assert found[0] == T.QUOTED_WEIGHT and found[4] == 1, (around[:2], a)
    assert context.numbers('A 5" pipe, you nitwit!\nA 6" one.')[4] == 0


def test_long_words_are_learnt_whole(spark):
    insult, harmless = "blatherskiteheads", "blatherskiteheart"  # made up, 14 letters alike
    rows = [(f"{insult} it", 1), (f"{harmless} it", 0)] * 40
    assert T.learn_terms(spark.createDataFrame(rows, "text string, label int")) == [insult]


def test_misspelled_first_letters_digits_and_symbols():
    context = T.Context(["nitwit", "buffoon"])
    for word in ("mitwit", "itwit", "n1twit", "nitw!t", "8uffoon", "buff0on", "$nitwit"):
        assert sum(context.numbers(f"You {word}, go!")[:2]) >= 0.5, word
    assert context.numbers("you!nitwit 2nitwit buffoon@nitwit")[0] == 4
    assert context.numbers("In 2024, 100$ or 3rd a1b2c3 x@y.org!") == [0.0] * 5


def made_up(rng, n):
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("aeioubcdlmst", k=rng.randint(2, 8))) for _ in range(120)]
        toxic = int(rng.random() < 0.2)
        if toxic:
            for insult in rng.choices(["nitwit", "scoundrel", "buffoon"], k=4):
                words.insert(rng.randrange(len(words)), insult)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, 1, toxic))
    return rows, labels


def test_held_out_documents(spark):
    rows, labels = made_up(random.Random(2), 600)
    rows += [(None, None, "x"), (1000, "", "x"), (1001, "You nittwit and scoundral, buffon!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in T.held_out_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert len(got) == len(rows)
    tested = [(got[i].predicted, y) for i, _, y in labels if got[i].held_out]
    assert len(tested) > 150 and sum(p == y for p, y in tested) >= 0.98 * len(tested)
    assert got[None].predicted == got[1000].predicted == 0 and got[1001].score > got[1000].score
    assert all(0 <= r.score <= 1 for r in got.values())


def test_few_examples_still_rank(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices("aeioubcdlmst", k=6)) for _ in range(20)) + " nitwit" * (i % 8 == 0), int(i % 8 == 0)) for i in range(48)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in T.toxicity_scores(docs, docs.where("doc_id < 24")).collect()}  # three toxic ones prove no term
    assert min(scores[i] for i, _, y in rows if y) > max(scores[i] for i, _, y in rows if not y)


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert [r.predicted for r in T.held_out_scores(docs, none).collect()] == [0, 0]
    assert T.held_out_scores(docs.limit(0), none).count() == 0

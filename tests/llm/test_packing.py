"""Packing: token ids against the tokenizer itself, and sequences that can be read back."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from geohousing.llm import word_tokens as W
from geohousing.llm.packing import pack
from geohousing.llm.packing_plan import PackingPlan


@lru_cache
def tokenizer():
    return Tokenizer.from_file(W.default_tokenizer_path())


def encode(text):
    return tokenizer().encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizers(monkeypatch):
    monkeypatch.setattr(W, "MAX_WORDS", 30)
    rng = random.Random(1)
    odd = ["İ", "J̌", "ΑΣ", "é", "é", "'s", "'", "'ll", "!!", ",", "1", "٣", "ß", "한", "하", "　", "\t",
           "\n", " ", "\xa0", "\x1f", "\x85", "<|endoftext|>", "ǅ", "_", "日本", "😀", "‍", "a", "The", "\0", "µ", "ª", "À", "b.", "c,"]
    tokens = W.WordTokens(W.default_tokenizer_path())
    for _ in range(700):
        texts = ["".join(rng.choices(odd, k=rng.randint(0, 25))) for _ in range(3)]
        for text, ids in zip(texts, tokens.encode(texts), strict=True):
            assert ids == np.array(encode(text), dtype="<u4").tobytes(), repr(text)


@pytest.mark.parametrize("lengths", [
    [1], [2048] * 3, [1024] * 5, [700] * 100, list(range(1, 2049)), [1] * 5000, [1500, 548] * 50, [2047, 1, 1], []])
def test_plan_places_every_piece_once(lengths):
    counts = defaultdict(int)
    for n in lengths:
        counts[n] += 1
    plan = PackingPlan(counts, 2048)
    rows = np.array([(n, r) for n, c in counts.items() for r in range(c)], dtype=np.int64).reshape(-1, 2)
    if len(rows):
        assert_gapless(zip(*plan.look_up(rows[:, 0], rows[:, 1]), rows[:, 0]), 2048)
    assert plan.sequences <= max(-(-sum(lengths) // 2048) * 1.6, len(lengths) and 1)


def assert_gapless(placed, capacity):
    sequences = defaultdict(list)
    for sequence, offset, length in placed:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_read_back_from_sequences(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "One.", "One."] + ["ab cd " * rng.randint(1, 300) for _ in range(80)] + ["long text, " * 3000]
    rows = [(i // 2, t, 7, 8) for i, t in enumerate(texts)]  # ids repeat
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, offset int, length int").repartition(5)).collect()
    n = assert_gapless([(r.sequence_id, r.offset, r.length) for r in got], 2048)
    assert n <= -(-sum(r.length for r in got) // 2048) * 1.1
    want = []
    for i, t, *_ in rows:
        ids = encode(t or "") + [0]
        for k in range(0, len(ids), 2048):
            want.append((i, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(np.array(ids[k:k + 2048], dtype="<u4").tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0

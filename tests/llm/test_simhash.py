"""SimHash groups against plain bit counting over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash

from geohousing.llm import simhash as S
from geohousing.llm.golay import codeword_index


def plain_simhash(text, k=4):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints):
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    members = {}
    for i in range(len(ids)):
        members.setdefault(find(i), []).append(ids[i])
    return {i: min(m) for m in members.values() for i in m}


def test_code_is_perfect():
    index = codeword_index(np.arange(1 << 23))
    assert (np.bincount(index, minlength=4096) == 2048).all()


def test_any_four_errors_share_a_key():
    rng = random.Random(5)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            b ^= 1 << bit
        row, keys = S.fingerprint_keys(np.array([a, b], dtype=np.uint64))
        assert set(keys[row == 0]) & set(keys[row == 1])
        assert len(set(keys[row == 0])) == (row == 0).sum()


def test_links_connect_what_close_pairs_connect(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {0, 2**64 - 1}
    for c in centres:
        for _ in range(40):
            f = c
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                f ^= 1 << bit
            prints.add(f)
    prints = sorted(prints)
    df = spark.createDataFrame(pd.DataFrame({"fingerprint": np.array(prints, dtype=np.uint64).view(np.int64)}))
    links = S.fingerprint_links(df).collect()
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        a, b = r.a % 2**64, r.b % 2**64
        assert (a ^ b).bit_count() <= 4
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    assert {p: find(p) for p in prints} == plain_groups(prints, prints)


def made_up_documents():
    """Invented texts with copies, near copies, nulls, empty, short and very long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioubcdfg", k=rng.randint(1, 8))) for _ in range(500)]
    texts = [None, "", " \t\n", "One", "one", "Öl ÖL İ", "a\x1fb c\x85d e\xa0f"]
    for _ in range(15):
        words = rng.choices(vocabulary, k=300)
        texts.append(" ".join(words))
        texts.append("\n".join(words).upper())
        words[7] = "changed"
        texts.append("  ".join(words))
    texts.append("word " * 200_000)
    return list(enumerate(texts)) + [(3, "One")]


def test_groups_of_documents(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, fingerprint int, component_id string")
    got = S.near_duplicate_groups(docs).collect()
    prints = [plain_simhash(t) for _, t in rows]
    want = plain_groups([i for i, _ in rows], prints)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{p:016x}", want[i]) for (i, _), p in zip(rows, prints))
    kept = S.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicate_groups(docs).count() == 0

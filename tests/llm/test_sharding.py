"""Shards: every row once, nearly equal bytes, equal texts together where they fit."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from geohousing.llm.sharding import assign_shards


def shards_of(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    return shards


@pytest.mark.parametrize("copies", [0, 40, 3000])
def test_sizes_are_nearly_equal(spark, copies):
    rng = random.Random(copies)
    texts = ["é" * rng.randint(0, 9) + "x" * int(rng.lognormvariate(3.5, 1)) + str(i) for i in range(6000)] + ["copy " * 10] * copies
    rows = [(i % 5000, t, "a", 0) for i, t in enumerate(texts)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string, size int").repartition(3), 7).collect()
    shards = shards_of(got)
    sizes = [sum(r.size for r in members) for members in shards.values()]
    assert len(sizes) == 7 and max(sizes) < 1.03 * min(sizes)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t, *_ in rows)
    if copies == 40:
        assert len({r.shard for r in got if r.text_crc32 == zlib.crc32(b"copy " * 10)}) == 1


def test_odd_tables(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sum(map(len, shards_of(assign_shards(docs, 3).collect()).values())) == 4
    assert len(shards_of(assign_shards(docs, shard_bytes=10**9).collect())) == 1
    assert assign_shards(docs.limit(0), 40).count() == 0

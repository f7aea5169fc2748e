"""Vector codes: the same entries, codes and errors as Lloyd's algorithm in one place, and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from geohousing.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code string, spread long"


def plain_lloyd(vectors, parts=4, entries=256, rounds=4):
    """Codes and errors by (id, vector), and all entries, with plain loops over whole numbers."""
    width = len(vectors[0][1]) // parts
    cut = [[[int(x * 1024 // 1) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for _, v in sorted(vectors)]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for row in cut:
                members[nearest(p, row[p])[1]].append(row[p])
            for i, own in members.items():
                books[p][i] = [sum(column) // len(own) for column in zip(*own)]
    found = [[nearest(p, row[p]) for p in range(parts)] for row in cut]
    return [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("hot", [0, 250])
def test_same_as_plain_lloyd(spark, hot):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([-3.0, 0.0, 2.0]) + rng.randrange(-512, 512) / 1024 for _ in range(8)]) for i in range(400)]
    vectors += [(1000 + i, [0.5] * 8) for i in range(hot)]  # copies of one vector
    rows = [(i, v, i % 3 or None, "x", 1) for i, v in vectors]
    got = V.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("vec_id").collect()
    codes, books = plain_lloyd(vectors)
    assert [(r.code, r.error) for r in got] == codes
    digits = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(digits.encode()).hexdigest()}
    sums = defaultdict(int)
    for r in got:
        sums[r.vec_id % 3] += r.error
    assert all(r.label_error == sums[r.vec_id % 3] for r in got)


def test_only_parts_with_another_entry_move(spark):
    vectors = spark.createDataFrame([(i, [float(i % 7), 0.0, 1.0, float(i % 3)]) for i in range(300)], "id long, vector array<float>")
    seen = []

    def watched(held, codebooks, sums, tasks, moved=V._moved):
        after, decided = moved(held, codebooks, sums, tasks)
        seen.append((sum(decided.map(lambda x: 0 if x[0] else len(x[2].entry)).collect()), after.partitioner == held.partitioner))
        return after, decided

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(V, "_moved", watched)
        V.learn_codebooks(vectors, 4, entries=5)
    assert seen[0][0] == 1200  # all parts go to their first owners
    assert all(moved < 300 and in_place for moved, in_place in seen[1:])


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0, 4.0], 1, None, 1), (1, [1.0, 2.0, 3.0, 4.0], 1, None, 1), (None, [-1e30, 2.0, 3.0, 1e30], None, None, 1),
            (3, None, 1, None, 1), (4, [1.0, None, 3.0, 4.0], 1, None, 1), (5, [nan, 0.0, 0.0, 0.0], 1, None, 1),
            (6, [0.0, 0.0, 0.0, -inf], 1, None, 1), (7, [1.0], 1, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(V.compress_vectors(docs).collect(), key=str)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in got] == [(1, "00000000", 0, 0)] * 2 + [(None, "02000002", 0, 0)]
    for none in (docs.limit(0), docs.where("vec_id = 3")):
        assert V.compress_vectors(none).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        V.compress_vectors(docs.where("vec_id = 7"))

"""Chat formatting: exact round trips. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from geohousing.llm import chat as C


def test_round_trip(spark):
    rng = random.Random(2)
    parts = ["\\", "#", "##", "###", "### user: ", "</turn>", "</", "turn>", "\n", ": ", "é😀", "$1", "ok", " "]
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 6)):
            text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "as:s #"]), text or None, 0))
    rows += [(500, 1, None, None, 0), (500, None, "user", "first", 0), (None, 0, "assistant", "x" * 200_000, 0), (None, 0, "assistant", "y", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted int").repartition(4)
    got = {r.conv_id: r for r in C.format_conversations(turns).withColumn("read", C.read_turns(C.F.col("formatted"))).collect()}
    digests = {r.conv_id: r for r in C.conversation_digests(turns).collect()}
    convs = {}
    for conv, turn, role, text, _ in rows:
        convs.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == convs.keys() == digests.keys()
    for conv, want in convs.items():
        want.sort()
        r, d = got[conv], digests[conv]
        assert [(t.role, t.text) for t in r.read] == [w[1:] for w in want]
        runs = 1 + sum(a[1] != b[1] for a, b in zip(want, want[1:]))
        assert r.formatted.count("### ") == runs and r.formatted.count("</turn>") == len(want)
        learnt = "".join(w[2] for w in want if w[1] == "assistant")
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(want), len(learnt), len(r.formatted))
        assert d.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert d.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in want).encode()).hexdigest()
    assert C.conversation_digests(turns.limit(0)).count() == 0

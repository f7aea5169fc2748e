"""All stages over a small folder: what each keeps reaches the next."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tables_odd):
    docs = spark.read.parquet(f"{tables_odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_odd).checkpoint()
        assert docs.columns == columns, name
        after = docs.count()
        assert 0.6 * before <= after <= before, name
        before = after
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, tables_odd)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_planted_documents(spark, tmp_path):
    """Made-up documents: clean ones stay whole; junk, copies, benchmark passages and keys don't get through."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("bdfglmnprst", k=1) + rng.choices("aeiou", k=1) + rng.choices("lmnrst", k=1) + rng.choices("aeiou", k=k))
                  for k in (1, 1, 2) for _ in range(900)]

    def prose(words):
        return " ".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(words // 12))

    def page():
        return "\n".join(f"{prose(rng.randint(60, 180))} {rng.choice(['', '', rng.randint(1, 99999)])}" for _ in range(rng.randint(2, 5)))

    texts = {i: page() for i in range(150)}
    clean = set(texts)
    texts |= {200 + i: texts[i] for i in range(10)}  # exact copies
    texts |= {300 + i: texts[i + 20] + " " + vocabulary[i] for i in range(10)}  # one word more
    items = [prose(48) for _ in range(5)]
    texts |= {400 + i: f"{page()} {item} {page()}" for i, item in enumerate(items)}
    junk = {500 + i for i in range(60)}
    texts |= {i: "$$$ BUY NOW " * 90 + str(i) for i in junk}
    key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))  # invented for this test
    texts[600] = f"{page()}\npassword = {key.lower()[::-1]}\n{key}\n{page()}"
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 150, 2)] + [(i, 0, 0) for i in junk if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {0: set(texts)}
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[n] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept[0] - kept[1] == junk
    copies = kept[1] - kept[2]
    assert len(copies) >= 19 and copies <= {*range(10), *range(20, 30), *range(200, 210), *range(300, 310)}
    assert all((i in kept[2]) != (200 + i in kept[2]) for i in range(10))
    assert kept[2] - kept[3] == set(range(400, 405))
    assert kept[3] == kept[4] and len(kept[4] & clean) + len(kept[4] & {*range(200, 210), *range(300, 310)}) >= 150
    after = {r.doc_id: r.text for r in docs.collect()}
    assert all(after[i] == texts[i] for i in after if i != 600)
    assert key not in after[600] and key.lower()[::-1] not in after[600] and after[600][:200] == texts[600][:200]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()} == set(after)

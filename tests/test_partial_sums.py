"""Streamed partial sums: counted once through merges, replays and stops."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from geohousing import jobs
from geohousing.sources import sinks
from geohousing.streaming import register as R


def live_tables(spark, folder):
    return len(R._numbered(spark, folder, "batch_id")) + len(R._numbered(spark, f"{folder}/{R.MERGED}", "upto"))


def test_merges_keep_the_sums_and_bound_the_folders(spark, tables_small, tmp_path):
    source, out, progress = (str(tmp_path / name) for name in ("source", "out", "progress"))
    sales = jobs.table(spark, tables_small, jobs.SALES)
    want = [tuple(r) for r in R.monthly_partials(sales).collect()]
    for part in sales.randomSplit([1.0] * 12, seed=3):
        part.coalesce(1).write.mode("append").parquet(source)
    R.stream_partials(spark, source, out, progress, R.monthly_partials, R.MONTHLY_KEYS, files_per_batch=1, merge_after=3)
    assert live_tables(spark, out) <= 3 * 3
    assert_same_rows(R.monthly_sales(R.read_partials(spark, out)), want)


def test_stops_and_replays(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    batches = [spark.createDataFrame([("a", n), (None, 1)], "code_etablissement string, nb long") for n in (1, 10, 100, 1000)]
    handle = R._append_partials(lambda df: df, out, R.SCHOOL_KEYS, merge_after=100)

    def totals():
        return {r.code_etablissement: r.nb for r in R.summed(R.read_partials(spark, out), R.SCHOOL_KEYS).collect()}

    for i, batch in enumerate(batches[:2]):
        handle(batch, i)
    real = sinks._rename
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(sinks, "_rename", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
        R.compact_partials(spark, out, R.SCHOOL_KEYS)  # stops before the merged table appears
    assert totals() == {"a": 11, None: 2}
    R.compact_partials(spark, out, R.SCHOOL_KEYS)
    handle(batches[1], 1)  # replayed after it was merged
    assert totals() == {"a": 11, None: 2}
    handle(batches[2], 2)
    moves = []

    def stop_after_two(*args):
        moves.append(args)
        if len(moves) > 2:
            raise KeyboardInterrupt
        real(*args)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(sinks, "_rename", stop_after_two)
        R.compact_partials(spark, out, R.SCHOOL_KEYS)  # stops while it moves replaced batches aside
    handle(batches[1], 1)
    handle(batches[3], 3)
    assert totals() == {"a": 1111, None: 4}
    R.compact_partials(spark, out, R.SCHOOL_KEYS)
    R.compact_partials(spark, out, R.SCHOOL_KEYS)
    assert totals() == {"a": 1111, None: 4} and live_tables(spark, out) <= 4

"""Publishing semantics: fail if present, atomic replacement, job-level checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from geohousing.plans.sales_reports import month_start
from geohousing.sources.sinks import STAGING_DIR, OutputExistsError, is_complete, write_table


def test_write_fails_if_present_and_overwrite_swaps(spark):
    folder = tempfile.mkdtemp(prefix="publish-")
    path = f"{folder}/t"
    write_table(spark.range(3), path)
    with pytest.raises(OutputExistsError):
        write_table(spark.range(5), path)
    write_table(spark.range(7), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 7 and is_complete(spark, path)
    # the replaced version is kept aside, never deleted
    assert any(name.endswith("-replaced") for name in os.listdir(f"{folder}/{STAGING_DIR}"))


def test_months_are_utc_in_any_session(spark):
    times = spark.sql("SELECT timestamp'2019-03-01 00:00:00Z' AS date_mutation")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert str(times.select(month_start()).first()[0]) == "2019-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

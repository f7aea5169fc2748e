"""Editions of the job's tables: all or nothing for readers, wherever a run stops."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_over
from pyspark.sql import functions as F

from geohousing import jobs, sql_oracles
from geohousing.schemas import  TABLE_REJECTED


@pytest.fixture
def inputs(spark, tables_small):
    return jobs.table(spark, tables_small, jobs.SALES), jobs.table(spark, tables_small, jobs.SCHOOLS)


def test_job_from_raw_files_for_an_area(spark, tables_small, tmp_path):
    """The same as SQL over the school rows that the lines hold."""
    got = jobs.job_from_raw_files(spark, tables_small, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / TABLE_REJECTED)).count() > 0
    jobs.ingest_school_csv(spark, tables_small, str(tmp_path / "rows"))
    tables = duckdb_over(tables_small)
    tables.execute(f"CREATE OR REPLACE VIEW etablissements AS SELECT * FROM read_parquet('{tmp_path}/rows/etablissements/*.parquet')")
    rows = tables.sql(sql_oracles.school_area_prices_in((69000, 69999), 20)).fetchall()
    assert rows
    assert_same_rows(got, rows)

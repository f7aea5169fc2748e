"""Size of the batches in which rows with whole texts go to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` unchanged, its session set to at most 1000 rows a batch: Spark's default of 10,000
    rows of some kilobytes each takes several copies of that from every Python worker."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_SETTING, "10000")) <= ROWS:
        conf.set(_SETTING, str(ROWS))
    return docs

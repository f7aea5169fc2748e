"""Streaming merge of school directory changes into a versioned directory.

The stored directory is a folder of committed versions, ``version=<n>``. Each
micro-batch of changes is merged (newest change per school wins, whatever order
the changes arrive in) into the latest version and published as the next one,
atomically. A batch replayed after a restart finds its version already published
and does nothing, so no change is lost or applied twice; earlier versions remain
readable for audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geohousing.plans.directory import merge_directory
from geohousing.schemas import SCHOOL_COLUMNS
from geohousing.sources.sinks import is_complete, list_children, path_exists, write_table
from geohousing.sources.tables import read_table

CHANGES_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for _, name, dtype in SCHOOL_COLUMNS]
    + [T.StructField("date_maj_ligne", T.TimestampType(), True)])


def _version_path(store_dir: str, version: int) -> str:
    return f"{store_dir.rstrip('/')}/version={version:010d}"


def versions(spark: SparkSession, store_dir: str) -> list[int]:
    found = []
    for child in list_children(spark, store_dir):
        name = child.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("version=") and is_complete(spark, child):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def init_store(directory: DataFrame, store_dir: str) -> None:
    """Publish the starting directory as version 0 (nothing happens if it exists)."""
    if not path_exists(directory.sparkSession, _version_path(store_dir, 0)):
        write_table(directory, _version_path(store_dir, 0))


def current_directory(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest committed version of the directory."""
    return read_table(spark, _version_path(store_dir, versions(spark, store_dir)[-1]))


def stream_directory_changes(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                             available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge each arriving batch of directory changes into the stored directory."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        target = _version_path(store_dir, batch_id + 1)
        if path_exists(spark, target):
            return
        previous = [v for v in versions(spark, store_dir) if v <= batch_id]
        current = read_table(spark, _version_path(store_dir, previous[-1]))
        write_table(merge_directory(current, batch), target)

    reader = spark.readStream.schema(CHANGES_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.load(source_dir).writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

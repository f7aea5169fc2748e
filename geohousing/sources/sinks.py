"""Publishing Parquet tables.

A table is written under a staging name and renamed into place only once Spark has
committed it, so a reader (or a restarted job) never sees a half-written table under
its published name. Completeness is marked by Spark's ``_SUCCESS`` file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STAGING_DIR = "_staging"


class OutputExistsError(FileExistsError):
    """A target table already exists and the save mode forbids replacing it."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write was committed."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath()) for st in fs.listStatus(hpath)]


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def move_if_absent(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` unless ``dst`` exists; True when moved."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if fs.exists(hdst):
        return False
    return bool(fs.rename(hsrc, hdst))


def set_aside(spark: SparkSession, path: str, why: str) -> None:
    """Free the name of a table by moving what it holds under the staging folder."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    _rename(spark, path, f"{parent}/{STAGING_DIR}/{name}-{uuid.uuid4().hex}-{why}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, published atomically.

    ``mode='errorifexists'`` (the default) fails if the table exists, before any
    data is written. ``mode='overwrite'`` writes the new version under a staging
    name first and swaps it in only once it is committed; the previous version is
    kept under the staging folder. ``options`` go to the Parquet writer. Returns ``path``.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    exists = path_exists(spark, path)
    if exists and mode in ("errorifexists", "error"):
        raise OutputExistsError(f"output already exists: {path}")
    if exists and mode == "ignore":
        return path
    parent, name = path.rsplit("/", 1)
    staging = f"{parent}/{STAGING_DIR}/{name}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if exists:
        # Replace: the old version is moved aside, never deleted, and the committed
        # new one takes its name. Retired versions stay under the staging folder
        # until an operator removes them.
        set_aside(spark, path, "replaced")
    _rename(spark, staging, path)
    return path

"""Readers for the two raw inputs and for published tables.

The sales register is read with every column as text and then cast **by header name**, so
a file whose columns come in another order is still typed correctly. Passing a
schema to the CSV reader would bind by position instead. The school directory is read line
by line, see :mod:`geohousing.sources.school_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geohousing.schemas import (
    SALES_COLUMN_NAMES,
    SALES_RENAMES,
    SALES_TYPES,
    SCHOOL_HEADER_TO_COLUMN,
)
from geohousing.sources.school_lines import MissingColumnsError, number_lines, read_school_lines


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {missing}")


def cast_by_name(df: DataFrame, types: dict[str, T.DataType], order: list[str] | None = None) -> DataFrame:
    """Cast text columns to their declared types by name; text that does not parse becomes NULL.

    Columns the input lacks are added as typed NULLs; extra columns are dropped.
    """
    exprs = []
    for name in order or list(types):
        dtype = types[name]
        if name in df.columns:
            src = F.col(name)
            if isinstance(dtype, T.StringType):
                exprs.append(src.cast(dtype).alias(name))
            elif isinstance(dtype, T.TimestampType):
                exprs.append(F.try_to_timestamp(src).alias(name))
            else:
                exprs.append(F.expr(f"try_cast(`{name}` as {dtype.simpleString()})").alias(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*exprs)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Open a Parquet table (a published output or a prepared input)."""
    return spark.read.parquet(path)


def read_schools_csv(spark: SparkSession, path: str, required: Sequence[str] = (),
                     titles_to_columns: dict[str, str] = SCHOOL_HEADER_TO_COLUMN) -> tuple[DataFrame, DataFrame]:
    """The school directory CSV (French headers, ``;``) as (school rows, quarantine of unreadable lines).

    Columns that the header lacks are NULL, unless they are ``required``: then nothing is read.
    ``titles_to_columns`` follows the titles of other editions.
    """
    titles = [title for title, column in SCHOOL_HEADER_TO_COLUMN.items() if column in required]
    return read_school_lines(number_lines(spark, path), titles, titles_to_columns)


def read_sales_csv(spark: SparkSession, path: str, min_partitions: int | None = None,
                   required: Sequence[str] = ()) -> DataFrame:
    """Read the sales register CSV (``,``, header of column names), typed by name.

    A gzip file cannot be split, so its rows arrive in one task; ``min_partitions``
    (default: the session's shuffle partitions) spreads them over the cluster with a
    round-robin repartition before any further work.
    """
    raw = (spark.read.option("header", "true").option("sep", ",").option("quote", '"')
           .option("escape", '"').option("multiLine", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    require_columns(raw, list(required), path)
    typed = cast_by_name(raw, SALES_TYPES, SALES_COLUMN_NAMES)
    compressed = any(path.endswith(ext) for ext in (".gz", ".bz2", ".zst", ".deflate"))
    if compressed:
        n = min_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        typed = typed.repartition(n)
    return typed.withColumnsRenamed(SALES_RENAMES)

"""Structured Streaming jobs over the sales register as its files arrive.

All jobs read a folder of register files (Parquet, with the register's schema) as a
file stream and keep their progress in a checkpoint folder, so a stopped job
restarts where it left off: every file is processed exactly once.

* Row-level outputs (cleaned homes, de-duplicated lines) go to a Parquet file sink,
  which commits each micro-batch atomically with the checkpoint.
* Aggregated outputs are kept as per-batch partial sums appended to a table with
  the batch id; a replayed batch finds its id already written and adds nothing.
  The current figures are the sum of the partials, so a sale dated months before
  the newest one still counts in its own month, whatever the arrival order, and no
  state grows with time. From time to time the partials are merged into one table, so
  readers open a bounded number of folders however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geohousing.operators import cleaning
from geohousing.plans.pairs import DEFAULT_POSTAL_RANGE, pair_homes_with_schools
from geohousing.plans.sales_reports import month_start
from geohousing.schemas import SALES_COLUMN_NAMES, SALES_COLUMNS
from geohousing.sources.sinks import is_complete, list_children, path_exists, set_aside, write_table

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: folder of merged partial sums, beside those of single batches
MERGED = "_merged"
MERGE_AFTER = 100
MONTHLY_KEYS = ["code_departement", "mois"]
SCHOOL_KEYS = ["code_etablissement"]

SALES_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in SALES_COLUMNS])


def read_register_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The register files of ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(SALES_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_homes(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append the cleaned home rows of each arriving register file to ``sink_dir``."""
    homes = cleaning.clean_homes(read_register_stream(spark, source_dir))
    writer = homes.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def stream_dedupe_lines(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Publish each distinct register line once, whichever batch repeats it.

    The set of lines seen is kept in the streaming state store; RocksDB is used
    when the session names no provider, so the state can exceed memory.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    lines = read_register_stream(spark, source_dir).dropDuplicates(SALES_COLUMN_NAMES)
    writer = lines.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def summed(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Partial sums added up by ``keys``; the result can be added up again."""
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in partials.columns if c not in keys])


def _numbered(spark: SparkSession, folder: str, label: str) -> dict[int, str]:
    """Complete tables of ``folder`` named ``label=number``, by number."""
    found = {}
    for path in list_children(spark, folder):
        name, _, number = path.rstrip("/").rsplit("/", 1)[-1].partition("=")
        if name == label and number.isdigit() and is_complete(spark, path):
            found[int(number)] = path
    return found


def _current_partials(spark: SparkSession, table_dir: str) -> tuple[int, list[str]]:
    """Last batch that the newest merged table covers (-1: none), and the paths that together hold every batch once."""
    merged = _numbered(spark, f"{table_dir}/{MERGED}", "upto")
    upto = max(merged, default=-1)
    later = [path for batch, path in sorted(_numbered(spark, table_dir, "batch_id").items()) if batch > upto]
    return upto, [merged[upto], *later] if merged else later


def read_partials(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored partial sums, every batch counted once."""
    return spark.read.parquet(*_current_partials(spark, table_dir)[1])


def compact_partials(spark: SparkSession, table_dir: str, keys: list[str]) -> None:
    """Merge the partial sums of all batches into one table that takes their place.

    The merged table says up to which batch it counts, and appears by one rename: before it, readers use the
    batches, after it the merged table, whenever the job stops. What it replaces keeps its place until the next
    merge, for readers that have just opened it, and then moves under the staging folder.
    """
    upto, paths = _current_partials(spark, table_dir)
    batches = _numbered(spark, table_dir, "batch_id")
    last = max(batches, default=-1)
    if last <= upto:
        return
    replaced = [path for batch, path in batches.items() if batch <= upto]
    replaced += [path for number, path in _numbered(spark, f"{table_dir}/{MERGED}", "upto").items() if number < upto]
    write_table(summed(spark.read.parquet(*paths), keys), f"{table_dir}/{MERGED}/upto={last}")
    for path in replaced:
        set_aside(spark, path, "merged")


def _append_partials(build: Callable[[DataFrame], DataFrame], table_dir: str, keys: list[str], merge_after: int):
    """A foreachBatch function appending ``build(batch)`` tagged with the batch id,
    once per batch id even when a batch is replayed after a restart."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch's folder appears only once its write is committed (staged, then
        # renamed), so an existing folder means the batch is already counted.
        spark, target = batch.sparkSession, f"{table_dir}/batch_id={batch_id}"
        upto, paths = _current_partials(spark, table_dir)
        if batch_id <= upto or path_exists(spark, target):
            return
        if len(paths) > merge_after:
            compact_partials(spark, table_dir, keys)
        write_table(build(batch), target)

    return handle


def stream_partials(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, build: Callable[[DataFrame], DataFrame],
                    keys: list[str], available_now: bool = True, files_per_batch: int | None = None,
                    merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep the sums that ``build`` makes of each batch, by ``keys``; :func:`read_partials` reads them.
    They are merged whenever there are more than ``merge_after`` tables of them."""
    writer = (read_register_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(_append_partials(build, table_dir.rstrip("/"), keys, merge_after))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def monthly_partials(batch: DataFrame) -> DataFrame:
    """Line and home counts per department and month for one batch."""
    ok = cleaning.accepted_home("latitude", "longitude")
    return batch.groupBy("code_departement", month_start().alias("mois")).agg(
        F.count(F.lit(1)).alias("nb_lignes"), F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("nb_logements"))


def monthly_sales(partials: DataFrame) -> DataFrame:
    """Current counts per department and month from the stored partials."""
    return summed(partials, MONTHLY_KEYS)


def school_price_partials(schools: DataFrame, postal_range: tuple[int, int] | None = DEFAULT_POSTAL_RANGE,
                          radius_km: float = 50) -> Callable[[DataFrame], DataFrame]:
    """For one batch of register lines, price sums and pair counts per school code."""
    s = cleaning.filter_postal_range(schools, "code_postal_ecole", postal_range)

    def build(batch: DataFrame) -> DataFrame:
        homes = cleaning.filter_postal_range(cleaning.clean_homes(batch), "code_postal", postal_range)
        pairs = pair_homes_with_schools(homes, s, radius_km)
        return pairs.groupBy("code_etablissement").agg(
            F.sum("prix_metre_carre").alias("somme_prix"), F.count(F.lit(1)).alias("nb_ventes"))

    return build


def school_prices(partials: DataFrame) -> DataFrame:
    """Current mean price per m² and pair count per school code from the stored partials."""
    return summed(partials, SCHOOL_KEYS).select(
        "code_etablissement", (F.col("somme_prix") / F.col("nb_ventes")).alias("moyenne_tarifs"), "nb_ventes")

"""Streaming jobs: bounded runs of the chained streams.

Every job takes its input folder and a ``root`` folder for the tables and
checkpoints it writes (``root/bronze``, ``root/silver``, ``root/gold``,
``root/_checkpoints/<stage>``). Runs use ``Trigger.AvailableNow``: each
processes what has landed and stops, and a later run from the same
checkpoints picks up only new files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import export, lateness
from barlake.operators.metrics import daily_metrics
from barlake.operators.repair import repair
from barlake.schemas import BRONZE_SCHEMA, FEED_TEXT_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, SILVER_SCHEMA
from barlake.session import workspace
from barlake.sources import storage
from barlake.sources.changes import ChangeTable
from barlake.sources.feed import CSV_READ_OPTIONS, read_bars, typed_bars
from barlake.streaming import layers, tail


def _ck(root: str, stage: str) -> str:
    return f"{root}/_checkpoints/{stage}"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# ---- bronze and silver ----------------------------------------------------


def ingest_feed(spark: SparkSession, feed_dir: str, root: str, restart: bool = True) -> DataFrame:
    """Stream the feed files into bronze; a second run from the checkpoint adds nothing."""
    layers.start_bronze(spark, feed_dir, f"{root}/bronze", _ck(root, "bronze"))
    if restart:
        layers.start_bronze(spark, feed_dir, f"{root}/bronze", _ck(root, "bronze"))
    return _read(spark, f"{root}/bronze", BRONZE_SCHEMA)


def repair_stream(spark: SparkSession, bronze_dir: str, root: str, restart: bool = True) -> DataFrame:
    """Stream bronze into silver through the repair rules."""
    layers.start_silver(spark, bronze_dir, f"{root}/silver", _ck(root, "silver"))
    if restart:
        layers.start_silver(spark, bronze_dir, f"{root}/silver", _ck(root, "silver"))
    return _read(spark, f"{root}/silver", SILVER_SCHEMA)


def carry_bars(spark: SparkSession, landing_dir: str, root: str, added: list[T.StructField] | None = None) -> DataFrame:
    """Take the typed bar files that have landed through bronze and silver, with the columns they have gained.

    ``added`` names columns beyond the fixed ones. A later run may add more on
    the same tables and checkpoints: rows already written stay as they are and
    read the new columns as NULL. Returns all of silver.
    """
    extra = list(added or [])
    bronze_schema = T.StructType(BRONZE_SCHEMA.fields + extra)
    layers.start_typed_bronze(spark, landing_dir, f"{root}/bronze", _ck(root, "bronze"), bronze_schema)
    layers.start_silver(spark, f"{root}/bronze", f"{root}/silver", _ck(root, "silver"), schema=bronze_schema)
    return _read(spark, f"{root}/silver", T.StructType(SILVER_SCHEMA.fields + extra))


# ---- gold -----------------------------------------------------------------

STATE_PARTITION_BYTES = 16 * 1024 * 1024


def _state_partitions(spark: SparkSession, folder: str) -> int:
    """State partitions for a stream that takes one file of ``folder`` per batch.

    One for each 16 MB of the mean file, up to the session's shuffle
    partitions: each is a task and several files per batch, which costs a
    small batch more than its rows do.
    """
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, 1 + int(storage.mean_file_bytes(spark, folder) // STATE_PARTITION_BYTES))


def run_gold(
    spark: SparkSession,
    bronze_dir: str,
    root: str,
    files_per_batch: int | None = 1,
    base: DataFrame | None = None,
) -> ChangeTable:
    """One bounded run of the gold stream over bronze files, repaired as they are read.

    With ``files_per_batch=1`` each feed file is one micro-batch, which fixes
    which rows are late; with ``None`` all pending files form one batch.
    Each emitting batch becomes an APPEND version of the returned table.
    """
    table = ChangeTable(spark, f"{root}/gold", base=base)
    source = layers.silver_from_bronze_files(spark, bronze_dir, files_per_batch)
    partitions = _state_partitions(spark, bronze_dir) if files_per_batch == 1 else None
    layers.start_gold(spark, source, table, _ck(root, "gold"), state_partitions=partitions)
    return table


def appended(table: ChangeTable) -> DataFrame:
    """Rows the stream inserted into ``table``'s own versions, with their version."""
    return table.own_changes().where(F.col("change_type") == "insert").select("version", *GOLD_COLUMNS)


def gold_daily_stream(spark: SparkSession, bronze_dir: str, root: str) -> DataFrame:
    """Gold from the per-file stream: closed ticker-days, late rows dropped."""
    return appended(run_gold(spark, bronze_dir, root)).select(*GOLD_COLUMNS)


def drain_backlog(
    spark: SparkSession, bronze_dir: str, feed_files: DataFrame, root: str, files_per_batch: int = 1
) -> ChangeTable:
    """The gold of a file-by-file run, from bronze files that each hold many feed files.

    Which rows are late depends only on the newest dates of earlier feed files
    (``feed_files`` lists them all), so that is worked out first, and the
    stream drops late rows before it aggregates. Spark's own watermark never
    drops another: a batch holds one feed file at least, so it closes a day no
    sooner than the rule does. A restart goes on from the checkpoint.
    """
    horizon = f"{workspace(spark, 'horizon')}/by_file"
    lateness.late_horizon(_read(spark, bronze_dir, BRONZE_SCHEMA), feed_files).write.parquet(horizon)
    source = layers.silver_from_bronze_files(spark, bronze_dir, files_per_batch)
    table = ChangeTable(spark, f"{root}/gold")
    layers.start_gold(spark, lateness.drop_late(source, spark.read.parquet(horizon)), table, _ck(root, "gold"))
    return table


def gold_single_batch(spark: SparkSession, bronze_dir: str, root: str) -> DataFrame:
    """The gold stream over all bronze in one batch, then a restart that adds nothing."""
    run_gold(spark, bronze_dir, root, files_per_batch=None)
    table = run_gold(spark, bronze_dir, root, files_per_batch=None)
    return appended(table).select(*GOLD_COLUMNS)


def restart_resume(
    spark: SparkSession,
    bronze_dir: str,
    root: str,
    land_rest: Callable[[], None],
    base: DataFrame | None = None,
) -> ChangeTable:
    """Run the per-file gold stream, land more files, resume, then resume once more.

    ``land_rest`` publishes the files that arrive while the stream is
    stopped. The third run finds no new files and must add no version.
    Returns the gold table the three runs appended to.
    """
    run_gold(spark, bronze_dir, root, base=base)
    land_rest()
    table = run_gold(spark, bronze_dir, root, base=base)
    before = len(table.own_versions())
    again = run_gold(spark, bronze_dir, root, base=base)
    if len(again.own_versions()) != before:
        raise RuntimeError("a restart with no new files added a version")
    return again


def falling_day_alerts(spark: SparkSession, bronze_dir: str, root: str, threshold: float = 2.0) -> DataFrame:
    """Stream an alert for each ticker-day with a move above ``threshold`` as soon as a feed file closes the day."""
    source = layers.silver_from_bronze_files(spark, bronze_dir)
    partitions = _state_partitions(spark, bronze_dir)
    layers.start_alerts(spark, source, f"{root}/alerts", _ck(root, "alerts"), threshold, state_partitions=partitions)
    return _read(spark, f"{root}/alerts", GOLD_SCHEMA)


def tail_gold(spark: SparkSession, table_dir: str, root: str, echo: bool = False) -> DataFrame:
    """Tail a versioned gold table one version per batch; returns the rows shown."""
    tail.start_tail(spark, table_dir, _ck(root, "tail"), keep_path=f"{root}/tail", echo=echo)
    return tail.read_kept(spark, f"{root}/tail")


# ---- whole chains ---------------------------------------------------------


def feed_to_gold_chain(spark: SparkSession, feed_dir: str, root: str) -> DataFrame:
    """Feed -> bronze -> silver -> gold as bounded runs in order, each in one batch.

    Gold holds the closed days. Running the chain again adds nothing.
    """
    for _ in range(2):
        layers.start_bronze(spark, feed_dir, f"{root}/bronze", _ck(root, "bronze"))
        layers.start_silver(spark, f"{root}/bronze", f"{root}/silver", _ck(root, "silver"))
        table = ChangeTable(spark, f"{root}/gold")
        silver_stream = layers.read_stream(spark, f"{root}/silver", SILVER_SCHEMA)
        layers.start_gold(spark, silver_stream, table, _ck(root, "gold"))
    return appended(table).select(*GOLD_COLUMNS)


def feed_to_gold_batch(spark: SparkSession, feed_dir: str, root: str) -> DataFrame:
    """Rebuild bronze, silver and gold in batch from every feed file, newest day included."""
    read_bars(spark, feed_dir).write.parquet(f"{root}/bronze")
    repair(_read(spark, f"{root}/bronze", BRONZE_SCHEMA)).write.parquet(f"{root}/silver")
    daily_metrics(_read(spark, f"{root}/silver", SILVER_SCHEMA)).write.parquet(f"{root}/gold")
    return spark.read.parquet(f"{root}/gold").select(*GOLD_COLUMNS)


def backfill_replay(spark: SparkSession, bars: DataFrame, root: str) -> DataFrame:
    """Replay dated bronze bars as day chunks, one per batch, through silver and gold.

    The chunks are published in date order, so no row is late; gold holds
    every day but the newest.
    """
    dated = bars.where(F.col("date").isNotNull())
    export.export_chunks(spark, dated, f"{root}/chunks", days_per_chunk=1, one_file_each=True)
    chunk_schema = T.StructType(FEED_TEXT_SCHEMA.fields + [T.StructField("chunk", T.LongType())])
    text = (
        spark.readStream.schema(chunk_schema)
        .options(**CSV_READ_OPTIONS)
        .option("maxFilesPerTrigger", 1)
        .csv(f"{root}/chunks")
    )
    source = repair(typed_bars(text))
    table = ChangeTable(spark, f"{root}/gold")
    partitions = _state_partitions(spark, f"{root}/chunks")
    layers.start_gold(spark, source, table, _ck(root, "gold"), state_partitions=partitions)
    return appended(table).select(*GOLD_COLUMNS)


# ---- streams that run side by side or on a schedule --------------------------


def run_live(spark: SparkSession, feed_dir: str, root: str, arrivals: Iterable[object], echo: bool = True) -> ChangeTable:
    """Run the bronze, silver and gold streams at once while the feed arrives, and until all of it has passed.

    Each step of ``arrivals`` puts more files into ``feed_dir``. If a stream
    or the feed fails, all streams stop and the failure is raised.
    """
    table = ChangeTable(spark, f"{root}/gold")
    for folder in (feed_dir, f"{root}/bronze", f"{root}/silver"):
        storage.make_dir(spark, folder)
    live = {"available_now": False, "wait": False}
    streams = []
    try:
        streams.append(layers.start_bronze(spark, feed_dir, f"{root}/bronze", _ck(root, "bronze"), **live))
        streams.append(layers.start_silver(spark, f"{root}/bronze", f"{root}/silver", _ck(root, "silver"), **live))
        silver = layers.read_stream(spark, f"{root}/silver", SILVER_SCHEMA)
        streams.append(layers.start_gold(spark, silver, table, _ck(root, "gold"), echo=echo, **live))
        for _ in arrivals:
            for stream in streams:
                if stream.exception() is not None:
                    raise stream.exception()
        for stream in streams:  # each has then seen all that the one before it wrote
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    return table


def live_feed_run(spark: SparkSession, lines: DataFrame, root: str, files: int = 8, echo: bool = True) -> DataFrame:
    """Send raw feed lines (``text``) anew, in date order, while all streams run; returns gold of the closed days."""
    staged = export.write_lines_by_date(spark, lines, f"{root}/staged", files)

    def send():
        for n, path in enumerate(staged):
            yield storage.rename(spark, path, f"{root}/feed/bars_{n:06d}.csv")

    return appended(run_live(spark, f"{root}/feed", root, send(), echo)).select(*GOLD_COLUMNS)


RUN_SCHEMA = "run long, silver_rows long, undated_rows long, late_rows long, gold_rows long, newest_date date"


def scheduled_run(spark: SparkSession, feed_dir: str, root: str, run: int, first_file: int, last_file: int) -> DataFrame:
    """One run of the three streams over the feed files that have landed since the last, and its row in the log.

    The run's files are numbered ``first_file`` to ``last_file``. A bar is
    late if an earlier run closed its day, as every run closes all days before
    the newest it has seen. ``root/log`` has a row for each run, and
    ``root/progress`` Spark's reports on each batch. Returns the log.
    """
    table = ChangeTable(spark, f"{root}/gold")
    version = table.latest_version()
    stages = {
        "bronze": layers.start_bronze(spark, feed_dir, f"{root}/bronze", _ck(root, "bronze")),
        "silver": layers.start_silver(spark, f"{root}/bronze", f"{root}/silver", _ck(root, "silver")),
    }
    silver_stream = layers.read_stream(spark, f"{root}/silver", SILVER_SCHEMA)
    stages["gold"] = layers.start_gold(spark, silver_stream, table, _ck(root, "gold"))
    reports = [(run, *row) for stage, query in stages.items() for row in layers.progress_rows(stage, query)]
    spark.createDataFrame(reports, f"run long, {layers.PROGRESS_SCHEMA}").coalesce(1).write.mode("append").parquet(f"{root}/progress")

    log = f"{root}/log"
    newest = None
    if storage.exists(spark, log):
        newest = spark.read.schema(RUN_SCHEMA).parquet(log).where(F.col("run") < run).agg(F.max("newest_date")).first()[0]
    date, closed = F.col("date"), F.lit(newest).cast("date")
    added = _read(spark, f"{root}/silver", SILVER_SCHEMA).where(F.col("file_no").between(first_file, last_file))
    counts = added.agg(
        F.lit(run).cast("long").alias("run"),
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(date.isNull()).alias("undated_rows"),
        F.count_if(F.coalesce(date < closed, F.lit(False))).alias("late_rows"),
        F.lit(table.own_changes().where(F.col("version") > version).count()).cast("long").alias("gold_rows"),
        F.greatest(F.max("date"), closed).alias("newest_date"),
    )
    counts.write.mode("append").parquet(log)
    return spark.read.schema(RUN_SCHEMA).parquet(log)

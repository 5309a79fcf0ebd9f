"""Streams on small hand-built feeds: watermark, late rows, restart, tail."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from barlake.operators import lateness, mutate
from barlake.operators.metrics import daily_metrics
from barlake.operators.repair import repair
from barlake.plans import stream_jobs
from barlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA
from barlake.sources import storage
from barlake.sources.changes import ChangeTable


def write_bronze_files(spark, root: str, files: dict[int, list[tuple]]) -> str:
    """One Parquet file per feed file (empty ones too), published in file order."""
    dest = f"{root}/bronze"
    paths = []
    for k in sorted(files):
        rows = [(k, dt.date.fromisoformat(d) if d else None, 1.0, 2.0, 1.0, 1.0, float(v), "T") for d, v in files[k]]
        spark.createDataFrame(rows, BRONZE_SCHEMA).drop("file_no").coalesce(1).write.parquet(f"{root}/stage/file_no={k}")
        part = [p for p in storage.list_files(spark, f"{root}/stage/file_no={k}") if p.endswith(".parquet")][0]
        target = f"{dest}/file_no={k}/bars.parquet"
        os.makedirs(os.path.dirname(target.removeprefix("file:")), exist_ok=True)
        os.rename(part.removeprefix("file:"), target)
        paths.append(target)
    storage.publish_in_order(spark, paths, int(time.time() * 1000) - 1000 * (len(paths) + 5))
    return dest


def volumes(df) -> dict:
    return {r["timestamp"].date().isoformat(): r["volume_sum"] for r in df.collect()}


# Made-up feed of one ticker: file k normally holds day k; some rows arrive late.
WATERMARK_FEED = {
    0: [("2020-01-01", 1)],
    1: [("2020-01-01", 2), ("2020-01-02", 10)],
    2: [("2020-01-01", 4)],
    3: [("2020-01-01", 8), (None, 1000)],
    4: [("2020-01-03", 100)],
}


def test_per_file_watermark(spark, scratch):
    bronze = write_bronze_files(spark, scratch, WATERMARK_FEED)
    got = volumes(stream_jobs.gold_daily_stream(spark, bronze, scratch))
    # The row with volume 8 (file 3, two files after day 2 arrived) is late; day 3 stays open.
    assert got == {"2020-01-01": 7.0, "2020-01-02": 10.0}


def test_single_batch_keeps_every_row_and_restart_adds_nothing(spark, scratch):
    bronze = write_bronze_files(spark, scratch, WATERMARK_FEED)
    got = volumes(stream_jobs.gold_single_batch(spark, bronze, scratch))
    assert got == {"2020-01-01": 15.0, "2020-01-02": 10.0}


def test_stream_equals_lateness_rule(spark, scratch):
    # Made-up feed with late rows one, two and five files after their day, and an empty file.
    feed = {k: [(f"2020-01-{k + 1:02d}", 1)] for k in range(10)}
    feed[3] += [("2020-01-03", 2)]
    feed[4] += [("2020-01-03", 4), ("2020-01-04", 8)]
    feed[5] = []
    feed[6] += [("2020-01-04", 64)]
    feed[7] += [("2020-01-02", 16)]
    feed[8] += [("2020-01-08", 32)]
    bronze = write_bronze_files(spark, scratch, feed)
    streamed = stream_jobs.gold_daily_stream(spark, bronze, scratch)
    bars = spark.read.schema(BRONZE_SCHEMA).parquet(bronze)
    files = spark.createDataFrame([(k,) for k in feed], "file_no long")
    accepted = lateness.accepted_rows(repair(bars), files)
    newest = bars.agg(F.max("date")).first()[0]
    expected = daily_metrics(accepted).where(F.col("timestamp") < F.lit(dt.datetime.combine(newest, dt.time())))
    assert volumes(streamed) == volumes(expected)
    late = {(r["date"].isoformat(), r["volume"]) for r in lateness.late_rows(repair(bars), files).collect()}
    # Day 3 in file 4 is accepted (files up to 2 hold nothing later); days 4 and 2
    # in files 6 and 7 are late (file 4 already held day 5).
    assert late == {("2020-01-04", 64.0), ("2020-01-02", 16.0)}


def test_restart_resume_equals_unbroken_run(spark, scratch):
    feed = {k: [(f"2020-01-{k + 1:02d}", 1), (f"2020-01-{max(k, 1):02d}", 2)] for k in range(8)}
    feed[5] += [("2020-01-02", 4)]  # late in the first batch after the restart
    feed[6] += [("2020-01-03", 8)]
    full = write_bronze_files(spark, f"{scratch}/a", feed)
    unbroken = volumes(stream_jobs.gold_daily_stream(spark, full, f"{scratch}/a"))
    first = write_bronze_files(spark, f"{scratch}/b", {k: v for k, v in feed.items() if k <= 3})
    rest_root = f"{scratch}/c"
    rest = write_bronze_files(spark, rest_root, {k: v for k, v in feed.items() if k > 3})

    def land_rest():
        for k in range(4, 8):
            src = f"{rest}/file_no={k}".removeprefix("file:")
            os.rename(src, f"{first}/file_no={k}".removeprefix("file:"))
        paths = [f"{first}/file_no={k}/bars.parquet" for k in range(4, 8)]
        storage.publish_in_order(spark, paths, int(time.time() * 1000))

    table = stream_jobs.restart_resume(spark, first, f"{scratch}/b", land_rest)
    assert volumes(stream_jobs.appended(table)) == unbroken


def test_tail_passes_deletes_and_merges(spark, scratch):
    table = ChangeTable(spark, f"{scratch}/gold")
    rows = spark.createDataFrame([("A", dt.datetime(2020, 1, 1), 1.0, 1.0, 3.0)], GOLD_SCHEMA)
    table.commit(rows.withColumn("change_type", F.lit("insert")), "APPEND")
    table.commit(rows.withColumn("change_type", F.lit("insert")), "APPEND")
    table.commit(mutate.delete_changes(table.current(), mutate.outlier(2)), "DELETE")
    src = spark.createDataFrame([("B", dt.datetime(2020, 1, 2), 1.0, 1.0, 1.0)], GOLD_SCHEMA)
    table.commit(mutate.merge_changes(table.current(), src), "MERGE")
    more = spark.createDataFrame([("C", dt.datetime(2020, 1, 3), 1.0, 1.0, 0.5)], GOLD_SCHEMA)
    table.commit(more.withColumn("change_type", F.lit("insert")), "APPEND")
    shown = stream_jobs.tail_gold(spark, table.path, scratch).collect()
    assert sorted((r["version"], r["name"]) for r in shown) == [(0, "A"), (1, "A"), (4, "C")]


def gold(spark, name: str):
    return spark.createDataFrame([(name, dt.datetime(2020, 1, 1), 1.0, 1.0, 3.0)], GOLD_SCHEMA)


def test_alerts_come_before_the_last_file(spark, scratch):
    # Made-up feed in which the ticker falls by half on its first day.
    bronze = write_bronze_files(spark, scratch, {0: [("2020-01-01", 1)], 1: [("2020-01-02", 1)], 2: [("2020-01-03", 1)]})
    alerts = stream_jobs.falling_day_alerts(spark, bronze, scratch, threshold=-1.0)
    assert {r["timestamp"].day for r in alerts.collect()} == {1, 2}
    later = {3: [("2020-01-04", 1)]}
    more = write_bronze_files(spark, f"{scratch}/more", later)
    os.rename(f"{more}/file_no=3".removeprefix("file:"), f"{bronze}/file_no=3".removeprefix("file:"))
    alerts = stream_jobs.falling_day_alerts(spark, bronze, scratch, threshold=-1.0)
    assert {r["timestamp"].day for r in alerts.collect()} == {1, 2, 3}


def test_small_files_need_one_state_partition(spark, scratch):
    bronze = write_bronze_files(spark, scratch, WATERMARK_FEED)
    stream_jobs.gold_daily_stream(spark, bronze, scratch)
    stream_jobs.falling_day_alerts(spark, bronze, scratch)
    for stage in ("gold", "alerts"):
        offsets = spark.read.text(f"{scratch}/_checkpoints/{stage}/offsets/0").collect()
        assert any('"spark.sql.shuffle.partitions":"1"' in r[0] for r in offsets)


def test_replay_takes_each_day_in_one_batch(spark, scratch):
    # Made-up bars: the second day is so busy that the ranges of an export would split it.
    days = {"2020-01-01": 5, "2020-01-02": 400, "2020-01-03": 5}
    rows = [(0, dt.date.fromisoformat(d), 1.0, 2.0, 1.0, 1.0, 1.0, f"T{i % 50}") for d, n in days.items() for i in range(n)]
    replayed = stream_jobs.backfill_replay(spark, spark.createDataFrame(rows, BRONZE_SCHEMA), scratch)
    totals = {r[0].date().isoformat(): r[1] for r in replayed.groupBy("timestamp").agg(F.sum("volume_sum")).collect()}
    assert totals == {"2020-01-01": 5.0, "2020-01-02": 400.0}
    assert len(storage.list_files(spark, f"{scratch}/chunks", ".csv")) == len(days)

"""Late bars, added columns, undone edits and folded logs on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import lateness, mutate, versions
from barlake.operators.metrics import daily_metrics
from barlake.operators.repair import repair
from barlake.plans import gold_jobs, report_jobs, stream_jobs
from barlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA
from barlake.sources import storage
from barlake.sources.changes import ChangeTable

DAY = dt.date(2020, 1, 1)


def bar(file_no: int, day: int | None, volume: float, name: str | None = "T", close: float = 1.0) -> tuple:
    date = None if day is None else DAY + dt.timedelta(days=day)
    return (file_no, date, 2.0, 3.0, 1.0, close, float(volume), name)


# A made-up feed: file k holds day k; some bars come one, two or five files late, two of them without a name.
FEED = [bar(k, k, 1) for k in range(10)]
FEED += [bar(3, 2, 2), bar(4, 2, 4), bar(7, 1, 8, None), bar(7, 1, 8, None), bar(6, 3, 16), bar(9, 4, 32), bar(8, None, 64)]


def land(spark, root: str, pieces: list[tuple[int, int]]) -> str:
    """FEED as one bronze file for each range of feed files, published in order."""
    bars = spark.createDataFrame(FEED, BRONZE_SCHEMA)
    for n, (a, b) in enumerate(pieces):
        bars.where(F.col("file_no").between(a, b)).coalesce(1).write.parquet(f"{root}/bronze/piece={n}")
    files = sorted(storage.list_files(spark, f"{root}/bronze", ".parquet"), key=lambda p: p.split("piece=")[1])
    storage.publish_in_order(spark, files, 1_600_000_000_000)
    return f"{root}/bronze"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def files(spark):
    return spark.createDataFrame([(k,) for k in range(10)], "file_no long")


@pytest.mark.parametrize("pieces", [[(0, 9)], [(0, 0), (1, 6), (7, 9)], [(0, 4), (5, 5), (6, 9)]], ids=["one", "three", "uneven"])
def test_backlog_drops_what_single_files_would_drop(spark, scratch, files, pieces):
    silver = repair(spark.createDataFrame(FEED, BRONZE_SCHEMA))
    expected = daily_metrics(lateness.accepted_rows(silver, files)).where(F.col("timestamp") < F.lit(dt.datetime(2020, 1, 10)))
    bronze = land(spark, scratch, pieces)
    for _ in range(2):  # the second run finds nothing new
        table = stream_jobs.drain_backlog(spark, bronze, files, scratch)
        assert rows(stream_jobs.appended(table).drop("version")) == rows(expected)


def test_late_bars_reach_gold_once(spark, scratch, files):
    silver = repair(spark.createDataFrame(FEED, BRONZE_SCHEMA))
    late = lateness.late_rows(silver, files)
    table = stream_jobs.drain_backlog(spark, land(spark, scratch, [(0, 9)]), files, scratch)
    days = {(r["name"], r["timestamp"].day): r for r in gold_jobs.merge_late_bars(table, silver, late, f"{scratch}/days").collect()}
    assert {k: (r.late_rows, r.inserted, r.old_volume_sum, r.volume_sum) for k, r in days.items()} == {
        (None, 2): (2, True, None, 16.0),
        ("T", 4): (1, False, 1.0, 17.0),
        ("T", 5): (1, False, 1.0, 33.0),
    }
    whole = rows(daily_metrics(silver).where(F.col("timestamp") < F.lit(dt.datetime(2020, 1, 10))))
    assert rows(table.current()) == whole
    newest = table.latest_version()
    again = gold_jobs.merge_late_bars(table, silver, late, f"{scratch}/again")
    assert not again.where("inserted").count() and table.latest_version() == newest and rows(table.current()) == whole


def test_a_column_added_later_leaves_older_rows_alone(spark, scratch):
    older, newer = FEED[:6], FEED[6:]
    landing = f"{scratch}/landed"
    spark.createDataFrame(older, BRONZE_SCHEMA).write.parquet(landing)
    before = rows(stream_jobs.carry_bars(spark, landing, scratch))
    kept = storage.list_files(spark, f"{scratch}/silver", ".parquet")
    note = T.StructField("note", T.StringType())
    spark.createDataFrame(newer, BRONZE_SCHEMA).withColumn("note", F.lit("new")).write.mode("append").parquet(landing)
    for _ in range(2):
        silver = stream_jobs.carry_bars(spark, landing, scratch, [note])
        assert rows(silver.where("note is null").drop("note")) == before
        assert rows(silver.drop("note")) == rows(repair(spark.createDataFrame(FEED, BRONZE_SCHEMA)))
    assert silver.where("note = 'new'").count() == len(newer)
    assert set(kept) <= set(storage.list_files(spark, f"{scratch}/silver", ".parquet"))


def gold(spark, *points: tuple):
    made = [(name, dt.datetime(2020, 1, day), 1.0, 1.0, move) for name, day, move in points]
    return spark.createDataFrame(made, GOLD_SCHEMA)


@pytest.fixture()
def edited(spark, scratch) -> ChangeTable:
    """Made-up gold: an append, a delete, a merge and another append that repeats a row."""
    table = ChangeTable(spark, f"{scratch}/gold")

    def append(df) -> None:
        table.commit(df.withColumn("change_type", F.lit("insert")), "APPEND")

    append(gold(spark, ("A", 1, 1.0), ("A", 2, 3.0), ("A", 2, 3.0), ("B", 1, 5.0), (None, 1, None)))
    table.commit(mutate.delete_changes(table.current(), mutate.outlier(2)), "DELETE")
    table.commit(mutate.merge_changes(table.current(), gold(spark, ("A", 9, 1.5), ("C", 1, 0.5))), "MERGE")
    append(gold(spark, ("A", 2, 3.0), ("D", 4, 1.0)))
    return table


def test_undo_keeps_what_was_appended_since(spark, edited):
    before = {v: rows(edited.as_of(v)) for v in range(4)}
    edited.commit(versions.undoing_changes(edited.changes(), 0), "RESTORE")
    assert rows(edited.current()) == sorted(before[0] + rows(gold(spark, ("A", 2, 3.0), ("D", 4, 1.0))), key=str)
    assert {v: rows(edited.as_of(v)) for v in range(4)} == before
    # Only what differs was written: two A and one B back, the merged A row exchanged, C gone; one A 3.0 row was there.
    written = edited.changes().where("version = 4").groupBy("change_type").count().collect()
    assert dict(map(tuple, written)) == {"insert": 4, "delete": 2}
    assert edited.commit(versions.undoing_changes(edited.changes(), 4), "RESTORE") is None


def test_folded_log_reads_as_before(spark, scratch, edited):
    for v in range(4):
        log = versions.compacted(edited.changes(), v)
        log.write.parquet(f"{scratch}/log-{v}")
        folded = ChangeTable(spark, f"{scratch}/more-{v}", base=f"{scratch}/log-{v}")
        assert [rows(folded.as_of(k)) for k in range(v, 4)] == [rows(edited.as_of(k)) for k in range(v, 4)]
        assert log.agg(F.min("version")).first()[0] == v


def test_spellings_fold_alike(spark, scratch):
    # Made-up spellings: case, spaces, an unseen character, and a Cyrillic and a Greek letter.
    names = ["BOA", "boa", " BOA ", "B\u200bOA", "\u0412OA", "BO\u0391", "BÅA", "BO.A", "ONE", None, None, " ", ""]
    bars = spark.createDataFrame([bar(0, 0, 1, n) for n in names + ["boa"]], BRONZE_SCHEMA)
    bars.write.parquet(f"{scratch}/daily_bars.parquet")
    got = report_jobs.ticker_spelling_report(spark, scratch).collect()
    assert {r.spelling: r.bars for r in got if r.ticker == "BOA"} == {n: 1 + (n == "boa") for n in names[:6]}
    assert {r.spelling for r in got if r.ticker != "BOA"} == {" ", ""}


def test_chosen_tickers_and_preview(spark, edited, scratch):
    edited.changes().write.parquet(f"{scratch}/tables/gold_changes.parquet")
    series = gold_jobs.ticker_series(spark, f"{scratch}/tables", ["A", "D"])
    assert rows(series) == sorted([("A", dt.datetime(2020, 1, 1), 1.5), ("A", dt.datetime(2020, 1, 2), 3.0), ("D", dt.datetime(2020, 1, 4), 1.0)], key=str)
    assert {r["name"] for r in gold_jobs.visualize_trends(spark, f"{scratch}/tables", ["A"]).collect()} == {"A"}
    current = rows(gold_jobs.gold_latest_state(spark, f"{scratch}/tables"))
    some = gold_jobs.gold_preview(spark, f"{scratch}/tables", n=3, show=False)
    assert some.schema == GOLD_SCHEMA and some.count() == 3 and set(rows(some)) <= set(current)
    assert rows(gold_jobs.gold_preview(spark, f"{scratch}/tables")) == current  # fewer rows than asked for

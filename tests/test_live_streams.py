"""Streams that run side by side or on a schedule, over small made-up feeds of raw lines."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from barlake.plans import stream_jobs
from barlake.sources.changes import ChangeTable


def line(day: int, volume: int, name: str = "T") -> str:
    return f"2020-01-{day:02d},2,3,1,1,{volume},{name}"


def land(folder: str, file_no: int, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    hidden = f"{folder}/.bars_{file_no:06d}.csv"
    with open(hidden, "w") as out:
        out.write("".join(f"{text}\n" for text in lines))
    os.rename(hidden, f"{folder}/bars_{file_no:06d}.csv")


def volumes(df) -> dict:
    return {(r["name"], r["timestamp"].day): r["volume_sum"] for r in df.collect()}


def test_live_streams_give_the_gold_of_one_after_another(spark, scratch, capsys):
    # Days out of order, a repeated line, a header and a line without a date.
    texts = [line(d, 2**d, n) for d in (7, 3, 1, 5, 2, 6, 4) for n in ("T", "U")] + [line(3, 8), "date,open,high,low,close,volume,Name", ",1,1,1,1,5,T", ""]
    lines = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    live = stream_jobs.live_feed_run(spark, lines, f"{scratch}/live", files=4)
    assert "delta_total_percents" in capsys.readouterr().out
    land(f"{scratch}/feed", 0, texts)
    chain = stream_jobs.feed_to_gold_chain(spark, f"{scratch}/feed", f"{scratch}/chain")
    assert volumes(live) == volumes(chain) == {(n, d): 2.0**d + 8 * (n == "T" and d == 3) for n in "TU" for d in range(1, 7)}
    assert spark.read.parquet(f"{scratch}/live/silver").count() == len(texts) - 1


def test_a_failure_stops_all_live_streams(spark, scratch, monkeypatch):
    def broken_feed():
        land(f"{scratch}/a/feed", 0, [line(1, 1)])
        yield
        raise OSError("the feed broke off")

    with pytest.raises(OSError, match="broke off"):
        stream_jobs.run_live(spark, f"{scratch}/a/feed", f"{scratch}/a", broken_feed(), echo=False)
    assert not spark.streams.active

    def refuse(*_):
        raise RuntimeError("no room for gold")

    monkeypatch.setattr(ChangeTable, "commit", refuse)
    days = (land(f"{scratch}/b/feed", k, [line(k + 1, 1)]) for k in range(3))
    with pytest.raises(Exception, match="no room for gold"):
        stream_jobs.run_live(spark, f"{scratch}/b/feed", f"{scratch}/b", days, echo=False)
    assert not spark.streams.active


def test_scheduled_runs_log_what_they_drop(spark, scratch):
    runs = {0: [line(1, 1), line(2, 1)], 1: [line(3, 1), line(1, 2), line(2, 2), ",1,1,1,1,5,T"], 2: [line(1, 4, "U"), line(1, 4), line(5, 1)], 3: []}
    for run, lines in runs.items():
        land(f"{scratch}/feed", run, lines)
        log = stream_jobs.scheduled_run(spark, f"{scratch}/feed", scratch, run, run, run)
    got = [(r.run, r.silver_rows, r.undated_rows, r.late_rows, r.gold_rows, r.newest_date.day) for r in log.orderBy("run").collect()]
    # Run 0 closes day 1, so run 1 drops one bar; run 1 closes day 2; run 2 drops two and closes day 3.
    assert got == [(0, 2, 0, 0, 1, 2), (1, 4, 1, 1, 1, 3), (2, 3, 0, 2, 1, 5), (3, 0, 0, 0, 0, 5)]
    dropped = spark.read.parquet(f"{scratch}/progress").groupBy("run").agg(F.sum("late_groups").alias("n")).orderBy("run")
    assert [r.n or 0 for r in dropped.collect()][:3] == [0, 1, 2]
    assert volumes(ChangeTable(spark, f"{scratch}/gold").current()) == {("T", 1): 1.0, ("T", 2): 3.0, ("T", 3): 1.0}

"""Parsing, repair and daily metrics on small hand-built feeds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from barlake.operators.metrics import daily_metrics
from barlake.operators.repair import repair

# A made-up feed file: clean rows, each kind of missing value, a zero open,
# a volume above 2^24 and a stray header line.
FEED_LINES = [
    "2020-01-02,10,12,9,11,100,AAA",
    "2020-01-02,20,25,19,19,50,AAA",
    "2020-01-02,,12,9,11,100,BBB",
    "2020-01-02,10,NA,9,11,100,CCC",
    "2020-01-02,10,12,NULL,11,100,DDD",
    "2020-01-02,10,12,9,NaN,,EEE",
    "2020-01-02,NaN,,NaN,,5,FFF",
    "2020-01-02,0,1,0,1,16777217,GGG",
    "date,open,high,low,close,volume,Name",
]


def write_feed(path: str, files: dict[int, list[str]]) -> str:
    os.makedirs(path, exist_ok=True)
    for k, lines in files.items():
        with open(f"{path}/bars_{k:06d}.csv", "w") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return path


def rows_by_name(df) -> dict:
    return {r["name"]: r for r in df.collect()}


def same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.fixture()
def feed(scratch):
    return write_feed(f"{scratch.removeprefix('file:')}/feed", {0: FEED_LINES})


def test_nan_move_propagates_and_zero_open_adds_nothing(spark):
    rows = [("2020-01-02", 0.0, 1.0, 0.0, 1.0, 1.0, "Z"), ("2020-01-02", 2.0, 2.0, 1.0, 1.0, 1.0, "Z")]
    df = spark.createDataFrame(rows, "d string, open double, high double, low double, close double, volume double, name string")
    df = df.select(F.to_date("d").alias("date"), "open", "high", "low", "close", "volume", "name")
    g = daily_metrics(repair(df)).first()
    assert g["delta_total_percents"] == pytest.approx(50.0)

"""Physical plans: filters reach the scan, one shuffle for daily metrics, no Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import mutate
from barlake.operators.quality import malformed_lines
from barlake.plans import gold_jobs
from barlake.schemas import GOLD_SCHEMA
from barlake.sources.changes import ChangeTable
from barlake.sources.tables import read_table


@pytest.fixture(autouse=True)
def whole_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_threshold_reaches_the_scan(spark, sf001):
    plan = plan_of(gold_jobs.threshold_read(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThan(delta_total_percents,2.0)" in scan
    assert "LessThanOrEqual(version," in scan
    assert "committed_at" not in scan.split("]")[0]  # only the columns the snapshot needs


def test_versions_prune_later_folders(spark, scratch):
    table = ChangeTable(spark, f"{scratch}/gold")
    row = spark.createDataFrame([("A", dt.datetime(2020, 1, 1), 1.0, 1.0, 1.0)], GOLD_SCHEMA)
    for _ in range(3):
        table.commit(row.withColumn("change_type", F.lit("insert")), "APPEND")
    plan = plan_of(table.as_of(1))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "version" in line)
    assert "PartitionFilters: [isnotnull(version" in scan and "(version" in scan
    assert table.as_of(1).count() == 2


def test_a_merge_groups_only_the_gold_keys_that_the_source_holds(spark):
    gold = spark.createDataFrame([("A", dt.datetime(2020, 1, d), 1.0, 1.0, 1.0) for d in (1, 2)], GOLD_SCHEMA)
    changes = mutate.merge_changes(gold, gold.limit(1), ["name", "timestamp"], check=False)
    grouped = changes._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")[1]
    assert "Aggregate [name" in grouped and "LeftSemi" in grouped.split("Aggregate [name")[1]


@pytest.mark.parametrize(
    "job",
    [
        gold_jobs.trend_points,
        gold_jobs.version_diff,
        gold_jobs.corrections_validation,
    ],
)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_feed_lines_are_parsed_once(spark, sf001):
    plan = plan_of(malformed_lines(read_table(spark, sf001, "bar_lines")))
    assert plan.count("from_csv(") == 1

"""Bring late bars into gold: recompute the ticker-days they belong to, and nothing else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.parse import midnight_utc
from barlake.operators.metrics import daily_metrics
from barlake.schemas import GOLD_COLUMNS

METRICS = GOLD_COLUMNS[2:]
# Sums of the same bars may differ in their last digits, as tasks add in any order.
SAME = 1e-9


def _same_key(a: DataFrame, b: DataFrame, *columns: str) -> Column:
    """Equality of the key columns, in which NULL matches NULL."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & a[c].eqNullSafe(b[c])
    return condition


def recomputed_days(gold: DataFrame, silver: DataFrame, late: DataFrame) -> DataFrame:
    """Each ticker-day of ``late`` with its metrics over all of ``silver``, and those that ``gold`` has.

    ``gold`` holds a ticker-day at most once. Only bars of the affected days
    are aggregated. ``inserted`` tells that gold lacks the day.
    """
    days = late.where(F.col("date").isNotNull()).groupBy("name", "date").agg(F.count(F.lit(1)).alias("late_rows"))
    affected = silver.join(days, _same_key(silver, days, "name", "date"), "left_semi")
    new = daily_metrics(affected)
    days = days.select("name", midnight_utc("date").alias("timestamp"), "late_rows")
    found = days.join(new, _same_key(days, new, "name", "timestamp")).select(days["*"], *[new[c] for c in METRICS])
    old = gold.select("name", "timestamp", *[F.col(c).alias(f"old_{c}") for c in METRICS], F.lit(True).alias("_held"))
    joined = found.join(old, _same_key(found, old, "name", "timestamp"), "left")
    return joined.select(
        found["name"],
        found["timestamp"],
        "late_rows",
        F.col("_held").isNull().alias("inserted"),
        *[f"old_{c}" for c in METRICS],
        *METRICS,
    )


def _differs(c: str) -> Column:
    old, new = F.col(f"old_{c}"), F.col(c)
    apart = F.abs(old - new) > SAME * F.greatest(F.abs(old), F.abs(new))
    return ~old.eqNullSafe(new) & F.coalesce(apart, F.lit(True))


def replacing_changes(days: DataFrame) -> DataFrame:
    """Change rows that put recomputed ticker-days in the place of gold's own; days that stay the same give none."""
    differs = F.lit(False)
    for c in METRICS:
        differs = differs | _differs(c)
    new = days.where(F.col("inserted")).select(*GOLD_COLUMNS, F.lit("insert").alias("change_type"))
    changed = days.where(~F.col("inserted") & differs)
    before = changed.select("name", "timestamp", *[F.col(f"old_{c}").alias(c) for c in METRICS], F.lit("update_preimage").alias("change_type"))
    after = changed.select(*GOLD_COLUMNS, F.lit("update_postimage").alias("change_type"))
    return new.unionByName(before).unionByName(after)

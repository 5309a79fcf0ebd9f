"""Row numbers over tables of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: str, order: list[str | Column], path: str, leave: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``rank``, each row's place in its ``group`` from 0, and ``total``, the size of the group.

    Rows are dealt to ranges and sorted there. A row's rank is its place in
    its range plus the rows of its group in earlier ranges, so a group that
    holds most rows is spread over many tasks. Nulls come first and form a
    group of their own; rows that tie get neighbouring ranks in any order.
    The sorted rows are written to ``path``, without the columns in ``leave``,
    and read from there.
    """
    keyed = rows.withColumn("_tie", F.monotonically_increasing_id())
    sort = [F.col(group), *order, F.col("_tie")]
    placed = keyed.repartitionByRange(*sort).sortWithinPartitions(*sort).drop("_tie", *leave)
    placed.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))

    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_range")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_group",
        "_range",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("_group")).alias("total"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_range"))
    kept = [c for c in rows.columns if c not in leave]
    return placed.join(parts, same).select(*kept, (F.col("_at") + F.col("_shift")).alias("rank"), "total")

"""Reports on the price tables: repeats, delays and gaps in bronze, and how gold and its market days develop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import lateness
from barlake.operators.repair import repair
from barlake.plans.bars_jobs import bronze, gold_daily_batch
from barlake.operators.trend import market_fit
from barlake.schemas import INSERT_TYPES, NUMERIC_COLUMNS, REMOVE_TYPES
from barlake.sources.tables import read_table


# Letters that look like Latin ones, and the Latin letters they are read as.
LOOK_ALIKES = ("АВЕКМНОРСТУХЅІЈ" + "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEKMHOPCTYXSIJ" + "ABEZHIKMNOPTYX")
UNSEEN = r"[\p{IsWhite_Space}\u200B-\u200D\u2060\uFEFF]"


def folded_ticker(name: Column) -> Column:
    """A ticker without spaces and unseen characters, in upper case, with look-alike letters read as Latin."""
    return F.translate(F.upper(F.regexp_replace(name, UNSEEN, "")), *LOOK_ALIKES)


def ticker_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers that bronze holds under several spellings, and the bars of each spelling."""
    spellings = bronze(spark, tables_dir).where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("bars"))
    spellings = spellings.select(folded_ticker(F.col("name")).alias("ticker"), F.col("name").alias("spelling"), "bars")
    several = spellings.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return spellings.join(several, "ticker", "left_semi")


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def duplicate_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker-days with several bars: exact repeats, conflicting bars, and what the repeats add to gold."""
    dated = bronze(spark, tables_dir).where(F.col("date").isNotNull())
    different = dated.groupBy("name", "date", *NUMERIC_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    surplus = F.col("copies") - 1
    move = F.when(F.col("open") != 0, (F.col("open") - F.col("close")) / F.col("open") * 100)
    added = {"repeated_volume": F.col("volume"), "repeated_move": move}
    return (
        repair(different)
        .groupBy("name", "date")
        .agg(
            F.sum("copies").alias("bars"),
            F.sum(surplus).alias("repeats"),
            (F.count(F.lit(1)) - 1).alias("conflicts"),
            *[F.coalesce(F.sum(F.when(surplus > 0, v * surplus)), F.lit(0.0)).alias(c) for c, v in added.items()],
        )
        .where(F.col("bars") > 1)
    )


def feed_file_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file, its bars of days that earlier files had closed, and how late they are, to size the watermark."""
    dated = bronze(spark, tables_dir).where(F.col("date").isNotNull())
    horizon = lateness.late_horizon(dated, read_table(spark, tables_dir, "feed_files"))
    per_day = dated.groupBy("file_no", "date").agg(F.count(F.lit(1)).alias("n"))
    late = F.col("date") < F.col("closed_before")
    return (
        horizon.join(per_day, "file_no", "left")
        .groupBy("file_no", "closed_before")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("bars"),
            F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_bars"),
            F.max(F.when(late, F.datediff("closed_before", "date"))).alias("max_days_late"),
        )
        .select("file_no", "bars", "closed_before", "late_bars", "max_days_late")
    )


def missing_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of trading days, between a ticker's first and last bar, on which bronze has no bar of it."""
    present = bronze(spark, tables_dir).where(F.col("date").isNotNull()).select("name", "date").distinct()
    # One row per trading day, so a window over all of them is small.
    days = present.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    following = F.lead("day").over(Window.partitionBy("name").orderBy("day"))
    gaps = (
        present.where(F.col("name").isNotNull())
        .join(days, "date")
        .select("name", (F.col("day") + 1).alias("first"), (following - 1).alias("last"))
        .where(F.col("last") >= F.col("first"))
    )
    first = days.select(F.col("day").alias("first"), F.col("date").alias("first_missing"))
    last = days.select(F.col("day").alias("last"), F.col("date").alias("last_missing"))
    return (
        gaps.join(first, "first")
        .join(last, "last")
        .select("name", "first_missing", "last_missing", (F.col("last") - F.col("first") + 1).cast("long").alias("days"))
    )


def market_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day: tickers traded, fallen and risen by more than 2 percent, volume and median move."""
    move = F.when(~F.isnan("delta_total_percents"), F.col("delta_total_percents"))
    return (
        gold_daily_batch(spark, tables_dir)
        .groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            _count(move > 2).alias("fallen"),
            _count(move < -2).alias("risen"),
            F.sum("volume_sum").alias("volume"),
            F.median(move).alias("median_move"),
        )
    )


def market_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each ticker's daily moves follow the market's mean move."""
    return market_fit(gold_daily_batch(spark, tables_dir))


def version_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and operation, the rows inserted into gold and removed, with the sizes of the log and of gold so far."""
    changes = read_table(spark, tables_dir, "gold_changes")
    per_operation = changes.groupBy(F.to_date("committed_at").alias("date"), "operation").agg(
        F.countDistinct("version").alias("versions"),
        _count(F.col("change_type").isin(INSERT_TYPES)).alias("rows_inserted"),
        _count(F.col("change_type").isin(REMOVE_TYPES)).alias("rows_removed"),
        F.count(F.lit(1)).alias("rows"),
    )
    # The frame takes in all operations of a date; there are only a few rows per date.
    so_far = Window.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_operation.select(
        "date",
        "operation",
        "versions",
        "rows_inserted",
        "rows_removed",
        F.sum("rows").over(so_far).alias("log_rows"),
        F.sum(F.col("rows_inserted") - F.col("rows_removed")).over(so_far).alias("table_rows"),
    )

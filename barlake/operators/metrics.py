"""Gold: per-ticker daily metrics of repaired bars.

One function serves batch and streaming. On a stream it adds the event-time
watermark, so each ticker-day is emitted once, in append mode, when a later
day has moved the watermark past its midnight.

The aggregation is a hash aggregate with a partial (map-side) step, so a
heavily quoted ticker with many bars per day is reduced to one partial row per
task before the shuffle on (name, timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.parse import midnight_utc
from barlake.schemas import GOLD_COLUMNS

DEFAULT_WATERMARK = "1 minute"


def move_percent(open_col: Column | str = "open", close_col: Column | str = "close") -> Column:
    """The percentage move of one bar, ``(open - close) / open * 100``.

    Positive means the price fell. A NULL or zero open gives NULL.
    """
    o = F.col(open_col) if isinstance(open_col, str) else open_col
    c = F.col(close_col) if isinstance(close_col, str) else close_col
    return F.try_divide(o - c, o) * F.lit(100.0)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``timestamp``, the midnight (UTC) of each bar's date; drop undated bars.

    A NULL date would never close under a watermark, so it is left out in
    batch and streaming alike.
    """
    return df.where(F.col("date").isNotNull()).withColumn("timestamp", midnight_utc("date"))


def daily_metrics(silver: DataFrame, watermark: str | None = None) -> DataFrame:
    """Aggregate silver bars per ticker and day.

    - ``max_range``: the widest single bar, ``max(high - low)``.
    - ``volume_sum``: the total volume.
    - ``delta_total_percents``: the sum of each bar's percentage move.

    NULLs are skipped and NaN propagates; repeated bars count each time. With
    ``watermark`` set (a delay such as ``"1 minute"``), the input must be a
    stream and the result is emitted in append mode.
    """
    timed = with_event_time(silver)
    if watermark:
        timed = timed.withWatermark("timestamp", watermark)
    return timed.groupBy("name", "timestamp").agg(
        F.max(F.col("high") - F.col("low")).alias("max_range"),
        F.sum("volume").alias("volume_sum"),
        F.sum(move_percent()).alias("delta_total_percents"),
    ).select(*GOLD_COLUMNS)

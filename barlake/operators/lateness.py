"""Which bars the gold stream drops as late, computed in batch.

When the gold stream reads one feed file per micro-batch under a one-minute
watermark on midnights, a bar of day D in file k is still accepted in the
batch straight after the first file holding a later day, and is dropped
from the one after that. So it is late exactly when some file numbered k-2
or lower holds a date after D. Empty files count as batches.

The rule needs only the newest date of each file. That per-file table has
one row per feed file, so a running maximum over it is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Files whose newest date already closes a day for file k: those up to k - LAG.
BATCH_LAG = 2


def late_horizon(bars: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed file k: ``closed_before``, the newest date in files up to k - 2.

    ``files`` lists every feed file (``file_no``), including empty ones.
    """
    newest = bars.where(F.col("date").isNotNull()).groupBy("file_no").agg(F.max("date").alias("newest"))
    per_file = files.select("file_no").distinct().join(newest, "file_no", "left")
    running = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -BATCH_LAG)
    return per_file.select("file_no", F.max("newest").over(running).alias("closed_before"))


def is_late():
    return F.coalesce(F.col("date") < F.col("closed_before"), F.lit(False))


def drop_late(bars: DataFrame, horizon: DataFrame) -> DataFrame:
    """The dated ``bars`` that are not late by ``horizon``; ``bars`` may be a stream."""
    dated = bars.where(F.col("date").isNotNull()).join(horizon, "file_no", "left")
    return dated.where(~is_late()).select(*bars.columns)


def late_rows(bars: DataFrame, files: DataFrame) -> DataFrame:
    """The dated bars that the per-file gold stream drops, repeats kept."""
    dated = bars.where(F.col("date").isNotNull())
    return dated.join(late_horizon(dated, files), "file_no", "left").where(is_late()).select(*bars.columns)


def accepted_rows(bars: DataFrame, files: DataFrame) -> DataFrame:
    """The dated bars that the per-file gold stream aggregates."""
    return drop_late(bars, late_horizon(bars, files))

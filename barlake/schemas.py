"""Schemas of the four layers and of the versioned gold table.

All fields are nullable. Prices and volumes pass through 32-bit floats in
bronze, as the feed's fixed schema declares them, and are widened to double in
silver.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a feed line, by position.
FEED_FIELDS = ["date", "open", "high", "low", "close", "volume", "name"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
NUMERIC_COLUMNS = PRICE_COLUMNS + ["volume"]

FEED_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])
FEED_TEXT_DDL = ", ".join(f"{f} STRING" for f in FEED_FIELDS)

BARS_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.FloatType()) for c in NUMERIC_COLUMNS]
    + [T.StructField("name", T.StringType())]
)

BRONZE_SCHEMA = T.StructType([T.StructField("file_no", T.LongType())] + BARS_SCHEMA.fields)

SILVER_SCHEMA = T.StructType(
    [T.StructField("file_no", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_COLUMNS]
    + [T.StructField("name", T.StringType())]
)

GOLD_COLUMNS = ["name", "timestamp", "max_range", "volume_sum", "delta_total_percents"]
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("max_range", T.DoubleType()),
        T.StructField("volume_sum", T.DoubleType()),
        T.StructField("delta_total_percents", T.DoubleType()),
    ]
)

# Change rows of the versioned gold table. A version is one commit; each row
# is one gold row that the commit inserted or removed.
INSERT_TYPES = ["insert", "update_postimage"]
REMOVE_TYPES = ["delete", "update_preimage"]
CHANGE_META = [
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("change_type", T.StringType()),
]
# The stream and micro-batch that committed the row, if a stream did.
CHANGE_ORIGIN = [T.StructField("batch_id", T.LongType()), T.StructField("stream_id", T.StringType())]
CHANGE_SCHEMA = T.StructType(CHANGE_META + GOLD_SCHEMA.fields + CHANGE_ORIGIN)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

CORRECTION_COLUMNS = GOLD_COLUMNS
CORRECTIONS_SCHEMA = T.StructType(
    [T.StructField("upload_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CORRECTION_COLUMNS]
)

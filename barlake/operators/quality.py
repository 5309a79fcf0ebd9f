"""Data-quality reports: feed lines that parse with loss, and upload checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.parse import feed_date_is_bad, feed_number_is_bad
from barlake.operators.mutate import bad_value_count
from barlake.schemas import FEED_FIELDS, NUMERIC_COLUMNS
from barlake.sources.feed import parsed_fields

QUOTED = r'"[^"]*"'


def field_count(text) -> F.Column:
    """Fields in a CSV line, with commas inside double quotes not counted."""
    unquoted = F.regexp_replace(text, QUOTED, "q")
    return F.size(F.split(unquoted, ",", -1)).cast("int")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Feed lines whose field count is not seven or that hold a bad value.

    ``lines`` has ``line_id``, ``file_no`` and ``text``. Empty lines are
    skipped. A field is bad when it is one of the first six, is present and
    is not a valid value of its type; empty text and the markers NA and NULL
    are not bad, and NaN is valid. ``bad_fields`` lists the bad fields in
    schema order. Fields are split by the same CSV parser the feed reader uses.
    """
    counted = lines.where(F.col("text") != "").select(
        "line_id", "file_no", "text", field_count(F.col("text")).alias("n_fields")
    )
    parsed = counted.select("*", parsed_fields(F.col("text")))
    checks = [F.when(feed_date_is_bad("date"), F.lit("date"))] + [
        F.when(feed_number_is_bad(c), F.lit(c)) for c in NUMERIC_COLUMNS
    ]
    with_bad = parsed.select(
        "line_id", "file_no", "text", "n_fields", F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("bad_fields")
    )
    return with_bad.where((F.col("n_fields") != F.lit(len(FEED_FIELDS))) | (F.size("bad_fields") > 0))


def validate_uploads(corrections: DataFrame, gold: DataFrame) -> DataFrame:
    """Per upload: rows, unparsable values, repeated names that gold has, accepted.

    ``corrections`` holds the uploads' text rows with ``upload_no``. A
    repeated name is one that occurs in two or more rows of its upload; the
    rows holding it count when gold has the name. An upload is accepted when
    no such row exists, that is when its merge would not fail.
    """
    gold_names = gold.where(F.col("name").isNotNull()).select("name").distinct()
    per_name = (
        corrections.where(F.col("name").isNotNull())
        .groupBy("upload_no", "name")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .join(gold_names, "name", "left_semi")
        .groupBy("upload_no")
        .agg(F.sum("copies").alias("repeated_names"))
    )
    per_upload = corrections.groupBy("upload_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(bad_value_count(corrections)).cast("long").alias("bad_values")
    )
    return (
        per_upload.join(per_name, "upload_no", "left")
        .select(
            F.col("upload_no").cast("long"),
            "rows",
            F.coalesce("bad_values", F.lit(0)).cast("long").alias("bad_values"),
            F.coalesce("repeated_names", F.lit(0)).cast("long").alias("repeated_names"),
        )
        .withColumn("accepted", F.col("repeated_names") == 0)
    )

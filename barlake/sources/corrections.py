"""Correction uploads: one CSV file with a header per upload.

Uploads sit in folders ``upload_no=N``. Every value is kept as text, exactly
as written (spaces and case kept); an empty field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.schemas import CORRECTION_COLUMNS, CORRECTIONS_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """All uploads under ``path``, with ``upload_no`` from each upload's folder."""
    df = spark.read.schema(CORRECTIONS_SCHEMA).options(**CSV_OPTIONS).option("basePath", path).csv(path)
    return df.select(F.col("upload_no").cast("long"), *CORRECTION_COLUMNS)


def write_uploads(uploads: DataFrame, path: str) -> None:
    """Write correction rows as one headered CSV file per ``upload_no``.

    Values are written as they are: no trimming, and a field holding a comma
    is quoted.
    """
    (
        uploads.repartition("upload_no")
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .partitionBy("upload_no")
        .csv(path)
    )

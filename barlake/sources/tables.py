"""Named Parquet tables in a folder: ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose files gained columns over time.

    Columns added later are read as NULL in older files (Parquet schema
    merging); every table this library appends to accepts added columns.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)


def align_to(df: DataFrame, target: DataFrame) -> DataFrame:
    """``df`` with ``target``'s columns first, missing ones NULL and extra ones kept."""
    return target.limit(0).unionByName(df, allowMissingColumns=True)

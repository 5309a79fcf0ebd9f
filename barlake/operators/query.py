"""Reads over gold: threshold, ticker series and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVE = "delta_total_percents"

# The tickers the project charts.
CHART_TICKERS = ["WYNN", "BLL", "IT", "BA"]


def above(df: DataFrame, threshold: float = 2.0, column: str = MOVE) -> DataFrame:
    """Rows whose move is strictly above ``threshold``, with its sign.

    NULL is never above; NaN is above every number, as Spark orders it. The
    comparison is a plain predicate, so it is pushed into the Parquet scan.
    """
    return df.where(F.col(column) > F.lit(float(threshold)))


def series(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The move over time of the listed tickers, compared exactly.

    One scan with an ``IN`` filter serves every ticker, and the name is kept
    so the series can be told apart.
    """
    return df.where(F.col("name").isin(list(names or CHART_TICKERS))).select("name", "timestamp", MOVE)


def preview(df: DataFrame, n: int = 20, show: bool = False) -> DataFrame:
    """Up to ``n`` rows in no set order; optionally print them and the schema."""
    if show:
        df.printSchema()
        df.show(n, truncate=False)
    return df.limit(n)

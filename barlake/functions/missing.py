"""The missing-value test used by the repair rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.parse import MISSING_MARKERS


def is_missing(c, dtype: T.DataType | None = None) -> Column:
    """True where a value is missing; never NULL.

    Numbers are missing when NULL or NaN. Text is missing when NULL or one of
    the feed's missing markers; the markers are only compared with text,
    because a numeric column has already turned them into NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    if isinstance(dtype, T.StringType):
        return col.isNull() | col.isin(*MISSING_MARKERS)
    return col.isNull()


def missing_test(df: DataFrame, column: str) -> Column:
    """``is_missing`` for a column of ``df``, chosen by its type."""
    return is_missing(column, df.schema[column].dataType)

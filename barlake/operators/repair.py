"""Silver: repair missing prices and volumes in bronze bars.

The rules run in order and each sees the results of the earlier ones, so
``low`` is filled from the repaired ``high`` and ``close`` from the repaired
``open``. A row is never dropped, and ``file_no``, ``date`` and ``name`` are
never repaired. The whole repair is one projection of CASE expressions: no
shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.missing import is_missing
from barlake.schemas import NUMERIC_COLUMNS

# The ordered repair rules: (column, what replaces it when it is missing).
DEFAULT_RULES: list[tuple[str, str | float]] = [
    ("open", "close"),
    ("high", "low"),
    ("low", "high"),
    ("close", "open"),
    ("volume", 0.0),
]


def repair(df: DataFrame, rules: list[tuple[str, str | float]] | None = None) -> DataFrame:
    """Apply ordered repair rules, then widen the numeric columns to double.

    A rule's target is a column name (that column's value after the earlier
    rules) or a constant. Values are widened from their stored 32-bit value,
    so a volume stored as the float 16777216 reads 16777216.0.
    """
    exprs: dict[str, Column] = {c: F.col(c) for c in df.columns}
    for column, target in rules or DEFAULT_RULES:
        missing = is_missing(exprs[column], df.schema[column].dataType)
        replacement = exprs[target] if isinstance(target, str) else F.lit(target)
        exprs[column] = F.when(missing, replacement).otherwise(exprs[column])
    return df.select(
        *[(exprs[c].cast("double") if c in NUMERIC_COLUMNS else exprs[c]).alias(c) for c in df.columns]
    )

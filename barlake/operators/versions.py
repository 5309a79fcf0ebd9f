"""Versioned reads over a table of change rows.

The table at version v is the multiset of rows inserted up to v, less one
copy for each row removed up to v. Rows are compared on all five gold
columns, with NULL equal to NULL and NaN equal to NaN, which is exactly how
Spark groups. So a snapshot is one scan (pruned to ``version <= v``) and one
grouped aggregate of signed counts, partial on the map side, followed by
re-expanding each surviving row to its number of copies. This needs neither a
key nor a second scan, and it keeps repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.schemas import CHANGE_META, GOLD_COLUMNS, INSERT_TYPES, REMOVE_TYPES


class UnknownVersionError(ValueError):
    """A version that the table does not have."""


def _sign() -> Column:
    return (
        F.when(F.col("change_type").isin(*INSERT_TYPES), F.lit(1))
        .when(F.col("change_type").isin(*REMOVE_TYPES), F.lit(-1))
        .otherwise(F.lit(0))
    )


def check_version(version, latest: int) -> int:
    """``version`` as an int from 0 to ``latest``, or ``UnknownVersionError``."""
    if isinstance(version, bool) or not isinstance(version, int) or version < 0 or version > latest:
        raise UnknownVersionError(f"version {version!r} is not in 0..{latest}")
    return version


def expand(counted: DataFrame, count_col: str = "_copies") -> DataFrame:
    """Repeat each row ``count_col`` times (a positive count) and drop the count."""
    keep = [c for c in counted.columns if c != count_col]
    return counted.select(*keep, F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int"))).alias("_c")).drop(
        "_c"
    )


def snapshot(changes: DataFrame, version: int | None = None) -> DataFrame:
    """The rows present at ``version`` (all versions when ``None``)."""
    rows = changes if version is None else changes.where(F.col("version") <= F.lit(version))
    net = rows.groupBy(*GOLD_COLUMNS).agg(F.sum(_sign()).alias("_copies")).where(F.col("_copies") > 0)
    return expand(net)


def history(changes: DataFrame) -> DataFrame:
    """One row per version: commit time, operation, rows inserted and removed.

    Ordered newest first, as the project shows it.
    """
    return (
        changes.groupBy("version")
        .agg(
            F.max("committed_at").alias("committed_at"),
            F.max("operation").alias("operation"),
            F.count_if(F.col("change_type").isin(*INSERT_TYPES)).alias("rows_inserted"),
            F.count_if(F.col("change_type").isin(*REMOVE_TYPES)).alias("rows_removed"),
        )
        .orderBy(F.desc("version"))
    )


def history_row(changes: DataFrame, version: int) -> DataFrame:
    """The history row of one version; no row if it changed nothing."""
    return history(changes.where(F.col("version") == F.lit(version)))


def diff(changes: DataFrame, older: int, newer: int) -> DataFrame:
    """Copies added between two versions and copies removed, as ``change`` rows.

    Both snapshots come from one scan and one aggregate: each row's copies at
    ``older`` and at ``newer`` are counted side by side.
    """
    if older >= newer:
        raise ValueError("the first version must be older than the second")
    rows = changes.where(F.col("version") <= F.lit(newer))
    at_old = F.when(F.col("version") <= F.lit(older), _sign()).otherwise(F.lit(0))
    counted = (
        rows.groupBy(*GOLD_COLUMNS)
        .agg(F.sum(at_old).alias("_old"), F.sum(_sign()).alias("_new"))
        .select(
            *GOLD_COLUMNS,
            (F.greatest(F.col("_new"), F.lit(0)) - F.greatest(F.col("_old"), F.lit(0))).alias("_delta"),
        )
        .where(F.col("_delta") != 0)
    )
    tagged = counted.select(
        F.when(F.col("_delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *GOLD_COLUMNS,
        F.abs("_delta").alias("_copies"),
    )
    return expand(tagged)


def lifetimes(changes: DataFrame) -> DataFrame:
    """The versions over which each gold row held: ``copies``, ``from_version`` and ``until_version`` (exclusive).

    There is one row for each unbroken run of versions with the same number of
    copies; the last run of a row that is still there has no end. A version
    that removes a row and inserts an equal one ends no run.
    """
    per_version = changes.groupBy(*GOLD_COLUMNS, "version").agg(F.sum(_sign()).alias("_change"))
    in_order = Window.partitionBy(*GOLD_COLUMNS).orderBy("version")
    counted = per_version.withColumn("copies", F.greatest(F.sum("_change").over(in_order), F.lit(0)))
    changed = counted.withColumn("_before", F.lag("copies", 1, 0).over(in_order)).where("copies != _before")
    ended = changed.withColumn("until_version", F.lead("version").over(in_order)).where("copies > 0")
    return ended.select(*GOLD_COLUMNS, "copies", F.col("version").alias("from_version"), "until_version")


def alive_at(rows: DataFrame, version: int) -> DataFrame:
    """The table at ``version``, read from its ``lifetimes`` with a plain filter."""
    ended = F.coalesce(F.col("until_version") <= F.lit(version), F.lit(False))
    return expand(rows.where((F.col("from_version") <= F.lit(version)) & ~ended).select(*GOLD_COLUMNS, "copies"), "copies")


def undoing_changes(changes: DataFrame, version: int) -> DataFrame:
    """Change rows that turn the newest table into the one at ``version`` plus all rows appended since.

    Each row's copies now, at ``version`` and appended since are counted side
    by side, so only rows whose copies differ are written.
    """
    later = F.col("version") > F.lit(version)
    appended = later & (F.col("operation") == "APPEND") & (F.col("change_type") == "insert")
    at_version = F.when(later, F.lit(0)).otherwise(_sign())
    counted = changes.groupBy(*GOLD_COLUMNS).agg(
        F.sum(_sign()).alias("_now"),
        (F.greatest(F.sum(at_version), F.lit(0)) + F.count_if(appended)).alias("_wanted"),
    )
    missing = F.col("_wanted") - F.col("_now")
    # A row removed more often than inserted is absent, as is one with no copies.
    tagged = counted.where((missing != 0) & ((F.col("_wanted") > 0) | (F.col("_now") > 0))).select(
        *GOLD_COLUMNS,
        F.when(missing > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("change_type"),
        F.abs(missing).alias("_copies"),
    )
    return expand(tagged)


def compacted(changes: DataFrame, version: int) -> DataFrame:
    """The change log with everything up to ``version`` folded into that version's rows.

    The folded rows are inserts of ``version`` with the operation and time of
    the newest version up to it that changed rows. Later rows stay as they are.
    """
    meta = [f.name for f in CHANGE_META]
    older = changes.where(F.col("version") <= F.lit(version))
    newest = older.groupBy("version", "operation").agg(F.max("committed_at").alias("committed_at"))
    commit = newest.orderBy(F.desc("version"), F.desc("committed_at")).first()  # none if there is nothing to fold
    known = {"version": version, "change_type": "insert"} | (commit.asDict() | {"version": version} if commit else {})
    types = {f.name: f.dataType for f in CHANGE_META}
    base = snapshot(older).select(*[F.lit(known.get(c)).cast(types[c]).alias(c) for c in meta], *GOLD_COLUMNS)
    return base.unionByName(changes.where(F.col("version") > F.lit(version)).select(*meta, *GOLD_COLUMNS))

"""Deletes and merges on gold, as functions from DataFrames to change rows.

A change row is a gold row with ``change_type``: ``delete`` for a removed
row, ``insert`` for a new one, and ``update_preimage`` / ``update_postimage``
for a row before and after a merge updated it. Committing the rows to a
``ChangeTable`` makes them a version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parse import decimal_value, upload_timestamp
from barlake.schemas import GOLD_COLUMNS

MOVE = "delta_total_percents"


class MergeConflictError(RuntimeError):
    """A target row matched two or more source rows."""


def outlier(limit: float = 2.0, column: str = MOVE) -> Column:
    """True where the move lies beyond plus or minus ``limit``; NaN counts as beyond."""
    return F.abs(F.col(column)) > F.lit(float(limit))


def delete_changes(gold: DataFrame, condition: Column) -> DataFrame:
    """Change rows removing every copy of each row where ``condition`` is true."""
    return gold.where(condition).select(*GOLD_COLUMNS, F.lit("delete").alias("change_type"))


def after_delete(gold: DataFrame, condition: Column) -> DataFrame:
    """The rows a delete keeps: those where ``condition`` is false or NULL."""
    return gold.where(~F.coalesce(condition, F.lit(False)))


def cast_corrections(source: DataFrame) -> DataFrame:
    """Correction rows (all text) cast to gold's types under the merge's rules.

    ``name`` is kept exactly. Other values ignore surrounding spaces; numbers
    are decimal numerals and timestamps ``YYYY-MM-DD`` or
    ``YYYY-MM-DD HH:MM:SS`` in UTC; anything else becomes NULL.
    """
    keep = ["upload_no"] if "upload_no" in source.columns else []
    return source.select(
        *keep,
        F.col("name").cast("string").alias("name"),
        upload_timestamp("timestamp").alias("timestamp"),
        decimal_value("max_range").alias("max_range"),
        decimal_value("volume_sum").alias("volume_sum"),
        decimal_value(MOVE).alias(MOVE),
    )


def bad_value_count(source: DataFrame) -> Column:
    """Per row, how many present values fail the merge's cast rules."""
    checks = [
        (F.col("timestamp").isNotNull() & upload_timestamp("timestamp").isNull()).cast("int"),
        *[
            (F.col(c).isNotNull() & decimal_value(c).isNull()).cast("int")
            for c in ["max_range", "volume_sum", MOVE]
        ],
    ]
    total = checks[0]
    for c in checks[1:]:
        total = total + c
    return total


def shared_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that ``target`` and ``source`` both hold, once each.

    The few source keys narrow the target first, so no task sorts or groups all of the target's keys.
    """
    return target.select(*keys).join(source.select(*keys), keys, "left_semi").distinct()


def conflicting_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur in two or more source rows and in the target.

    Such a key makes a target row match twice. The repeated keys are found
    on the (small) source first; only if there are any is the target probed.
    """
    has_keys = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        has_keys = has_keys & F.col(k).isNotNull()
    repeated = (
        source.where(has_keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") >= 2)
    )
    return repeated.join(shared_keys(target, repeated, keys), keys, "left_semi")


def merge_changes(target: DataFrame, source: DataFrame, keys: list[str] | None = None, check: bool = True) -> DataFrame:
    """Change rows of an upsert of typed ``source`` rows into ``target``.

    Each target row whose keys equal a source row's takes that row's move
    (``update_preimage`` then ``update_postimage``); its other columns stay.
    Each source row that matches no target row is inserted whole. NULL keys
    never match. With ``check``, a key that would match a target row twice
    raises ``MergeConflictError`` before anything is produced.
    """
    keys = list(keys or ["name"])
    if check and not conflicting_keys(target, source, keys).isEmpty():
        raise MergeConflictError("a target row matches two or more source rows")
    src_move = source.select(*keys, F.col(MOVE).alias("_new_move"))
    matched = target.join(src_move, keys, "inner")
    pre = matched.select(*GOLD_COLUMNS, F.lit("update_preimage").alias("change_type"))
    post = matched.select(
        *[F.col("_new_move").alias(MOVE) if c == MOVE else F.col(c) for c in GOLD_COLUMNS],
        F.lit("update_postimage").alias("change_type"),
    )
    inserts = source.join(shared_keys(target, source, keys), keys, "left_anti").select(
        *GOLD_COLUMNS, F.lit("insert").alias("change_type")
    )
    return pre.unionByName(post).unionByName(inserts)


def merged(target: DataFrame, source: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The rows after an upsert that ``conflicting_keys`` has cleared.

    Each target row meets at most one source row, so a left join (the
    source side is small and broadcast at run time) replaces the moves of
    matched rows in place, and unmatched source rows are appended.
    """
    keys = list(keys or ["name"])
    src = source.select(*keys, F.col(MOVE).alias("_new_move"), F.lit(True).alias("_matched"))
    updated = target.join(src, keys, "left").select(
        *[
            F.when(F.col("_matched"), F.col("_new_move")).otherwise(F.col(MOVE)).alias(MOVE) if c == MOVE else F.col(c)
            for c in GOLD_COLUMNS
        ]
    )
    inserts = source.join(shared_keys(target, source, keys), keys, "left_anti").select(*GOLD_COLUMNS)
    return updated.unionByName(inserts)


def apply_changes(gold: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows after ``changes``: gold less removed copies, plus inserted ones."""
    from barlake.operators.versions import expand

    signed = gold.select(*GOLD_COLUMNS, F.lit(1).alias("_s")).unionByName(
        changes.select(
            *GOLD_COLUMNS,
            F.when(F.col("change_type").isin("insert", "update_postimage"), F.lit(1)).otherwise(F.lit(-1)).alias("_s"),
        )
    )
    net = signed.groupBy(*GOLD_COLUMNS).agg(F.sum("_s").alias("_copies")).where(F.col("_copies") > 0)
    return expand(net)


def _keys_present(keys: list[str]) -> Column:
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    return present


def resolve_uploads(target: DataFrame, uploads: DataFrame, keys: list[str] | None = None) -> tuple[list[int], list[int]]:
    """Which uploads (``upload_no``) merge in order and which are rejected.

    An upload is rejected when a key it holds twice is already present: in
    the target, or in an earlier accepted upload (which matched or inserted
    it). Only repeated keys can reject an upload, so the decision loop runs
    on the driver over upload numbers and those few keys, never over rows.
    """
    keys = list(keys or ["name"])
    upload_nos = sorted(r[0] for r in uploads.select("upload_no").distinct().collect())
    keyed = uploads.where(_keys_present(keys))
    repeated = keyed.groupBy("upload_no", *keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    dup_rows = repeated.select("upload_no", *keys).collect()
    if not dup_rows:
        return upload_nos, []
    dup_keys = repeated.select(*keys).distinct()
    in_target = {tuple(r) for r in target.select(*keys).join(dup_keys, keys, "left_semi").distinct().collect()}
    holders: dict[tuple, list[int]] = {}
    for r in keyed.join(dup_keys, keys, "left_semi").select("upload_no", *keys).distinct().collect():
        holders.setdefault(tuple(r[k] for k in keys), []).append(r["upload_no"])
    repeats: dict[int, list[tuple]] = {}
    for r in dup_rows:
        repeats.setdefault(r["upload_no"], []).append(tuple(r[k] for k in keys))
    accepted: list[int] = []
    rejected: list[int] = []
    done: set[int] = set()
    for u in upload_nos:
        clash = any(k in in_target or any(j < u and j in done for j in holders.get(k, [])) for k in repeats.get(u, []))
        if clash:
            rejected.append(u)
        else:
            accepted.append(u)
            done.add(u)
    return accepted, rejected


def sequential_merge(target: DataFrame, uploads: DataFrame, accepted: list[int], keys: list[str] | None = None):
    """Change rows and final rows of merging the ``accepted`` uploads in order, in one pass.

    ``uploads`` holds typed correction rows with ``upload_no``. Returns
    ``(changes, final)``: ``changes`` carries ``upload_no`` and
    ``change_type``; ``final`` is the table after the last upload. A row that
    several uploads update gets one preimage and postimage per upload, each
    preimage holding the move the previous upload set.
    """
    keys = list(keys or ["name"])
    src = uploads.where(F.col("upload_no").isin(accepted))
    keyed = src.where(_keys_present(keys))
    target_keys = target.select(*keys).distinct()
    first = keyed.groupBy(*keys).agg(F.min("upload_no").alias("_first"))
    new_keys = first.join(target_keys, keys, "left_anti")
    # Rows that uploads update: target rows of an uploaded key, and the rows
    # a key's first upload inserted when the target lacked it.
    touched = target.join(first.select(*keys), keys, "left_semi").withColumn("_origin", F.lit(0).cast("long"))
    inserted = (
        keyed.join(new_keys, keys, "inner").where(F.col("upload_no") == F.col("_first")).select(*GOLD_COLUMNS, "upload_no")
    )
    base = touched.select(*GOLD_COLUMNS, "_origin").unionByName(
        inserted.select(*GOLD_COLUMNS, F.col("upload_no").cast("long").alias("_origin"))
    )
    origin = first.join(new_keys.select(*keys, F.lit(True).alias("_new")), keys, "left").select(
        *keys, F.when(F.col("_new"), F.col("_first")).otherwise(F.lit(0)).cast("long").alias("_origin")
    )
    order = Window.partitionBy(*keys).orderBy("upload_no")
    updates = (
        keyed.join(origin, keys, "inner")
        .where(F.col("upload_no") > F.col("_origin"))
        .select(*keys, "upload_no", F.col(MOVE).alias("_move"))
        .withColumn("_step", F.row_number().over(order))
        .withColumn("_prev", F.lag("_move").over(order))
    )
    steps = base.join(updates, keys, "inner")
    value = {c: F.col(c) for c in GOLD_COLUMNS}
    pre = steps.select(
        *[F.when(F.col("_step") == 1, F.col(MOVE)).otherwise(F.col("_prev")).alias(MOVE) if c == MOVE else value[c] for c in GOLD_COLUMNS],
        "upload_no",
        F.lit("update_preimage").alias("change_type"),
    )
    post = steps.select(
        *[F.col("_move").alias(MOVE) if c == MOVE else value[c] for c in GOLD_COLUMNS],
        "upload_no",
        F.lit("update_postimage").alias("change_type"),
    )
    unkeyed = src.where(~_keys_present(keys)).select(*GOLD_COLUMNS, "upload_no")
    inserts = inserted.unionByName(unkeyed).withColumn("change_type", F.lit("insert"))
    changes = pre.unionByName(post).unionByName(inserts)

    last = (
        updates.withColumn("_last", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("upload_no"))))
        .where(F.col("_last") == 1)
        .select(*keys, F.col("_move").alias("_final"), F.lit(True).alias("_updated"))
    )
    updated = base.join(last, keys, "left").select(
        *[F.when(F.col("_updated"), F.col("_final")).otherwise(F.col(MOVE)).alias(MOVE) if c == MOVE else value[c] for c in GOLD_COLUMNS]
    )
    untouched = target.join(first.select(*keys), keys, "left_anti").select(*GOLD_COLUMNS)
    final = untouched.unionByName(updated).unionByName(unkeyed.select(*GOLD_COLUMNS))
    return changes, final

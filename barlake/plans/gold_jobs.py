"""Jobs over the versioned gold table: reads, time travel, deletes and merges.

Each job takes the folder of tables holding ``gold_changes`` (and, for
merges, ``bar_corrections``). Jobs that commit versions start a new gold
table in a fresh folder under the shared checkpoint folder, whose base is
the existing change log: they add versions after its newest one and never
rewrite it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import backfill, mutate, query, trend, versions
from barlake.operators.quality import validate_uploads
from barlake.schemas import GOLD_COLUMNS
from barlake.session import workspace
from barlake.sources.changes import ChangeTable
from barlake.sources.tables import read_table

PROJECT_VERSION = 73


def gold_table(spark: SparkSession, tables_dir: str, writable: str | None = None) -> ChangeTable:
    """The gold table whose log is ``gold_changes``; new versions go to ``writable``."""
    path = writable or workspace(spark, "gold")
    return ChangeTable(spark, path, base=read_table(spark, tables_dir, "gold_changes"))


def gold_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows present at the newest version."""
    return gold_table(spark, tables_dir).current()


def threshold_read(spark: SparkSession, tables_dir: str, t: float = 2.0, show: bool = True) -> DataFrame:
    """Current gold rows whose move is above ``t``: the days a ticker fell more than t%."""
    rows = query.above(gold_latest_state(spark, tables_dir), t)
    if show:
        rows.show(20, truncate=False)
    return rows


def ticker_series(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """The move over time of the chosen tickers in current gold."""
    return query.series(gold_latest_state(spark, tables_dir), names)


def gold_preview(spark: SparkSession, tables_dir: str, n: int = 20, show: bool = True) -> DataFrame:
    """Up to ``n`` rows of current gold; with ``show``, print them and the schema."""
    return query.preview(gold_latest_state(spark, tables_dir), n, show)


def trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's least-squares trend of the move over time, on current gold."""
    return trend.trend(gold_latest_state(spark, tables_dir))


def trend_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's fitted trend value at every observation, on current gold."""
    return trend.trend_points(gold_latest_state(spark, tables_dir))


def visualize_trends(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """The chart data: the chosen tickers' moves with their fitted trend values.

    The fit of a ticker uses only its own rows, so the rows are narrowed to
    the chosen tickers before fitting.
    """
    chosen = gold_latest_state(spark, tables_dir).where(F.col("name").isin(list(names or query.CHART_TICKERS)))
    return trend.trend_points(chosen)


def trend_as_of_version(spark: SparkSession, tables_dir: str, v: int = PROJECT_VERSION) -> DataFrame:
    """Each ticker's trend on gold as it stood at version ``v``."""
    return trend.trend(gold_table(spark, tables_dir).as_of(v))


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version, newest first."""
    return gold_table(spark, tables_dir).history()


def version_lookup(spark: SparkSession, tables_dir: str, v: int = PROJECT_VERSION) -> DataFrame:
    """The history row of version ``v`` (no row if it changed nothing)."""
    return versions.history_row(gold_table(spark, tables_dir).changes(), v)


def read_as_of(spark: SparkSession, tables_dir: str, v: int = PROJECT_VERSION, show: bool = True) -> DataFrame:
    """Gold as it stood at version ``v``; an unknown version fails."""
    table = gold_table(spark, tables_dir)
    rows = table.as_of(v)
    if show:
        versions.history_row(table.changes(), v).show(truncate=False)
    return rows


def threshold_as_of(
    spark: SparkSession, tables_dir: str, v: int = PROJECT_VERSION, t: float = 2.0, show: bool = True
) -> DataFrame:
    """Rows above ``t`` in gold as it stood at version ``v``."""
    table = gold_table(spark, tables_dir)
    rows = query.above(table.as_of(v), t)
    if show:
        table.history().show(truncate=False)
        versions.history_row(table.changes(), v).show(truncate=False)
        rows.show(20, truncate=False)
    return rows


def version_diff(spark: SparkSession, tables_dir: str, v1: int = PROJECT_VERSION, v2: int | None = None) -> DataFrame:
    """Rows added and removed between versions ``v1`` and ``v2`` (default newest)."""
    table = gold_table(spark, tables_dir)
    latest = table.latest_version()
    newer = latest if v2 is None else versions.check_version(v2, latest)
    return versions.diff(table.changes(), versions.check_version(v1, latest), newer)


# ---- mutations ------------------------------------------------------------


def delete_outliers_in(table: ChangeTable, limit: float = 2.0) -> DataFrame:
    """Commit one DELETE version removing every row with ``abs(move) > limit``.

    Returns the table after the delete. Nothing is committed if no row is
    removed.
    """
    before = table.current()
    table.commit(mutate.delete_changes(before, mutate.outlier(limit)), "DELETE")
    return table.current()


def delete_outliers(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Delete moves beyond plus or minus 2% as one DELETE version; return gold after it."""
    after = delete_outliers_in(gold_table(spark, tables_dir))
    if show:
        query.above(after, 1.7).show(20, truncate=False)
    return after


def post_delete_band_read(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """After the outlier delete, the rows above 1.7%: each lies in (1.7, 2]."""
    rows = query.above(delete_outliers(spark, tables_dir, show=False), 1.7)
    if show:
        rows.show(20, truncate=False)
    return rows


def upload(spark: SparkSession, tables_dir: str, u: int) -> DataFrame:
    """Correction upload ``u``, cast to gold's types."""
    rows = read_table(spark, tables_dir, "bar_corrections").where(F.col("upload_no") == F.lit(u))
    return mutate.cast_corrections(rows).drop("upload_no")


def merge_into(table: ChangeTable, source: DataFrame, keys: list[str] | None = None) -> int | None:
    """Commit one MERGE version of typed ``source`` into ``table``; fails on a double match."""
    changes = mutate.merge_changes(table.current(), source, keys)
    return table.commit(changes, "MERGE")


def merge_corrections(spark: SparkSession, tables_dir: str, u: int = 1, show: bool = True) -> DataFrame:
    """Upsert upload ``u`` keyed on the ticker alone; return gold after the merge."""
    table = gold_table(spark, tables_dir)
    merge_into(table, upload(spark, tables_dir, u), ["name"])
    after = table.current()
    if show:
        query.above(after, 2).show(20, truncate=False)
    return after


def merge_corrections_by_day(spark: SparkSession, tables_dir: str, u: int = 1) -> DataFrame:
    """Upsert upload ``u`` keyed on ticker and day; return gold after the merge."""
    table = gold_table(spark, tables_dir)
    merge_into(table, upload(spark, tables_dir, u), ["name", "timestamp"])
    return table.current()


def corrections_validation(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per upload: rows, unparsable values, repeated names gold has, accepted.

    The rows of uploads that would fail to merge are kept in a quarantine
    table (``quarantine_path``, by default a fresh folder in the shared one).
    """
    corrections = read_table(spark, tables_dir, "bar_corrections")
    target = quarantine_path or workspace(spark, "upload_quarantine")
    report_path = f"{target}_report"
    validate_uploads(corrections, gold_latest_state(spark, tables_dir)).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    rejected = report.where(~F.col("accepted")).select("upload_no")
    corrections.join(F.broadcast(rejected), "upload_no", "left_semi").write.parquet(target)
    return report


def merge_late_bars(table: ChangeTable, silver: DataFrame, late: DataFrame, report_path: str) -> DataFrame:
    """Recompute the ticker-days of ``late`` over all of ``silver`` and merge them into ``table`` as one MERGE version.

    Returns one row for each ticker-day, with its old and new metrics, kept in
    ``report_path``. A second run changes nothing and adds no version.
    """
    backfill.recomputed_days(table.current(), silver, late).write.parquet(report_path)
    days = table.spark.read.parquet(report_path)
    table.commit(backfill.replacing_changes(days), "MERGE")
    return days


def undo_gold_edits(spark: SparkSession, tables_dir: str, v: int = PROJECT_VERSION) -> DataFrame:
    """Undo the deletes and merges since version ``v``, as one RESTORE version; rows appended since stay."""
    table = gold_table(spark, tables_dir)
    version = versions.check_version(v, table.latest_version())
    table.commit(versions.undoing_changes(table.changes(), version), "RESTORE")
    return table.current()


def compact_change_log(
    spark: SparkSession, tables_dir: str, v: int = PROJECT_VERSION, path: str | None = None
) -> DataFrame:
    """Write a new change log, at ``path``, in which version ``v`` holds all that gold had then.

    Versions before ``v`` can no longer be read from it; the old log stays.
    """
    table = gold_table(spark, tables_dir)
    version = versions.check_version(v, table.latest_version())
    target = path or workspace(spark, "compacted")
    changes = read_table(spark, tables_dir, "gold_changes")
    versions.compacted(changes, version).write.parquet(target)
    return spark.read.parquet(target)


def gold_row_lifetimes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write a table, at ``path``, of the versions over which each gold row held, so that any past version is a filter."""
    target = path or workspace(spark, "lifetimes")
    versions.lifetimes(read_table(spark, tables_dir, "gold_changes")).write.parquet(target)
    return spark.read.parquet(target)


def trend_revisions(spark: SparkSession, tables_dir: str, lines_path: str | None = None) -> DataFrame:
    """The new trend line of every ticker that a version touched, for every version.

    The newest line of each ticker, with the sums that later versions add to,
    is kept as a table in ``lines_path``.
    """
    target = lines_path or workspace(spark, "trend_lines")
    trend.revised_sums(read_table(spark, tables_dir, "gold_changes")).write.parquet(f"{target}_revisions")
    revisions = spark.read.parquet(f"{target}_revisions")
    trend.newest_sums(revisions).write.parquet(target)
    return trend.lines(revisions)


def _fingerprint(rows: DataFrame) -> tuple:
    """Row count and order-free hash sum of a snapshot."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*GOLD_COLUMNS).cast("decimal(38,0)"))).first())


def gold_maintenance_run(spark: SparkSession, tables_dir: str, u: int = 1, show: bool = True) -> DataFrame:
    """The project's order: delete outliers, read falling days, merge upload ``u``, check.

    Version L+1 is the DELETE and L+2 the MERGE (unless the merge fails, in
    which case gold stays as after the delete). Afterwards version L still
    reads as before; the check raises if it does not.
    """
    table = gold_table(spark, tables_dir)
    base_version = table.latest_version()
    before = _fingerprint(table.current())
    after_delete = delete_outliers_in(table)
    falling = query.above(after_delete, 2)
    if show:
        falling.show(20, truncate=False)
    try:
        merge_into(table, upload(spark, tables_dir, u), ["name"])
    except mutate.MergeConflictError:
        pass
    if show:
        table.history().show(truncate=False)
    if _fingerprint(table.as_of(base_version)) != before:
        raise RuntimeError(f"version {base_version} no longer reads as before")
    return table.current()


def apply_correction_uploads(
    spark: SparkSession, tables_dir: str, rejected_path: str | None = None, show: bool = True
) -> DataFrame:
    """Merge every upload in upload order, each as its own MERGE version.

    An upload that would make a target row match twice is rejected whole and
    recorded (``upload_no``) in ``rejected_path``; later uploads still apply.
    Which uploads are rejected depends only on the keys they repeat, so that
    is settled first; then the change rows of all accepted uploads come from
    one pass over gold and are written in one job, a version per upload.
    """
    table = gold_table(spark, tables_dir)
    base_version = table.latest_version()
    root = table.path + "_state"
    table.current().write.parquet(f"{root}/start")
    target = spark.read.parquet(f"{root}/start")
    uploads = mutate.cast_corrections(read_table(spark, tables_dir, "bar_corrections"))
    accepted, rejected = mutate.resolve_uploads(target, uploads, ["name"])
    changes, final = mutate.sequential_merge(target, uploads, accepted, ["name"])
    version_of = {u: base_version + 1 + i for i, u in enumerate(accepted)}
    mapping = spark.createDataFrame(list(version_of.items()), "upload_no long, version long")
    table.commit_many(changes.join(F.broadcast(mapping), "upload_no"), "MERGE", list(version_of.values()))
    spark.createDataFrame([(u,) for u in rejected], "upload_no long").write.mode("overwrite").parquet(
        rejected_path or f"{root}/rejected"
    )
    if show:
        print(f"rejected uploads: {rejected}")
    return final


def apply_uploads_one_by_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same result as ``apply_correction_uploads``, merging one upload at a time.

    Each merge reads the gold state the previous one wrote; it serves as a
    plain check of the one-pass job.
    """
    table = gold_table(spark, tables_dir)
    root = table.path + "_state"
    corrections = read_table(spark, tables_dir, "bar_corrections")
    # One row per upload: the loop runs over upload numbers, never over data.
    upload_nos = sorted(r[0] for r in corrections.select("upload_no").distinct().collect())
    state_path = f"{root}/start"
    table.current().write.parquet(state_path)
    state = spark.read.parquet(state_path)
    for u in upload_nos:
        source = mutate.cast_corrections(corrections.where(F.col("upload_no") == F.lit(u))).drop("upload_no")
        if not mutate.conflicting_keys(state, source, ["name"]).isEmpty():
            continue
        version = table.commit(mutate.merge_changes(state, source, ["name"], check=False), "MERGE")
        if version is None:
            continue
        state_path = f"{root}/version={version}"
        mutate.merged(state, source, ["name"]).write.parquet(state_path)
        state = spark.read.parquet(state_path)
    return state

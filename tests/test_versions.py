"""Versioned gold: delete, merge, history and reads as of a version."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barlake.operators import mutate, versions
from barlake.operators.versions import UnknownVersionError
from barlake.schemas import GOLD_SCHEMA
from barlake.sources import storage
from barlake.sources.changes import ChangeTable

D15 = dt.datetime(2013, 2, 15)
D14 = dt.datetime(2013, 2, 14)
NAN = float("nan")
GOLD_DDL = "name string, timestamp timestamp, max_range double, volume_sum double, delta_total_percents double"

# Made-up gold rows around the thresholds: exactly 2, beyond 2 either way, NULL and NaN.
GOLD_V0 = [
    ("SWKS", D15, 0.6100006103515625, 2876718.0, 1.8036102171502972),
    ("SWKS", D14, 0.5, 1000.0, -0.5),
    ("EDGE", D15, 1.0, 10.0, 2.0),
    ("DOWN", D15, 1.0, 10.0, 2.5),
    ("UP", D15, 1.0, 10.0, -2.5),
    ("NONE", D15, 1.0, 10.0, None),
    ("BAD", D15, 1.0, 10.0, NAN),
]
UPLOAD = [
    ("NFPK", "2013-02-15 00:00:00", "1.1206103515625", "3875718.0", "3.1"),
    ("SWKS", "2013-02-15 00:00:00", "0.6100006103515625", "2876718.0", "2.80361"),
]


def moves(df) -> dict:
    out = {}
    for r in df.collect():
        out.setdefault((r["name"], r["timestamp"]), []).append(r["delta_total_percents"])
    return out


@pytest.fixture()
def table(spark, scratch):
    t = ChangeTable(spark, f"{scratch}/gold")
    gold = spark.createDataFrame(GOLD_V0, GOLD_SCHEMA)
    assert t.commit(gold.withColumn("change_type", F.lit("insert")), "APPEND") == 0
    return t


def upload_df(spark, rows):
    return mutate.cast_corrections(
        spark.createDataFrame(rows, "name string, timestamp string, max_range string, volume_sum string, delta_total_percents string")
    )


def test_delete_merge_and_history(spark, table):
    before = table.current()
    assert table.commit(mutate.delete_changes(before, mutate.outlier(2)), "DELETE") == 1
    v1 = moves(table.current())
    assert set(v1) == {("SWKS", D15), ("SWKS", D14), ("EDGE", D15), ("NONE", D15)}
    assert table.commit(mutate.merge_changes(table.current(), upload_df(spark, UPLOAD), ["name"]), "MERGE") == 2
    v2 = moves(table.current())
    assert v2[("SWKS", D15)] == [2.80361] and v2[("SWKS", D14)] == [2.80361]
    assert v2[("NFPK", D15)] == [3.1] and v2[("EDGE", D15)] == [2.0] and v2[("NONE", D15)] == [None]
    hist = {r["version"]: (r["operation"], r["rows_inserted"], r["rows_removed"]) for r in table.history().collect()}
    assert hist == {0: ("APPEND", 7, 0), 1: ("DELETE", 0, 3), 2: ("MERGE", 3, 2)}
    # Older versions read as they were.
    v0 = moves(table.as_of(0))
    assert len(v0) == 7 and math.isnan(v0[("BAD", D15)][0])
    assert moves(table.as_of(1)) == v1


def test_merge_by_day_changes_only_that_day(spark, table):
    table.commit(mutate.merge_changes(table.current(), upload_df(spark, UPLOAD), ["name", "timestamp"]), "MERGE")
    got = moves(table.current())
    assert got[("SWKS", D15)] == [2.80361] and got[("SWKS", D14)] == [-0.5]


def test_double_match_fails_and_commits_nothing(spark, table):
    twice = UPLOAD + [("SWKS", "2013-02-14", "1", "1", "9.9")]
    with pytest.raises(mutate.MergeConflictError):
        mutate.merge_changes(table.current(), upload_df(spark, twice), ["name"])
    assert table.latest_version() == 0


def test_unknown_version_fails(table):
    with pytest.raises(UnknownVersionError):
        table.as_of(1)
    with pytest.raises(UnknownVersionError):
        table.as_of(-1)


def test_repeated_rows_and_diff(spark, table):
    row = spark.createDataFrame([GOLD_V0[2], GOLD_V0[2]], GOLD_SCHEMA)
    table.commit(row.withColumn("change_type", F.lit("insert")), "APPEND")
    assert len(moves(table.current())[("EDGE", D15)]) == 3
    table.commit(mutate.delete_changes(table.current(), F.col("name") == "EDGE"), "DELETE")
    assert ("EDGE", D15) not in moves(table.current())
    diff = versions.diff(table.changes(), 1, 2).collect()
    assert len(diff) == 3 and {r["change"] for r in diff} == {"removed"}
    added = versions.diff(table.changes(), 0, 1).collect()
    assert len(added) == 2 and {r["change"] for r in added} == {"added"}


def test_upload_casts(spark):
    rows = [
        ("a ", " 2013-02-15 ", " 1.5 ", "1,5", "abc"),
        ("b", "15/02/2013", "n/a", "-", " -2.25 "),
        ("c", "2013-02-15 10:30:00", ".5", "7.", None),
    ]
    got = {r["name"]: r for r in upload_df(spark, rows).collect()}
    assert got["a "]["timestamp"] == D15 and got["a "]["max_range"] == 1.5 and got["a "]["volume_sum"] is None
    assert got["b"]["timestamp"] is None and got["b"]["max_range"] is None and got["b"]["delta_total_percents"] == -2.25
    assert got["c"]["timestamp"] == dt.datetime(2013, 2, 15, 10, 30) and got["c"]["max_range"] == 0.5


def test_uploads_in_one_pass_equal_one_by_one(spark, data_dir):
    from barlake.plans import gold_jobs
    from barlake.schemas import GOLD_COLUMNS

    for scale in ["sf0.01", "odd"]:
        tables = f"{data_dir}/{scale}"
        one_pass = gold_jobs.apply_correction_uploads(spark, tables).select(*GOLD_COLUMNS)
        stepwise = gold_jobs.apply_uploads_one_by_one(spark, tables).select(*GOLD_COLUMNS)
        assert one_pass.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(one_pass).count() == 0


def test_uploads_commit_one_version_each_and_skip_rejected(spark, scratch):
    from barlake.operators.mutate import resolve_uploads, sequential_merge

    t = ChangeTable(spark, f"{scratch}/gold")
    t.commit(spark.createDataFrame(GOLD_V0, GOLD_SCHEMA).withColumn("change_type", F.lit("insert")), "APPEND")
    # Made-up uploads: 1 inserts NEW twice, 2 repeats SWKS (rejected), 3 updates NEW and SWKS.
    rows = [
        (1, "NEW", "2013-02-15", "1", "1", "0.5"),
        (1, "NEW", "2013-02-14", "1", "1", "0.7"),
        (2, "SWKS", "2013-02-15", "1", "1", "9"),
        (2, "SWKS", "2013-02-14", "1", "1", "9"),
        (3, "NEW", "2013-02-15", "1", "1", "3.5"),
        (3, "SWKS", "2013-02-15", "1", "1", "4.5"),
        (3, None, "2013-02-15", "1", "1", "1"),
    ]
    uploads = mutate.cast_corrections(
        spark.createDataFrame(rows, "upload_no long, name string, timestamp string, max_range string, volume_sum string, delta_total_percents string")
    )
    accepted, rejected = resolve_uploads(t.current(), uploads)
    assert accepted == [1, 3] and rejected == [2]
    changes, final = sequential_merge(t.current(), uploads, accepted)
    got = moves(final)
    assert got[("NEW", D15)] == [3.5] and got[("NEW", D14)] == [3.5]
    assert got[("SWKS", D15)] == [4.5] and got[("SWKS", D14)] == [4.5] and got[(None, D15)] == [1.0]
    kinds = sorted((r["upload_no"], r["change_type"]) for r in changes.collect())
    assert kinds.count((1, "insert")) == 2 and kinds.count((3, "update_preimage")) == 4
    mapping = spark.createDataFrame([(1, 1), (3, 2)], "upload_no long, version long")
    assert t.commit_many(changes.join(mapping, "upload_no"), "MERGE", [1, 2]) == [1, 2]
    def shown(m):
        return {k: sorted(repr(x) for x in v) for k, v in m.items()}

    assert shown(moves(t.current())) == shown(got)
    hist = {r["version"]: (r["operation"], r["rows_inserted"], r["rows_removed"]) for r in t.history().collect()}
    assert hist[1] == ("MERGE", 2, 0) and hist[2] == ("MERGE", 5, 4)


def test_validation_quarantines_rejected_uploads(spark, data_dir, scratch):
    from barlake.plans import gold_jobs

    tables = f"{data_dir}/odd"
    report = gold_jobs.corrections_validation(spark, tables, quarantine_path=f"{scratch}/q")
    rejected = sorted(r[0] for r in report.where("NOT accepted").select("upload_no").collect())
    assert rejected  # the odd copy holds uploads that repeat a gold ticker
    held = spark.read.parquet(f"{scratch}/q")
    assert sorted(r[0] for r in held.select("upload_no").distinct().collect()) == rejected
    source = spark.read.parquet(f"{tables}/bar_corrections.parquet").where(F.col("upload_no").isin(rejected))
    assert held.count() == source.count()


def test_a_retried_commit_of_many_versions_gives_each_row_once(spark, scratch):
    path = f"{scratch}/gold"
    rows = spark.createDataFrame([(0, "A", D15, 1.0, 1.0, 1.0), (1, "B", D15, 1.0, 1.0, 1.0)], f"version long, {GOLD_DDL}")
    rows = rows.withColumn("change_type", F.lit("insert"))
    # An attempt that stopped before its versions were marked as finished.
    ChangeTable(spark, path).commit_many(rows, "MERGE", [0, 1])
    for v in (0, 1):
        storage.remove_own(spark, f"{path}/version={v}/_SUCCESS")
    assert ChangeTable(spark, path).changes().count() == 0
    table = ChangeTable(spark, path)
    table.commit_many(rows, "MERGE", [0, 1])
    assert sorted(r["name"] for r in table.current().collect()) == ["A", "B"]
    assert table.history().count() == 2


def test_finished_versions_are_not_overwritten(spark, table):
    other = ChangeTable(spark, table.path)
    more = spark.createDataFrame(GOLD_V0[:1], GOLD_SCHEMA).withColumn("change_type", F.lit("insert"))
    assert other.latest_version() == 0 and table.commit(more, "APPEND") == 1
    with pytest.raises(RuntimeError, match="another writer"):
        other.commit(more, "APPEND")
    assert table.current().count() == len(GOLD_V0) + 1


def test_lifetimes_read_as_every_version(spark):
    row, other = ("SWKS", D15, NAN, None, 1.5), ("EDGE", None, 1.0, 10.0, 2.0)
    log = [(0, "insert", row), (0, "insert", row), (0, "insert", other), (1, "delete", row), (2, "delete", other), (2, "insert", other)]
    log += [(3, "update_preimage", row), (3, "update_postimage", other), (5, "insert", row), (6, "delete", other), (6, "delete", other)]
    changes = spark.createDataFrame([(v, kind, *r) for v, kind, r in log], f"version long, change_type string, {GOLD_DDL}")
    found = versions.lifetimes(changes)
    runs = {(r.name, r.copies, r.from_version, r.until_version) for r in found.collect()}
    assert runs == {("SWKS", 2, 0, 1), ("SWKS", 1, 1, 3), ("SWKS", 1, 5, None), ("EDGE", 1, 0, 3), ("EDGE", 2, 3, 6)}
    for version in range(7):
        names = [sorted(r.name for r in t.collect()) for t in (versions.alive_at(found, version), versions.snapshot(changes, version))]
        assert names[0] == names[1]


def test_versions_are_written_side_by_side_without_a_sort(spark, scratch, monkeypatch):
    key, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def watched(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(key)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(key)
    rows = spark.range(0, 400, 1, 2).selectExpr(
        "id % 40 AS version", "'insert' AS change_type", "string(id) AS name", "timestamp '2013-02-15' AS timestamp",
        "1D AS max_range", "1D AS volume_sum", "1D AS delta_total_percents",
    )
    table = ChangeTable(spark, f"{scratch}/gold")
    table.commit_many(rows, "MERGE", list(range(40)))
    assert seen[0] >= 40 and spark.conf.get(key) == before
    assert [r["rows_inserted"] for r in table.history().collect()] == [10] * 40

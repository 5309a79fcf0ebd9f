"""Tables that gain columns: older rows read the new columns as NULL."""

from __future__ import annotations

from barlake.sources.tables import align_to, read_evolving


def test_added_columns_read_as_null(spark, scratch):
    old = spark.createDataFrame([("A", 1.0)], "name string, volume_sum double")
    new = spark.createDataFrame([("B", 2.0, "x")], "name string, volume_sum double, note string")
    old.write.parquet(f"{scratch}/t/part=1")
    new.write.parquet(f"{scratch}/t/part=2")
    rows = {r["name"]: r for r in read_evolving(spark, f"{scratch}/t").collect()}
    assert rows["A"]["note"] is None and rows["B"]["note"] == "x"


def test_align_to_keeps_target_columns_first(spark):
    target = spark.createDataFrame([("A", 1.0)], "name string, volume_sum double")
    extra = spark.createDataFrame([("x", "B")], "note string, name string")
    out = align_to(extra, target)
    assert out.columns == ["name", "volume_sum", "note"]
    assert out.first()["volume_sum"] is None

"""Stored datasets: replace on write, catalog publication and reading back."""

from __future__ import annotations

from rowgate.sources.tables import Warehouse


def test_write_replaces_rows_and_schema(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "t")
    wh.write(spark.createDataFrame([(3,)], "k int"), "t")
    assert [tuple(r) for r in wh.read("t").collect()] == [(3,)]
    assert wh.exists("t") and not wh.exists("missing")


def test_catalog_publication_replaces_rows_and_schema(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, database="quality_lake")
    wh.write(spark.createDataFrame([(1, "a")], "k int, v string"), "gold_example")
    wh.write(spark.createDataFrame([(2, "b", 3.5)], "k int, v string, x double"), "gold_example")
    table = spark.table("quality_lake.gold_example")
    assert table.columns == ["k", "v", "x"]
    assert [tuple(r) for r in table.collect()] == [(2, "b", 3.5)]
    assert [tuple(r) for r in wh.read("gold_example").collect()] == [(2, "b", 3.5)]


def test_dynamic_overwrite_replaces_only_written_partitions(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write(spark.createDataFrame([("r1", 1), ("r2", 2)], "run string, n int"), "h", partition_by=["run"], dynamic=True)
    wh.write(spark.createDataFrame([("r2", 5)], "run string, n int"), "h", partition_by=["run"], dynamic=True)
    assert sorted(tuple(r) for r in wh.read("h").select("run", "n").collect()) == [("r1", 1), ("r2", 5)]

"""Stored tables of a run, changed afterwards: published, erased from, and added to."""

from __future__ import annotations

import pytest

from comparison import normalize
from rowgate.jobs.order_gate import bronze_from_feed
from rowgate.jobs.staged import publish_run_to_catalog
from rowgate.plans import amendments as A
from rowgate.plans import stages as S
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse

CUSTOMER = "CU-00077777"


@pytest.fixture()
def run(spark, odd_tables, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    S.run_staged(wh, "all", lambda: bronze_from_feed(spark, odd_tables), P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)
    return wh


def test_published_tables_replace_earlier_ones(spark, odd_tables):
    spark.sql("CREATE SCHEMA IF NOT EXISTS published_orders")
    spark.createDataFrame([(1,)], "other int").write.mode("overwrite").saveAsTable("published_orders.gold_revenue_by_region")
    spark.createDataFrame([(1,)], "kept int").write.mode("overwrite").saveAsTable("published_orders.own_table")
    found = publish_run_to_catalog(spark, odd_tables, "published_orders").collect()
    again = publish_run_to_catalog(spark, odd_tables, "published_orders").collect()
    assert normalize(found) == normalize(again)
    assert {r.table_name for r in found} == set(P.STAGE_TABLES)
    region = spark.table("published_orders.gold_revenue_by_region")
    assert region.columns == ["region", "order_count", "units_sold", "gross_revenue"]
    assert {r.row_count for r in found if r.table_name == "gold_revenue_by_region"} == {region.count()}
    assert ("silver_orders", "order_ts", "timestamp") in {tuple(r)[:3] for r in found}
    assert spark.table("published_orders.own_table").columns == ["kept"]


def test_erasing_leaves_no_row_and_can_be_repeated(run):
    others = normalize(run.read(P.SILVER).filter(f"customer_id is null or customer_id <> '{CUSTOMER}'").collect())
    first = {r.table_name: r for r in A.erase_customers(run, [CUSTOMER], P.DEFAULT_RUN_ID).collect()}
    assert first[P.BRONZE].rows_before > first[P.BRONZE].rows_after
    for name in [*A.CUSTOMER_TABLES, *[f"_next/{table}" for table in A.CUSTOMER_TABLES]]:
        assert not run.exists(name) or run.read(name).filter(f"customer_id = '{CUSTOMER}'").count() == 0
    assert normalize(run.read(P.SILVER).collect()) == others
    again = A.erase_customers(run, [CUSTOMER, "nobody"], P.DEFAULT_RUN_ID).collect()
    assert all(r.rows_before == r.rows_after == first[r.table_name].rows_after for r in again)


def test_a_rewrite_that_stopped_is_finished(spark, scratch_dir):
    class Stopped(Exception):
        pass

    class StoppingWarehouse(Warehouse):
        def write(self, df, name, **options):
            if name == "t" and self.exists("t"):
                raise Stopped
            super().write(df, name, **options)

    wh = StoppingWarehouse(spark, scratch_dir)
    wh.write(spark.range(10).toDF("n"), "t")
    with pytest.raises(Stopped):
        wh.rewrite("t", lambda rows: rows.filter("n < 3"))
    after = Warehouse(spark, scratch_dir)
    after.finish_rewrite("t")
    assert sorted(r.n for r in after.read("t").collect()) == [0, 1, 2]
    after.rewrite("t", lambda rows: rows.filter("n < 2"))
    assert sorted(r.n for r in after.read("t").collect()) == [0, 1]


def test_rewritten_rows_are_written_once(spark, scratch_dir):
    written = []

    class CountingWarehouse(Warehouse):
        def write(self, df, name, **options):
            written.append((name, df.count()))
            super().write(df, name, **options)

    wh = CountingWarehouse(spark, scratch_dir)
    wh.write(spark.range(1000).toDF("n"), "t")
    written.clear()
    wh.rewrite("t", lambda rows: rows.filter("n >= 100"))
    assert sum(count for name, count in written if not name.startswith("_rewrites/")) == 900
    assert wh.read("t").agg({"n": "min"}).first()[0] == 100 and wh.read("t").count() == 900
    assert not wh.exists("_next/t")


def test_files_that_a_stopped_rewrite_left_are_moved(spark, scratch_dir):
    class Stopped(Exception):
        pass

    class StoppingWarehouse(Warehouse):
        def _move_files(self, source, target):
            raise Stopped

    wh = StoppingWarehouse(spark, scratch_dir)
    wh.write(spark.range(10).toDF("n"), "t")
    with pytest.raises(Stopped):
        wh.rewrite("t", lambda rows: rows.filter("n < 3"))
    after = Warehouse(spark, scratch_dir)
    after.rewrite("t", lambda rows: rows.filter("n > 0"))
    assert sorted(r.n for r in after.read("t").collect()) == [1, 2]
    with pytest.raises(Stopped):
        wh.rewrite("t", lambda rows: rows.filter("n > 1"))
    after.write(spark.range(5).toDF("n"), "t")
    after.finish_rewrite("t")
    assert sorted(r.n for r in after.read("t").collect()) == [0, 1, 2, 3, 4]


def test_recovered_orders_are_added_once(run):
    passed = run.read(P.PASSED).count()
    found = normalize(A.resolve_duplicates(run, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS).collect())
    tables = [normalize(run.read(name).collect()) for name in P.STAGE_TABLES]
    recovered = sum(count for row, count in found.items() if "PASS" in row)
    assert run.read(P.PASSED).count() == passed + recovered > passed
    assert run.read(P.PASSED).select(P.KEY).distinct().count() == passed + recovered
    assert run.read(P.QUARANTINE).filter("quality_status = 'PASS'").count() == 0
    assert normalize(A.resolve_duplicates(run, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS).collect()) == found
    assert [normalize(run.read(name).collect()) for name in P.STAGE_TABLES] == tables

"""Batch-incremental jobs end where a full rebuild over all rows ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowgate.contract import Contract
from rowgate.functions.text import is_blank_spaces
from rowgate.jobs import gold, incremental
from rowgate.operators.conform import conform_columns
from rowgate.plans.incremental import IncrementalDaily, batch_filter, landing_spans, latest_version
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse


def _as_text(rows):
    return sorted(str(tuple(r)) for r in rows)


def test_incremental_daily_volume_equals_full_rebuild(spark, small_tables):
    got = incremental.incremental_daily_volume(spark, small_tables).collect()
    assert _as_text(got) == _as_text(gold.daily_order_volume(spark, small_tables).collect())


def test_append_bronze_holds_each_row_once(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/order_feed.parquet")
    got = {r["landing_date"]: (r["files"], r["rows"]) for r in incremental.append_bronze_batches(spark, small_tables).collect()}
    expected = {
        r[0]: (r[1], r[2])
        for r in feed.groupBy(F.to_date(F.col("landed_at")))
        .agg(F.count_distinct("source_file"), F.count(F.lit(1)))
        .collect()
    }
    assert got == expected


def test_upsert_in_batches_equals_one_merge(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/order_feed.parquet").filter(~is_blank_spaces(F.col("order_id")))
    once = latest_version(feed, "order_id", ["landed_at", "source_file", "line_no"])
    batched = incremental.upsert_current_orders(spark, small_tables)
    assert _as_text(batched.select(*once.columns).collect()) == _as_text(once.collect())
    assert batched.agg(F.sum("versions")).first()[0] == feed.count()


def test_metrics_history_has_one_run_per_landing_day(spark, small_tables):
    history = incremental.metrics_history_by_batch(spark, small_tables)
    feed = spark.read.parquet(f"{small_tables}/order_feed.parquet")
    days = feed.select(F.date_format(F.to_date("landed_at"), "yyyyMMdd")).distinct().count()
    runs = history.filter(F.col("check_type") == "row_quality")
    assert runs.count() == days
    assert runs.agg(F.sum("records_checked")).first()[0] == feed.count()
    april = history.filter((F.col("check_type") == "schema_extra_column") & (F.col("pipeline_run_id") >= "20260401"))
    march = history.filter((F.col("check_type") == "schema_extra_column") & (F.col("pipeline_run_id") < "20260401"))
    assert april.count() > 0 and march.count() == 0


def test_a_backlog_is_caught_up_in_few_spans_that_hold_every_row_once(spark):
    # Made-up landings: 40 dates, with as many rows on the tenth as on all others together.
    hours = spark.range(40 * 24).unionAll(spark.range(9 * 24, 10 * 24).crossJoin(spark.range(39).toDF("again")).select("id"))
    feed = hours.select(F.timestamp_seconds(F.col("id") * 3600 + 1_767_225_600).alias("landed_at"))
    spans = landing_spans(feed, 4)
    assert 2 <= len(spans) <= 4
    assert all(first <= last for first, last in spans) and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert sum(feed.filter(batch_filter(*span)).count() for span in spans) == feed.count()
    assert landing_spans(feed.limit(0), 4) == []


def test_the_daily_table_is_stored_after_each_landing_date_of_a_batch(spark, scratch_dir):
    # Made-up orders: "a" is sent again on the third date, and "c" has a NaN price until it is sent again.
    def row(id, customer, day, price):
        return id, customer, "2026-01-01T10:00:00Z", "EU", "p", 1, price, 0.0, "PAID", "f", f"2026-01-0{day} 12:00:00"

    names = "order_id string, customer_id string, order_ts string, region string, product_id string, quantity long, unit_price double"
    landed = [row("a", "x", 1, 1.5), row("b", "x", 1, 2.25), row("c", "y", 2, float("nan")), row("a", "x", 3, 1.0), row("c", "y", 3, 1.0), row("b", "x", 4, 9.0)]
    feed = spark.createDataFrame(landed, f"{names}, discount_amount double, status string, source_file string, at string")
    feed = feed.withColumn("landed_at", F.col("at").cast("timestamp")).drop("at")
    expected = [(1, 2, 3.75, 1), (2, 3, float("nan"), 2), (3, 1, 2.25, 1)]
    for n, batches in enumerate([[(1, 4)], [(1, 2), (3, 4)], [(1, 1), (2, 2), (3, 3), (4, 4)]]):
        wh = Warehouse(spark, f"{scratch_dir}/{n}")
        conform = lambda rows: conform_columns(P.add_lineage(rows, P.DEFAULT_RUN_TS), Contract(P.ORDER_CONTRACT.fields, ("landed_at",)))
        state = IncrementalDaily(wh, conform, P.tag)
        for first, last in batches:
            table = state.add_batch(feed.filter(F.dayofmonth("landed_at").between(first, last)))
        assert table.count() == 0
        stored = wh.read("daily_after").select(F.dayofmonth("landing_date"), "order_count", "gross_revenue", "active_customers")
        assert _as_text(stored.collect()) == _as_text(expected)

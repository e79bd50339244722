"""Jobs of the order gate over the landed order feed: silver, tags, split, drift and metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators import gate, metrics
from rowgate.plans.stages import schema_checks_for
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse, job_root, read_input

FEED = "order_feed"


def bronze_from_feed(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = P.DEFAULT_RUN_TS) -> DataFrame:
    """The order feed with bronze lineage columns; every row and column unchanged."""
    return P.add_lineage(read_input(spark, tables_dir, FEED), run_ts)


def silver_from_feed(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = P.DEFAULT_RUN_TS) -> DataFrame:
    return P.standardize(bronze_from_feed(spark, tables_dir, run_ts))


def tagged_from_feed(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = P.DEFAULT_RUN_TS) -> DataFrame:
    return P.tag(silver_from_feed(spark, tables_dir, run_ts))


def _warehouse(spark: SparkSession, job: str, tables_dir: str) -> Warehouse:
    return Warehouse(spark, job_root(spark, job, tables_dir))


def standardize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders: the typed contract, normalized case, default discount and duplicate flags."""
    return silver_from_feed(spark, tables_dir)


def reason_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver order with its reason codes, PASS/FAIL status and net amount."""
    return tagged_from_feed(spark, tables_dir)


def passed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return the orders that break no rule."""
    wh = _warehouse(spark, "passed_orders", tables_dir)
    wh.write(gate.passed_rows(tagged_from_feed(spark, tables_dir)), P.PASSED)
    return wh.read(P.PASSED)


def quarantine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return every failing order with its codes, run id and quarantine time."""
    wh = _warehouse(spark, "quarantine_orders", tables_dir)
    tagged = tagged_from_feed(spark, tables_dir)
    wh.write(gate.quarantine_rows(tagged, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS), P.QUARANTINE)
    return wh.read(P.QUARANTINE)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return the raw and typed schema checks of the order feed."""
    bronze = read_input(spark, tables_dir, FEED)
    silver = P.standardize(P.add_lineage(bronze, P.DEFAULT_RUN_TS))
    wh = _warehouse(spark, "schema_drift_report", tables_dir)
    wh.write(schema_checks_for(bronze, silver, P.DEFAULT_RUN_TS), P.SCHEMA_CHECKS)
    return wh.read(P.SCHEMA_CHECKS)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.failure_counts(tagged_from_feed(spark, tables_dir), P.ORDER_CODES)


def metrics_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's one ``row_quality`` metric row."""
    return metrics.run_metric(_counts(spark, tables_dir), P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)


def metrics_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metric row per reason code that fired."""
    return metrics.reason_metrics(
        _counts(spark, tables_dir), P.ORDER_CODES, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS
    )


def metrics_by_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metric row per schema check type and status."""
    bronze = read_input(spark, tables_dir, FEED)
    silver = P.standardize(P.add_lineage(bronze, P.DEFAULT_RUN_TS))
    checks = schema_checks_for(bronze, silver, P.DEFAULT_RUN_TS)
    counts = gate.failure_counts(P.tag(silver), P.ORDER_CODES)
    return metrics.schema_metrics(checks, counts, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)


def quality_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return the run, reason and schema metric rows of one run."""
    bronze = read_input(spark, tables_dir, FEED)
    silver = P.standardize(P.add_lineage(bronze, P.DEFAULT_RUN_TS))
    checks = schema_checks_for(bronze, silver, P.DEFAULT_RUN_TS)
    summary = metrics.metrics_summary(P.tag(silver), P.ORDER_CODES, checks, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)
    wh = _warehouse(spark, "quality_metrics_summary", tables_dir)
    wh.write(summary, P.METRICS)
    return wh.read(P.METRICS)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row accounting for every row: checked = passed + quarantined, gold counts = passed.

    The tagged rows are stored once so that every count comes from the same
    materialized input; the gold sums are computed from the stored passed rows.
    """
    from rowgate.operators.aggregates import daily_volume, revenue_by_dimension

    wh = _warehouse(spark, "reconcile_counts", tables_dir)
    wh.write(tagged_from_feed(spark, tables_dir), "tagged_orders")
    tagged = wh.read("tagged_orders")
    passed = gate.passed_rows(tagged)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("quality_status") == gate.PASS).alias("passed_rows"),
        F.count_if(F.col("quality_status") == gate.FAIL).alias("quarantined_rows"),
    )
    daily = daily_volume(passed).agg(F.sum("order_count").cast("long").alias("daily_orders"))
    region = revenue_by_dimension(passed).agg(F.sum("order_count").cast("long").alias("region_orders"))
    return (
        counts.crossJoin(daily)
        .crossJoin(region)
        .select(
            F.col("total_rows").cast("long"),
            F.col("passed_rows").cast("long"),
            F.col("quarantined_rows").cast("long"),
            F.coalesce("daily_orders", F.lit(0)).cast("long").alias("daily_orders"),
            F.coalesce("region_orders", F.lit(0)).cast("long").alias("region_orders"),
            (F.col("total_rows") == F.col("passed_rows") + F.col("quarantined_rows")).alias("rows_balanced"),
            (
                (F.coalesce("daily_orders", F.lit(0)) == F.col("passed_rows"))
                & (F.coalesce("region_orders", F.lit(0)) == F.col("passed_rows"))
            ).alias("gold_balanced"),
        )
    )

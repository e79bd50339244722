"""Jobs of the staged order flow over the landed order feed, and the SQL reports over its tables.

All stage jobs share one warehouse per input folder.  A stage job runs all
stages before its own too, so what it returns follows the input as it is now.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowgate.jobs.order_gate import bronze_from_feed
from rowgate.plans import stages as S
from rowgate.plans.amendments import erase_customers, resolve_duplicates
from rowgate.plans.reports import run_report
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse, job_root


def staged_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, job_root(spark, "staged_run", tables_dir))


def _source(spark: SparkSession, tables_dir: str, run_ts: dt.datetime):
    return lambda: bronze_from_feed(spark, tables_dir, run_ts)


def _run_stage_after_upstream(spark: SparkSession, tables_dir: str, stage: str) -> Warehouse:
    wh = staged_warehouse(spark, tables_dir)
    source = _source(spark, tables_dir, P.DEFAULT_RUN_TS)
    for name in S.STAGES[: S.STAGES.index(stage) + 1]:
        S.run_stage(wh, name, source, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)
    return wh


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stage: store the order feed with lineage columns, replacing rows and schema."""
    return _run_stage_after_upstream(spark, tables_dir, "bronze").read(P.BRONZE)


def silver_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stage: standardize stored bronze; store silver and the schema checks."""
    return _run_stage_after_upstream(spark, tables_dir, "silver").read(P.SILVER)


def quality_gate_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality stage: tag stored silver; store passed, quarantined rows and the metrics summary."""
    return _run_stage_after_upstream(spark, tables_dir, "quality").read(P.METRICS)


def gold_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold stage: store daily volume and revenue by region from the stored passed rows."""
    return _run_stage_after_upstream(spark, tables_dir, "gold").read(P.GOLD_DAILY)


def staged_run_all(
    spark: SparkSession,
    tables_dir: str,
    stage: str = "all",
    run_id: str = P.DEFAULT_RUN_ID,
    run_ts: dt.datetime = P.DEFAULT_RUN_TS,
) -> DataFrame:
    """Run the named stage (or all four in order) and return the row count of every stored table."""
    wh = staged_warehouse(spark, tables_dir)
    S.run_staged(wh, stage, _source(spark, tables_dir, run_ts), run_id, run_ts)
    return S.table_counts(wh)


def _reported(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return run_report(_run_stage_after_upstream(spark, tables_dir, "gold"), name)


def report_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL report: stored region revenue, highest revenue first."""
    return _reported(spark, tables_dir, "report_regions")


def report_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL report: the stored daily series, oldest date first."""
    return _reported(spark, tables_dir, "report_daily")


def report_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL report: stored metric rows, newest metric date first, then by check type."""
    return _reported(spark, tables_dir, "report_quality_trend")


def publish_run_to_catalog(
    spark: SparkSession,
    tables_dir: str,
    schema_name: str = "order_quality",
    run_id: str = P.DEFAULT_RUN_ID,
    run_ts: dt.datetime = P.DEFAULT_RUN_TS,
) -> DataFrame:
    """Run all stages and publish their tables under ``schema_name``; every published column with its table's rows.

    A table of the same name is replaced, columns included; other tables of the
    schema stay.
    """
    wh = Warehouse(spark, job_root(spark, f"published_{schema_name}", tables_dir), database=schema_name)
    S.run_staged(wh, "all", _source(spark, tables_dir, run_ts), run_id, run_ts)
    return S.published_columns(spark, schema_name)


def erase_customer_orders(spark: SparkSession, tables_dir: str, customer_ids: Sequence[str] = ("CU-00077777",)) -> DataFrame:
    """Run all stages, then erase the customers from the stored tables; row counts before and after."""
    wh = Warehouse(spark, job_root(spark, "erase_customer_orders", tables_dir))
    S.run_staged(wh, "all", _source(spark, tables_dir, P.DEFAULT_RUN_TS), P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)
    return erase_customers(wh, customer_ids, P.DEFAULT_RUN_ID)


def resolve_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages, then let the latest version of every order that was sent repeatedly stand for it if it is good."""
    wh = Warehouse(spark, job_root(spark, "resolve_duplicate_orders", tables_dir))
    S.run_staged(wh, "all", _source(spark, tables_dir, P.DEFAULT_RUN_TS), P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)
    return resolve_duplicates(wh, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)

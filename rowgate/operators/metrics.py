"""Quality metrics: run, reason and schema rows in one trendable table.

Totals come from one global aggregate over the tagged rows (one partial row per
task, nothing shuffled) and reach the schema rows through a cross join with
that single row, which Spark broadcasts.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.timestamps import utc_date
from rowgate.operators.gate import code_rows, failure_counts, pass_rate_column

METRIC_COLUMNS = [
    "pipeline_run_id",
    "check_type",
    "status",
    "records_checked",
    "failure_count",
    "pass_rate",
    "details",
    "metric_date",
    "created_at",
]

RUN_DETAILS = "Record-level gates before Gold"
REASON_DETAILS = "Failure count by reason code"
SCHEMA_DETAILS = "Schema contract checks"


def _stamp(df: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    ts = F.lit(run_ts).cast("timestamp")
    return df.withColumns(
        {
            "pipeline_run_id": F.lit(run_id).cast("string"),
            "metric_date": utc_date(ts),
            "created_at": ts,
        }
    ).select(*METRIC_COLUMNS)


def run_metric(counts: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """The ``row_quality`` row: PASS only if nothing failed, with the unrounded pass rate."""
    return _stamp(
        counts.select(
            F.lit("row_quality").alias("check_type"),
            F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            F.col("records_checked").cast("long").alias("records_checked"),
            F.col("failed_rows").cast("long").alias("failure_count"),
            pass_rate_column(F.col("records_checked"), F.col("failed_rows")).alias("pass_rate"),
            F.lit(RUN_DETAILS).alias("details"),
        ),
        run_id,
        run_ts,
    )


def reason_metrics(
    counts: DataFrame, codes: Sequence[str], run_id: str, run_ts: dt.datetime
) -> DataFrame:
    """One FAIL row per code carried by a failed row, with the run-wide pass rate."""
    return _stamp(
        code_rows(counts, codes).select(
            "check_type",
            F.lit("FAIL").alias("status"),
            F.col("records_checked").cast("long").alias("records_checked"),
            F.col("failure_count").cast("long").alias("failure_count"),
            pass_rate_column(F.col("records_checked"), F.col("failed_rows")).alias("pass_rate"),
            F.lit(REASON_DETAILS).alias("details"),
        ),
        run_id,
        run_ts,
    )


def schema_metrics(
    schema_checks: DataFrame, counts: DataFrame, run_id: str, run_ts: dt.datetime
) -> DataFrame:
    """One row per (check type, status) of the schema checks.

    ``failure_count`` counts the checks with that pair whatever their status, so
    a PASS row counts passing checks; pass rate is 1.0 for PASS, else 0.0.
    """
    grouped = schema_checks.groupBy("check_type", "status").agg(
        F.count(F.lit(1)).alias("failure_count")
    )
    total = counts.select(F.col("records_checked").cast("long").alias("records_checked"))
    return _stamp(
        grouped.crossJoin(F.broadcast(total)).select(
            "check_type",
            "status",
            "records_checked",
            F.col("failure_count").cast("long").alias("failure_count"),
            F.when(F.col("status") == "PASS", F.lit(1.0)).otherwise(F.lit(0.0)).alias("pass_rate"),
            F.lit(SCHEMA_DETAILS).alias("details"),
        ),
        run_id,
        run_ts,
    )


def metrics_summary(
    tagged: DataFrame,
    codes: Sequence[str],
    schema_checks: DataFrame,
    run_id: str,
    run_ts: dt.datetime,
) -> DataFrame:
    """Stack the run row, the reason rows and the schema rows, keeping every row.

    The counts, a single row, are computed here and now, since Spark would
    otherwise read all tagged rows once for each of the three parts.
    """
    counts = failure_counts(tagged, codes)
    counts = counts.sparkSession.createDataFrame(counts.collect(), counts.schema)
    return (
        run_metric(counts, run_id, run_ts)
        .unionByName(reason_metrics(counts, codes, run_id, run_ts))
        .unionByName(schema_metrics(schema_checks, counts, run_id, run_ts))
    )

"""The quality gate: tag rows with the rules they break, then split them.

All rules are evaluated on every row with no short-circuit, inside one
projection, so the whole gate stays in one whole-stage-codegen span and adds
no shuffle.  The split into passed and quarantined rows is two filters over
the same tagged rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.rules import Rule

PASS = "PASS"
FAIL = "FAIL"


def reason_codes_column(rules: Sequence[Rule]) -> Column:
    """Array of the codes whose violation is TRUE, in rule order; empty (never NULL) for a clean row."""
    return F.array_compact(F.array(*[F.when(r.violation, F.lit(r.code)) for r in rules]))


def tag_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    derived: dict[str, Column] | None = None,
    codes_column: str = "reason_codes",
    status_column: str = "quality_status",
) -> DataFrame:
    """Append reason codes, PASS/FAIL status and any derived columns (such as an amount)."""
    # The status is decided from the predicates themselves rather than from the
    # size of the code array, so the array is built once per row.
    broken = F.lit(False)
    for r in rules:
        broken = broken | F.coalesce(r.violation, F.lit(False))
    tagged = df.withColumns(
        {
            codes_column: reason_codes_column(rules),
            status_column: F.when(broken, F.lit(FAIL)).otherwise(F.lit(PASS)),
        }
    )
    for name, expr in (derived or {}).items():
        tagged = tagged.withColumn(name, expr)
    return tagged


def passed_rows(tagged: DataFrame, status_column: str = "quality_status") -> DataFrame:
    """Rows that broke no rule, with all their columns."""
    return tagged.filter(F.col(status_column) == F.lit(PASS))


def quarantine_rows(
    tagged: DataFrame,
    run_id: str,
    run_ts: dt.datetime,
    status_column: str = "quality_status",
) -> DataFrame:
    """Rows that broke at least one rule, stamped with the run id and the quarantine time."""
    return tagged.filter(F.col(status_column) == F.lit(FAIL)).withColumns(
        {
            "pipeline_run_id": F.lit(run_id).cast("string"),
            "quarantined_at": F.lit(run_ts).cast("timestamp"),
        }
    )


def failure_counts(
    tagged: DataFrame,
    codes: Sequence[str],
    codes_column: str = "reason_codes",
) -> DataFrame:
    """One-row aggregate: total rows, failed rows and rows carrying each code.

    A single global aggregate with one conditional count per code: each task
    emits one partial row, so no row is shuffled and skew cannot arise.
    Columns: ``records_checked``, ``failed_rows`` and one ``n_<i>`` per code.
    """
    return tagged.agg(
        F.count(F.lit(1)).alias("records_checked"),
        F.count_if(F.size(codes_column) > 0).alias("failed_rows"),
        *[F.count_if(F.array_contains(codes_column, c)).alias(f"n_{i}") for i, c in enumerate(codes)],
    )


def pass_rate_column(total: Column, failed: Column) -> Column:
    """Unrounded share of clean rows; 1.0 when there are no rows."""
    return F.coalesce(F.try_divide((total - failed).cast("double"), total.cast("double")), F.lit(1.0))


def code_rows(counts: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Unpivot ``failure_counts`` into one row per code that fired: check_type, failure_count.

    The counts row also carries through ``records_checked`` and ``failed_rows``.
    """
    if not codes:
        return counts.select(
            F.lit(None).cast("string").alias("check_type"),
            F.lit(None).cast("long").alias("failure_count"),
            "records_checked",
            "failed_rows",
        ).limit(0)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("check_type"), F.col(f"n_{i}").alias("failure_count"))
                for i, c in enumerate(codes)
            ]
        )
    ).alias("p")
    return (
        counts.select("records_checked", "failed_rows", pairs)
        .select("p.check_type", "p.failure_count", "records_checked", "failed_rows")
        .filter(F.col("failure_count") > 0)
    )


def gate_summary(tagged: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Per-rule failure summary: one row per fired code plus ``row_quality``.

    Columns: check_type, records_checked, failure_count, pass_rate (clean rows
    over all rows, 1.0 on empty input, the same on every row).
    """
    counts = failure_counts(tagged, codes)
    found = [F.struct(F.lit("row_quality").alias("check_type"), F.col("failed_rows").alias("failure_count"))]
    found += [F.struct(F.lit(c).alias("check_type"), F.col(f"n_{i}").alias("failure_count")) for i, c in enumerate(codes)]
    rate = pass_rate_column(F.col("records_checked"), F.col("failed_rows"))
    rows = counts.select("records_checked", rate.alias("pass_rate"), F.inline(F.array(*found)))
    return rows.filter((F.col("check_type") == "row_quality") | (F.col("failure_count") > 0)).select(
        "check_type", "records_checked", "failure_count", "pass_rate"
    )

"""Gating a raw order feed handed over as a DataFrame of text columns.

Producers that deliver every field as text (numbers included) go through the
same contract: numeric text is parsed strictly, and unparsable text becomes
NULL and is reported by the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.aggregates import revenue_by_dimension
from rowgate.operators.gate import code_rows, failure_counts, passed_rows
from rowgate.presets import orders as P


def tagged_from_raw(raw: DataFrame, source_label: str = "raw_feed") -> DataFrame:
    """Lineage, standardize and tag a raw order DataFrame."""
    bronze = P.add_lineage(raw, P.DEFAULT_RUN_TS, F.lit(source_label))
    return P.tag(P.standardize(bronze))


def region_revenue_from_raw(raw: DataFrame) -> DataFrame:
    """Revenue by region of the rows of a raw order feed that pass the gate."""
    return revenue_by_dimension(passed_rows(tagged_from_raw(raw)), key_is_unique=True)


def rule_counts_from_raw(raw: DataFrame) -> DataFrame:
    """Rows carrying each fired code, plus PASSED and QUARANTINED totals."""
    counts = failure_counts(tagged_from_raw(raw), P.ORDER_CODES)
    per_code = code_rows(counts, P.ORDER_CODES).select("check_type", F.col("failure_count").cast("long"))
    totals = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("PASSED").alias("check_type"), (F.col("records_checked") - F.col("failed_rows")).alias("failure_count")),
                F.struct(F.lit("QUARANTINED").alias("check_type"), F.col("failed_rows").alias("failure_count")),
            )
        ).alias("t")
    ).select("t.check_type", F.col("t.failure_count").cast("long").alias("failure_count"))
    return per_code.unionByName(totals)

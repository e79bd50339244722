"""Steward corrections: pick winners, explain rejects, and re-gate corrected quarantined rows.

Winners are a plain aggregate: the greatest (filed time, correction id) per
(order, field), taken with ``max`` over a struct, so partial aggregation
handles an order with many fixes.  Applying winners pivots them into one row
per order (one conditional ``max`` per field) and joins that to the
quarantined rows by order id.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_corrections(corrections: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One winner per (order_id, field_name) among fixes of the listed fields.

    The winner has the latest ``corrected_at``; on a tie, the greatest
    ``correction_id``.  A NULL ``new_value`` is a value (it sets NULL).
    """
    ranked = F.struct(
        F.col("corrected_at"), F.col("correction_id"), F.col("new_value"), F.col("corrected_by")
    )
    return (
        corrections.filter(F.col("field_name").isin(list(fields)))
        .groupBy("order_id", "field_name")
        .agg(F.max(ranked).alias("w"))
        .select(
            "order_id",
            "field_name",
            F.col("w.new_value").alias("new_value"),
            F.col("w.corrected_at").alias("corrected_at"),
            F.col("w.correction_id").alias("correction_id"),
            F.col("w.corrected_by").alias("corrected_by"),
        )
    )


def invalid_corrections(corrections: DataFrame, known_ids: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Corrections that cannot be applied, with every problem in a fixed order.

    UNKNOWN_FIELD: the field is not one of ``fields``; UNKNOWN_ORDER: no row
    of ``known_ids`` (a one-column table of order ids) has the order id;
    NULL_VALUE: the new value is NULL; SUPERSEDED: another fix of the same
    order and field wins by filed time, then correction id.
    """
    ids = known_ids.select(F.col(known_ids.columns[0]).alias("_known_id")).distinct().withColumn("_known", F.lit(True))
    winners = corrections.groupBy("order_id", "field_name").agg(
        F.max(F.struct("corrected_at", "correction_id"))["correction_id"].alias("_winner_id")
    )
    joined = corrections.join(ids, corrections["order_id"] == ids["_known_id"], "left").join(
        winners, on=["order_id", "field_name"], how="left"
    )
    problems = F.array_compact(
        F.array(
            F.when(~F.col("field_name").isin(list(fields)), F.lit("UNKNOWN_FIELD")),
            F.when(F.col("_known").isNull(), F.lit("UNKNOWN_ORDER")),
            F.when(F.col("new_value").isNull(), F.lit("NULL_VALUE")),
            F.when(F.col("_winner_id") != F.col("correction_id"), F.lit("SUPERSEDED")),
        )
    )
    return joined.select("correction_id", "order_id", "field_name", problems.alias("problems")).filter(
        F.size("problems") > 0
    )


def pivot_winners(winners: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per order id: ``has_<field>`` flags, ``value_<field>`` texts and ``fields_changed``."""
    aggs: list[Column] = []
    for f in fields:
        hit = F.col("field_name") == F.lit(f)
        aggs.append(F.max(F.when(hit, F.lit(True))).alias(f"has_{f}"))
        aggs.append(F.max(F.when(hit, F.col("new_value"))).alias(f"value_{f}"))
    aggs.append(F.count(F.lit(1)).alias("fields_changed"))
    return winners.groupBy("order_id").agg(*aggs)


def apply_winners(
    rows: DataFrame,
    pivoted: DataFrame,
    fields: Sequence[str],
    standardizers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Rows whose order id has winning fixes, with each fixed field replaced by its standardized new value."""
    joined = rows.join(pivoted, on="order_id", how="inner")
    replaced = {
        f: F.when(F.col(f"has_{f}"), standardizers[f](F.col(f"value_{f}"))).otherwise(F.col(f))
        for f in fields
    }
    out = joined.withColumns(replaced)
    drop = [f"has_{f}" for f in fields] + [f"value_{f}" for f in fields]
    return out.drop(*drop)

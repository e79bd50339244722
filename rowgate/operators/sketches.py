"""Approximate aggregates with stated error, and heavy-hitter detection.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both are partial aggregates whose per-task state
has a fixed size, so a hot group costs one small sketch per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.timestamps import utc_date


def approx_daily_distinct(
    rows: DataFrame, ts: str, column: str, relative_sd: float = 0.01
) -> DataFrame:
    """Per UTC date: exact row count and HyperLogLog++ estimate of distinct ``column`` values.

    With ``relative_sd`` 0.01 the sketch has 2^14 registers (about 12 KiB);
    its standard error is under 1%, and small counts are estimated by linear
    counting, which is exact in practice below a few hundred values.
    """
    return rows.groupBy(utc_date(F.col(ts)).alias("order_date")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct(F.col(column), relative_sd).cast("double").alias("approx_customers"),
    )


def approx_quantiles(
    rows: DataFrame,
    dimension: str,
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per ``dimension`` value: exact row count and approximate quantiles of ``value`` (NaN excluded).

    The returned values are actual values of the group whose rank is within
    ``rows / accuracy`` of the target rank.
    """
    clean = rows.filter(~F.isnan(F.col(value)) & F.col(value).isNotNull())
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = clean.groupBy(dimension).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx(F.col(value), list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(dimension, "rows", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(rows: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` carried by at least ``share`` of all rows, with their row counts.

    Counts are a partial aggregate (one partial row per value and task, so a
    hot value is combined before the shuffle); the total is the sum of the
    counts, from the same shuffle, broadcast to them.  The counts are exact.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("_n") >= F.lit(share) * F.col("_total"))
        .select(column, F.col("_n").cast("double").alias("est_rows"))
    )

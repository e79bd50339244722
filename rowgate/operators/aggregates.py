"""Business aggregates over approved rows.

Every aggregate here is a plain ``groupBy`` that Spark plans as a partial
(map-side) aggregate followed by a shuffle of one partial row per group and
task, so a hot group (one customer with a tenth of all rows) costs one row per
task before the shuffle.  Distinct counts use Spark's two-level distinct
aggregate.  Money is summed as double and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.functions.numbers import round_money
from rowgate.functions.timestamps import utc_date


def _order_count(key: str, key_is_unique: bool) -> Column:
    # After the gate the key is non-NULL and unique, so a plain count equals the
    # distinct count and avoids the Expand that a second distinct aggregate plans.
    if key_is_unique:
        return F.count(F.col(key))
    return F.count_distinct(F.col(key))


def daily_volume(
    rows: DataFrame,
    ts: str = "order_ts",
    key: str = "order_id",
    customer: str = "customer_id",
    amount: str = "order_amount",
    key_is_unique: bool = False,
) -> DataFrame:
    """Per UTC date: distinct orders, rounded net revenue and distinct customers, oldest first.

    Dates without rows are absent.  NaN amounts make the day's revenue NaN.
    """
    return (
        rows.groupBy(utc_date(F.col(ts)).alias("order_date"))
        .agg(
            _order_count(key, key_is_unique).alias("order_count"),
            round_money(F.sum(amount)).alias("gross_revenue"),
            F.count_distinct(F.col(customer)).alias("active_customers"),
        )
        .orderBy("order_date")
    )


def revenue_by_dimension(
    rows: DataFrame,
    dimension: str = "region",
    key: str = "order_id",
    quantity: str = "quantity",
    amount: str = "order_amount",
    key_is_unique: bool = False,
) -> DataFrame:
    """Per value of ``dimension`` (compared exactly): distinct orders, units and rounded revenue.

    Sorted by revenue, highest first; ties in any order.
    """
    return (
        rows.groupBy(dimension)
        .agg(
            _order_count(key, key_is_unique).alias("order_count"),
            F.sum(F.col(quantity).cast("long")).alias("units_sold"),
            round_money(F.sum(amount)).alias("gross_revenue"),
        )
        .orderBy(F.desc("gross_revenue"))
    )


def dimension_daily_revenue(
    rows: DataFrame,
    dimension: str = "region",
    ts: str = "order_ts",
    key: str = "order_id",
    quantity: str = "quantity",
    amount: str = "order_amount",
    key_is_unique: bool = False,
) -> DataFrame:
    """Per (dimension value, UTC date): distinct orders, units and rounded revenue."""
    return rows.groupBy(F.col(dimension), utc_date(F.col(ts)).alias("order_date")).agg(
        _order_count(key, key_is_unique).alias("order_count"),
        F.sum(F.col(quantity).cast("long")).alias("units_sold"),
        round_money(F.sum(amount)).alias("gross_revenue"),
    )


def revenue_share(
    rows: DataFrame,
    dimension: str = "status",
    key: str = "order_id",
    amount: str = "order_amount",
    key_is_unique: bool = False,
) -> DataFrame:
    """Per value of ``dimension``: orders, rounded revenue and the unrounded share of all revenue.

    The grand total is summed over the groups, so the rows are read once; meant
    for dimensions whose values fit one task.
    """
    grouped = rows.groupBy(dimension).agg(
        _order_count(key, key_is_unique).alias("order_count"),
        F.sum(amount).alias("_sum"),
    )
    total = F.sum("_sum").over(Window.partitionBy())
    return grouped.select(
        F.col(dimension),
        "order_count",
        round_money(F.col("_sum")).alias("gross_revenue"),
        F.try_divide(F.col("_sum"), total).alias("revenue_share"),
    )


def top_by_revenue(
    rows: DataFrame,
    k: int = 20,
    entity: str = "customer_id",
    key: str = "order_id",
    amount: str = "order_amount",
    key_is_unique: bool = False,
) -> DataFrame:
    """The ``k`` entities with the highest summed amount, with every tie at the k-th place.

    Entities whose sum is NaN are left out.  ``rank`` is 1 + the number of
    entities with strictly higher revenue.  The per-entity sums are a normal
    distributed aggregate; the ranking runs over those sums only.
    """
    sums = (
        rows.groupBy(entity)
        .agg(F.sum(amount).alias("_revenue"), _order_count(key, key_is_unique).alias("order_count"))
        .filter(~F.isnan(F.col("_revenue")) & F.col("_revenue").isNotNull())
    )
    # Spark applies the limit on the rank within each task too, so the final
    # window sees no more than k rows and their ties from each.
    ranked = sums.withColumn("rank", F.rank().over(Window.orderBy(F.desc("_revenue")))).filter(F.col("rank") <= k)
    return ranked.select(
        F.col(entity),
        F.col("rank").cast("int").alias("rank"),
        round_money(F.col("_revenue")).alias("revenue"),
        "order_count",
    )

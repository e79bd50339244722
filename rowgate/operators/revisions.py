"""How a day's published figures change while later files land.

An order counts from the landing date of its first row, if that is a good row
and the only one of that date, until another row with its id lands.  So every
order is one addition and at most one withdrawal in time, and summing these up
gives every state of the table without replaying any landing date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MONEY = "decimal(38,2)"


def volume_revisions(rows: DataFrame, key: str = "order_id", date: str = "order_date", landed: str = "landing_date", amount: str = "order_amount", good: str = "good") -> DataFrame:
    """(order_date, landing_date, added_orders, withdrawn_orders, order_count, gross_revenue), where something changed.

    ``rows`` has every landed row; ``good`` tells whether it passes when no
    other row carries its key, which is then not NULL.  Revenue is NaN while an
    order with a NaN amount counts.
    """
    by_date = rows.filter(F.col(key).isNotNull()).groupBy(key, landed).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(good, date, amount)).alias("row")
    )
    # One entry per landing date and order; the two earliest decide.
    orders = by_date.groupBy(key).agg(F.slice(F.array_sort(F.collect_list(F.struct(landed, "rows", "row"))), 1, 2).alias("landings"))
    first, second = F.col("landings")[0], F.get("landings", F.lit(1))
    counted = orders.filter((first["rows"] == 1) & first["row"][good]).select(
        first["row"][date].alias("order_date"), first["row"][amount].alias("_amount"), first[landed].alias("_from"), second[landed].alias("_until")
    )
    change = lambda at, sign: F.struct(F.col(at).alias("landing_date"), F.lit(sign).alias("sign"))
    changes = counted.select("order_date", "_amount", F.explode(F.array(change("_from", 1), change("_until", -1))).alias("change"))
    is_nan = F.isnan("_amount")
    per_date = (
        changes.select("order_date", "change.*", "_amount")
        .filter(F.col("landing_date").isNotNull())
        .groupBy("order_date", "landing_date")
        .agg(
            F.count_if(F.col("sign") > 0).alias("added_orders"),
            F.count_if(F.col("sign") < 0).alias("withdrawn_orders"),
            F.sum(F.when(~is_nan, F.col("_amount").try_cast(MONEY) * F.col("sign"))).alias("_money"),
            F.sum(F.when(is_nan, F.col("sign")).otherwise(0)).alias("_nans"),
        )
    )
    so_far = Window.partitionBy("order_date").orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda column: F.sum(column).over(so_far)
    return per_date.select(
        "order_date",
        "landing_date",
        "added_orders",
        "withdrawn_orders",
        total(F.col("added_orders") - F.col("withdrawn_orders")).alias("order_count"),
        F.when(total("_nans") > 0, F.lit(float("nan"))).otherwise(F.coalesce(total("_money").cast("double"), F.lit(0.0))).alias("gross_revenue"),
    )

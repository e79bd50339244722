"""Exact medians of groups of any size.

Equal values are counted first, so a task never holds a group's rows: the
median follows from running totals over the distinct values, which Spark sorts
and spills.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def group_medians(
    rows: DataFrame, groups: Sequence[str], value: str, median: str = "median", count: str = "count", least: str = "least"
) -> DataFrame:
    """Per group: the median of its non-NULL values, the mean of the two middle ones if their ``count`` is even, and the least."""
    counted = rows.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*groups)
    placed = counted.withColumns(
        {
            "_last": F.sum("_rows").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
            "_all": F.sum("_rows").over(group),
            "_least": F.min(value).over(group),
        }
    )
    # Values that stand on one of the places (n + 1) / 2, rounded down and up.
    middle = placed.filter((F.col("_last") * 2 >= F.col("_all")) & ((F.col("_last") - F.col("_rows")) * 2 <= F.col("_all")))
    return middle.groupBy(*groups).agg(((F.min(value) + F.max(value)) / 2).alias(median), F.first("_all").alias(count), F.first("_least").alias(least))

"""Global order of rows without gathering them: range partitions, numbered and offset.

Spark's range partitioner deals the rows out by sampled bounds, each partition
sorts its own share, and only one small row per partition is summed up to give
every partition its offset.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.llm.storage import checkpointed

#: monotonically_increasing_id() keeps the row number of a partition in its lower bits.
ROW_BITS = 33


def in_order(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``rows`` sorted over all partitions, with ``part`` and ``row`` (from 0) added."""
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = checkpointed(spread.withColumn("row", F.monotonically_increasing_id()))
    return stored.withColumn("part", F.shiftright("row", ROW_BITS)).withColumn(
        "row", F.col("row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    )


def with_rank(ordered: DataFrame) -> DataFrame:
    """Rows of ``in_order`` with ``rank``, their place from 0 over all partitions."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    return ordered.join(offsets, "part").withColumn("rank", F.col("offset") + F.col("row")).drop("offset")

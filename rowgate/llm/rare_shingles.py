"""Candidate pairs by rare shingles: an exact prefix filter for documents that buckets and stars leave undecided.

In one order of all shingles, rarest first, two similar sets share a shingle
early on: where the first shared one stands, enough of both sets must follow.
A document of its own words beside a common passage therefore meets nobody,
however many others hold that passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.shingles import shingle_sets
from rowgate.llm.storage import broadcast_if_small, checkpointed


def shingles(text: Column) -> Column:
    """The hashes of the text's distinct shingles."""

    @F.arrow_udf("array<bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts))
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))

    return hashed(text)


def candidates(texts: DataFrame, least_percent: int) -> DataFrame:
    """(low, high, group, other): every pair of ``texts`` (id, group, text) that can be similar by ``least_percent`` or more.

    Only pairs of different groups count.  Members of the group that holds a
    shingle most often meet the members of other groups there, not each other.
    """
    held = texts.select("id", "group", shingles(F.col("text")).alias("found")).select("id", "group", F.size("found").alias("size"), F.explode("found").alias("shingle"))
    held = checkpointed(held)
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    # Shingles of a single document come first in the order; they only move the others back.
    common = held.join(shared, "shingle")
    later = Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("shingle"))
    common = common.withColumn("rest", F.row_number().over(later))  # shingles from here to the end of the order
    # Similar sets of sizes a and b share p (a + b) / (100 + p) at least, and neither is smaller than p percent of the other.
    p = least_percent
    early = common.where(F.col("rest") * 100 >= F.col("size") * p).select("id", "group", "size", "shingle", "rest")
    early = checkpointed(early)

    by_group = early.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("members"))
    most = by_group.groupBy("shingle").agg(F.max(F.struct("members", "group"))["group"].alias("main"), F.count(F.lit(1)).alias("groups"))
    most = checkpointed(most.where("groups > 1").select("shingle", "main"))
    met = early.join(broadcast_if_small(most), "shingle")
    others = met.where(F.col("group") != F.col("main")).select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "group", "size", "rest")])
    enough = F.least("rest", "other_rest") * (100 + p) >= (F.col("size") + F.col("other_size")) * p
    pairs = met.join(broadcast_if_small(others), "shingle").where((F.col("group") != F.col("other_group")) & enough)
    return pairs.select(
        F.least("id", "other_id").alias("low"),
        F.greatest("id", "other_id").alias("high"),
        F.least("group", "other_group").alias("group"),
        F.greatest("group", "other_group").alias("other"),
    ).distinct()

"""Exact duplicates: a tree of merges of sorted digest runs.

Every input partition sorts its rows by digest and keeps one entry per digest:
the smallest id and the number of copies.  Then, round by round, groups of
``radix`` partitions exchange their runs and merge them into one, until one
run per digest range is left.  A digest's entries meet at most ``radix`` at a
time, so a text with any number of copies never gathers in one task.  The
minimum of a struct makes Spark merge by sorting, spilling when it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.storage import checkpointed
from rowgate.llm.words import SPACE

#: Runs that a round merges into one.
RADIX = 8


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space made one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def merge_runs(entries: DataFrame, keys: list[str], partitions: int, radix: int = RADIX) -> DataFrame:
    """One row per value of ``keys`` with its smallest ``entry`` and the sum of ``copies``.

    ``entries`` has ``run``, the number of the partition that a row came from,
    below ``partitions``.
    """
    while True:
        entries = entries.groupBy("run", *keys).agg(F.min("entry").alias("entry"), F.sum("copies").alias("copies"))
        if partitions <= 1:
            return entries.drop("run")
        partitions = -(-partitions // radix)
        entries = entries.withColumn("run", F.floor(F.col("run") / radix) if partitions > 1 else F.lit(0))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are equal after white space runs become one
    space; SHA-256 and the length stand for them.  Null texts count as empty.
    Of equal texts the row with the smallest key stays; a null key only stays
    where no other exists.  Rows that repeat a key and its text are all marked
    like the first.  Other columns are ignored, an empty table gives no rows.
    """
    clean = normalised(F.col(text))
    rows = checkpointed(
        docs.select(
            F.col(key).alias("id"),
            F.unhex(F.sha2(clean, 256)).alias("digest"),
            F.octet_length(clean).alias("bytes"),
            F.spark_partition_id().alias("run"),
        )
    )
    partitions = (rows.agg(F.max("run")).first()[0] or 0) + 1
    entries = rows.select(
        "run", "digest", "bytes", F.struct(F.col("id").isNull().alias("last"), "id").alias("entry"), F.lit(1).alias("copies")
    )
    groups = merge_runs(entries, ["digest", "bytes"], partitions).where("copies > 1")
    found = rows.join(groups.select("digest", "bytes", "entry", "copies"), ["digest", "bytes"], "left")
    keep = F.when(F.col("entry").isNull(), F.col("id")).otherwise(F.col("entry.id"))
    return found.select(
        F.col("id").alias(key),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

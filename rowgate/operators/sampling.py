"""Per-group uniform samples without replacement, repeatable by seed.

Identical rows are counted and numbered, and each row gets a pseudo-random key
from a seeded hash of its content and number, so copies are drawn
independently.  A group's sample is its ``n`` rows with the smallest keys,
which is a uniform sample without replacement.  The n smallest are found in two
levels: first within salted sub-groups (``salts`` per group, each sorting only
its share of the rows), then over the at most ``n * salts`` survivors of each
group, so a group holding a third of all rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.operators.duplicates import dedupe_exact

#: Copies of a row are numbered in blocks, which keeps the arrays short that they are unfolded from.
BLOCK = 4096


def _numbered(df: DataFrame) -> DataFrame:
    """All rows of ``df``, with the copies of each distinct row numbered from 0 in ``_copy``."""
    counted = dedupe_exact(df, "_copies")
    blocks = counted.withColumn("_first", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(BLOCK))))
    last = F.least(F.col("_first") + BLOCK, F.col("_copies")) - 1
    return blocks.withColumn("_copy", F.explode(F.sequence("_first", last))).drop("_copies", "_first")


def sample_per_group(df: DataFrame, group: str, n: int, seed: int, salts: int = 32) -> DataFrame:
    """Up to ``n`` rows per value of ``group``, drawn uniformly without replacement."""
    content = [F.col(f"`{c}`") for c in df.columns]
    keyed = _numbered(df).withColumn("_key", F.xxhash64(F.lit(seed), F.col("_copy"), *content))
    keyed = keyed.withColumn("_salt", F.pmod(F.col("_key"), F.lit(salts)))
    first = keyed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy("_key"))
    ).filter(F.col("_r") <= n)
    second = first.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group).orderBy("_key"))
    ).filter(F.col("_r") <= n)
    return second.select(*content)

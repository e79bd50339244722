"""Duplicate keys: flagging every copy, collapsing exact replays and explaining groups.

``flag_duplicates`` counts rows per key with a partial (map-side) aggregate,
keeps the keys seen more than once and joins that key set back null-safely.
Unlike a window over the key, a hot key never has to be buffered and sorted
in one task: the count is combined before the shuffle, and the join back is
either broadcast by adaptive execution (when the duplicate key set is small)
or a sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row of ``df``; NULL keys count as equal."""
    return (
        df.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .drop("_rows")
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: TRUE on every row whose key occurs more than once.

    The first copy is flagged too.  NULL keys are equal to each other, so two
    rows with a NULL key are both flagged; keys are compared exactly.
    """
    renamed = [f"_dup_key_{i}" for i in range(len(keys))]
    dups = duplicate_keys(df, keys).toDF(*renamed).withColumn("_dup_hit", F.lit(True))
    cond = [F.col(f"`{k}`").eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    joined = df.join(dups, on=cond, how="left")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.coalesce(F.col("_dup_hit"), F.lit(False)).alias(flag),
    )


def dedupe_exact(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row (NULLs equal, NaN equal to NaN) with the number of identical rows.

    A grouping aggregate over every column: partial aggregation collapses
    repeats before the shuffle, so heavily repeated lines cost one partial row.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))


def duplicate_groups(
    df: DataFrame,
    key: str,
    version_columns: Sequence[str],
    file_column: str,
    time_column: str,
) -> DataFrame:
    """Per key value carried by two or more rows: rows, distinct versions, files and the time span.

    Versions are distinct combinations of ``version_columns`` with NULLs equal.
    Distinct counts are planned by Spark as a two-level aggregate, so a hot key
    is pre-aggregated per version and per file before it reaches one task.
    """
    version = F.struct(*[F.col(f"`{c}`") for c in version_columns])
    # count(DISTINCT struct) ignores only a NULL struct, never NULL fields.
    return df.groupBy(F.col(f"`{key}`")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct(F.col(f"`{file_column}`")).alias("files"),
        F.min(time_column).alias("first_landed"),
        F.max(time_column).alias("last_landed"),
    ).filter(F.col("rows") > 1)

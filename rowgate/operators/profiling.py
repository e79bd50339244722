"""Column profiles and value audits, as single distributed aggregates."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.functions.text import is_blank_whitespace
from rowgate.functions.timestamps import utc_iso_text

def _profile_exprs(i: int, f: T.StructField) -> list[Column]:
    c = F.col(f"`{f.name}`")
    dtype = f.dataType
    is_float = isinstance(dtype, (T.FloatType, T.DoubleType))
    comparable = F.when(~F.isnan(c), c) if is_float else c
    if isinstance(dtype, T.StringType):
        blanks = F.count_if(is_blank_whitespace(c))
    else:
        blanks = F.lit(0).cast("long")
    nans = F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("long")
    lo, hi = F.min(comparable), F.max(comparable)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        lo_txt, hi_txt = utc_iso_text(lo.cast("timestamp")), utc_iso_text(hi.cast("timestamp"))
    else:
        lo_txt, hi_txt = lo.cast("string"), hi.cast("string")
    return [
        (F.count(F.lit(1)) - F.count(c)).alias(f"nulls_{i}"),
        blanks.alias(f"blanks_{i}"),
        nans.alias(f"nans_{i}"),
        lo_txt.alias(f"min_{i}"),
        hi_txt.alias(f"max_{i}"),
    ]


def _distinct_key(f: T.StructField) -> Column:
    """A text key that is equal exactly when two non-NULL values of the column are equal."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
        # -0.0 equals 0.0, and every NaN is the same value.
        c = F.when(c == 0, F.lit(0.0)).when(F.isnan(c), F.lit(float("nan"))).otherwise(c)
    if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")


def distinct_counts(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Exact distinct non-NULL values per column: ``column_index``, ``distinct_values``.

    Each row is unfolded into narrow (column index, value key) pairs; the
    first aggregate removes repeats within each task before the shuffle, and
    the second counts the surviving pairs per column.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("i"), _distinct_key(f).alias("k")) for i, f in enumerate(fields)])
    ).alias("p")
    return (
        df.select(pairs)
        .select("p.i", "p.k")
        .filter(F.col("k").isNotNull())
        .distinct()
        .groupBy(F.col("i").alias("column_index"))
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, nulls, blanks, NaNs, exact distinct values, least and greatest value.

    Blanks count empty or white-space-only text (0 for other types); NaNs
    count NaN doubles (0 for other types).  Least and greatest exclude NULL
    and NaN and are rendered as text: strings compare by code point, numbers
    numerically, timestamps as ISO 8601 UTC to microseconds.  The counts and
    ranges are one global aggregate (one partial row per task); distinct
    counts come from ``distinct_counts``, joined by column index.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        exprs.extend(_profile_exprs(i, f))
    wide = df.agg(*exprs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("column_index"),
                    F.lit(f.name).alias("column_name"),
                    F.col(f"nulls_{i}").cast("long").alias("nulls"),
                    F.col(f"blanks_{i}").cast("long").alias("blanks"),
                    F.col(f"nans_{i}").cast("long").alias("nans"),
                    F.col(f"min_{i}").alias("min_value"),
                    F.col(f"max_{i}").alias("max_value"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("p")
    stats = wide.select(F.col("rows").cast("long").alias("rows"), per_column).select("rows", "p.*")
    distinct = distinct_counts(df, fields)
    return stats.join(F.broadcast(distinct), on="column_index", how="left").select(
        "column_name",
        "rows",
        "nulls",
        "blanks",
        "nans",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        "min_value",
        "max_value",
    )


def value_counts(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Rows per distinct raw value of ``column`` (NULL is one value), compared exactly."""
    return df.groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("rows"))

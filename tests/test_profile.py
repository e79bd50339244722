"""Column profiles against counts worked out by hand on made-up rows, and on the order feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rowgate.jobs.audits import column_profile
from rowgate.operators.profiling import column_profile as profile

UTC = dt.timezone.utc


def test_profile_of_odd_values(spark):
    rows = [
        ("a", 1.5, 3, dt.datetime(2026, 1, 2, 3, 4, 5, 6, tzinfo=UTC)),
        ("", float("nan"), None, None),
        ("  ", -0.0, 3, dt.datetime(2026, 1, 2, 3, 4, 5, 6, tzinfo=UTC)),
        (None, 0.0, -7, dt.datetime(2025, 12, 31, tzinfo=UTC)),
        ("b\t", float("nan"), 10, None),
    ]
    df = spark.createDataFrame(rows, "s string, d double, n bigint, t timestamp")
    got = {r["column_name"]: tuple(r)[1:] for r in profile(df).collect()}
    assert got["s"] == (5, 1, 2, 0, 4, "", "b\t")
    assert got["d"] == (5, 0, 0, 2, 3, "0.0", "1.5") or got["d"] == (5, 0, 0, 2, 3, "-0.0", "1.5")
    assert got["n"] == (5, 1, 0, 0, 3, "-7", "10")
    assert got["t"] == (5, 2, 0, 0, 2, "2025-12-31T00:00:00.000000Z", "2026-01-02T03:04:05.000006Z")


def test_feed_profile_counts(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/order_feed.parquet")
    got = {r["column_name"]: r for r in column_profile(spark, small_tables).collect()}
    assert set(got) == set(feed.columns)
    for c in feed.columns:
        assert got[c]["rows"] == feed.count()
        assert got[c]["nulls"] == feed.filter(F.col(c).isNull()).count()
        assert got[c]["distinct_values"] == feed.select(c).filter(F.col(c).isNotNull()).distinct().count()

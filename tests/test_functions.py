"""Scalar helpers: timestamp reading, UTC dates, number parsing and invoice times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowgate.functions import parse_decimal_text, parse_integer_text, parse_iso_timestamp, utc_date, utc_iso_text
from rowgate.presets.invoices import invoice_time

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-05-01T10:05:00Z", dt.datetime(2026, 5, 1, 10, 5)),
        ("2026-05-01T10:05Z", dt.datetime(2026, 5, 1, 10, 5)),
        ("2026-05-01 10:05:00", dt.datetime(2026, 5, 1, 10, 5)),
        ("2026-05-01 10:05", dt.datetime(2026, 5, 1, 10, 5)),
        ("2026-05-01T10:05:00.123Z", dt.datetime(2026, 5, 1, 10, 5, 0, 123000)),
        ("2026-05-01T23:15:00-05:00", dt.datetime(2026, 5, 2, 4, 15)),
        ("2026-05-01T10:05:00+02:00", dt.datetime(2026, 5, 1, 8, 5)),
        ("2026-05-01", dt.datetime(2026, 5, 1)),
        ("  2026-05-01T10:05:00Z  ", dt.datetime(2026, 5, 1, 10, 5)),
        ("\t2026-05-01T10:05:00Z\r\n", dt.datetime(2026, 5, 1, 10, 5)),
        ("\u00a02026-05-01 10:05\u00a0", dt.datetime(2026, 5, 1, 10, 5)),
        ("2026-05-01Z", dt.datetime(2026, 5, 1)),
        ("2026-05-01+05:00", dt.datetime(2026, 4, 30, 19)),
        ("2026-05-01-05:00", dt.datetime(2026, 5, 1, 5)),
        ("2026-05-01T", None),
        ("2026", None),
        ("2026/05/01 10:05", None),
        ("12:30", None),
        ("0000-00-00", None),
        ("2026-02-30T00:00:00Z", None),
        ("2026-05-01T24:00:00Z", None),
        ("2026-05-01T10:05:00+0500", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_iso_timestamp(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(parse_iso_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("s")
    ).first()
    want = None if expected is None else expected.strftime("%Y-%m-%d %H:%M:%S.%f")
    assert row["s"] == want


def test_utc_helpers_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([("2026-05-02T03:00:00Z",)], "t string").select(
            utc_date(parse_iso_timestamp(F.col("t"))).alias("d"),
            utc_iso_text(parse_iso_timestamp(F.col("t"))).alias("s"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2026, 5, 2)
    assert row["s"] == "2026-05-02T03:00:00.000000Z"


@pytest.mark.parametrize("text, expected", [("12", 12), ("-3", -3), ("+4", 4), ("2.7", None), ("1e2", None), (" 5", None), ("3000000000", None), ("abc", None)])
def test_parse_integer_text(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_integer_text(F.col("t")).alias("v")).first()["v"] == expected


@pytest.mark.parametrize("text, expected", [("12.50", 12.5), ("-1.00", -1.0), ("7", 7.0), (".5", 0.5), ("NaN", None), ("1e3", None), ("x", None)])
def test_parse_decimal_text(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_decimal_text(F.col("t")).alias("v")).first()["v"] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2/2/2026 12:20", "2026-02-02 12:20"), ("12/31/2026 7:05", "2026-12-31 07:05"), ("2/30/2026 1:00", None), ("2026-02-02", None)],
)
def test_invoice_time(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(invoice_time(F.col("t")), "yyyy-MM-dd HH:mm").alias("s")
    ).first()
    assert row["s"] == expected

"""Jobs that run the gate on further sources: invoice exports, line items and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.jobs.gold import passed_from_feed
from rowgate.jobs.json_channel import tagged_web_orders
from rowgate.jobs.order_gate import tagged_from_feed
from rowgate.operators.aggregates import daily_volume
from rowgate.operators.gate import gate_summary, passed_rows
from rowgate.presets import events as EV
from rowgate.presets import invoices as INV
from rowgate.presets import lineitem as LI
from rowgate.presets import orders as P
from rowgate.sources.tables import read_input


def invoice_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines mapped onto the order contract, one order row per line."""
    return INV.map_invoice_lines(read_input(spark, tables_dir, "invoice_lines"))


def _tagged_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.tag(invoice_to_orders(spark, tables_dir))


def invoice_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per reason code of the order gate on mapped invoice lines, plus row_quality."""
    return gate_summary(_tagged_invoices(spark, tables_dir), P.ORDER_CODES)


def invoice_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, net revenue and active customers from invoice lines that pass the gate."""
    return daily_volume(passed_rows(_tagged_invoices(spark, tables_dir)), key_is_unique=True)


def cross_channel_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily approved volume of the landed feed, the web channel and the invoice export, side by side.

    Each channel is gated on its own (duplicates judged within the channel).
    """
    channels = {
        "orders": passed_from_feed(spark, tables_dir),
        "web": passed_rows(tagged_web_orders(spark, tables_dir)),
        "invoices": passed_rows(_tagged_invoices(spark, tables_dir)),
    }
    out = None
    for name, rows in channels.items():
        daily = daily_volume(rows, key_is_unique=True).select(F.lit(name).alias("channel"), "*")
        out = daily if out is None else out.unionByName(daily)
    return out


def lineitem_contract_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per rule of the line-item contract on the shared lineitem table."""
    return gate_summary(LI.tag(read_input(spark, tables_dir, "lineitem")), LI.LINEITEM_CODES)


def events_contract_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per rule of the event contract on the shared events table."""
    return gate_summary(EV.tag(read_input(spark, tables_dir, "events")), EV.EVENT_CODES)


def channel_region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved orders, units and net revenue per channel and region, each channel gated on its own."""
    channels = {
        "orders": passed_from_feed(spark, tables_dir),
        "web": passed_rows(tagged_web_orders(spark, tables_dir)),
        "invoices": passed_rows(_tagged_invoices(spark, tables_dir)),
    }
    out = None
    for name, rows in channels.items():
        one = rows.select(F.lit(name).alias("channel"), "region", "order_id", "quantity", "order_amount")
        out = one if out is None else out.unionByName(one)
    return out.groupBy("channel", "region").agg(
        F.count("order_id").cast("long").alias("order_count"),
        F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        F.round(F.sum("order_amount"), 2).alias("gross_revenue"),
    )


def pass_rate_by_schema_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate results per producer schema version of the landed files (NULL for unlisted files).

    The manifest holds one row per file, so the join adds one small side to
    the tagged rows; the aggregate is per version.
    """
    manifest = read_input(spark, tables_dir, "file_manifest").select(
        F.col("source_file").alias("_source_file"), "schema_version"
    )
    tagged = tagged_from_feed(spark, tables_dir).join(manifest, on="_source_file", how="left")
    return tagged.groupBy("schema_version").agg(
        F.count_distinct("_source_file").cast("long").alias("files"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("quality_status") == "FAIL").cast("long").alias("failed_rows"),
        (F.count_if(F.col("quality_status") == "PASS") / F.count(F.lit(1))).alias("pass_rate"),
    )

"""Approximate summaries, review samples and near-duplicate clusters over the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.text import is_blank_spaces
from rowgate.functions.timestamps import parse_iso_timestamp
from rowgate.jobs.gold import passed_from_feed
from rowgate.jobs.order_gate import FEED, tagged_from_feed
from rowgate.operators.clusters import near_duplicate_clusters
from rowgate.operators.gate import quarantine_rows
from rowgate.operators.sampling import sample_per_group
from rowgate.operators.sketches import approx_daily_distinct, approx_quantiles, heavy_hitters
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse, job_root, read_input

# Links between order ids: same customer and product, times at most ten minutes apart.
NEAR_DUPLICATE_GAP_SECONDS = 600


def approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC order date: approved rows and a HyperLogLog++ estimate of distinct customers."""
    return approx_daily_distinct(passed_from_feed(spark, tables_dir), "order_ts", "customer_id")


def approx_amount_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: approved rows and approximate median, 90th and 99th percentile amounts."""
    return approx_quantiles(passed_from_feed(spark, tables_dir), "region", "order_amount")


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers sending at least one percent of approved orders, with their row counts."""
    return heavy_hitters(passed_from_feed(spark, tables_dir), "customer_id", 0.01)


def sample_quarantine_for_review(spark: SparkSession, tables_dir: str, n: int = 50, seed: int = 7) -> DataFrame:
    """Up to ``n`` quarantined rows per reason code, drawn uniformly without replacement."""
    quarantined = quarantine_rows(tagged_from_feed(spark, tables_dir), P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS)
    draws = quarantined.select(
        F.explode("reason_codes").alias("check_type"), "order_id", "_source_file", "reason_codes",
        "customer_id", "order_ts", "region", "product_id", "quantity", "unit_price", "discount_amount", "status",
    )
    return sample_per_group(draws, "check_type", n, seed).select("check_type", "order_id", "_source_file", "reason_codes")


def near_duplicate_order_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different order ids that look like one purchase sent twice, clustered transitively."""
    feed = read_input(spark, tables_dir, FEED)
    ts = parse_iso_timestamp(F.col("order_ts"))
    rows = feed.select("order_id", "customer_id", "product_id", ts.alias("_ts")).filter(
        ~is_blank_spaces(F.col("order_id"))
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("_ts").isNotNull()
    )
    wh = Warehouse(spark, job_root(spark, "near_duplicate_order_clusters", tables_dir))
    return near_duplicate_clusters(rows, "order_id", ["customer_id", "product_id"], "_ts", NEAR_DUPLICATE_GAP_SECONDS, wh)

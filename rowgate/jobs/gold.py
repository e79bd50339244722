"""Gold jobs: business aggregates over the orders that pass the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.contract import Contract
from rowgate.functions.timestamps import utc_date
from rowgate.jobs.order_gate import bronze_from_feed, tagged_from_feed
from rowgate.operators import aggregates as A
from rowgate.operators.conform import conform_columns
from rowgate.operators.gate import PASS, passed_rows
from rowgate.operators.revisions import volume_revisions
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse, job_root


def passed_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passed_rows(tagged_from_feed(spark, tables_dir))


def daily_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return daily orders, net revenue and active customers by UTC order date."""
    wh = Warehouse(spark, job_root(spark, "daily_order_volume", tables_dir))
    wh.write(A.daily_volume(passed_from_feed(spark, tables_dir), key_is_unique=True), P.GOLD_DAILY)
    return wh.read(P.GOLD_DAILY).orderBy("order_date")


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return orders, units and net revenue per region, highest revenue first."""
    wh = Warehouse(spark, job_root(spark, "revenue_by_region", tables_dir))
    wh.write(A.revenue_by_dimension(passed_from_feed(spark, tables_dir), key_is_unique=True), P.GOLD_REGION)
    return wh.read(P.GOLD_REGION).orderBy(F.desc("gross_revenue"))


def region_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and net revenue per region and UTC order date."""
    return A.dimension_daily_revenue(passed_from_feed(spark, tables_dir), key_is_unique=True)


def revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved orders and net revenue per status, with each status's share of all revenue."""
    return A.revenue_share(passed_from_feed(spark, tables_dir), "status", key_is_unique=True)


def top_customers_by_revenue(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest approved net revenue, ties at the k-th place kept."""
    return A.top_by_revenue(passed_from_feed(spark, tables_dir), k=k, key_is_unique=True)


def daily_volume_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order date's volume was revised by every landing date that changed it."""
    silver = conform_columns(bronze_from_feed(spark, tables_dir), Contract(P.ORDER_CONTRACT.fields, ("landed_at",)))
    alone = P.tag(silver.withColumn(P.DUPLICATE_FLAG, F.lit(False)))
    return volume_revisions(
        alone.select(
            "order_id",
            utc_date(F.col("order_ts")).alias("order_date"),
            utc_date(F.col("landed_at")).alias("landing_date"),
            "order_amount",
            (F.col("quality_status") == PASS).alias("good"),
        )
    )

"""Batch-incremental jobs over the landed order feed, in batches of whole UTC landing dates."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.contract import Contract
from rowgate.functions.text import is_blank_spaces
from rowgate.functions.timestamps import utc_date
from rowgate.jobs.order_gate import FEED
from rowgate.operators import drift
from rowgate.operators.conform import conform_columns
from rowgate.operators.duplicates import flag_duplicates
from rowgate.operators.gate import tag_rows
from rowgate.operators.metrics import METRIC_COLUMNS, REASON_DETAILS, RUN_DETAILS, SCHEMA_DETAILS
from rowgate.plans import incremental as INC
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse, job_root, read_input

#: Batches that a backlog is caught up in.  Each rewrites stored state, so their number doesn't grow with the landing dates.
CATCH_UP_BATCHES = 4

FEED_COLUMNS = [
    "order_id", "customer_id", "order_ts", "region", "product_id", "quantity", "unit_price",
    "discount_amount", "status", "promo_code", "source_file", "line_no", "landed_at",
]


def _optional_columns(feed: DataFrame) -> list[str]:
    """Feed columns outside the raw contract and the landing columns (such as promo_code)."""
    fixed = set(P.ORDER_CONTRACT.names) | set(P.LANDING_COLUMNS)
    return [c for c in feed.columns if c not in fixed and not c.startswith("_")]


def append_bronze_batches(spark: SparkSession, tables_dir: str, offers: int = 2) -> DataFrame:
    """Append each landing day's files once, offering every batch ``offers`` times; files and rows per day."""
    feed = read_input(spark, tables_dir, FEED)
    wh = Warehouse(spark, job_root(spark, "append_bronze_batches", tables_dir))
    optional = _optional_columns(feed)
    # Start this job's bronze and ledger empty, so a rerun loads from scratch.
    wh.write(feed.drop(*optional).limit(0), P.BRONZE)
    wh.write(spark.createDataFrame([], "source_file string, landing_date date"), INC.LEDGER)
    catalog = INC.file_catalog(feed, optional)
    days = sorted({d for d, _ in catalog.values()})
    INC.repair_ledger(wh, P.BRONZE)
    loaded = INC.loaded_files(wh)
    for _ in range(offers):
        for day in days:
            INC.append_batch(wh, feed, day, P.BRONZE, catalog, loaded, optional)
    bronze = INC.read_bronze(wh, P.BRONZE)
    return bronze.groupBy(utc_date(F.col("landed_at")).alias("landing_date")).agg(
        F.count_distinct("source_file").cast("long").alias("files"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def incremental_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the daily volume table landing date by landing date, reworking only the order dates that each touches."""
    feed = read_input(spark, tables_dir, FEED)
    root = job_root(spark, "incremental_daily_volume", tables_dir)
    # Each run keeps its state in a folder of its own, so no earlier state is mixed in.
    wh = Warehouse(spark, f"{root}/run-{uuid.uuid4().hex[:12]}")

    def conform(batch: DataFrame) -> DataFrame:
        contract = Contract(P.ORDER_CONTRACT.fields, P.ORDER_CONTRACT.carry + ("landed_at",))
        return conform_columns(P.add_lineage(batch, P.DEFAULT_RUN_TS), contract)

    def tag(silver: DataFrame) -> DataFrame:
        return tag_rows(silver, P.ORDER_RULES, {"order_amount": P.order_amount()})

    state = INC.IncrementalDaily(wh, conform, tag)
    previous = None
    for span in INC.landing_spans(feed, CATCH_UP_BATCHES):
        previous = state.add_batch(feed.filter(INC.batch_filter(*span)))
    if previous is None:
        return spark.createDataFrame([], state.TABLE)
    wh.write(previous, P.GOLD_DAILY)
    return wh.read(P.GOLD_DAILY)


def upsert_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a current-state table batch by batch; the latest landing of an id wins.

    A merge rewrites the whole table, so a batch holds many landing dates.
    """
    feed = read_input(spark, tables_dir, FEED).filter(~is_blank_spaces(F.col("order_id")))
    wh = Warehouse(spark, job_root(spark, "upsert_current_orders", tables_dir))
    order = ["landed_at", "source_file", "line_no"]
    current = None
    for step, span in enumerate(INC.landing_spans(feed, CATCH_UP_BATCHES)):
        merged = INC.merge_current(current, feed.filter(INC.batch_filter(*span)), "order_id", order, FEED_COLUMNS)
        # Two alternating slots: a batch reads one and replaces the other.
        slot = f"current_orders_{step % 2}"
        wh.write(merged, slot)
        current = wh.read(slot)
    if current is None:
        return feed.limit(0).withColumn("versions", F.lit(0).cast("long"))
    return current


def metrics_history_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics of every landing day as its own run, stored as history partitioned by run id.

    All days are computed in one distributed job: duplicates are judged per
    (landing date, order id), counts come from one aggregate per day, and the
    schema rows follow from the contract plus the optional columns each day
    actually carries.  Writing with dynamic partition overwrite replaces only
    the runs present in the output.
    """
    feed = read_input(spark, tables_dir, FEED).withColumn("_day", utc_date(F.col("landed_at")))
    optional = _optional_columns(feed)
    bronze = P.add_lineage(feed, P.DEFAULT_RUN_TS)
    contract = P.ORDER_CONTRACT
    silver = conform_columns(bronze, Contract(contract.fields, contract.carry + ("_day", *optional)))
    silver = flag_duplicates(silver, ["_day", P.KEY], P.DUPLICATE_FLAG)
    tagged = tag_rows(silver, P.ORDER_RULES, {"order_amount": P.order_amount()})
    codes = P.ORDER_CODES
    per_day = tagged.groupBy("_day").agg(
        F.count(F.lit(1)).alias("records_checked"),
        F.count_if(F.size("reason_codes") > 0).alias("failed_rows"),
        *[F.count_if(F.array_contains("reason_codes", c)).alias(f"n_{i}") for i, c in enumerate(codes)],
        *[F.count(F.col(c)).alias(f"_opt_{i}") for i, c in enumerate(optional)],
    )

    base_raw = {k: v for k, v in drift.schema_types(feed.drop("_day")).items() if k not in optional}
    silver_types = drift.schema_types(silver.drop("_day", *optional))
    static = Counter(
        (r[0], r[1])
        for layer in (
            drift.drift_rows(base_raw, contract.raw_schema(), P.DRIFT_IGNORE),
            drift.drift_rows(silver_types, contract.typed_schema(), P.DRIFT_IGNORE),
        )
        for r in layer
    )
    rate = F.coalesce(
        F.try_divide((F.col("records_checked") - F.col("failed_rows")).cast("double"), F.col("records_checked").cast("double")),
        F.lit(1.0),
    )

    def entry(check: str, status, count, pass_rate, details: str):
        return F.struct(
            F.lit(check).alias("check_type"),
            status.alias("status"),
            count.cast("long").alias("failure_count"),
            pass_rate.alias("pass_rate"),
            F.lit(details).alias("details"),
        )

    extra_present = sum((F.when(F.col(f"_opt_{i}") > 0, 1).otherwise(0) for i in range(len(optional))), F.lit(0))
    entries = [
        entry("row_quality", F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")), F.col("failed_rows"), rate, RUN_DETAILS),
        *[entry(c, F.lit("FAIL"), F.col(f"n_{i}"), rate, REASON_DETAILS) for i, c in enumerate(codes)],
        *[
            entry(check, F.lit(status), F.lit(n), F.lit(1.0 if status == "PASS" else 0.0), SCHEMA_DETAILS)
            for (check, status), n in sorted(static.items())
        ],
    ]
    if optional:
        entries.append(entry(drift.EXTRA, F.lit("WARN"), extra_present, F.lit(0.0), SCHEMA_DETAILS))
    exploded = per_day.select("_day", "records_checked", F.explode(F.array(*entries)).alias("e"))
    keep = (F.col("e.details") != F.lit(REASON_DETAILS)) | (F.col("e.failure_count") > 0)
    keep = keep & ((F.col("e.check_type") != F.lit(drift.EXTRA)) | (F.col("e.failure_count") > 0))
    run_ts = INC.batch_run_ts(F.col("_day"))
    history = exploded.filter(keep).select(
        INC.batch_run_id(F.col("_day")).alias("pipeline_run_id"),
        F.col("e.check_type").alias("check_type"),
        F.col("e.status").alias("status"),
        F.col("records_checked").cast("long").alias("records_checked"),
        F.col("e.failure_count").alias("failure_count"),
        F.col("e.pass_rate").alias("pass_rate"),
        F.col("e.details").alias("details"),
        F.col("_day").alias("metric_date"),
        run_ts.alias("created_at"),
    )
    wh = Warehouse(spark, job_root(spark, "metrics_history_by_batch", tables_dir))
    wh.write(history, "quality_metrics_history", partition_by=["pipeline_run_id"], dynamic=True)
    return wh.read("quality_metrics_history", schema=history.schema).select(*METRIC_COLUMNS)

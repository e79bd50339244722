"""Audit jobs over the landed order feed: profiles, value audits, per-file and per-day quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.functions.text import strip_surrounding_space, upper_full
from rowgate.functions.timestamps import parse_iso_timestamp, utc_date
from rowgate.jobs.order_gate import FEED, bronze_from_feed, tagged_from_feed
from rowgate.operators import duplicates as D
from rowgate.operators.gate import FAIL, PASS, passed_rows
from rowgate.operators.medians import group_medians
from rowgate.operators.profiling import column_profile as profile_columns
from rowgate.operators.profiling import value_counts
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse, job_root, read_input

MICROS_PER_HOUR = 3_600_000_000


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, FEED)


def _tagged_with_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged order rows that also carry the landing time of their file."""
    return P.tag(P.standardize(bronze_from_feed(spark, tables_dir), keep=("landed_at",)))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, NaNs, distinct values and range of every raw order column."""
    return profile_columns(_feed(spark, tables_dir))


def status_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status spelling, its normalized form and whether the gate accepts it."""
    counts = value_counts(_feed(spark, tables_dir), "status", "raw_status")
    normalized = upper_full(F.col("raw_status"))
    return counts.select(
        "raw_status",
        normalized.alias("normalized"),
        (F.col("raw_status").isNull() | normalized.isin(P.VALID_STATUSES)).alias("accepted"),
        F.col("rows").cast("long"),
    )


def region_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw region spellings grouped by their trimmed, upper-cased form.

    The window runs over the distinct raw values only (one row per spelling),
    never over the order rows.
    """
    feed = _feed(spark, tables_dir).filter(F.col("region").isNotNull())
    counts = value_counts(feed, "region", "raw_region")
    canonical = upper_full(strip_surrounding_space(F.col("raw_region")))
    return counts.select(
        "raw_region",
        canonical.alias("canonical"),
        upper_full(F.col("raw_region")).alias("gold_region"),
        F.col("rows").cast("long"),
        F.count(F.lit(1)).over(Window.partitionBy(canonical)).cast("long").alias("variants"),
    )


def unparsable_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order time texts the gate rejects, with rows, files and the least example file."""
    feed = _feed(spark, tables_dir)
    rejected = feed.filter(F.col("order_ts").isNotNull() & parse_iso_timestamp(F.col("order_ts")).isNull())
    return rejected.groupBy("order_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.min("source_file").alias("example_file"),
    )


def customer_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: rows sent, rows quarantined, the failure share and passed revenue."""
    tagged = tagged_from_feed(spark, tables_dir).filter(F.col("customer_id").isNotNull())
    is_fail = F.col("quality_status") == F.lit(FAIL)
    grouped = tagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_fail).alias("failed_rows"),
        F.sum(F.when(F.col("quality_status") == F.lit(PASS), F.col("order_amount"))).alias("_passed"),
    )
    return grouped.select(
        "customer_id",
        F.col("rows").cast("long"),
        F.col("failed_rows").cast("long"),
        (F.col("failed_rows") / F.col("rows")).alias("fail_share"),
        F.coalesce(F.round(F.col("_passed"), 2), F.lit(0.0)).alias("passed_revenue"),
    )


def _top_code(counts: list[Column], codes: list[str]) -> Column:
    """The code with the highest count, ties broken by rule order; NULL when every count is 0."""
    ranked = F.greatest(
        *[F.struct(c.alias("n"), F.lit(-i).alias("pos"), F.lit(code).alias("code")) for i, (c, code) in enumerate(zip(counts, codes))]
    )
    return F.when(ranked["n"] > 0, ranked["code"])


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, failed rows, pass rate and the most frequent reason code."""
    tagged = tagged_from_feed(spark, tables_dir)
    codes = P.ORDER_CODES
    grouped = tagged.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("reason_codes") > 0).alias("failed_rows"),
        *[F.count_if(F.array_contains("reason_codes", c)).alias(f"n_{i}") for i, c in enumerate(codes)],
    )
    return grouped.select(
        "source_file",
        F.col("rows").cast("long"),
        F.col("failed_rows").cast("long"),
        ((F.col("rows") - F.col("failed_rows")) / F.col("rows")).alias("pass_rate"),
        _top_code([F.col(f"n_{i}") for i in range(len(codes))], codes).alias("top_reason"),
    )


def quality_trend_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: a row_quality row and one row per code that fired that day."""
    tagged = _tagged_with_landing(spark, tables_dir)
    codes = P.ORDER_CODES
    per_day = tagged.groupBy(utc_date(F.col("landed_at")).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("records_checked"),
        F.count_if(F.size("reason_codes") > 0).alias("failed_rows"),
        *[F.count_if(F.array_contains("reason_codes", c)).alias(f"n_{i}") for i, c in enumerate(codes)],
    )
    entries = F.explode(
        F.array(
            F.struct(F.lit("row_quality").alias("check_type"), F.col("failed_rows").alias("failure_count")),
            *[F.struct(F.lit(c).alias("check_type"), F.col(f"n_{i}").alias("failure_count")) for i, c in enumerate(codes)],
        )
    ).alias("e")
    return (
        per_day.select("landing_date", "records_checked", "failed_rows", entries)
        .filter((F.col("e.check_type") == "row_quality") | (F.col("e.failure_count") > 0))
        .select(
            "landing_date",
            F.col("e.check_type").alias("check_type"),
            F.col("records_checked").cast("long"),
            F.col("e.failure_count").cast("long").alias("failure_count"),
            ((F.col("records_checked") - F.col("failed_rows")) / F.col("records_checked")).alias("pass_rate"),
        )
    )


def pass_rate_drop_alerts(spark: SparkSession, tables_dir: str, drop: float = 0.05) -> DataFrame:
    """Landing days whose pass rate falls more than ``drop`` below the previous landing day's.

    Alerts are stored in a history table partitioned by run id; rerunning a
    run replaces only its partition.  The ordered window runs over one row per
    landing date, never over order rows.
    """
    trend = quality_trend_by_landing_day(spark, tables_dir).filter(F.col("check_type") == "row_quality")
    w = Window.orderBy("landing_date")
    with_prev = trend.select(
        "landing_date",
        F.lag("landing_date").over(w).alias("prev_landing_date"),
        "pass_rate",
        F.lag("pass_rate").over(w).alias("prev_pass_rate"),
    )
    alerts = with_prev.filter(
        F.col("prev_landing_date").isNotNull() & (F.col("prev_pass_rate") - F.col("pass_rate") > F.lit(drop))
    ).withColumn("delta", F.col("pass_rate") - F.col("prev_pass_rate"))
    wh = Warehouse(spark, job_root(spark, "pass_rate_drop_alerts", tables_dir))
    # A run's own partition folder: replaced even when there is no alert.
    partition = f"pass_rate_alerts/pipeline_run_id={P.DEFAULT_RUN_ID}"
    alerts = alerts.select("landing_date", "prev_landing_date", "pass_rate", "prev_pass_rate", "delta")
    wh.write(alerts, partition)
    return wh.read(partition, schema=alerts.schema)


def reason_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two reason codes fire on the same row, for every pair that co-occurs.

    One global aggregate with a conditional count per code and per ordered
    pair of codes (66 pairs for 12 rules): each task emits one partial row.
    """
    tagged = tagged_from_feed(spark, tables_dir)
    codes = P.ORDER_CODES
    has = {c: F.array_contains("reason_codes", c) for c in codes}
    pairs = [(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))]
    wide = tagged.agg(
        *[F.count_if(has[c]).alias(f"n_{i}") for i, c in enumerate(codes)],
        *[F.count_if(has[codes[i]] & has[codes[j]]).alias(f"p_{i}_{j}") for i, j in pairs],
    )
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(codes[i]).alias("reason_a"),
                    F.lit(codes[j]).alias("reason_b"),
                    F.col(f"p_{i}_{j}").cast("long").alias("rows"),
                    (F.col(f"p_{i}_{j}") / F.col(f"n_{i}")).alias("share_of_a"),
                )
                for i, j in pairs
            ]
        )
    ).alias("e")
    return wide.select(entries).select("e.*").filter(F.col("rows") > 0)


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: rows, rows with a readable order time, rows landed over 24 hours late, max delay."""
    feed = _feed(spark, tables_dir)
    ts = parse_iso_timestamp(F.col("order_ts"))
    delay_micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(ts)
    return (
        feed.select(utc_date(F.col("landed_at")).alias("landing_date"), delay_micros.alias("_delay"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count("_delay").cast("long").alias("timed_rows"),
            F.count_if(F.col("_delay") > F.lit(24 * MICROS_PER_HOUR)).cast("long").alias("late_rows"),
            (F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against received lines per file, plus files missing from either side."""
    manifest = read_input(spark, tables_dir, "file_manifest")
    landed = (
        _feed(spark, tables_dir)
        .select("source_file", "line_no", F.lit("orders").alias("_channel"))
        .unionByName(
            read_input(spark, tables_dir, "order_json_lines").select(
                "source_file", "line_no", F.lit("web").alias("_channel")
            )
        )
    )
    received = landed.groupBy("source_file").agg(
        F.count_distinct("line_no").alias("received_lines"),
        F.count(F.lit(1)).alias("received_rows"),
        F.min("_channel").alias("_channel"),
    )
    m = manifest.select("source_file", "channel", "declared_rows")
    joined = m.join(received, on="source_file", how="full_outer")
    status = (
        F.when(F.col("received_rows").isNull(), F.lit("MISSING_FILE"))
        .when(F.col("declared_rows").isNull(), F.lit("UNLISTED_FILE"))
        .when(F.col("declared_rows") != F.col("received_lines"), F.lit("COUNT_MISMATCH"))
        .otherwise(F.lit("OK"))
    )
    return joined.select(
        "source_file",
        F.coalesce(F.col("channel"), F.col("_channel")).alias("channel"),
        F.col("declared_rows").cast("long"),
        F.coalesce(F.col("received_lines"), F.lit(0)).cast("long").alias("received_lines"),
        F.coalesce(F.col("received_rows"), F.lit(0)).cast("long").alias("received_rows"),
        status.alias("status"),
    )


def duplicate_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order id carried by several rows: copies, distinct versions, files and the landing span."""
    versions = P.ORDER_CONTRACT.names + ["promo_code"]
    return D.duplicate_groups(_feed(spark, tables_dir), "order_id", versions, "source_file", "landed_at").select(
        "order_id",
        F.col("rows").cast("long"),
        F.col("versions").cast("long"),
        F.col("files").cast("long"),
        "first_landed",
        "last_landed",
    )


def dedupe_exact_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct landed line with the number of identical copies."""
    return D.dedupe_exact(_feed(spark, tables_dir)).withColumn("copies", F.col("copies").cast("long"))


def product_price_outliers(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Passed orders whose unit price is more than ``factor`` times off the product's median price.

    Medians are exact over the product's passed, non-NaN prices; products with
    fewer than 5 priced rows or a median of 0 are not judged.
    """
    passed = passed_rows(tagged_from_feed(spark, tables_dir)).select("order_id", "product_id", "unit_price")
    priced = passed.filter(~F.isnan("unit_price"))
    medians = group_medians(priced, ["product_id"], "unit_price", "median_price", "_priced").filter(
        (F.col("_priced") >= 5) & (F.col("median_price") > 0)
    )
    flagged = priced.join(medians, on="product_id").filter(
        (F.col("unit_price") > F.lit(factor) * F.col("median_price"))
        | (F.col("unit_price") < F.col("median_price") / F.lit(factor))
    )
    return flagged.select(
        "order_id",
        "product_id",
        "unit_price",
        "median_price",
        (F.col("unit_price") / F.col("median_price")).alias("ratio"),
    )


def quarantine_aging(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per reason code: quarantined rows, and how long they have waited since landing, in hours.

    Waits end at ``as_of``, by default the latest landing in the feed.  A row
    counts under each of its codes.
    """
    if as_of is None:
        as_of = _feed(spark, tables_dir).agg(F.max("landed_at")).first()[0]
    coded = P.reason_codes_with(bronze_from_feed(spark, tables_dir), ["landed_at"]).select(
        F.explode("reason_codes").alias("check_type"), F.unix_micros("landed_at").alias("_landed")
    )
    hours = lambda micros: (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.col(micros)) / F.lit(MICROS_PER_HOUR)
    return group_medians(coded, ["check_type"], "_landed", "_median", "rows", "_oldest").select(
        "check_type",
        "rows",
        F.timestamp_micros("_oldest").alias("oldest_landed_at"),
        hours("_median").alias("median_wait_hours"),
        hours("_oldest").alias("max_wait_hours"),
    )


def producer_reject_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with their raw values and reasons, stored by landed file so that each producer gets its own.

    Every run judges all landed files and replaces all rejects: a later file
    can turn a line of an earlier one into a duplicate.  Rows of a file are
    kept together unless there are too many for one task.
    """
    raw = [c for c in _feed(spark, tables_dir).columns if c not in P.LANDING_COLUMNS]
    bronze = bronze_from_feed(spark, tables_dir).withColumn("_raw", F.struct(*raw))
    failing = P.tag(P.standardize(bronze, keep=("line_no", "_raw"))).filter(F.col("quality_status") == FAIL)
    # Rows of one line are copies of each other, so all of them fail or none does.
    lines = failing.groupBy(F.col("_source_file").alias("source_file"), "line_no").agg(
        F.first("_raw").alias("_raw"), F.first("reason_codes").alias("reason_codes"), F.count(F.lit(1)).alias("deliveries")
    )
    rejects = lines.select("source_file", "line_no", "_raw.*", "reason_codes", "deliveries")
    wh = Warehouse(spark, job_root(spark, "producer_reject_files", tables_dir))
    by_file = rejects.withColumn("landed_file", F.col("source_file")).hint("rebalance", "landed_file")
    wh.write(by_file, "producer_rejects", partition_by=["landed_file"])
    return wh.read("producer_rejects", schema=by_file.schema).select(*rejects.columns)


__all__ = [
    "column_profile",
    "customer_quality_scorecard",
    "dedupe_exact_replays",
    "duplicate_order_groups",
    "late_arrivals_by_day",
    "manifest_reconciliation",
    "pass_rate_drop_alerts",
    "producer_reject_files",
    "product_price_outliers",
    "quarantine_aging",
    "quality_by_source_file",
    "quality_trend_by_landing_day",
    "reason_cooccurrence",
    "region_variant_audit",
    "status_value_audit",
    "unparsable_timestamps",
]


"""Jobs over steward corrections: winners, rejects and reprocessing of quarantined orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.numbers import parse_decimal_text, parse_integer_text, round_money
from rowgate.functions.text import upper_full
from rowgate.functions.timestamps import parse_iso_timestamp
from rowgate.jobs.order_gate import FEED, tagged_from_feed
from rowgate.operators import corrections as C
from rowgate.operators.aggregates import daily_volume, revenue_by_dimension
from rowgate.operators.duplicates import duplicate_keys
from rowgate.operators.gate import FAIL, PASS, passed_rows, quarantine_rows, tag_rows
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse, job_root, read_input

# Order fields a steward may correct: every contract field but the key.
CORRECTABLE_FIELDS = [
    "customer_id",
    "order_ts",
    "region",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "status",
]

# How corrected text becomes a silver value, as standardization would read it.
STANDARDIZERS = {
    "customer_id": lambda v: v,
    "order_ts": parse_iso_timestamp,
    "region": upper_full,
    "product_id": lambda v: v,
    "quantity": lambda v: parse_integer_text(v, "int"),
    "unit_price": lambda v: parse_decimal_text(v, "double"),
    "discount_amount": lambda v: F.coalesce(parse_decimal_text(v, "double"), F.lit(0.0)),
    "status": upper_full,
}


def _corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "order_corrections")


def latest_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning correction per order and field: latest filed, then greatest id."""
    return C.latest_corrections(_corrections(spark, tables_dir), CORRECTABLE_FIELDS)


def invalid_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that cannot be applied, with every reason."""
    ids = read_input(spark, tables_dir, FEED).select("order_id")
    return C.invalid_corrections(_corrections(spark, tables_dir), ids, CORRECTABLE_FIELDS)


def _reprocessed(spark: SparkSession, tables_dir: str, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """All tagged orders, and the quarantined ones gated again with their winning corrections, both as stored in ``wh``.

    A reprocessed row is a duplicate when its order id is on a passed row or on
    another reprocessed row.  ``_row`` names the row that it comes from; it is
    assigned once, when the tagged orders are stored.
    """
    wh.write(tagged_from_feed(spark, tables_dir).withColumn("_row", F.monotonically_increasing_id()), "tagged_orders")
    tagged = wh.read("tagged_orders")
    winners = C.latest_corrections(_corrections(spark, tables_dir), CORRECTABLE_FIELDS)
    silver = tagged.filter(F.col("quality_status") == FAIL).drop("reason_codes", "quality_status", "order_amount", P.DUPLICATE_FLAG)
    corrected = C.apply_winners(silver, C.pivot_winners(winners, CORRECTABLE_FIELDS), CORRECTABLE_FIELDS, STANDARDIZERS)

    repeated = duplicate_keys(corrected, [P.KEY]).select(F.col(P.KEY).alias("_rep_id"), F.lit(True).alias("_rep"))
    passed_ids = passed_rows(tagged).select(F.col(P.KEY).alias("_passed_id")).distinct().withColumn("_clash", F.lit(True))
    flagged = (
        corrected.join(repeated, corrected[P.KEY] == repeated["_rep_id"], "left")
        .join(passed_ids, corrected[P.KEY] == passed_ids["_passed_id"], "left")
        .withColumn(P.DUPLICATE_FLAG, F.coalesce(F.col("_rep"), F.lit(False)) | F.coalesce(F.col("_clash"), F.lit(False)))
        .drop("_rep_id", "_rep", "_passed_id", "_clash")
    )
    wh.write(tag_rows(flagged, P.ORDER_RULES, {"order_amount": P.order_amount()}), "reprocessed_orders")
    return tagged, wh.read("reprocessed_orders")


def reprocess_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-gate quarantined orders after applying winning corrections; release rows that now pass.

    Released rows join the stored passed orders; rows still failing replace
    their quarantine entries with the new codes.
    """
    wh = Warehouse(spark, job_root(spark, "reprocess_quarantine", tables_dir))
    tagged, result = _reprocessed(spark, tables_dir, wh)
    columns = [c for c in tagged.columns if c != "_row"]
    wh.write(passed_rows(tagged).unionByName(passed_rows(result).select(*tagged.columns)).select(*columns), P.PASSED)
    untouched = tagged.join(result.select("_row"), on="_row", how="left_anti")
    rows = untouched.select(*columns).unionByName(result.select(*columns))
    wh.write(quarantine_rows(rows, P.DEFAULT_RUN_ID, P.DEFAULT_RUN_TS), P.QUARANTINE)
    return result.select(
        "order_id",
        "_source_file",
        F.col("fields_changed").cast("long"),
        "reason_codes",
        "quality_status",
        "order_amount",
    )


def restate_gold_after_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both gold tables with the orders that corrections release; per region, the figures before and after.

    Released orders are told from those that passed at once, so one aggregate
    gives both states and no stored table is added to.
    """
    wh = Warehouse(spark, job_root(spark, "restate_gold_after_corrections", tables_dir))
    tagged, result = _reprocessed(spark, tables_dir, wh)
    before = passed_rows(tagged).withColumn("_released", F.lit(False))
    after = before.unionByName(passed_rows(result).select(*tagged.columns).withColumn("_released", F.lit(True)))
    wh.write(daily_volume(after, key_is_unique=True), P.GOLD_DAILY)
    wh.write(revenue_by_dimension(after, key_is_unique=True), P.GOLD_REGION)
    known = F.when(~F.col("_released"), F.col("order_amount"))
    return after.groupBy("region").agg(
        F.count_if(~F.col("_released")).cast("long").alias("order_count_before"),
        F.count(F.lit(1)).cast("long").alias("order_count_after"),
        F.coalesce(round_money(F.sum(known)), F.lit(0.0)).alias("gross_revenue_before"),
        round_money(F.sum("order_amount")).alias("gross_revenue_after"),
    )


def correction_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per steward team: corrections applied, and the reprocessed rows that they released or that still fail.

    Rows are counted per order first, so an order that is sent many times is
    matched with its corrections once.
    """
    wh = Warehouse(spark, job_root(spark, "correction_effectiveness", tables_dir))
    _, result = _reprocessed(spark, tables_dir, wh)
    orders = result.groupBy(P.KEY).agg(
        F.count_if(F.col("quality_status") == PASS).alias("released"), F.count_if(F.col("quality_status") == FAIL).alias("failing")
    )
    corrections = _corrections(spark, tables_dir)
    applied = C.latest_corrections(corrections, CORRECTABLE_FIELDS).groupBy(P.KEY, "corrected_by").agg(F.count(F.lit(1)).alias("applied"))
    found = applied.join(orders, P.KEY).select("corrected_by", "applied", "released", "failing")
    teams = corrections.select("corrected_by", *[F.lit(0).cast("long").alias(c) for c in ("applied", "released", "failing")]).distinct()
    return found.unionByName(teams).groupBy("corrected_by").agg(
        F.sum("applied").alias("corrections_applied"), F.sum("released").alias("rows_released"), F.sum("failing").alias("rows_failing")
    )

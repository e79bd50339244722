"""The order preset: contracts, rules and table names of the order quality flow.

This is the only module that names order columns.  The preset is deliberately
lenient in places: a NULL status passes, stored text is never trimmed, and an
absent or unparsable discount becomes 0.0.  Every copy of a repeated order id
fails, the first included.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate import rules as R
from rowgate.contract import Contract, Field
from rowgate.functions.numbers import round_money
from rowgate.functions.text import upper_full
from rowgate.operators.conform import conform_columns
from rowgate.operators.duplicates import flag_duplicates
from rowgate.operators.gate import tag_rows

# Order statuses the gate accepts, exactly as written (after upper-casing).
VALID_STATUSES = ["CREATED", "PAID", "SHIPPED", "CANCELLED", "RETURNED"]

# Label written to the _source_system lineage column of order bronze tables.
SOURCE_SYSTEM = "retail_orders"

# Default run identity used when a caller gives none: a fixed instant after the
# landing window, so that repeated runs produce identical tables.
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_RUN_ID = DEFAULT_RUN_TS.strftime("%Y%m%d%H%M%S")

ORDER_CONTRACT = Contract(
    fields=(
        Field("order_id", "string", "string"),
        Field("customer_id", "string", "string"),
        Field("order_ts", "string", "timestamp"),
        Field("region", "string", "string", normalize=upper_full),
        Field("product_id", "string", "string"),
        Field("quantity", "bigint", "int"),
        Field("unit_price", "double", "double"),
        Field("discount_amount", "double", "double", required=False, default=0.0),
        # Listed as required by producers, but a NULL status passes the gate.
        Field("status", "string", "string", required=False, normalize=upper_full),
    ),
    carry=("_source_file", "_ingestion_ts"),
)

KEY = "order_id"
DUPLICATE_FLAG = "is_duplicate_order_id"
DUPLICATE_CODE = "DUPLICATE_ORDER_ID"

# Landing columns of the feed, outside the contract but not drift.
LANDING_COLUMNS = ["source_file", "line_no", "landed_at"]
DRIFT_IGNORE = [DUPLICATE_FLAG, *LANDING_COLUMNS]

ORDER_RULES = [
    R.not_blank("order_id", "NULL_ORDER_ID"),
    R.not_null("customer_id", "NULL_CUSTOMER_ID"),
    R.not_null("order_ts", "NULL_OR_INVALID_ORDER_TS"),
    R.not_null("region", "NULL_REGION"),
    R.not_null("product_id", "NULL_PRODUCT_ID"),
    R.not_null("quantity", "NULL_QUANTITY"),
    R.not_null("unit_price", "NULL_UNIT_PRICE"),
    R.at_least("quantity", 0, "INVALID_QUANTITY", strict=True),
    R.at_least("unit_price", 0, "INVALID_UNIT_PRICE"),
    R.at_least("discount_amount", 0, "INVALID_DISCOUNT"),
    R.allowed_values("status", VALID_STATUSES, "INVALID_STATUS"),
    R.flagged(DUPLICATE_FLAG, DUPLICATE_CODE),
]
ORDER_CODES = R.codes(ORDER_RULES)

# Stored table names of the staged flow, in the order the stages write them.
BRONZE = "bronze_orders"
SILVER = "silver_orders"
SCHEMA_CHECKS = "schema_quality_checks"
PASSED = "silver_orders_valid"
QUARANTINE = "quarantine_orders"
METRICS = "quality_metrics_summary"
GOLD_DAILY = "gold_daily_order_volume"
GOLD_REGION = "gold_revenue_by_region"
STAGE_TABLES = [BRONZE, SILVER, SCHEMA_CHECKS, PASSED, QUARANTINE, METRICS, GOLD_DAILY, GOLD_REGION]


def order_amount() -> Column:
    """Quantity times unit price minus discount, rounded to 2 places; NULL when either factor is NULL."""
    return round_money(F.col("quantity") * F.col("unit_price") - F.col("discount_amount"))


def add_lineage(raw: DataFrame, run_ts: dt.datetime, source_file: Column | None = None) -> DataFrame:
    """Bronze lineage: source file, one ingestion timestamp for the run, and the source label."""
    src = source_file if source_file is not None else F.col("source_file")
    return raw.withColumns(
        {
            "_source_file": src.cast("string"),
            "_ingestion_ts": F.lit(run_ts).cast("timestamp"),
            "_source_system": F.lit(SOURCE_SYSTEM),
        }
    )


def standardize(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze to silver: conform to the typed contract, then flag every copy of a repeated order id.

    ``keep`` names further bronze columns to carry after the lineage columns,
    for reports that need them (such as the landing time).
    """
    contract = ORDER_CONTRACT if not keep else Contract(ORDER_CONTRACT.fields, ORDER_CONTRACT.carry + tuple(keep))
    return flag_duplicates(conform_columns(bronze, contract), [KEY], DUPLICATE_FLAG)


def tag(silver: DataFrame) -> DataFrame:
    """Silver to tagged rows: reason codes, PASS/FAIL status and the net order amount."""
    return tag_rows(silver, ORDER_RULES, {"order_amount": order_amount()})


def reason_codes_with(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of every bronze row its order id, the named ``columns`` and the reason codes that ``tag`` would give it.

    The rules that need a single row are applied first, so that finding
    repeated ids moves these few columns and not whole orders.
    """
    contract = Contract(ORDER_CONTRACT.fields, ORDER_CONTRACT.carry + tuple(columns))
    alone = tag(conform_columns(bronze, contract).withColumn(DUPLICATE_FLAG, F.lit(False)))
    flagged = flag_duplicates(alone.select(KEY, *columns, "reason_codes"), [KEY], DUPLICATE_FLAG)
    repeated = F.array_append("reason_codes", F.lit(DUPLICATE_CODE))
    return flagged.select(KEY, *columns, F.when(F.col(DUPLICATE_FLAG), repeated).otherwise(F.col("reason_codes")).alias("reason_codes"))

"""Mapping a back-office invoice-line export onto the order contract.

One order row per invoice line: the order id joins invoice number and stock
code, cancellations (invoice numbers starting with ``C``) become CANCELLED
orders with positive quantities, and the local ``M/D/YYYY H:MM`` invoice time
is read as UTC.  The mapped rows then go through the order gate unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.operators.duplicates import flag_duplicates
from rowgate.presets import orders as P

SOURCE_LABEL = "invoice_lines"
CANCELLATION_PREFIX = "C"

# Header names of the export's CSV files, and the invoice-line columns they fill.
CSV_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_no",
    "Country": "country",
}
# Invoice-line columns that aren't text.
LINE_TYPES = {"quantity": "bigint", "unit_price": "double", "customer_no": "bigint"}

_INVOICE_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def invoice_time(text: Column) -> Column:
    """Read ``M/D/YYYY H:MM`` as a UTC timestamp; other text or an impossible date is NULL.

    An explicit ``+0000`` offset is appended before parsing, so the result
    does not depend on the session time zone.
    """
    return F.when(
        text.rlike(_INVOICE_DATE),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("M/d/yyyy H:mm Z")),
    )


def map_invoice_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines as order rows with the duplicate flag judged over the mapped rows; repeats kept."""
    cancelled = F.col("invoice_no").startswith(CANCELLATION_PREFIX)
    mapped = lines.select(
        F.concat(F.col("invoice_no"), F.lit("/"), F.col("stock_code")).alias("order_id"),
        F.col("customer_no").cast("string").alias("customer_id"),
        invoice_time(F.col("invoice_date")).alias("order_ts"),
        F.upper(F.col("country")).alias("region"),
        F.col("stock_code").alias("product_id"),
        F.when(cancelled, F.abs(F.col("quantity"))).otherwise(F.col("quantity")).try_cast("int").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.lit(0.0).alias("discount_amount"),
        F.when(cancelled, F.lit("CANCELLED")).otherwise(F.lit("PAID")).alias("status"),
        F.lit(SOURCE_LABEL).alias("_source_file"),
    )
    return flag_duplicates(mapped, [P.KEY], P.DUPLICATE_FLAG)


def typed_invoice_lines(texts: DataFrame) -> DataFrame:
    """Invoice lines from text columns; numbers that can't be read are NULL."""
    return texts.withColumns({name: F.col(name).try_cast(kind) for name, kind in LINE_TYPES.items()})

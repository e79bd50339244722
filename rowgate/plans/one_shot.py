"""The one-shot order flow: every stage in one call, over the same transforms as the staged flow.

Bronze is stored once and every later stage reads stored tables, so the raw
input is parsed exactly once after schema inference (two passes in all).
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from typing import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.drift import drift_checks, schema_types
from rowgate.plans import stages as S
from rowgate.presets import invoices as INV
from rowgate.presets import orders as P
from rowgate.sources.csv_files import read_csv_files
from rowgate.sources.json_lines import read_json_files
from rowgate.sources.tables import Warehouse


@contextmanager
def case_sensitive_names(spark: SparkSession) -> Iterator[None]:
    """Resolve column names case-sensitively inside the block, restoring the setting after.

    Raw JSON may carry keys that differ only in case (``Order_ID`` next to
    ``order_id``); they are different columns and must stay apart when stored.
    """
    previous = spark.conf.get("spark.sql.caseSensitive", "false")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def json_files_bronze(spark: SparkSession, path: str, run_ts: dt.datetime) -> DataFrame:
    """Bronze from JSON Lines files: inferred schema, malformed lines kept, lineage columns added."""
    return P.add_lineage(read_json_files(spark, path), run_ts, F.col("_source_file"))


def run_one_shot(wh: Warehouse, bronze: DataFrame, run_id: str, run_ts: dt.datetime) -> None:
    """Store bronze, silver, schema checks, passed, quarantine, metrics and both gold tables."""
    S.run_bronze(wh, bronze, run_id)
    S.run_silver(wh, run_id, run_ts)
    S.run_quality(wh, run_id, run_ts)
    S.run_gold(wh, run_id)


def run_invoice_files(
    wh: Warehouse, path: str, run_id: str, run_ts: dt.datetime, columns: Mapping[str, str] = INV.CSV_COLUMNS
) -> None:
    """The same eight datasets from an invoice export in CSV files.

    ``columns`` maps header names to invoice-line columns.  Bronze keeps the
    files' texts; silver holds the order rows they are mapped to, so only
    silver is checked against the order contract.
    """
    S.run_bronze(wh, P.add_lineage(read_csv_files(wh.spark, path, columns), run_ts, F.col("_source_file")), run_id)
    wh.write(INV.map_invoice_lines(INV.typed_invoice_lines(wh.read(P.BRONZE))), P.SILVER)
    layer = (schema_types(wh.read(P.SILVER)), P.ORDER_CONTRACT.typed_schema())
    wh.write(drift_checks(wh.spark, [layer], run_ts, ignore=P.DRIFT_IGNORE), P.SCHEMA_CHECKS)
    S.run_quality(wh, run_id, run_ts)
    S.run_gold(wh, run_id)

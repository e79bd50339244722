"""Changes to the stored tables of a finished run: erasing customers and recovering orders that were sent repeatedly."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.contract import Contract
from rowgate.functions.text import is_blank_spaces
from rowgate.operators.conform import conform_columns
from rowgate.operators.gate import FAIL, PASS, quarantine_rows
from rowgate.plans import stages as S
from rowgate.plans.incremental import latest_version
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse

#: Stored tables that hold rows of single customers.
CUSTOMER_TABLES = [P.BRONZE, P.SILVER, P.PASSED, P.QUARANTINE]


def _counts(wh: Warehouse) -> dict[str, int]:
    return {row["table_name"]: row["row_count"] for row in S.table_counts(wh).collect()}


def erase_customers(wh: Warehouse, customer_ids: Sequence[str], run_id: str) -> DataFrame:
    """Erase rows whose customer id is listed, rebuild the gold tables, and return each table's rows before and after.

    Ids are compared exactly; rows without one stay, and so do the duplicate
    flags and reason codes of all other rows.  A table without such rows isn't
    touched.  Erasing again after a stop completes the work.
    """
    listed = F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False))
    for name in CUSTOMER_TABLES:
        wh.finish_rewrite(name)
    before = _counts(wh)
    for name in CUSTOMER_TABLES:
        if wh.read(name).filter(listed).limit(1).count():
            wh.rewrite(name, lambda rows: rows.filter(~listed))
    S.run_gold(wh, run_id)
    after = _counts(wh)
    rows = [(name, before[name], after[name]) for name in P.STAGE_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def resolve_duplicates(wh: Warehouse, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Judge every order that was sent repeatedly by its latest version alone, and move it accordingly.

    Good ones join the stored passed orders, unless they are there already; for
    the others, the latest version with its codes takes the place of all
    versions in quarantine.  An earlier version never stands in for a bad
    latest one.  Gold tables are rebuilt.
    """
    for name in (P.PASSED, P.QUARANTINE):
        wh.finish_rewrite(name)
    landed = wh.read(P.BRONZE).filter(~is_blank_spaces(F.col(P.KEY)))
    repeated = latest_version(landed, P.KEY, ["landed_at", "source_file", "line_no"]).filter(F.col("versions") > 1)
    contract = Contract(P.ORDER_CONTRACT.fields, P.ORDER_CONTRACT.carry + ("line_no", "versions"))
    judged = P.tag(conform_columns(repeated, contract).withColumn(P.DUPLICATE_FLAG, F.lit(False)))
    wh.write(judged, "resolved_orders")
    resolved = wh.read("resolved_orders")

    passed = wh.read(P.PASSED)
    recovered = resolved.filter(F.col("quality_status") == PASS).join(passed.select(P.KEY), P.KEY, "left_anti")
    wh.write(recovered.select(*passed.columns), P.PASSED, mode="append")
    failing = quarantine_rows(resolved.filter(F.col("quality_status") == FAIL), run_id, run_ts)
    ids = resolved.select(P.KEY)
    wh.rewrite(P.QUARANTINE, lambda rows: rows.join(ids, P.KEY, "left_anti").select(*rows.columns).unionByName(failing.select(*rows.columns)))
    S.run_gold(wh, run_id)
    return resolved.select(
        P.KEY, "versions", F.col("_source_file").alias("source_file"), "line_no", "reason_codes", "quality_status", "order_amount"
    )

"""Eight orders in two landed JSON files, end to end through the one-shot flow.

The orders are invented for the test, and the expected tables worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rowgate.plans.one_shot import json_files_bronze, run_one_shot
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse

RUN_TS = dt.datetime(2026, 5, 4, 6, 0, tzinfo=dt.timezone.utc)
RUN_ID = "20260504060000"


FIELDS = "order_id customer_id order_ts region product_id quantity unit_price discount_amount status gift_note".split()
FILES = {
    "morning.json": [
        ("A1", "buyer-1", "2026-03-10T08:00:00Z", "North Harbour", "item-7", 3, 10.5, 1.5, "paid"),
        ("A2", "buyer-2", "2026-03-10T21:30:00Z", "Lakeside", "item-2", 1, 250.25, 0.25, "Shipped"),
        ("A3", "buyer-1", "2026-03-11T00:10:00Z", "lakeside", "item-9", 5, 4.5, 0.5, "CREATED"),
        ("A4", "buyer-3", "2026-03-11T07:45:00Z", None, "item-1", 2, 8.75, 0.5, "PAID"),
    ],
    "evening.json": [
        ("A5", "buyer-4", "yesterday", "Lakeside", "item-1", 1, 8.75, 0.5, "PAID", "wrap it"),
        ("A6", "buyer-5", "2026-03-12T10:00:00Z", "Lakeside", "item-4", 1, 6.5, 0.5, "PAID", None),
        ("A6", "buyer-5", "2026-03-12T10:01:00Z", "Lakeside", "item-4", 2, 6.5, 0.5, "PAID", None),
        ("A7", "buyer-5", "2026-03-12T12:00:00Z", "Lakeside", "item-2", 2, 5.5, 0.5, "PAID", None),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    landing = tmp_path_factory.mktemp("landing")
    for name, orders in FILES.items():
        (landing / name).write_text("".join(json.dumps(dict(zip(FIELDS, order))) + "\n" for order in orders))
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    bronze = json_files_bronze(spark, f"{landing}/*.json", RUN_TS)
    run_one_shot(wh, bronze, RUN_ID, RUN_TS)
    return wh


def test_split(warehouse):
    assert {r.order_id for r in warehouse.read(P.PASSED).collect()} == {"A1", "A2", "A3", "A7"}
    rejected = warehouse.read(P.QUARANTINE).select("order_id", "reason_codes", "pipeline_run_id").collect()
    assert sorted((r.order_id, *r.reason_codes) for r in rejected) == [
        ("A4", "NULL_REGION"),
        ("A5", "NULL_OR_INVALID_ORDER_TS"),
        ("A6", "DUPLICATE_ORDER_ID"),
        ("A6", "DUPLICATE_ORDER_ID"),
    ]
    assert {r.pipeline_run_id for r in rejected} == {RUN_ID}


def test_gold(warehouse):
    assert sorted(map(tuple, warehouse.read(P.GOLD_DAILY).collect())) == [
        (dt.date(2026, 3, 10), 2, 280.0, 2),
        (dt.date(2026, 3, 11), 1, 22.0, 1),
        (dt.date(2026, 3, 12), 1, 10.5, 1),
    ]
    assert sorted(map(tuple, warehouse.read(P.GOLD_REGION).collect())) == [("LAKESIDE", 3, 8, 282.5), ("NORTH HARBOUR", 1, 3, 30.0)]


def test_schema_checks(warehouse):
    checks = warehouse.read(P.SCHEMA_CHECKS)
    assert [(r.check_type, r.column_name) for r in checks.where("status <> 'PASS'").collect()] == [("schema_extra_column", "gift_note")]
    assert set(P.ORDER_CONTRACT.raw_schema()) <= {r.column_name for r in checks.where("check_type = 'schema_type_match'").collect()}


def test_metrics(warehouse):
    rows = {r.check_type: (r.records_checked, r.failure_count) for r in warehouse.read(P.METRICS).where("status = 'FAIL'").collect()}
    assert rows == {"row_quality": (8, 4), "NULL_REGION": (8, 1), "NULL_OR_INVALID_ORDER_TS": (8, 1), "DUPLICATE_ORDER_ID": (8, 2)}


def test_one_run_timestamp_everywhere(warehouse):
    stamps = set()
    for name, col in [(P.BRONZE, "_ingestion_ts"), (P.SILVER, "_ingestion_ts"), (P.QUARANTINE, "quarantined_at"), (P.METRICS, "created_at")]:
        stamps |= {r[0] for r in warehouse.read(name).select(col).distinct().collect()}
    assert len(stamps) == 1


def test_rerun_replaces(spark, warehouse, tmp_path_factory):
    before = warehouse.read(P.BRONZE).count()
    bronze = warehouse.read(P.BRONZE)
    again = Warehouse(spark, warehouse.root + "_again")
    run_one_shot(again, bronze, RUN_ID, RUN_TS)
    run_one_shot(again, bronze, RUN_ID, RUN_TS)
    assert again.read(P.BRONZE).count() == before
    assert again.read(P.PASSED).count() == 4

"""Row-level edge cases of the order gate, each on a few made-up rows built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowgate.operators.gate import passed_rows
from rowgate.operators.aggregates import daily_volume, revenue_by_dimension
from rowgate.presets import orders as P

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
RAW = (
    "order_id string, customer_id string, order_ts string, region string, product_id string, "
    "quantity bigint, unit_price double, discount_amount double, status string, source_file string"
)
GOOD = ("ORD-1", "C-1", "2026-05-01T09:15:00Z", "West", "SKU-1", 2, 10.0, 0.0, "PAID", "f1")


def row(**changes):
    names = [c.split()[0] for c in RAW.split(", ")]
    values = dict(zip(names, GOOD))
    values.update(changes)
    return tuple(values[n] for n in names)


def tagged(spark, rows, schema=RAW):
    bronze = P.add_lineage(spark.createDataFrame(rows, schema), RUN_TS)
    return P.tag(P.standardize(bronze))


def codes_of(spark, rows, schema=RAW):
    return sorted((r["order_id"], tuple(r["reason_codes"])) for r in tagged(spark, rows, schema).collect())


def test_clean_row_passes_with_empty_codes(spark):
    r = tagged(spark, [row()]).first()
    assert r["reason_codes"] == [] and r["quality_status"] == "PASS" and r["order_amount"] == 20.0


def test_null_status_passes(spark):
    assert codes_of(spark, [row(status=None)]) == [("ORD-1", ())]


def test_missing_status_column_passes(spark):
    schema = ", ".join(c for c in RAW.split(", ") if not c.startswith("status"))
    values = tuple(v for v, c in zip(row(), RAW.split(", ")) if not c.startswith("status"))
    assert codes_of(spark, [values], schema) == [("ORD-1", ())]


def test_every_copy_of_a_duplicate_fails(spark):
    got = codes_of(spark, [row(), row(quantity=0)])
    assert sorted(got) == [("ORD-1", ("DUPLICATE_ORDER_ID",)), ("ORD-1", ("INVALID_QUANTITY", "DUPLICATE_ORDER_ID"))]


def test_one_null_id_is_not_a_duplicate(spark):
    assert codes_of(spark, [row(order_id=None)]) == [(None, ("NULL_ORDER_ID",))]


def test_two_null_ids_are_duplicates(spark):
    got = codes_of(spark, [row(order_id=None), row(order_id=None, product_id="SKU-2")])
    assert got == [(None, ("NULL_ORDER_ID", "DUPLICATE_ORDER_ID"))] * 2


def test_blank_ids_are_equal_untrimmed(spark):
    got = codes_of(spark, [row(order_id="  "), row(order_id="  "), row(order_id=" ")])
    assert sorted(got) == [(" ", ("NULL_ORDER_ID",)), ("  ", ("NULL_ORDER_ID", "DUPLICATE_ORDER_ID")), ("  ", ("NULL_ORDER_ID", "DUPLICATE_ORDER_ID"))]


def test_empty_customer_and_region_pass(spark):
    assert codes_of(spark, [row(customer_id="", region="")]) == [("ORD-1", ())]


@pytest.mark.parametrize("status, expected", [("paid", ()), (" paid", ("INVALID_STATUS",)), ("PAID\t", ("INVALID_STATUS",)), ("lost", ("INVALID_STATUS",))])
def test_status_is_upper_cased_not_trimmed(spark, status, expected):
    assert codes_of(spark, [row(status=status)]) == [("ORD-1", expected)]


def test_null_discount_becomes_zero(spark):
    r = tagged(spark, [row(discount_amount=None)]).first()
    assert r["discount_amount"] == 0.0 and r["quality_status"] == "PASS"


def test_text_discount_abc_becomes_zero(spark):
    schema = RAW.replace("discount_amount double", "discount_amount string")
    r = tagged(spark, [row(discount_amount="abc")], schema).first()
    assert r["discount_amount"] == 0.0 and r["quality_status"] == "PASS"


@pytest.mark.parametrize("qty", [3_000_000_000, None])
def test_oversized_or_null_quantity_is_null(spark, qty):
    r = tagged(spark, [row(quantity=qty)]).first()
    assert r["reason_codes"] == ["NULL_QUANTITY"] and r["order_amount"] is None


def test_text_quantity(spark):
    schema = RAW.replace("quantity bigint", "quantity string")
    got = {r["product_id"]: (r["quantity"], tuple(r["reason_codes"])) for r in tagged(
        spark,
        [row(order_id="A", product_id="p1", quantity="abc"), row(order_id="B", product_id="p2", quantity="2.7"),
         row(order_id="C", product_id="p3", quantity="-2"), row(order_id="D", product_id="p4", quantity="+7")],
        schema,
    ).collect()}
    assert got == {"p1": (None, ("NULL_QUANTITY",)), "p2": (None, ("NULL_QUANTITY",)), "p3": (-2, ("INVALID_QUANTITY",)), "p4": (7, ())}


def test_fractional_numeric_quantity_truncates(spark):
    schema = RAW.replace("quantity bigint", "quantity double")
    r = tagged(spark, [row(quantity=2.7)], schema).first()
    assert r["quantity"] == 2 and r["quality_status"] == "PASS"


def test_zero_price_with_discount_gives_negative_amount(spark):
    r = tagged(spark, [row(unit_price=0.0, discount_amount=5.0)]).first()
    assert r["quality_status"] == "PASS" and r["order_amount"] == -5.0


def test_nan_price_passes_and_spreads_to_revenue(spark):
    t = tagged(spark, [row(unit_price=float("nan"))])
    assert t.first()["quality_status"] == "PASS"
    region = revenue_by_dimension(passed_rows(t)).first()
    assert region["gross_revenue"] != region["gross_revenue"]


def test_rounding_is_half_away_from_zero_on_shortest_form(spark):
    r = tagged(spark, [row(quantity=1, unit_price=1.005, discount_amount=0.0)]).first()
    assert r["order_amount"] == 1.01


def test_cancelled_and_returned_count_toward_revenue(spark):
    t = tagged(spark, [row(order_id="A", status="CANCELLED"), row(order_id="B", status="returned")])
    assert revenue_by_dimension(passed_rows(t)).first()["gross_revenue"] == 40.0


def test_offset_time_counts_on_the_utc_date(spark):
    t = tagged(spark, [row(order_ts="2026-05-01T23:15:00-05:00")])
    assert daily_volume(passed_rows(t)).first()["order_date"] == dt.date(2026, 5, 2)


def test_case_sensitive_columns(spark):
    schema = RAW.replace("order_id string", "Order_ID string")
    from rowgate.plans.one_shot import case_sensitive_names

    with case_sensitive_names(spark):
        got = codes_of(spark, [row()], schema)
    assert got == [(None, ("NULL_ORDER_ID",))]


def test_no_rows(spark):
    from rowgate.operators import drift, metrics

    t = tagged(spark, [], RAW)
    checks = drift.drift_checks(spark, [], RUN_TS)
    rows = metrics.metrics_summary(t, P.ORDER_CODES, checks, "r", RUN_TS).collect()
    assert [(r["check_type"], r["status"], r["pass_rate"], r["records_checked"]) for r in rows] == [("row_quality", "PASS", 1.0, 0)]
    assert daily_volume(passed_rows(t)).count() == 0


def test_nested_value_becomes_typed_null(spark):
    schema = RAW.replace("order_ts string", "order_ts array<string>").replace("quantity bigint", "quantity array<bigint>")
    values = row()
    values = tuple([["x"] if i == 2 else ([1] if i == 5 else v) for i, v in enumerate(values)])
    r = tagged(spark, [values], schema).first()
    assert r["order_ts"] is None and r["quantity"] is None
    assert r["reason_codes"] == ["NULL_OR_INVALID_ORDER_TS", "NULL_QUANTITY"]


def test_standardize_keeps_every_row(spark):
    rows = [row(order_id=f"O{i}") for i in range(7)] + [row(order_id=None)] * 3
    t = tagged(spark, rows)
    assert t.count() == 10
    assert t.filter(F.col("quality_status") == "PASS").count() == 7

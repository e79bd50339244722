"""JSON lines: permissive parsing, schema inference and declared-schema dead letters.

Every line below is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations
from rowgate.streaming.orders import parse_declared

LINES = [
    ("f1", 1, '{"order_id":"A","quantity":4,"unit_price":27,"discount_amount":0.5}'),
    ("f1", 2, '{"order_id":"B","quantity":"1","unit_price":"27.5","status":"paid"}'),
    ("f1", 3, '{"order_id":"C", "quan'),
    ("f1", 4, "   "),
    ("f2", 1, '{"Order_ID":"D","items":[{"sku":"x","qty":1},{"sku":"y","qty":2}],"promo_code":null}'),
    ("f2", 2, "[1,2]"),
    ("f2", 3, ""),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no bigint, body string")


def test_declared_schema_marks_ill_typed_lines(spark):
    rows = {(r["_source_file"], r["line_no"]): r for r in parse_declared(lines_df(spark)).collect()}
    assert rows[("f1", 1)]["dead_letter"] is False and rows[("f1", 1)]["unit_price"] == 27.0
    assert rows[("f1", 2)]["dead_letter"] is True and rows[("f1", 2)]["quantity"] is None
    assert rows[("f1", 2)]["order_id"] == "B"
    assert rows[("f1", 3)]["dead_letter"] is True and rows[("f1", 3)]["order_id"] is None
    assert ("f1", 4) not in rows

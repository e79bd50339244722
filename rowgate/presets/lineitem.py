"""A line-item contract for the shared ``lineitem`` table: the same gate, different rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowgate import rules as R
from rowgate.operators.duplicates import flag_duplicates
from rowgate.operators.gate import tag_rows

KEYS = ["l_orderkey", "l_linenumber"]
DUPLICATE_FLAG = "is_duplicate_line"

LINEITEM_RULES = [
    R.not_null("l_orderkey", "NULL_ORDER_KEY"),
    R.not_null("l_partkey", "NULL_PART_KEY"),
    R.not_null("l_suppkey", "NULL_SUPP_KEY"),
    R.not_null("l_shipdate", "NULL_SHIP_DATE"),
    R.at_least("l_quantity", 0, "INVALID_QUANTITY", strict=True),
    R.at_least("l_extendedprice", 0, "INVALID_PRICE"),
    R.within("l_discount", 0, 1, "INVALID_DISCOUNT"),
    R.flagged(DUPLICATE_FLAG, "DUPLICATE_LINE"),
]
LINEITEM_CODES = R.codes(LINEITEM_RULES)


def tag(lineitem: DataFrame) -> DataFrame:
    """Flag repeated (order key, line number) pairs, NULLs equal, then tag every line."""
    return tag_rows(flag_duplicates(lineitem, KEYS, DUPLICATE_FLAG), LINEITEM_RULES)

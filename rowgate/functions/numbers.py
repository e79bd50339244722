"""Numeric parsing and rounding helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"
# An optional sign, digits with an optional fraction (or a bare fraction), nothing else.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_integer_text(text: Column, target: str = "int") -> Column:
    """Read text made of an optional sign and digits as an integer; overflow or other text is NULL."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast(target))


def parse_decimal_text(text: Column, target: str = "double") -> Column:
    """Read text that is a plain decimal number as a double; other text is NULL."""
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast(target))


def round_money(value: Column, places: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of a double.

    Spark's ``round`` on a double converts through its shortest decimal text,
    so 1.005 rounds to 1.01 rather than the 1.0 a binary-exact rounding gives.
    NaN and infinities pass through unchanged.
    """
    return F.round(value, places)

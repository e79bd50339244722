"""Scalar Column helpers shared by the operators; all compile to Spark built-ins."""
from rowgate.functions.numbers import parse_decimal_text, parse_integer_text, round_money
from rowgate.functions.text import (
    is_blank_spaces,
    is_blank_whitespace,
    strip_surrounding_space,
    upper_full,
)
from rowgate.functions.timestamps import at_utc_midnight, parse_iso_timestamp, utc_date, utc_iso_text

__all__ = [
    "at_utc_midnight",
    "is_blank_spaces",
    "is_blank_whitespace",
    "parse_decimal_text",
    "parse_integer_text",
    "parse_iso_timestamp",
    "round_money",
    "strip_surrounding_space",
    "upper_full",
    "utc_date",
    "utc_iso_text",
]

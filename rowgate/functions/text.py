"""Text predicates and normalizers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around a value: space, tab, line breaks, vertical tab, form feed and no-break space.
SURROUNDING_SPACE = " \t\n\r\v\f\u00A0"


def is_blank_spaces(text: Column) -> Column:
    """TRUE when text is NULL or empty after trimming space characters (U+0020) only."""
    return text.isNull() | (F.trim(text) == F.lit(""))


def is_blank_whitespace(text: Column) -> Column:
    """TRUE when non-NULL text is empty or made only of white space (any kind)."""
    return text.rlike(r"^\s*$")


def strip_surrounding_space(text: Column) -> Column:
    """Remove surrounding white space, including the no-break space U+00A0."""
    return F.btrim(text, F.lit(SURROUNDING_SPACE))


def upper_full(text: Column) -> Column:
    """Upper-case with full Unicode case mapping ('ß' becomes 'SS'); never trims."""
    return F.upper(text)

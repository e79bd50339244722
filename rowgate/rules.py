"""Row rules: a violation predicate paired with a reason code.

A rule fires only when its predicate is TRUE; a NULL predicate (for example a
comparison with a NULL value) fires nothing.  Five kinds cover the order
contract: not blank, not null, bounds, allowed values and uniqueness.  Any
boolean Column can be a rule through ``Rule`` itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.text import is_blank_spaces


@dataclass(frozen=True)
class Rule:
    """A reason code and a builder of the Column that is TRUE when a row breaks the rule.

    The Column is built on use, so rule lists can be declared at import time,
    before any Spark session exists.
    """

    code: str
    build: Callable[[], Column]

    @property
    def violation(self) -> Column:
        return self.build()


def custom(code: str, violation: Callable[[], Column]) -> Rule:
    """A rule from any boolean Column builder."""
    return Rule(code, violation)


def not_blank(column: str, code: str) -> Rule:
    """Fires when the value is NULL or empty after trimming spaces."""
    return Rule(code, lambda: is_blank_spaces(F.col(column)))


def not_null(column: str, code: str) -> Rule:
    """Fires when the value is NULL; empty text passes."""
    return Rule(code, lambda: F.col(column).isNull())


def at_least(column: str, bound: float, code: str, strict: bool = False) -> Rule:
    """Fires when the value is below ``bound`` (or not above it when ``strict``)."""
    def build() -> Column:
        c = F.col(column)
        return c <= F.lit(bound) if strict else c < F.lit(bound)

    return Rule(code, build)


def at_most(column: str, bound: float, code: str) -> Rule:
    """Fires when the value is above ``bound``."""
    return Rule(code, lambda: F.col(column) > F.lit(bound))


def within(column: str, low: float, high: float, code: str) -> Rule:
    """Fires when the value lies outside ``[low, high]``."""
    return Rule(code, lambda: (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high)))


def allowed_values(column: str, values: Sequence[str], code: str) -> Rule:
    """Fires when a non-NULL value is not exactly one of ``values``; NULL passes."""
    allowed = list(values)
    return Rule(code, lambda: F.col(column).isNotNull() & ~F.col(column).isin(allowed))


def flagged(column: str, code: str) -> Rule:
    """Fires when a boolean flag column, such as a duplicate-key flag, is TRUE."""
    return Rule(code, lambda: F.col(column))


def codes(rules: Sequence[Rule]) -> list[str]:
    """Reason codes of a rule list, in rule order."""
    return [r.code for r in rules]

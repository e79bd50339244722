"""An event contract for the shared ``events`` table: the same gate, different rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate import rules as R
from rowgate.functions.json import is_json_object
from rowgate.operators.duplicates import flag_duplicates
from rowgate.operators.gate import tag_rows

KEY = "event_id"
DUPLICATE_FLAG = "is_duplicate_event_id"

EVENT_RULES = [
    R.not_null("ts", "NULL_TS"),
    R.not_null("user_id", "NULL_USER_ID"),
    R.not_null("event_type", "NULL_EVENT_TYPE"),
    R.custom("BLANK_EVENT_TYPE", lambda: F.trim(F.col("event_type")) == F.lit("")),
    R.custom("INVALID_PROPS", lambda: F.col("props").isNotNull() & ~is_json_object(F.col("props"))),
    R.flagged(DUPLICATE_FLAG, "DUPLICATE_EVENT_ID"),
]
EVENT_CODES = R.codes(EVENT_RULES)


def tag(events: DataFrame) -> DataFrame:
    """Flag repeated event ids, then tag every event."""
    return tag_rows(flag_duplicates(events, [KEY], DUPLICATE_FLAG), EVENT_RULES)

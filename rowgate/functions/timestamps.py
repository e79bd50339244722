"""Timestamp parsing and UTC calendar helpers, all as native Column expressions.

Spark's own string-to-timestamp cast accepts shapes a data contract usually
wants rejected (a bare year such as ``2026``) and rejects some it should accept
(``HH:MM`` followed by ``Z``).  ``parse_iso_timestamp`` therefore validates the
text with a regular expression first, rebuilds one canonical ISO 8601 string
with an explicit zone, and only then casts.  Because the zone is always
explicit, the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.text import SURROUNDING_SPACE

# Date, optional 'T' or single space plus HH:MM[:SS[.fraction]], optional 'Z' or +-HH:MM.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)

MICROS_PER_DAY = 86_400_000_000


def parse_iso_timestamp(text: Column) -> Column:
    """Read ISO 8601 text as a UTC timestamp; anything else, or an impossible date, is NULL.

    Accepted: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
    ``HH:MM`` with optional ``:SS`` and fraction, optionally followed by ``Z``
    or ``+HH:MM`` / ``-HH:MM``.  Text without a zone is read as UTC.  Leading
    and trailing white space is ignored.
    """
    s = F.btrim(text, F.lit(SURROUNDING_SPACE))
    ok = s.rlike(ISO_TIMESTAMP_PATTERN)
    # Once the shape is validated, the parts sit at known positions, so the
    # canonical text is cut out with plain substring operations (one regular
    # expression per row in all).
    n = F.length(s)
    has_time = F.substring(s, 11, 1).isin("T", " ")
    zone = (
        F.when(s.endswith("Z"), F.lit("Z"))
        .when((n > F.lit(10)) & F.substring(s, -6, 1).isin("+", "-"), F.substring(s, -6, 6))
        .otherwise(F.lit(""))
    )
    time = F.when(has_time, s.substr(F.lit(12), n - F.lit(11) - F.length(zone)))
    canonical = F.concat(
        F.substring(s, 1, 10),
        F.lit("T"),
        F.coalesce(time, F.lit("00:00")),
        F.when(F.coalesce(F.length(time), F.lit(5)) == 5, F.lit(":00")).otherwise(F.lit("")),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(ok, canonical.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_iso_text(ts: Column) -> Column:
    """Render a timestamp as ISO 8601 UTC text with 'T', 'Z' and microseconds."""
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs_of_day = (day_micros / F.lit(1_000_000)).cast("long")
    frac = F.pmod(micros, F.lit(1_000_000))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        utc_date(ts).cast("string"),
        (secs_of_day / 3600).cast("int"),
        F.pmod(secs_of_day / 60, F.lit(60)).cast("int"),
        F.pmod(secs_of_day, F.lit(60)).cast("int"),
        frac,
    )


def at_utc_midnight(date: Column) -> Column:
    """Timestamp for 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY))

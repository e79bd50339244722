"""Schema drift: compare a table's columns and types with a contract.

The comparison is over schema metadata, so it is one row per column no matter
how large the table is.  The work that scales with the data is producing the
schema in the first place (JSON inference, see ``rowgate.sources.json_lines``).
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_SCHEMA = (
    "check_type string, status string, column_name string, actual_type string, expected_type string"
)

MISSING = "schema_missing_column"
EXTRA = "schema_extra_column"
TYPE_MATCH = "schema_type_match"


KINDS = (MISSING, EXTRA, TYPE_MATCH)


def _finding(actual: str | None, expected: str | None) -> tuple[str, str]:
    """Check type and status of one column, given its types in the table and in the contract."""
    if actual is None:
        return MISSING, "FAIL"
    if expected is None:
        return EXTRA, "WARN"
    return TYPE_MATCH, "PASS" if actual == expected else "FAIL"


def drift_rows(
    actual: Mapping[str, str],
    expected: Mapping[str, str],
    ignore: Iterable[str] = (),
) -> list[tuple]:
    """One check row per column of the table or the contract, by check type and then by name.

    Names are case-sensitive and types must be the same.  Columns beyond the
    contract are not reported if they are internal (``_`` in front) or listed
    in ``ignore``.
    """
    internal = {name for name in actual if name.startswith("_")} | set(ignore)
    names = expected.keys() | (actual.keys() - internal)
    types = {name: (actual.get(name), expected.get(name)) for name in names}
    rows = [(*_finding(*pair), name, *pair) for name, pair in types.items()]
    return sorted(rows, key=lambda row: (KINDS.index(row[0]), row[2]))


def schema_types(df: DataFrame) -> dict[str, str]:
    """Short type names by column; whether a column may be NULL plays no part."""
    return dict(df.dtypes)


def drift_checks(
    spark: SparkSession,
    layers: Iterable[tuple[Mapping[str, str], Mapping[str, str]]],
    checked_at: dt.datetime,
    ignore: Iterable[str] = (),
) -> DataFrame:
    """Stack the check rows of several (actual types, expected types) layers, stamped ``checked_at``."""
    ignore = list(ignore)
    rows: list[tuple] = []
    for actual, expected in layers:
        rows.extend(drift_rows(actual, expected, ignore))
    return spark.createDataFrame(rows, CHECK_SCHEMA).withColumn(
        "checked_at", F.lit(checked_at).cast("timestamp")
    )

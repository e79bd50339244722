"""Conforming a raw layer to a typed contract: one generated ``select``.

Absent contract columns become typed NULLs, extra columns are dropped, and
each present column is converted to its typed form without ever failing the
query: unparsable text, out-of-range integers and nested values that cannot
hold the type all become NULL, which the row rules then report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.contract import Contract, Field
from rowgate.functions.numbers import parse_decimal_text, parse_integer_text
from rowgate.functions.timestamps import parse_iso_timestamp

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_NESTED = (T.StructType, T.ArrayType, T.MapType)


def safe_cast(column: Column, source: T.DataType, target: str) -> Column:
    """Convert ``column`` of type ``source`` to ``target``, giving NULL instead of an error.

    Text is read strictly: timestamps as ISO 8601, integers as an optional sign
    and digits, doubles as a plain decimal number.  Numbers convert with
    ``try_cast`` (so a double 2.7 becomes the int 2 and an overflow becomes
    NULL).  A nested value cannot hold a scalar type and becomes NULL.
    """
    if isinstance(source, T.NullType):
        return F.lit(None).cast(target)
    if target == "string":
        if isinstance(source, T.StringType):
            return column
        if isinstance(source, _NESTED):
            return F.to_json(column)
        return column.cast("string")
    if isinstance(source, _NESTED):
        return F.lit(None).cast(target)
    if target == "timestamp":
        if isinstance(source, T.StringType):
            return parse_iso_timestamp(column)
        if isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return column.cast("timestamp")
        return F.lit(None).cast("timestamp")
    if target in ("int", "bigint", "smallint", "tinyint"):
        if isinstance(source, T.StringType):
            return parse_integer_text(column, target)
        if isinstance(source, _INTEGRAL + _FRACTIONAL):
            return column.try_cast(target)
        return F.lit(None).cast(target)
    if target in ("double", "float"):
        if isinstance(source, T.StringType):
            return parse_decimal_text(column, target)
        if isinstance(source, _INTEGRAL + _FRACTIONAL):
            return column.try_cast(target)
        return F.lit(None).cast(target)
    return column.try_cast(target)


def conform_field(df: DataFrame, f: Field) -> Column:
    """The typed, normalized and defaulted Column for one contract field."""
    by_name = {sf.name: sf for sf in df.schema.fields}
    if f.name in by_name:
        typed = safe_cast(F.col(f"`{f.name}`"), by_name[f.name].dataType, f.type)
    else:
        typed = F.lit(None).cast(f.type)
    if f.normalize is not None:
        typed = f.normalize(typed)
    if f.default is not None:
        typed = F.coalesce(typed, F.lit(f.default).cast(f.type))
    return typed.alias(f.name)


def conform_columns(df: DataFrame, contract: Contract) -> DataFrame:
    """Project ``df`` onto the contract's columns, in order, followed by the carried columns.

    Column names match case-sensitively, so ``Order_ID`` does not fill ``order_id``.
    A carried column that is absent becomes a NULL string.
    """
    carried = [
        F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c)
        for c in contract.carry
    ]
    return df.select(*[conform_field(df, f) for f in contract.fields], *carried)

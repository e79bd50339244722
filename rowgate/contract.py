"""Schema contracts: the declared columns of a table, as plain data.

A contract lists fields in output order.  Each field names its raw type (what
a producer is expected to send, used by the drift report on the raw layer),
its typed form (what the standardized layer holds), an optional normalizer and
an optional default for NULL or unparsable values.  ``conform`` compiles a
contract into a single ``select`` over any DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import types as T

# Spark short type names a contract may use, with their Spark types.
SIMPLE_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, short type name) pairs, built without a Spark session."""
    return T.StructType([T.StructField(name, SIMPLE_TYPES[dtype], True) for name, dtype in columns])


@dataclass(frozen=True)
class Field:
    """One contract column.

    ``normalize`` is applied after typing (for example upper-casing); ``default``
    replaces a NULL or unparsable value; ``required`` marks columns a not-null
    rule is generated for by callers that build rules from the contract.
    """

    name: str
    raw_type: str
    type: str
    required: bool = True
    normalize: Callable[[Column], Column] | None = None
    default: object | None = None


@dataclass(frozen=True)
class Contract:
    """An ordered list of fields plus the columns carried through unchanged."""

    fields: tuple[Field, ...]
    carry: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def raw_schema(self) -> dict[str, str]:
        """Column name to raw type name, in contract order."""
        return {f.name: f.raw_type for f in self.fields}

    def typed_schema(self) -> dict[str, str]:
        """Column name to typed type name, in contract order."""
        return {f.name: f.type for f in self.fields}

    def struct(self, typed: bool = True) -> T.StructType:
        """The contract's fields as a StructType, typed or raw."""
        return struct_of([(f.name, f.type if typed else f.raw_type) for f in self.fields])

    def ddl(self, typed: bool = True) -> str:
        """The contract as a DDL schema string."""
        return ", ".join(
            f"`{f.name}` {f.type if typed else f.raw_type}" for f in self.fields
        )

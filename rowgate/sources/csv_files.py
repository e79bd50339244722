"""CSV files whose columns are found by the names in each file's header line.

Spark maps CSV columns by position, taken from one file's header.  Exports
often differ in the order and number of their columns, so files are read by
position here, and each row looks up its file's header.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns that a file may have.
WIDEST = 100

#: Quotes are doubled inside quoted text, and white space is kept.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Nothing at all between two commas is NULL, a pair of quotes is empty text.
READ_OPTIONS = CSV_OPTIONS | {"emptyValue": "", "nullValue": "\0"}


def read_csv_files(spark: SparkSession, path: str, columns: Mapping[str, str], line_breaks: bool = True) -> DataFrame:
    """Text columns named by the values of ``columns``, which maps header names to them, and ``_source_file``.

    Header names are compared exactly; other columns are left out, and one that
    a file lacks is NULL.  A row that repeats its file's header is no data.
    Files without line breaks inside quotes can be read in several tasks each:
    say so with ``line_breaks=False``.
    """
    schema = ", ".join(f"_{i} string" for i in range(WIDEST))
    reader = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", line_breaks)
    rows = reader.csv(path).select(
        F.array(*[f"_{i}" for i in range(WIDEST)]).alias("_fields"),
        F.col("_metadata.file_path").alias("_source_file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_place"),
    )
    headers = rows.groupBy("_source_file").agg(F.min_by("_fields", "_place").alias("_header"))
    found = rows.join(headers, "_source_file").filter(~F.col("_fields").eqNullSafe(F.col("_header")))
    place = lambda name: F.array_position("_header", name).cast("int")
    value = lambda name: F.when(place(name) > 0, F.get("_fields", place(name) - 1))
    return found.select(*[value(name).alias(column) for name, column in columns.items()], "_source_file")

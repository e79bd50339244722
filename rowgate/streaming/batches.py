"""Exactly-once side outputs for ``foreachBatch`` streaming queries.

Every micro-batch output is written under a ``_batch=<id>`` partition with
dynamic partition overwrite.  Structured Streaming replays a micro-batch with
the same id after a failure, so a replay replaces exactly what the first
attempt wrote and nothing is doubled.  State carried between micro-batches
(seen keys, the running watermark) is read only from partitions of earlier
batch ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows at ``path``, replacing any earlier attempt of the same batch."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows written by ``write_batch``; only batches with id below ``before`` when given.

    With the schema given, a path holding no batch yet reads as no rows.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col(BATCH) < F.lit(before))
    return df.drop(BATCH)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything available; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

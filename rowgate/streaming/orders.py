"""Structured Streaming flows for landed order files and web-channel JSON lines.

Sources are directories that landed files arrive in; each query reads them
with ``readStream`` and a declared schema, one or more files per
micro-batch, and keeps its progress in a checkpoint inside its output
location, so a stopped query resumes where it left off.  Plain ingestion
uses the exactly-once Parquet file sink.  Ids seen in earlier batches live in
Spark's state store.  Flows whose per-batch logic needs more than that (a
watermark with a side output of late rows, a merge into a current table) use
``foreachBatch`` with batch-keyed, replace-on-replay outputs
(``rowgate.streaming.batches``).
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import DataType, StringType, StructType, TimestampType
from pyspark.sql.window import Window

from rowgate.functions.json import is_json_object, json_kind
from rowgate.functions.text import is_blank_whitespace
from rowgate.functions.timestamps import utc_date
from rowgate.operators.conform import conform_columns
from rowgate.operators.gate import FAIL, PASS
from rowgate.plans.incremental import latest_version
from rowgate.presets import orders as P
from rowgate.contract import Contract
from rowgate.streaming.batches import BATCH, read_batches, write_batch

WATERMARK_DELAY_HOURS = 48


def _source(spark: SparkSession, source: str, schema: StructType, max_files: int | None) -> DataFrame:
    """Landed files as a stream; a micro-batch takes ``max_files`` files, or with None all that have arrived."""
    reader = spark.readStream.schema(schema)
    return (reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)).parquet(source)


def start_bronze_stream(
    spark: SparkSession, source: str, schema: StructType, output: str, max_files: int | None = 1
) -> StreamingQuery:
    """Append landed order rows to bronze with lineage; ``_ingestion_ts`` is the micro-batch's time.

    The Parquet file sink commits each micro-batch once (its ``_spark_metadata``
    log), and the checkpoint lives in ``output/_checkpoint``.
    """
    rows = _source(spark, source, schema, max_files).withColumns(
        {
            "_source_file": F.col("source_file"),
            "_ingestion_ts": F.current_timestamp(),
            "_source_system": F.lit(P.SOURCE_SYSTEM),
        }
    )
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{output}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )


# ---------------------------------------------------------------- gate on a stream

#: Groups that ids are dealt to; fixed, since the state of a stopped stream is kept by group.
ID_GROUPS = 512


def first_arrivals(rows: DataFrame, key: str, order: Sequence[str], flag: str) -> DataFrame:
    """A stream's rows with ``flag``: whether a row with the same key came earlier; NULL keys are equal.

    Rows of one micro-batch come in the order of the columns ``order``, then as
    they are; of identical rows one counts as first.  Spark's state store keeps
    the keys seen, in groups that are judged together, since a call for each
    key costs more than its rows.  Rows travel as JSON text, which tells NULL
    from NaN and keeps all digits.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    sortable = F.concat_ws("\0", *[_sortable(F.col(c), rows.schema[c].dataType) for c in order])
    # A NULL key becomes a text that no other key has.
    text = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))
    packed = rows.select(text.alias("key"), sortable.alias("place"), F.to_json(F.struct(*rows.columns), options).alias("row"))
    grouped = packed.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(ID_GROUPS))).groupBy("group")
    judged = grouped.applyInPandasWithState(_repeats, "row string, repeated boolean", "seen array<string>", "append", "NoTimeout")
    # inline() parses a row once, not once for each of its columns.
    return judged.select(F.inline(F.array(F.from_json("row", rows.schema, options))), F.col("repeated").alias(flag))


def _sortable(value: Column, kind: DataType) -> Column:
    """Text that sorts like a timestamp, a positive number or a text."""
    if isinstance(kind, StringType):
        return F.coalesce(value, F.lit(""))
    number = F.unix_micros(value) if isinstance(kind, TimestampType) else value
    return F.lpad(F.coalesce(number, F.lit(0)).cast("string"), 20, "0")


def _repeats(group: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All rows of a key but its first ever are repeats; the earliest row of each new key is held back until the end."""
    seen = set(state.get[0]) if state.exists else set()
    first: dict[str, tuple[str, str]] = {}
    for frame in frames:
        repeats = []
        for key, place, row in zip(frame["key"], frame["place"], frame["row"]):
            if key not in seen and (key not in first or place < first[key][0]):
                row, first[key] = first[key][1] if key in first else None, (place, row)
            if row is not None:
                repeats.append(row)
        if repeats:
            yield pd.DataFrame({"row": repeats, "repeated": True})
    if first:
        yield pd.DataFrame({"row": [row for _, row in first.values()], "repeated": False})
        state.update(([*seen, *first],))


def gated_arrivals(rows: DataFrame) -> DataFrame:
    """Landed rows of a stream, tagged; DUPLICATE_ORDER_ID fires unless the row is its id's first arrival ever."""
    flagged = first_arrivals(rows, P.KEY, ["landed_at", "source_file", "line_no"], P.DUPLICATE_FLAG)
    bronze = flagged.withColumns({"_source_file": F.col("source_file"), "_ingestion_ts": F.current_timestamp()})
    carried = ("landed_at", "line_no", P.DUPLICATE_FLAG)
    return P.tag(conform_columns(bronze, Contract(P.ORDER_CONTRACT.fields, P.ORDER_CONTRACT.carry + carried)))


def split_micro_batch(tagged: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Store a micro-batch's passed and quarantined rows, keyed by batch id; returns the tagged rows as stored."""
    write_batch(tagged, f"{out}/tagged", batch_id)
    mine = tagged.sparkSession.read.parquet(f"{out}/tagged/{BATCH}={batch_id}")
    write_batch(mine.filter(F.col("quality_status") == PASS), f"{out}/passed", batch_id)
    write_batch(mine.filter(F.col("quality_status") == FAIL), f"{out}/quarantine", batch_id)
    return mine


def start_gate_stream(
    spark: SparkSession, source: str, schema: StructType, out: str, max_files: int | None = 1
) -> StreamingQuery:
    """Gate landed order rows as they arrive; passed and quarantined rows go to their own outputs."""
    return (
        gated_arrivals(_source(spark, source, schema, max_files))
        .writeStream.foreachBatch(lambda df, batch_id: split_micro_batch(df, batch_id, out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def watermark_micro_batch(tagged: DataFrame, batch_id: int, out: str) -> None:
    """Store a gated micro-batch, then drop passing rows older than the watermark into a side output.

    The watermark is the latest order time among passing rows of earlier
    micro-batches minus 48 hours.  Kept rows, dropped rows and this batch's
    latest passing order time are stored keyed by batch id.
    """
    spark = tagged.sparkSession
    passing = split_micro_batch(tagged, batch_id, f"{out}/gate").filter(F.col("quality_status") == PASS)
    latest = read_batches(spark, f"{out}/latest", StructType.fromDDL("latest timestamp"), before=batch_id)
    earlier = latest.agg(F.max("latest").alias("_earlier"))
    # A micro-batch may hold several landing times: rows landed earlier in the
    # same batch raise the watermark for rows landed later.  The running
    # maximum is taken over one row per landing time, never over order rows.
    per_landing = passing.groupBy("landed_at").agg(F.max("order_ts").alias("_latest_here"))
    running = per_landing.withColumn(
        "_before_here",
        F.max("_latest_here").over(Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)),
    ).crossJoin(F.broadcast(earlier))
    marks = running.select(
        "landed_at",
        (F.greatest("_before_here", "_earlier") - F.expr(f"INTERVAL {WATERMARK_DELAY_HOURS} HOURS")).alias("_watermark"),
    )
    judged = passing.join(F.broadcast(marks), on="landed_at", how="left").withColumn(
        "_late", F.coalesce(F.col("order_ts") < F.col("_watermark"), F.lit(False))
    ).drop("_watermark")
    write_batch(judged.filter(~F.col("_late")).drop("_late"), f"{out}/kept", batch_id)
    write_batch(judged.filter(F.col("_late")).drop("_late"), f"{out}/late_rows", batch_id)
    write_batch(passing.agg(F.max("order_ts").alias("latest")), f"{out}/latest", batch_id)


def start_watermark_stream(
    spark: SparkSession, source: str, schema: StructType, out: str, max_files: int | None = 1
) -> StreamingQuery:
    """Event-time daily counting with a two-day watermark; late rows go to a side table."""
    return (
        gated_arrivals(_source(spark, source, schema, max_files))
        .writeStream.foreachBatch(lambda df, batch_id: watermark_micro_batch(df, batch_id, out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def watermark_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per UTC order date with kept rows: kept rows, rounded revenue and dropped late rows."""
    kept = spark.read.parquet(f"{out}/kept").drop(BATCH)
    late = read_batches(spark, f"{out}/late_rows", kept.schema)
    daily = kept.groupBy(utc_date(F.col("order_ts")).alias("order_date")).agg(
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.round(F.sum("order_amount"), 2).alias("gross_revenue"),
    )
    dropped = late.groupBy(utc_date(F.col("order_ts")).alias("order_date")).agg(
        F.count(F.lit(1)).cast("long").alias("dropped_rows")
    )
    return daily.join(dropped, on="order_date", how="left").select(
        "order_date", "order_count", "gross_revenue", F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows")
    )


# ---------------------------------------------------------------- JSON lines with a declared schema

RAW_CONTRACT_SCHEMA = P.ORDER_CONTRACT.struct(typed=False)


def _fits(kind, raw_type: str):
    if raw_type == "string":
        return kind.isin("string", "null")
    if raw_type == "bigint":
        return kind.isin("integer", "null")
    return kind.isin("integer", "number", "null")


def parse_declared(lines: DataFrame, schema: StructType = RAW_CONTRACT_SCHEMA) -> DataFrame:
    """Parse non-blank JSON lines into declared fields; ill-fitting values become NULL and mark the line.

    A value fits when its JSON kind matches the declared type (an integer fits
    a double; JSON null fits anything).  A line that is not a JSON object has
    every field NULL and is marked.  Adds ``dead_letter``.
    """
    text = F.col("body")
    valid = is_json_object(text)
    typed = F.from_json(text, schema)
    raw = F.from_json(text, "map<string,variant>")
    body = lines.filter(~is_blank_whitespace(text)).select(
        "*", typed.alias("_typed"), raw.alias("_raw"), valid.alias("_valid")
    )
    fields = []
    misfits = []
    for f in schema.fields:
        fits = _fits(json_kind(F.col("_raw")[f.name]), f.dataType.simpleString())
        fits = F.coalesce(fits, F.lit(True))
        fields.append(F.when(F.col("_valid") & fits, F.col("_typed")[f.name]).alias(f.name))
        misfits.append(~fits)
    marked = ~F.col("_valid")
    for m in misfits:
        marked = marked | m
    return body.select(*fields, F.col("source_file").alias("_source_file"), "line_no", marked.alias("dead_letter"), "body")


def json_micro_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store parsed rows and, separately, the dead-letter lines with their text, keyed by batch id."""
    # Parsing costs far more than keeping its result for the second output.
    parsed = parse_declared(batch).withColumn("_corrupt_record", F.when(F.col("dead_letter"), F.col("body"))).drop("body").persist()
    try:
        write_batch(parsed.drop("_corrupt_record"), f"{out}/rows", batch_id)
        write_batch(parsed.filter("dead_letter").select("_source_file", "line_no", "_corrupt_record"), f"{out}/dead_letters", batch_id)
    finally:
        parsed.unpersist()


def start_json_stream(
    spark: SparkSession, source: str, schema: StructType, out: str, max_files: int | None = 1
) -> StreamingQuery:
    """Stream web-channel JSON lines with the declared raw contract; bad lines go to dead letters."""
    return (
        _source(spark, source, schema, max_files)
        .writeStream.foreachBatch(lambda df, batch_id: json_micro_batch(df, batch_id, out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- current state from a stream

CURRENT_ORDER = ["landed_at", "source_file", "line_no"]


def upsert_micro_batch(batch: DataFrame, batch_id: int, out: str, columns: list[str]) -> None:
    """Merge one micro-batch into the current table.

    Two table slots alternate: batch ``k`` reads the slot written by batch
    ``k - 1`` and replaces the other one, so a replayed batch merges into the
    same prior version and never counts a version twice.
    """
    spark = batch.sparkSession
    rows = batch.filter(F.col(P.KEY).isNotNull() & (F.trim(F.col(P.KEY)) != F.lit("")))
    if batch_id > 0:
        current = spark.read.parquet(f"{out}/current_{(batch_id - 1) % 2}")
        rows = current.unionByName(rows, allowMissingColumns=True)
    merged = latest_version(rows, P.KEY, CURRENT_ORDER).select(*columns, "versions")
    merged.write.mode("overwrite").parquet(f"{out}/current_{batch_id % 2}")
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{out}/_current_batch")


def start_upsert_stream(
    spark: SparkSession, source: str, schema: StructType, out: str, max_files: int | None = 1
) -> StreamingQuery:
    """Keep a current-state order table up to date, merging every micro-batch by order id."""
    columns = [f.name for f in schema.fields]
    return (
        _source(spark, source, schema, max_files)
        .writeStream.foreachBatch(lambda df, batch_id: upsert_micro_batch(df, batch_id, out, columns))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_table(spark: SparkSession, out: str) -> DataFrame:
    """The current-state table written by the latest committed micro-batch."""
    last = spark.read.parquet(f"{out}/_current_batch").first()["batch_id"]
    return spark.read.parquet(f"{out}/current_{last % 2}")


__all__ = [
    "current_table",
    "first_arrivals",
    "gated_arrivals",
    "parse_declared",
    "start_bronze_stream",
    "start_gate_stream",
    "start_json_stream",
    "start_upsert_stream",
    "start_watermark_stream",
    "watermark_daily_counts",
]

"""The staged order flow: bronze, silver, quality and gold, each from the previous stage's stored tables.

Each stage reads only stored tables (except bronze, which reads the raw
input), replaces its outputs and then records its completion for the run id
in a small marker dataset.  A run that stopped partway is resumed by
rerunning the first stage not recorded complete for the run id and every
stage after it; completed stages are skipped, and since every write replaces
its dataset, no table ever holds rows twice or rows of two runs.

Within the quality stage the stored silver rows are scanned three times
(passed rows, quarantined rows, metrics); the rules are per-row projections
over that scan, so the stage adds no shuffle beyond the one-row metric
aggregates.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators import drift, gate, metrics
from rowgate.operators.aggregates import daily_volume, revenue_by_dimension
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse

STAGES = ["bronze", "silver", "quality", "gold"]
STAGE_OUTPUTS = {
    "bronze": [P.BRONZE],
    "silver": [P.SILVER, P.SCHEMA_CHECKS],
    "quality": [P.PASSED, P.QUARANTINE, P.METRICS],
    "gold": [P.GOLD_DAILY, P.GOLD_REGION],
}
MARKERS = "_stage_runs"


def schema_checks_for(bronze: DataFrame, silver: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Bronze against the raw order contract, then silver against the typed one, stacked."""
    return drift.drift_checks(
        bronze.sparkSession,
        [
            (drift.schema_types(bronze), P.ORDER_CONTRACT.raw_schema()),
            (drift.schema_types(silver), P.ORDER_CONTRACT.typed_schema()),
        ],
        run_ts,
        ignore=P.DRIFT_IGNORE,
    )


def _mark(wh: Warehouse, stage: str, run_id: str, state: str) -> None:
    marker = wh.spark.createDataFrame(
        [(stage, run_id, state)], "stage string, run_id string, state string"
    ).withColumn("recorded_at", F.current_timestamp())
    wh.write(marker, f"{MARKERS}/{stage}")


def stage_done(wh: Warehouse, stage: str, run_id: str) -> bool:
    """Whether ``stage`` recorded completion for ``run_id`` and all its outputs are stored."""
    if not wh.exists(f"{MARKERS}/{stage}"):
        return False
    rows = wh.read(f"{MARKERS}/{stage}").collect()
    if not rows or rows[0]["run_id"] != run_id or rows[0]["state"] != "done":
        return False
    return all(wh.exists(name) for name in STAGE_OUTPUTS[stage])


def run_bronze(wh: Warehouse, bronze: DataFrame, run_id: str) -> None:
    """Store the bronze rows as they are, replacing the table's rows and schema."""
    _mark(wh, "bronze", run_id, "running")
    wh.write(bronze, P.BRONZE)
    _mark(wh, "bronze", run_id, "done")


def run_silver(wh: Warehouse, run_id: str, run_ts: dt.datetime) -> None:
    """Standardize stored bronze into silver and store the schema checks of both layers."""
    _mark(wh, "silver", run_id, "running")
    bronze = wh.read(P.BRONZE)
    wh.write(P.standardize(bronze), P.SILVER)
    wh.write(schema_checks_for(bronze, wh.read(P.SILVER), run_ts), P.SCHEMA_CHECKS)
    _mark(wh, "silver", run_id, "done")


def run_quality(wh: Warehouse, run_id: str, run_ts: dt.datetime) -> None:
    """Tag stored silver; store passed rows, quarantined rows and the metrics summary."""
    _mark(wh, "quality", run_id, "running")
    tagged = P.tag(wh.read(P.SILVER))
    wh.write(gate.passed_rows(tagged), P.PASSED)
    wh.write(gate.quarantine_rows(tagged, run_id, run_ts), P.QUARANTINE)
    summary = metrics.metrics_summary(tagged, P.ORDER_CODES, wh.read(P.SCHEMA_CHECKS), run_id, run_ts)
    wh.write(summary, P.METRICS)
    _mark(wh, "quality", run_id, "done")


def run_gold(wh: Warehouse, run_id: str) -> None:
    """Build daily volume and revenue by region from the stored passed rows only."""
    _mark(wh, "gold", run_id, "running")
    passed = wh.read(P.PASSED)
    wh.write(daily_volume(passed, key_is_unique=True), P.GOLD_DAILY)
    wh.write(revenue_by_dimension(passed, key_is_unique=True), P.GOLD_REGION)
    _mark(wh, "gold", run_id, "done")


def run_stage(
    wh: Warehouse,
    stage: str,
    bronze_source: Callable[[], DataFrame],
    run_id: str,
    run_ts: dt.datetime,
) -> None:
    """Run one named stage from the stored tables of the previous stage.

    Later stages stop counting as done first: their tables no longer follow
    from those of this one.
    """
    for later in STAGES[STAGES.index(stage) + 1 :] if stage in STAGES else []:
        if wh.exists(f"{MARKERS}/{later}"):
            _mark(wh, later, run_id, "outdated")
    if stage == "bronze":
        run_bronze(wh, bronze_source(), run_id)
    elif stage == "silver":
        run_silver(wh, run_id, run_ts)
    elif stage == "quality":
        run_quality(wh, run_id, run_ts)
    elif stage == "gold":
        run_gold(wh, run_id)
    else:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES + ['all']}")


def run_staged(
    wh: Warehouse,
    stage: str,
    bronze_source: Callable[[], DataFrame],
    run_id: str,
    run_ts: dt.datetime,
) -> None:
    """Run ``stage`` alone, or every stage in order for ``'all'``; unknown names raise before any write."""
    if stage != "all" and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES + ['all']}")
    for name in STAGES if stage == "all" else [stage]:
        run_stage(wh, name, bronze_source, run_id, run_ts)


def resume_staged(
    wh: Warehouse,
    bronze_source: Callable[[], DataFrame],
    run_id: str,
    run_ts: dt.datetime,
    through: str = "gold",
) -> list[str]:
    """Rerun, up to ``through``, the first stage not complete for ``run_id`` and every later one.

    Returns the stages that ran.  Resuming a complete run runs nothing.
    """
    wanted = STAGES[: STAGES.index(through) + 1]
    first = next((s for s in wanted if not stage_done(wh, s, run_id)), None)
    if first is None:
        return []
    ran = wanted[wanted.index(first):]
    for name in ran:
        run_stage(wh, name, bronze_source, run_id, run_ts)
    return ran


def table_counts(wh: Warehouse) -> DataFrame:
    """One row per stored stage table with its row count."""
    counts = None
    for name in P.STAGE_TABLES:
        one = wh.read(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def published_columns(spark: SparkSession, schema_name: str) -> DataFrame:
    """One row per column of the published stage tables, read by name, with its type and the table's row count."""
    described = None
    for name in P.STAGE_TABLES:
        table = spark.table(f"`{schema_name}`.`{name}`")
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type")) for f in table.schema]
        one = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)), "row_count")
        described = one if described is None else described.unionByName(one)
    return described

"""Incremental flows over landing batches: append-style bronze, incremental gold and current state.

A batch is the set of files landed on one UTC date, or on several dates in a
row when a backlog is caught up.  Batch lists and file lists are metadata (one
entry per date or file); rows never leave the executors.
Reads of a batch filter ``landed_at`` by a time range, which Parquet scans
push down to row-group statistics.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.functions.timestamps import at_utc_midnight, utc_date
from rowgate.operators.revisions import MONEY
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse


def landing_spans(feed: DataFrame, most: int, landed: str = "landed_at") -> list[tuple[dt.date, dt.date]]:
    """The first and last date of at most ``most`` spans that a backlog is caught up in, oldest first.

    Spans hold whole UTC landing dates and about equally many rows, so the
    number of batches doesn't grow with the number of dates or files.
    """
    rows = feed.filter(F.col(landed).isNotNull()).groupBy(utc_date(F.col(landed)).alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy("d").collect()
    total, before, spans = sum(r["n"] for r in rows), 0, {}
    for r in rows:
        spans.setdefault((2 * before + r["n"]) * most // (2 * total), []).append(r["d"])
        before += r["n"]
    return [(days[0], days[-1]) for days in spans.values()]


def batch_filter(day: dt.date, last: dt.date | None = None, landed: str = "landed_at") -> Column:
    """Rows landed on ``day`` (UTC), or from then to ``last``, as a range on the landing time that scans push down."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=((last or day) - day).days + 1)
    c = F.col(landed)
    return (c >= F.lit(start)) & (c < F.lit(end))


# ---------------------------------------------------------------- append-style bronze

LEDGER = "_loaded_files"


def file_catalog(
    feed: DataFrame,
    optional: Sequence[str] = (),
    source: str = "source_file",
    landed: str = "landed_at",
) -> dict[str, tuple[dt.date, frozenset[str]]]:
    """Per landed file: its UTC landing date and the optional columns holding a value in it.

    One aggregate over the feed; the result has one entry per file.
    """
    rows = (
        feed.groupBy(F.col(source).alias("_file"))
        .agg(F.min(utc_date(F.col(landed))).alias("_day"), *[F.count(F.col(c)).alias(f"_n_{i}") for i, c in enumerate(optional)])
        .collect()
    )
    return {
        r["_file"]: (r["_day"], frozenset(c for i, c in enumerate(optional) if r[f"_n_{i}"] > 0))
        for r in rows
    }


def append_batch(
    wh: Warehouse,
    feed: DataFrame,
    day: dt.date,
    bronze: str,
    catalog: dict[str, tuple[dt.date, frozenset[str]]],
    loaded: set[str],
    optional: Sequence[str] = (),
    source: str = "source_file",
) -> int:
    """Append the rows of ``day``'s files not loaded before; returns the number of new files.

    Files already in ``loaded`` (the ledger) are skipped, so re-offering a
    batch appends nothing and runs no job.  Optional columns that hold no
    value in the batch are left out of its files; Parquet schema merging on
    read then widens the table and reads them as NULL for earlier batches.
    Bronze is appended before the ledger, so a stop in between is repaired by
    ``repair_ledger`` on the next run.  ``loaded`` is updated in place.
    """
    new = sorted(f for f, (d, _) in catalog.items() if d == day and f not in loaded)
    if not new:
        return 0
    present = set().union(*[catalog[f][1] for f in new])
    rows = feed.filter(batch_filter(day) & F.col(source).isin(new))
    keep = [c for c in rows.columns if c not in optional or c in present]
    wh.write(rows.select(*keep), bronze, mode="append")
    ledger = wh.spark.createDataFrame([(f, day) for f in new], "source_file string, landing_date date")
    wh.write(ledger, LEDGER, mode="append")
    loaded.update(new)
    return len(new)


def loaded_files(wh: Warehouse) -> set[str]:
    """Files recorded as loaded (one entry per file)."""
    if not wh.exists(LEDGER):
        return set()
    return {r["source_file"] for r in wh.read(LEDGER).select("source_file").distinct().collect()}


def repair_ledger(wh: Warehouse, bronze: str, source: str = "source_file", landed: str = "landed_at") -> None:
    """Record files present in bronze but missing from the ledger (after a stop between the two writes)."""
    if not wh.exists(bronze):
        return
    stored = wh.read(bronze).select(F.col(source).alias("source_file"), utc_date(F.col(landed)).alias("landing_date")).distinct()
    if wh.exists(LEDGER):
        stored = stored.join(wh.read(LEDGER).select("source_file"), on="source_file", how="left_anti")
    if stored.limit(1).count():
        wh.write(stored, LEDGER, mode="append")


def read_bronze(wh: Warehouse, bronze: str) -> DataFrame:
    """Stored append-style bronze with the schemas of all batches merged."""
    return wh.spark.read.option("mergeSchema", "true").parquet(wh.path(bronze))


# ---------------------------------------------------------------- incremental daily volume


class IncrementalDaily:
    """Daily order volume maintained batch by batch from stored state.

    A batch holds the rows of one landing date or of several in a row; either
    way the daily table after each of its landing dates is stored.  State kept
    in the warehouse:

    - ``id_landings_<slot>``: per order id its two earliest landing dates, with
      the row of each, rewritten per batch into alternating slots;
    - ``daily_after``: the daily table after each landing date, partitioned by it.

    An order counts from its first landing until its id lands again, so a batch
    touches the order dates of its own new orders and those of earlier orders
    that it repeats.  Only those dates are reworked; the others are carried
    forward from the previous daily table (one row per date).
    """

    TABLE = "order_date date, order_count bigint, gross_revenue double, active_customers bigint"

    def __init__(self, wh: Warehouse, contract_rows, rules_tag) -> None:
        self.wh = wh
        self.conform = contract_rows
        self.tag = rules_tag
        self.slot = 0
        self.previous: DataFrame | None = None

    def add_batch(self, batch: DataFrame) -> DataFrame:
        """Fold landed rows, all later than those before, into the state; returns the stored daily table after them."""
        days = [r["d"] for r in batch.select(utc_date(F.col("landed_at")).alias("d")).distinct().orderBy("d").collect()]
        alone = self.tag(self.conform(batch).withColumn(P.DUPLICATE_FLAG, F.lit(False)))
        order = F.struct(
            (F.size("reason_codes") == 0).alias("good"), utc_date(F.col("order_ts")).alias("order_date"), "customer_id", "order_amount"
        )
        landings = (
            alone.filter(F.col(P.KEY).isNotNull())
            .groupBy(P.KEY, utc_date(F.col("landed_at")).alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(order).alias("row"))
        )
        if self.previous is not None:
            landings = landings.unionByName(self.wh.read(f"id_landings_{self.slot}").select(P.KEY, F.inline("landings")))
        earliest = F.slice(F.array_sort(F.collect_list(F.struct("landing_date", "rows", "row"))), 1, 2)
        self.slot = 1 - self.slot
        self.wh.write(landings.groupBy(P.KEY).agg(earliest.alias("landings")), f"id_landings_{self.slot}")

        versions = self._revised(self.wh.read(f"id_landings_{self.slot}"), days[0])
        if self.previous is not None:
            versions = versions.unionByName(self.previous.withColumn("landing_date", F.lit(days[0] - dt.timedelta(days=1))))
        # One row per order date and landing date that changed it; each holds until the next.
        until = F.lead("landing_date").over(Window.partitionBy("order_date").orderBy("landing_date"))
        after = self.wh.spark.createDataFrame([(d,) for d in days], "after date")
        held = versions.withColumn("_until", until).join(
            F.broadcast(after), (F.col("after") >= F.col("landing_date")) & (F.col("_until").isNull() | (F.col("after") < F.col("_until")))
        )
        tables = held.filter(F.col("order_count") > 0).select(
            "order_date", "order_count", "gross_revenue", "active_customers", F.col("after").alias("landing_date")
        )
        self.wh.write(tables.repartition("landing_date"), "daily_after", partition_by=["landing_date"], mode="append")
        stored = self.wh.read("daily_after", schema=f"{self.TABLE}, landing_date date")
        self.previous = stored.filter(F.col("landing_date") == F.lit(days[-1])).drop("landing_date")
        return self.previous

    def _revised(self, orders: DataFrame, since: dt.date) -> DataFrame:
        """The volume of each touched order date after every landing date from ``since`` on that changed it."""
        first, second = F.col("landings")[0], F.get("landings", F.lit(1))
        change = lambda at, sign: F.struct(at["landing_date"].alias("landing_date"), F.lit(sign).alias("sign"))
        changes = (
            orders.filter((first["rows"] == 1) & first["row"]["good"])
            .select(first["row"].alias("row"), F.explode(F.array(change(first, 1), change(second, -1))).alias("change"))
            .select("row.*", "change.*")
            .filter(F.col("landing_date").isNotNull())
        )
        touched = changes.filter(F.col("landing_date") >= F.lit(since)).select("order_date").distinct()
        is_nan = F.isnan("order_amount")
        by_customer = (
            changes.join(F.broadcast(touched), "order_date", "left_semi")
            .groupBy("order_date", "customer_id", "landing_date")
            .agg(
                F.sum("sign").alias("_orders"),
                F.sum(F.when(~is_nan, F.col("order_amount").try_cast(MONEY) * F.col("sign"))).alias("_money"),
                F.sum(F.when(is_nan, F.col("sign")).otherwise(0)).alias("_nans"),
            )
        )
        so_far = lambda *keys: Window.partitionBy(*keys).orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
        now = F.sum("_orders").over(so_far("order_date", "customer_id"))
        active = (now > 0).cast("long") - (now - F.col("_orders") > 0).cast("long")
        parts = ["_orders", "_money", "_nans", "_active"]
        by_date = by_customer.withColumn("_active", active).groupBy("order_date", "landing_date").agg(*[F.sum(c).alias(c) for c in parts])
        total = by_date.select("order_date", "landing_date", *[F.sum(c).over(so_far("order_date")).alias(c) for c in parts])
        return total.filter(F.col("landing_date") >= F.lit(since)).select(
            "order_date",
            F.col("_orders").alias("order_count"),
            F.when(F.col("_nans") > 0, F.lit(float("nan"))).otherwise(F.coalesce(F.col("_money").cast("double"), F.lit(0.0))).alias("gross_revenue"),
            F.col("_active").alias("active_customers"),
            "landing_date",
        )


# ---------------------------------------------------------------- current state


def latest_version(rows: DataFrame, key: str, order: Sequence[str], versions: str = "versions") -> DataFrame:
    """One row per key: the row greatest by ``order`` (then all columns), with the number of input rows.

    A single aggregate of ``max`` over a struct: each task keeps one partial
    candidate per key, so repeated and hot keys are combined before shuffling.
    ``rows`` may already carry a ``versions`` count (a stored current table);
    it is summed, so merging batches in any order gives the same table.
    """
    others = [c for c in rows.columns if c not in (key, versions, *order)]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(f"`{c}`") for c in others])
    weight = F.coalesce(F.col(versions), F.lit(1)) if versions in rows.columns else F.lit(1)
    agg = rows.groupBy(key).agg(F.max(ranked).alias("_v"), F.sum(weight).cast("long").alias(versions))
    return agg.select(key, *[F.col(f"_v.`{c}`").alias(c) for c in [*order, *others]], versions)


def merge_current(current: DataFrame | None, batch: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge a batch into a current-state table: new keys inserted, changed keys updated."""
    merged = latest_version(batch if current is None else current.unionByName(batch, allowMissingColumns=True), key, order)
    return merged.select(*columns, "versions")


# ---------------------------------------------------------------- per-batch metric history


def batch_run_id(day_column: Column) -> Column:
    """Run id of a landing batch: its date as YYYYMMDD."""
    return F.date_format(day_column, "yyyyMMdd")


def batch_run_ts(day_column: Column) -> Column:
    """Run time of a landing batch: 23:59:59 UTC on its date."""
    return at_utc_midnight(day_column) + F.expr("INTERVAL 86399 SECONDS")

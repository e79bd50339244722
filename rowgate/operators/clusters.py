"""Near-duplicate clusters: ids linked by matching attributes and times chained within a gap.

Two rows link when they share the match columns exactly and their times are
at most ``gap`` apart; ids are clustered by the transitive closure of links.

The plan never pairs rows.  Times are cut into buckets of width ``gap``:
all rows of one bucket lie within ``gap`` of each other, so a bucket is one
clique, and only neighbouring buckets can link (when the earliest time of
the later bucket is within ``gap`` of the latest time of the earlier one).
Linked runs of buckets are found with a window over one row per bucket,
which is bounded by the time range rather than by the number of rows.  Ids
and runs then form a bipartite graph whose connected components are found
by iterative minimum-label propagation; each iteration is two aggregates,
and its result is written to the shared checkpoint folder so lineage stays
short however many iterations the graph needs.

Joins are always sorted merges.  The driver gathers what is broadcast, and here
that would be lists of ids in each iteration, which grow with the rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.sources.tables import Warehouse


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def linked_runs(rows: DataFrame, key: str, match: Sequence[str], ts: str, gap_seconds: int) -> DataFrame:
    """(id, run) pairs: each row's id with the run of linked buckets its time falls in."""
    gap = F.lit(gap_seconds * 1_000_000)
    bucketed = rows.select(
        F.col(key).alias("_id"),
        *[F.col(c) for c in match],
        _micros(F.col(ts)).alias("_t"),
    ).withColumn("_b", F.floor(F.col("_t") / gap))
    buckets = bucketed.groupBy(*match, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    w = Window.partitionBy(*match).orderBy("_b")
    starts = buckets.withColumn(
        "_new_run",
        F.when(
            (F.lag("_b").over(w) == F.col("_b") - 1) & (F.col("_first") - F.lag("_last").over(w) <= gap),
            F.lit(0),
        ).otherwise(F.lit(1)),
    )
    runs = starts.withColumn("_run_no", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run_key = F.xxhash64(*[F.col(c) for c in match], F.col("_run_no"))
    runs = runs.select(*match, "_b", run_key.alias("_run"))
    return bucketed.join(runs.hint("merge"), on=[*match, "_b"]).select("_id", "_run").distinct()


def connected_ids(edges: DataFrame, wh: Warehouse, name: str = "cluster_labels") -> DataFrame:
    """Minimum id of the connected component of every id in a bipartite (id, run) edge list."""
    wh.write(edges, f"{name}_edges")
    edges = wh.read(f"{name}_edges")
    labels = edges.select("_id").distinct().withColumn("_label", F.col("_id"))
    step = 0
    current = f"{name}_{step % 2}"
    wh.write(labels, current)
    while True:
        labels = wh.read(current)
        run_label = edges.join(labels.hint("merge"), on="_id").groupBy("_run").agg(F.min("_label").alias("_rl"))
        proposed = edges.join(run_label.hint("merge"), on="_run").groupBy("_id").agg(F.min("_rl").alias("_new"))
        updated = labels.join(proposed.hint("merge"), on="_id", how="left").select(
            "_id",
            F.least(F.col("_label"), F.coalesce(F.col("_new"), F.col("_label"))).alias("_label"),
            (F.coalesce(F.col("_new"), F.col("_label")) < F.col("_label")).alias("_changed"),
        )
        step += 1
        target = f"{name}_{step % 2}"
        wh.write(updated, target)
        current = target
        if wh.read(current).filter("_changed").limit(1).count() == 0:
            return wh.read(current).select("_id", "_label")


def near_duplicate_clusters(
    rows: DataFrame,
    key: str,
    match: Sequence[str],
    ts: str,
    gap_seconds: int,
    wh: Warehouse,
) -> DataFrame:
    """One row per id in a cluster of two or more ids: the id, the cluster's least id, the cluster size.

    Only runs holding two or more distinct ids can join ids together, so the
    graph is cut down to those runs before the iterations; an id whose runs
    all hold it alone is a cluster of one and is not reported.
    """
    # The narrow (id, match columns, time) rows feed both the bucket aggregate
    # and the join back to buckets; keeping them (memory, then disk) saves a
    # second scan and parse of the input.  They are dropped once the runs are stored.
    narrow = rows.select(key, *match, ts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.write(linked_runs(narrow, key, match, ts, gap_seconds), "cluster_runs")
    finally:
        narrow.unpersist()
    edges = wh.read("cluster_runs")
    shared = edges.groupBy("_run").agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") >= 2).select("_run")
    labels = connected_ids(edges.join(shared.hint("merge"), on="_run", how="left_semi"), wh)
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("cluster_size")).filter(F.col("cluster_size") >= 2)
    return labels.join(sizes.hint("merge"), on="_label").select(
        F.col("_id").alias(key),
        F.col("_label").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )

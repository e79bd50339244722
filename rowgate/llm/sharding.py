"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points on a ring of hash values; a row belongs to the
next point clockwise from the hash of its key.  A shard takes no more rows
than its capacity, and rows beyond it go on clockwise to the next shard with
room.  A shard's points depend on its number alone, so one more shard takes
rows from the arcs it cuts and leaves most others where they are.  Rows and
ring points are sorted together, so the rank of a point tells
how many rows lie before it: the overflow is settled on one count per point,
and every row finds its shard by its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.positions import in_order, with_rank

POINTS_PER_SHARD = 64
#: Pieces into which the ranks are cut to look up slices by equality.
LOOKUP_CELLS = 4096


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """Most rows per shard: an even share, larger by ``slack``; with 0 the counts differ by one at most."""
    total = max(rows, int(rows * (1 + slack)))
    return [total // shards + (s < total % shards) for s in range(shards)]


def clockwise(arcs: list[tuple[int, int, int]], free: list[int]) -> list[tuple[int, int, int, int]]:
    """Slices (first rank, end rank, shard, first slot) of the rows of each arc.

    ``arcs`` lists (shard, first rank, rows) in ring order; ``free`` is the
    capacity of each shard.  Own rows come first, then those that overflowed
    one point before, and so on.
    """
    free, slots, slices = list(free), [0] * len(free), []
    waiting = [(point, first, rows) for point, (_, first, rows) in enumerate(arcs) if rows]
    while waiting:
        onward = []
        for point, first, rows in waiting:
            shard = arcs[point][0]
            taken = min(rows, free[shard])
            if taken:
                slices.append((first, first + taken, shard, slots[shard]))
                free[shard] -= taken
                slots[shard] += taken
            if rows > taken:
                onward.append(((point + 1) % len(arcs), first + taken, rows - taken))
        waiting = onward
    return slices


def shard_rows(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    Null keys share one place on the ring and overflow like any hot key, as do
    rows that repeat a key.  Columns of ``rows`` named shard or slot are
    replaced.  An empty table stays empty.  The rows are sorted and stored
    once, so select narrow columns first.
    """
    spark = rows.sparkSession
    held = rows.select(
        F.xxhash64(F.col(key)).alias("at"),
        F.lit(None).cast("int").alias("owner"),
        F.rand(11).alias("tie"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("held"),
    )
    points = spark.range(shards * POINTS_PER_SHARD).select(
        F.xxhash64(F.lit("ring point"), F.col("id")).alias("at"),
        F.floor(F.col("id") / POINTS_PER_SHARD).cast("int").alias("owner"),
        F.lit(-1.0).alias("tie"),
        F.lit(None).cast(held.schema["held"].dataType).alias("held"),
    )
    ranked = with_rank(in_order(held.unionByName(points), ["at", "tie"]))

    # One row per ring point: a number that the parameters fix.
    ring = ranked.where("owner is not null").select("rank", "owner").orderBy("rank").collect()
    total = ranked.count()
    firsts = [0, *(point.rank + 1 for point in ring)]
    ends = [*(point.rank for point in ring), total]
    owners = [*(point.owner for point in ring), ring[0].owner]  # past the last point the ring starts again
    arcs = [(owner, first, end - first) for owner, first, end in zip(owners, firsts, ends)]
    slices = clockwise(arcs, capacities(total - len(ring), shards, slack))

    width = -(-total // LOOKUP_CELLS)
    cells = F.sequence(F.floor(F.col("first") / width), F.floor((F.col("end") - 1) / width))
    lookup = spark.createDataFrame(slices, "first long, end long, shard int, from_slot long").withColumn(
        "cell", F.explode(cells)
    )
    placed = ranked.where("owner is null").withColumn("cell", F.floor(F.col("rank") / width))
    return (
        placed.join(F.broadcast(lookup), "cell")  # at most LOOKUP_CELLS rows and two per slice
        .where("rank >= first and rank < end")
        .select("held.*", "shard", (F.col("from_slot") + F.col("rank") - F.col("first")).alias("slot"))
    )

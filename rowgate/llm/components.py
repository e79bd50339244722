"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.storage import checkpointed


def _to_least_neighbour(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Links that hang a vertex's neighbours on the least of them and itself.

    With ``all_neighbours``, a vertex moves its larger neighbours; without, it
    moves itself and its smaller ones.
    """
    if all_neighbours:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    if all_neighbours:
        least = least.withColumn("least", F.least("least", "high"))
        moved = links.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = (
            links.join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low")))
        )
    return moved.where("low < high").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every vertex either hangs on a single other or has others hanging on it."""
    ends = F.array(
        F.struct(F.col("high").alias("id"), F.lit(1).alias("hangs")), F.struct(F.col("low").alias("id"), F.lit(0).alias("hangs"))
    )
    roles = links.select(F.explode(ends).alias("end")).groupBy("end.id").agg(F.sum("end.hangs").alias("hangs"), F.min("end.hangs").alias("least"))
    return roles.where("hangs > 1 or hangs = 1 and least = 0").count() == 0


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component) of every id that has a link to another; component is the smallest id reachable.

    Alternates between moving larger and smaller neighbours to the least one,
    until only stars are left, after a number of rounds that grows with the
    logarithm of the ids.  No vertex's neighbours are gathered: each round
    consists of minima and joins.  Links with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    links = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    while not _are_stars(links):
        links = checkpointed(_to_least_neighbour(_to_least_neighbour(links, True), False))
    centres = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(centres)

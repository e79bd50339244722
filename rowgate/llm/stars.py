"""Groups of similar items from shared buckets, by star-shaped comparison.

In each bucket all members are compared with one centre, or a few, so comparisons
grow with the members and not with the square of a bucket.  Members may be
alike though one of them is unlike the centre.  So further turns take other
centres, for buckets that still hold members of several groups, until a turn
confirms no new link.  A caller that compares what is left open by other means
can stop after a few turns.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.components import components
from rowgate.llm.storage import broadcast_if_small, checkpointed


def _stars(members: DataFrame, turn: int, draws: int, single: bool) -> DataFrame:
    """(low, high, group, other): each bucket's members with its centres of this turn, if their groups differ.

    On the first turn the smallest id is the only centre, mostly the same one in
    all buckets of a group.  Later each bucket draws ``draws`` groups and one
    member of each.  So an item that is like a single member of a large group becomes
    a centre soon, and meets them all.  With ``single``, a member meets one
    centre only, though its buckets have different ones.
    """

    def drawn(draw: int) -> Column:
        seed = F.lit(turn * draws + draw)
        order = [F.xxhash64(seed, "bucket", of).alias(f"{of}_order") for of in ("group", "id")] if turn else []
        least = F.min(F.struct(*order, "id", "group"))
        return F.struct(least["id"].alias("centre"), least["group"].alias("of"))

    centres = members.groupBy("bucket").agg(
        F.array_distinct(F.array(*map(drawn, range(draws if turn else 1)))).alias("centres"),
        F.min("group").alias("first"),
        F.max("group").alias("last"),
    )
    centres = broadcast_if_small(centres.where("first < last").select("bucket", "centres"))  # spares a shuffle of all members
    pairs = members.join(centres, "bucket").select("id", "group", F.inline("centres")).where("group <> of")
    if single:
        order = [F.xxhash64(F.lit(turn), "centre")] if turn else []
        pairs = pairs.groupBy("id", "group").agg(F.min(F.struct(*order, "centre", "of")).alias("met")).select("id", "group", "met.centre", "met.of")
    return pairs.select(
        F.least("id", "centre").alias("low"),
        F.greatest("id", "centre").alias("high"),
        F.least("group", "of").alias("group"),
        F.greatest("group", "of").alias("other"),
    ).distinct()


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, group) with those joined that ``links`` (group, other) connect."""
    # Only groups are joined here, so the graph shrinks from turn to turn.
    merged = components(links, "group", "other").withColumnRenamed("id", "group")
    return broadcast_if_small(groups.join(merged, "group", "left").select("id", F.coalesce("component", "group").alias("group")))


def linked_groups(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    draws: int = 1,
    turns: int | None = None,
    groups: DataFrame | None = None,
    single: bool = False,
) -> DataFrame:
    """(id, group) of all ids in ``members`` (id, bucket); the group is its smallest id.

    ``confirm`` gets pairs with their ids in low and high, and returns those
    that are links, with all their columns.  Where comparing is cheap, more
    ``draws`` of centres in each bucket save turns.  ``turns`` is the most to take.
    ``groups`` (id, group) are those known already, of all ids.  With ``single``,
    a turn brings no more pairs than there are ids.
    """
    if groups is None:
        groups = broadcast_if_small(members.select("id").distinct().withColumn("group", F.col("id")))
    compared = None
    turn = 0
    while turns is None or turn < turns:
        pairs = _stars(members.join(groups, "id"), turn, draws, single)
        pairs = checkpointed(pairs.join(compared, ["low", "high"], "left_anti") if compared else pairs)
        links = checkpointed(confirm(pairs))
        if links.isEmpty():
            break
        done = pairs.select("low", "high")
        compared, turn = compared.unionByName(done) if compared else done, turn + 1
        groups = merged_groups(groups, links)
    return groups

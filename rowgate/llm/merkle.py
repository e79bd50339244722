"""Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Each row's digest is a leaf.  Within a group, leaves in key order are joined in
runs of FAN_OUT; each run's digest is a node of the next level, and so on up to
the group's root.  The groups' roots are joined likewise into the dataset's.

Every level stores records from a node's digest to its children's digests.
Proofs come from descending through them: a request knows its place in its
group, whose digits say which child to follow at each level, and the children
left aside are collected.  Requests below one node share its path, so a level
is walked once per node, not once per row, and only the last step makes a row
for each leaf.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.llm.positions import in_order
from rowgate.llm.storage import broadcast_if_small, checkpointed

#: Children of a node at most.
FAN_OUT = 16
PATH = "array<struct<before: string, after: string>>"


class Tree(NamedTuple):
    """Trees over numbered leaves: a table of records for each level, and the trees' roots with their heights."""

    leaves: DataFrame
    records: list[DataFrame]
    roots: DataFrame


class Manifest(NamedTuple):
    """Trees of all groups, and the one tree over their roots."""

    groups: Tree
    top: Tree


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' values in a row: ``-`` for null, else the length in bytes, ``:`` and the value."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within their tree, and ``size``, the tree's number of rows."""
    ordered = in_order(rows, ["tree", *order])
    shares = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        "tree", "part", F.sum("rows").over(tree).alias("size"), (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")
    )
    placed = ordered.join(broadcast_if_small(shares), ["tree", "part"])
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grown(leaves: DataFrame) -> Tree:
    """The trees over ``leaves`` (tree, at, size, digest)."""
    nodes, records, roots = leaves.select("tree", "at", "size", "digest"), [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
        if largest <= 1:
            break
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("run"), F.ceil(F.first("size") / FAN_OUT).alias("size"))
        runs = runs.withColumn("children", F.col("run.digest")).drop("run")
        nodes = checkpointed(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        largest = -(-largest // FAN_OUT)
    every = roots[0]
    for some in roots[1:]:
        every = every.unionByName(some)
    return Tree(leaves, records, every)


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None) -> Manifest:
    """The manifest of ``rows``, whose digest is ``leaf``; its leaves keep ``claimed``, a digest to verify.

    Rows of a group stand in the order of their keys, null first; rows that
    repeat a key stand in the order of their digests.  Groups stand in the byte
    order of their names, null first.  An empty table has an empty manifest.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("id"), named.alias("tree"), leaf.alias("digest"), (leaf if claimed is None else claimed).alias("claimed"))
    groups = _grown(checkpointed(_numbered(checkpointed(leaves), ["id", "digest"])))
    tops = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", "height")
    return Manifest(groups, _grown(checkpointed(_numbered(checkpointed(tops), ["group"]))))


def _descended(tree: Tree, starts: DataFrame, requests: DataFrame, carried: Sequence[str]) -> DataFrame:
    """``requests`` (tree, at, ...) with ``path`` and the ``carried`` columns of their trees' ``starts``.

    ``starts`` has the roots (tree, digest, height) to descend from, with the
    path that led to each.
    """
    reached = lambda height: starts.where(F.col("height") == height).withColumn("at", F.lit(0).cast("long")).drop("height")
    turns = lambda height: F.floor(F.col("at") / FAN_OUT**height)
    top = len(tree.records)
    nodes = reached(top)
    for height in range(top, 0, -1):
        nodes = nodes.join(tree.records[height - 1], "digest").drop("digest")
        if height == 1:  # a lone leaf is its own root, with nothing to choose from
            nodes = nodes.unionByName(reached(0).drop("digest").withColumn("children", F.lit(None).cast("array<string>")))
            wanted = requests
        else:
            wanted = requests.select("tree", turns(height - 1).alias("at")).distinct()
        digit = F.pmod("at", F.lit(FAN_OUT)).cast("int")
        aside = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(FAN_OUT)), "").alias("after"),
        )
        found = wanted.withColumn("above", F.floor(F.col("at") / FAN_OUT)).join(nodes.withColumnRenamed("at", "above"), ["tree", "above"])
        longer = found.withColumn("path", F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(aside))))
        if height == 1:
            return longer.drop("above", "children")
        below = longer.select("tree", "at", "path", *carried, F.get("children", digit).alias("digest"))
        nodes = below.unionByName(reached(height - 1))
    return requests.join(nodes.select("tree", "path", *carried), "tree")


def proofs(whole: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Per requested leaf: id, leaf, claimed, subroot, root and path; all leaves unless ``requests`` picks some.

    ``requests`` are rows of ``whole.groups.leaves``.  ``path`` holds, from the
    leaf up to the root, the digests ``before`` and ``after`` the node on the
    way, each side as one text.
    """
    requests = whole.groups.leaves if requests is None else requests
    root = whole.top.roots.select("tree", "digest", "height", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    asked = whole.top.leaves.join(requests.select(F.col("tree").alias("group")).distinct(), "group", "left_semi")
    asked = asked.select("tree", "at", "group", F.col("digest").alias("subroot"), F.col("height").alias("rises"))
    starts = _descended(whole.top, root, asked, ["root"])
    starts = starts.select(F.col("group").alias("tree"), F.col("subroot").alias("digest"), F.col("rises").alias("height"), "subroot", "root", "path")
    wanted = requests.select("tree", "at", "id", F.col("digest").alias("leaf"), "claimed")
    found = _descended(whole.groups, checkpointed(starts), wanted, ["subroot", "root"])
    return found.select("id", "leaf", "claimed", "subroot", "root", F.reverse("path").alias("path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; the manifest's own only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))

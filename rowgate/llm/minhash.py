"""Near-duplicate documents: one-permutation MinHash, bands, and star-shaped candidates.

Every document's shingle hashes fall into equal bins of the hash range, and the
least of each bin makes the signature.  An empty bin borrows from a filled one,
which it seeks in an order of its own (optimal densification).  Documents that
agree in a band of bins share a bucket, whose members are compared in stars.
Where a bucket still holds several groups then, rare shingles find the pairs that
are left.  All candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.rare_shingles import candidates
from rowgate.llm.shingles import mixed, shingle_sets
from rowgate.llm.stars import linked_groups, merged_groups
from rowgate.llm.storage import broadcast_if_small, checkpointed

BINS, BAND = 128, 4
BIN_SHIFT = np.uint64(57)  # leaves 7 bits: BINS bins
#: Least similarity in percent: size of the intersection against that of the union.
LEAST_PERCENT = 75
#: Turns of stars before the exact search among what they leave open.
TURNS = 1

#: Per bin, the place of every other bin in the order in which it seeks a filled one.
SEEKS = np.random.RandomState(5).rand(BINS, BINS).argsort(axis=1).argsort(axis=1).astype(np.int16)
FACTORS = np.array([pow(0x9FB21C651E98DF25, i + 1, 1 << 64) for i in range(BAND)], np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of each bin, borrowed where a bin is empty; ``shingles`` is sorted and not empty."""
    bins = (shingles >> BIN_SHIFT).astype(np.int64)
    firsts = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[firsts]
    values = np.empty(BINS, np.uint64)
    values[filled] = shingles[firsts]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        values[empty] = values[filled[SEEKS[np.ix_(empty, filled)].argmin(axis=1)]]
    return values


FEATURES = "struct<n_shingles: bigint, sum: bigint, mixed_sum: bigint, buckets: array<bigint>>"


def features(text: Column) -> Column:
    """Size of the shingle set, two sums that identify it, and its bucket per band."""

    @F.arrow_udf(FEATURES)
    def described(texts: pa.Array) -> pa.Array:
        sizes, sums, signatures = [], [], []
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            sums.append((shingles.sum(), mixed(shingles).sum()))
            if len(shingles):
                signatures.append(signature(shingles))
        bands = np.array(signatures, np.uint64).reshape(-1, BINS // BAND, BAND)
        buckets = mixed((bands * FACTORS).sum(axis=2) + np.arange(BINS // BAND, dtype=np.uint64))
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        steps = np.cumsum([0, *(BINS // BAND if n else 0 for n in sizes)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(sums[:, 0].copy()),
                pa.array(sums[:, 1].copy()),
                pa.ListArray.from_arrays(pa.array(steps), pa.array(buckets.ravel().view(np.int64))),
            ],
            ["n_shingles", "sum", "mixed_sum", "buckets"],
        )

    return described(text)


def alike(left: Column, right: Column) -> Column:
    """Whether the shingle sets of two texts are similar enough."""

    @F.arrow_udf("boolean")
    def compared(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        # A centre's text comes in many pairs: its set is made once per batch.
        lefts, rights = lefts.dictionary_encode(), rights.dictionary_encode()
        of_left, of_right = list(shingle_sets(lefts.dictionary)), list(shingle_sets(rights.dictionary))
        found = []
        for i, j in zip(lefts.indices.to_pylist(), rights.indices.to_pylist()):
            a, b = of_left[i], of_right[j]
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= LEAST_PERCENT * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    return compared(left, right)


def _confirmed(pairs: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are alike; those whose sets differ too much in size are left out before their texts are read."""
    for end in ("low", "high"):
        pairs = pairs.join(sizes.select(F.col("id").alias(end), F.col("n_shingles").alias(f"{end}_size")), end)
    near = 100 * F.least("low_size", "high_size") >= LEAST_PERCENT * F.greatest("low_size", "high_size")
    pairs = pairs.where(near).drop("low_size", "high_size")
    lows = texts.select(F.col("id").alias("low"), F.col("text").alias("low_text"))
    highs = texts.select(F.col("id").alias("high"), F.col("text").alias("high_text"))
    both = pairs.join(lows, "low").join(highs, "high")
    return both.withColumn("linked", alike(F.col("low_text"), F.col("high_text"))).where("linked").select(pairs.columns)


def _undecided(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, group, text) of the members of buckets that hold several groups."""
    grouped = members.join(groups, "id")
    mixed_buckets = grouped.groupBy("bucket").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first < last")
    ids = grouped.join(broadcast_if_small(mixed_buckets.select("bucket")), "bucket").select("id", "group").distinct()
    return texts.join(broadcast_if_small(ids), "id")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, n_shingles, component_id and kept.

    Two rows are linked when their sets of five-word shingles are similar by
    LEAST_PERCENT or more; component_id is the smallest key reachable by links,
    and the row with that key is kept.  Texts with fewer than five words have
    one shingle; null texts and texts without words have none and are linked
    with nothing, as are rows with a null key.  Keys must be unique otherwise.
    A pair at the least similarity shares no band with a chance below 1 in
    100,000; among rows that share bands, no pair is missed.
    """
    rows = checkpointed(docs.select(F.col(key).alias("id"), features(F.col(text)).alias("found")).select("id", "found.*"))
    # One member stands for all documents with the same set.
    same = ["n_shingles", "sum", "mixed_sum"]
    filled = rows.where("n_shingles > 0 and id is not null")
    sets = checkpointed(filled.groupBy(*same).agg(F.min("id").alias("id"), F.any_value("buckets").alias("buckets")))
    # Only documents that share a bucket can be compared: from here on, the others' texts stay where they are.
    members = sets.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    members = checkpointed(members.join(shared, "bucket"))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sizes = broadcast_if_small(members.select("id", "n_shingles").distinct())
    texts = checkpointed(texts.join(sizes, "id", "left_semi"))
    members = members.select("id", "bucket")
    groups = linked_groups(members, lambda pairs: _confirmed(pairs, sizes, texts), turns=TURNS, single=True)
    links = checkpointed(_confirmed(candidates(_undecided(members, groups, texts), LEAST_PERCENT), sizes, texts))
    if not links.isEmpty():
        groups = merged_groups(groups, links)
    found = sets.join(groups, "id", "left").select(*same, F.coalesce("group", "id").alias("group"))
    component = F.coalesce("group", "id")
    return rows.join(found, same, "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )

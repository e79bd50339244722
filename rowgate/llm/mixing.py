"""Mixing sources to target weights, cut to the word.

Documents get hash-random keys and are sorted by source and key.  Running word
totals over that order say which part of a source lies before any document, so
each source is cut at its exact budget; a budget above the source's size
repeats it in epochs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.llm.positions import in_order
from rowgate.llm.words import first_words, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``target`` words per row of ``sizes`` (source, source_size), with the source's ``place``.

    Sources in code point order, null last, weigh ``weights`` in turn.
    Together they get ``share`` of all words; none gets more than
    ``most_epochs`` times its size, and what it leaves goes to the others by
    weight.  The table has one row per source of the mixture.
    """
    places = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    table = (
        sizes.withColumn("place", F.row_number().over(places) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * most_epochs)
    )
    # From the source that fills up first: the words left per unit of weight when its turn comes.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    earlier, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = table.withColumn("level", left / weights_left)
    open_level = F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))
    return level.select("source", "place", "source_size", target.alias("target"))


def mixture(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.0,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Per row: ``key``, size, source_size, target and taken, the words that the mix takes of it.

    Size counts words; null texts have none.  Null is a source of its own.  The
    taken words of a source add up to its target, rounded down: every document
    is taken once per full epoch, and the last epoch ends within a document
    where the budget does.  Rows that repeat a key are taken each by itself.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    rows = rows.withColumn("random", F.xxhash64(F.lit(seed), "id"))
    ordered = in_order(rows, [F.col("source"), F.col("random"), F.col("id"), F.col("size")])

    shares = ordered.groupBy("source", "part").agg(F.sum("size").alias("words"))
    sizes = shares.groupBy("source").agg(F.sum("words").alias("source_size"))
    parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(
        F.col("source").alias("of"), F.col("part").alias("in_part"), F.coalesce(F.sum("words").over(parts), F.lit(0)).alias("start")
    )
    targets = source_targets(sizes, weights, share, most_epochs).withColumnRenamed("source", "target_of")
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("target_of"))).drop("target_of")

    within = Window.partitionBy("part", "source").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    running = ordered.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
    found = running.join(starts, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of")))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("earlier")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return found.select(F.col("id").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: object) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    The one document of a source in which its budget ends has its last copy
    cut after the budget's last word.  Documents without words are left out:
    they add nothing to the mix.  ``key`` must be unique and not null.
    """
    taken = mixture(docs, key, text, **options).where("taken > 0")
    counts = taken.select(F.col(key).alias("taken_id"), F.col("size").alias("taken_size"), "taken")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("held"))
    copies = rows.join(counts, F.col(f"held.{key}") == F.col("taken_id")).withColumn(
        "words", F.explode(_copies(F.col("taken"), F.col("taken_size")))
    )
    whole = F.col("words") == F.col("taken_size")
    cut = F.when(whole, F.col(f"held.{text}")).otherwise(first_words(F.col(f"held.{text}"), F.col("words")))
    return copies.select(*[cut.alias(c) if c == text else F.col(f"held.`{c}`") for c in docs.columns])


def _copies(taken: Column, size: Column) -> Column:
    """The words of each copy: whole ones, then the rest if any."""
    whole = F.array_repeat(size, F.floor(taken / size).cast("int"))
    return F.when(taken % size > 0, F.concat(whole, F.array(taken % size))).otherwise(whole)

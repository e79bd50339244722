"""Repeated lines across documents, exact or within a few edits.

Of two lines within t edits of each other, cut into segments, all but t segments
are the same, shifted by no more than the edits around them allow.  So every line
is cut into t + 1 segments and looked up by the text, place and line length of
what t of them leave, along with the substrings that a line of similar length
could hold there.  Lines of one template meet in crowds; these are cut into more
segments, until those that still meet differ in a few characters only.  Lines
that meet are compared by an edit distance that stays within the band of t.
"""

from __future__ import annotations

from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.stars import linked_groups, merged_groups
from rowgate.llm.storage import broadcast_if_small, checkpointed

EDITS = 2
#: How many times more segments than at first the crowded lines are cut into, turn by turn.
FINER = (1, 2, 4)
#: Lines in a bucket beyond which they are cut finer before all are compared.
CROWD = 16
#: Shorter lines only count as repeated if they are equal: a few edits would turn them into other lines.
LEAST_CHARACTERS = 20


def _places(edits: int, cuts: int) -> list[tuple[int, ...]]:
    """What edits may leave of a line: how much shorter the partner is, the segments they touch, and the shifts between these.

    Each touched segment shifts what follows by one character at most: more edits in
    one segment count as if its neighbours were touched.
    """
    found = set()
    for shorter, touched in product(range(edits + 1), combinations(range(cuts), edits)):
        for between in product(range(1 - edits, edits), repeat=edits - 1):
            if all(abs(b - a) <= 1 for a, b in pairwise((0, *between, shorter))):
                # Where nothing lies between two touched segments, the shift makes no difference.
                kept = (shift if b - a > 1 else 0 for shift, (a, b) in zip(between, pairwise(touched)))
                found.add((shorter, *touched, *kept))
    return sorted(found)


def segment_keys(lines: DataFrame, edits: int, cuts: int) -> DataFrame:
    """(id, bucket) rows by which every line meets all lines within ``edits`` edits; more ``cuts`` bring fewer others."""
    places = ", ".join(f"array({', '.join(map(str, place))})" for place in _places(edits, cuts))
    spread = lines.select("id", "line", "size", F.explode(F.expr(f"array({places})")).alias("place"))
    place = [F.col("place")[i] for i in range(2 * edits)]
    shorter, touched, between = place[0], place[1 : edits + 1], place[edits + 1 :]
    length = F.col("size") - shorter
    border = lambda segment: F.floor(length * segment / cuts).cast("int")
    left = [
        F.substring("line", border(begin) + shift + 1, border(end) - border(begin))
        for begin, end, shift in zip([F.lit(0), *[t + 1 for t in touched]], [*touched, F.lit(cuts)], [F.lit(0), *between, shorter])
    ]
    return spread.select("id", F.xxhash64(length, *touched, *left).alias("bucket"))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, at, line, size, id, check) of all lines that aren't blank; id and check are independent hashes."""
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.withColumn("size", F.length("line")).where(F.col("line").rlike(r"\S"))
    return lines.withColumns({"id": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), F.col("line"))})


def _shared(keys: DataFrame) -> DataFrame:
    """The ``keys`` (id, bucket) of buckets with several ids."""
    shared = keys.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return checkpointed(keys.join(broadcast_if_small(shared.select("bucket")), "bucket").distinct())


def _met(members: DataFrame) -> DataFrame:
    """(low, high, group, other): all pairs of a bucket's ``members`` whose groups differ."""
    lows = members.select("bucket", F.col("id").alias("low"), F.col("group"))
    highs = members.select(F.col("bucket").alias("of"), F.col("id").alias("high"), F.col("group").alias("other"))
    apart = (F.col("bucket") == F.col("of")) & (F.col("low") < F.col("high")) & (F.col("group") != F.col("other"))
    return lows.join(highs, apart).select("low", "high", "group", "other").distinct()


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """(id, group) of the lines that are within ``edits`` of another one, or joined to it by others."""
    members = _shared(segment_keys(lines, edits, edits + 1))
    wanted = broadcast_if_small(members.select("id").distinct())
    texts = lines.join(wanted, "id", "left_semi").groupBy("id").agg(F.any_value("line").alias("line"), F.any_value("size").alias("size"))
    texts = checkpointed(texts)

    def confirm(pairs: DataFrame) -> DataFrame:
        lows = texts.select(F.col("id").alias("low"), F.col("line").alias("low_line"))
        highs = texts.select(F.col("id").alias("high"), F.col("line").alias("high_line"))
        near = F.levenshtein("low_line", "high_line", edits) >= 0  # -1 beyond the threshold
        return pairs.join(lows, "low").join(highs, "high").where(near).select(pairs.columns)

    groups = None
    for finer in FINER:
        if finer > 1:
            members = _shared(segment_keys(texts.join(crowded, "id", "left_semi"), edits, finer * (edits + 1)))
        # Stars join most copies of a line; then all lines that meet and are still apart are compared.
        groups = linked_groups(members, confirm, draws=4, turns=2, groups=groups)
        grouped = members.join(groups, "id")
        sizes = grouped.groupBy("bucket").agg(F.count(F.lit(1)).alias("met"), F.min("group").alias("first"), F.max("group").alias("last"))
        sizes = broadcast_if_small(sizes.where("first < last").select("bucket", "met"))
        apart = checkpointed(grouped.join(sizes, "bucket"))
        few = F.lit(True) if finer == FINER[-1] else F.col("met") <= CROWD
        links = checkpointed(confirm(_met(apart.where(few))))
        if not links.isEmpty():
            groups = merged_groups(groups, links)
        crowded = broadcast_if_small(apart.where(~few).select("id").distinct())
        if crowded.isEmpty():
            break
    return groups


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and lines_removed added.

    Of lines that are equal or similar, the first stays: that of the smallest
    key, and there the topmost.  Blank lines stay, and lines under
    LEAST_CHARACTERS go only if they are equal to an earlier one.  No row is
    dropped, even if nothing is left of its text; null and empty texts stay as
    they are.  ``key`` is unique and not null; rows with a null key keep all lines.
    """
    lines = _lines(docs.where(F.col(key).isNotNull()), key, text)
    groups = similar_lines(lines.where(F.col("size") >= LEAST_CHARACTERS)).where("id <> group").select("id", "group")
    groups = groups.unionByName(groups.select(F.col("group").alias("id"), "group").distinct())

    place = F.struct("doc", "at")
    distinct = checkpointed(lines.groupBy("id", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")))
    near = distinct.join(groups, "id")
    firsts = near.groupBy("group").agg(F.min("first").alias("group_first"))
    near = near.join(firsts, "group").select("id", "check", F.col("group_first").alias("first"))
    exact = distinct.where("copies > 1").join(groups, "id", "left_anti").select("id", "check", "first")
    repeated = broadcast_if_small(near.unionByName(exact))

    later = lines.select("doc", "at", "id", "check").join(repeated, ["id", "check"]).where(place != F.col("first"))
    removed = later.groupBy("doc").agg(F.collect_set("at").alias("removed"))

    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("held"))
    whole = F.col(f"held.`{text}`")
    found = held.join(removed, F.col(f"held.`{key}`") == F.col("doc"), "left")
    rest = F.filter(F.split(whole, "\n"), lambda line, at: ~F.array_contains(F.col("removed"), at))
    cleaned = F.when(F.col("removed").isNull(), whole).otherwise(F.array_join(rest, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"held.`{c}`") for c in docs.columns if c != "lines_removed"]
    return found.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"))

"""Near-duplicate groups against a comparison of all pairs, on invented texts that crowd the same buckets."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from rowgate.llm import minhash, rare_shingles

DOCS = "doc_id long, text string, kept boolean"


def edited(words: list[str], count: int, draw: random.Random) -> list[str]:
    words = list(words)
    for at in draw.sample(range(len(words)), count):
        words[at] = f"w{draw.random()}"
    return words


def crowd(seed: int) -> list[str]:
    """Made-up texts: a large group, texts about as far from it as the threshold, and some that are like one of those only."""
    draw = random.Random(seed)
    base = [f"b{i}" for i in range(120)]
    found = [edited(base, draw.choice([0, 1, 1, 2]), draw) for _ in range(120)]
    found += [edited(base, draw.randint(3, 9), draw) for _ in range(120)]
    found += [edited(found[draw.randrange(120, 240)], draw.randint(1, 3), draw) for _ in range(60)]
    found += [[*base[:40], *(f"o{i}-{j}" for j in range(80))] for i in range(20)]
    draw.shuffle(found)
    return [" ".join(words) for words in found]


def sets(texts: list[str]) -> list[set]:
    return [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]


def similar(a: set, b: set) -> bool:
    return 100 * len(a & b) >= 75 * len(a | b)


def test_groups_equal_those_of_all_pairs(spark):
    texts = crowd(3)
    least = list(range(len(texts)))

    def top(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for (i, a), (j, b) in combinations(enumerate(sets(texts)), 2):
        if similar(a, b):
            low, high = sorted((top(i), top(j)))
            least[high] = low
    found = minhash.near_duplicates(spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: top(i) for i in range(len(texts))}


def test_rare_shingles_bring_all_similar_texts_together(spark):
    texts = crowd(4)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("group", F.col("id"))
    found = {(r.low, r.high) for r in rare_shingles.candidates(rows, 75).collect()}
    wanted = {(i, j) for (i, a), (j, b) in combinations(enumerate(sets(texts)), 2) if similar(a, b)}
    assert wanted and wanted <= found


def test_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert [tuple(r) for r in minhash.near_duplicates(spark.createDataFrame([(1, None, None), (2, "", None)], DOCS)).orderBy("doc_id").collect()] == [
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]

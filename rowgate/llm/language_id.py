"""Language identification that fuses text with what is declared around it.

Four kinds of evidence are combined by Bayes' rule: how well the text fits each
language's byte n-grams, the language that the markup declares, the language
that the address hints at, and how often the host (smoothed by its site, which
is smoothed by all data) was found to use a language.  Host priors come from a
first pass over all texts by grouped counts.

The text model is fitted on a sample of each label's rows, of bounded size; all
other counts cover all rows.  A text that fits every language worse than n-grams
drawn at random would is in none of them, whatever is declared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.batches import in_pieces
from rowgate.llm.storage import checkpointed

#: Cells that byte trigrams are hashed into.
CELLS = 1 << 16
#: Labelled rows that the text model is fitted on, about.
FITTED_ROWS = 20_000
#: Share of declarations, and of address hints, that name the language of the text.
DECLARED_RIGHT = 0.9
ADDRESS_RIGHT = 0.8
#: Weight of a trigram against the independent evidence: neighbours overlap.
TRIGRAM_WEIGHT = 1 / 3
#: Rows that a wider group counts as in the prior of a narrower one.
SMOOTHING = 10.0
#: Lowest posterior of a language to be accepted.
LEAST_POSTERIOR = 0.5


def trigram_cells(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all trigrams of some texts in a row, and where each text's begin and end.

    Case is ignored; anything but letters counts as a space.  Trigrams with a
    space in their middle are left out.
    """
    if len(raw) < 3:
        return np.zeros(0, np.uint32), np.zeros(len(borders), np.int64)
    letters = LETTERS[raw].astype(np.uint32)
    first, second, third = letters[:-2], letters[1:-1], letters[2:]
    cells = (((first * 0x9E3779B1) ^ (second * 0x85EBCA6B) ^ (third * 0xC2B2AE35)) >> np.uint32(7)) % np.uint32(CELLS)
    counted = second > 0
    for back in (1, 2):  # trigrams across two texts belong to none
        across = borders[1:-1] - back
        counted[across[(across >= 0) & (across < len(counted))]] = False
    before = np.concatenate([[0], np.cumsum(counted)])
    return cells[counted], before[np.minimum(borders, len(counted))]


def _letters() -> np.ndarray:
    """Lower-case letters and bytes of other scripts by themselves, everything else as 0."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        character = chr(byte)
        if byte >= 0x80 or character.isalpha():
            table[byte] = ord(character.lower()) if byte < 0x80 else byte
    return table


LETTERS = _letters()


@dataclass
class TextModel:
    """Log-likelihoods of each trigram cell per language, and last by chance."""

    languages: list[str]
    table: np.ndarray  # cells x (languages + 1)

    def scores(self, text: Column) -> Column:
        """Log-likelihood of the text per language and last by chance, zeros where it has no letters; null counts as empty."""
        table = self.table

        @F.arrow_udf("array<double>")
        def likelihoods(texts: pa.Array) -> pa.Array:
            sums = np.zeros((len(texts), table.shape[1]))
            done = 0
            for raw, ends in in_pieces(texts):
                cells, borders = trigram_cells(raw, ends)
                filled = np.flatnonzero(borders[1:] > borders[:-1])
                if len(filled):
                    for language in range(table.shape[1]):
                        sums[done + filled, language] = np.add.reduceat(table[:, language][cells], borders[filled])
                done += len(ends) - 1
            steps = np.arange(len(texts) + 1, dtype=np.int32) * table.shape[1]
            return pa.ListArray.from_arrays(pa.array(steps), pa.array(sums.ravel()))

        return likelihoods(text)


def fit(rows: DataFrame, text: str, label: str, fitted_rows: int = FITTED_ROWS) -> TextModel:
    """A text model from about ``fitted_rows`` labelled rows, drawn at random; null labels are left out.

    Every label has an equal part in them, or all of its rows if it has fewer, so
    that rare languages are known however many rows there are.  Each task sends one count per language and cell it has seen.  Labels are
    expected to be a short list of languages.
    """
    labelled = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sample = labelled.select(F.col(label).alias("label"), F.col(text).alias("text"))
    totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if sum(totals.values()) > fitted_rows:
        sample = sample.sampleBy("label", {name: min(1.0, fitted_rows / len(totals) / total) for name, total in totals.items()}, seed=3)

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), dtype=object)
            done = 0
            for raw, ends in in_pieces(batch.column(1)):
                cells, borders = trigram_cells(raw, ends)
                names, of = np.unique(labels[done : done + len(ends) - 1], return_inverse=True)
                of = np.repeat(of, np.diff(borders))
                for i, name in enumerate(names):
                    counts[name] = counts.get(name, 0) + np.bincount(cells[of == i], minlength=CELLS)
                done += len(ends) - 1
        for found, seen in counts.items():
            cells = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"label": [found] * len(cells), "cell": cells, "seen": seen[cells]})

    counted = sample.mapInArrow(count, "label string, cell long, seen long").groupBy("label", "cell").agg(F.sum("seen").alias("seen"))
    # At most one row per language and cell: bounded by the parameters.
    found = counted.toPandas()
    languages = sorted(found["label"].unique())
    table = np.full((CELLS, len(languages)), 0.5)
    place = {language: i for i, language in enumerate(languages)}
    table[found["cell"], found["label"].map(place)] += found["seen"]
    shares = np.column_stack([table / table.sum(axis=0), np.full(CELLS, 1 / CELLS)])
    return TextModel(languages, (TRIGRAM_WEIGHT * np.log(shares)).astype(np.float32))


def _shares(of: str, counts: Column, wider: Column) -> Column:
    """A prior per language: the group's counts, with the wider group's prior as so many rows more."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda n, p: (n + p * SMOOTHING) / (total + SMOOTHING)).alias(of)


def host_priors(found: DataFrame, languages: list[str]) -> DataFrame:
    """Per (site, host): the share of each language, smoothed by the site's, smoothed by that of all rows."""
    votes = [F.sum(F.when(F.col("voted") == i, 1.0).otherwise(0.0)) for i in range(len(languages))]
    by_host = found.groupBy("site", "host").agg(F.array(*votes).alias("host_counts"))
    adds = [F.sum(F.col("host_counts")[i]) for i in range(len(languages))]
    by_site = by_host.groupBy("site").agg(F.array(*adds).alias("site_counts"))
    everything = by_site.agg(F.array(*[F.sum(F.col("site_counts")[i]) for i in range(len(languages))]).alias("all_counts"))
    even = F.array(*[F.lit(1 / max(1, len(languages)))] * len(languages))
    sites = by_site.crossJoin(everything).select(  # one row on the right
        F.col("site").alias("of_site"),
        _shares("site_prior", F.col("site_counts"), _shares("p", F.col("all_counts"), even)),
    )
    return by_host.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).select(
        F.col("site").alias("of_site"), F.col("host").alias("of_host"), _shares("prior", F.col("host_counts"), F.col("site_prior"))
    )


def _hinted(languages: list[str], hint: Column, right: float) -> Column:
    """Log-likelihood of a hint per language; a hint that is missing or names none of them says nothing."""
    wrong = (1 - right) / max(1, len(languages) - 1)
    known = hint.isin(languages)
    return F.array(*[F.when(known, F.when(hint == x, F.log(F.lit(right))).otherwise(F.log(F.lit(wrong)))).otherwise(0.0) for x in languages])


def identify(
    rows: DataFrame,
    model: TextModel,
    key: str,
    text: str,
    declared: Column | None = None,
    address: Column | None = None,
    host: Column | None = None,
    site: Column | None = None,
) -> DataFrame:
    """Per row: ``key``, language, posterior, text_language (by the text alone) and kept.

    ``declared`` is the language named by the markup, ``address`` the one that
    the address hints at; both as in the model's languages, or null.  A row is
    kept when its text fits some language better than chance and the best
    language's posterior reaches LEAST_POSTERIOR; other texts, and null, empty and
    letterless ones, have no language and are not kept, whatever is declared.  Ties go to the first language by name.
    Rows that repeat a key are judged one by one.
    """
    languages = model.languages
    none = F.lit(None).cast("string")
    best = lambda scores: F.array_position(scores, F.array_max(scores)) - 1
    scored = checkpointed(
        rows.select(
            F.col(key).alias("id"),
            (declared if declared is not None else none).alias("declared"),
            (address if address is not None else none).alias("address"),
            (host if host is not None else none).alias("host"),
            (site if site is not None else none).alias("site"),
            model.scores(F.col(text)).alias("scores"),
        )
    ).withColumns({"scores": F.slice("scores", 1, len(languages)), "chance": F.element_at("scores", -1)})
    scored = scored.withColumn("voted", F.when(F.array_max("scores") > F.col("chance"), best(F.col("scores"))))
    priors = host_priors(scored, languages)
    fused = scored.join(
        priors, F.col("site").eqNullSafe(F.col("of_site")) & F.col("host").eqNullSafe(F.col("of_host"))
    )
    evidence = F.zip_with("scores", F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b)
    for hint, right in (("declared", DECLARED_RIGHT), ("address", ADDRESS_RIGHT)):
        evidence = F.zip_with(evidence, _hinted(languages, F.col(hint), right), lambda a, b: a + b)
    fused = fused.withColumn("evidence", evidence)
    top = F.array_max("evidence")
    weight = F.aggregate(F.transform("evidence", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, b: a + b)
    names = F.array(*map(F.lit, languages)) if languages else F.array().cast("array<string>")
    name = lambda at: F.get(names, at.cast("int"))
    known = F.col("voted").isNotNull()
    return fused.select(
        F.col("id").alias(key),
        F.when(known, name(best(F.col("evidence")))).alias("language"),
        F.when(known, 1 / weight).alias("posterior"),
        name(F.col("voted")).alias("text_language"),
        (known & (1 / weight >= LEAST_POSTERIOR)).alias("kept"),
    )

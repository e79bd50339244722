"""From raw documents to tokens: each stage's documents are stored and read by the next.

The stages identify the language and drop documents without one, take out
repeated lines, keep one document of each group of near duplicates, mix the
sources to target weights, and encode the result.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import bpe, language_id, line_dedup, minhash, mixing
from rowgate.llm.jobs import vocabulary_path
from rowgate.llm.storage import broadcast_if_small
from rowgate.sources.tables import shared_root


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without those that ``judged`` doesn't keep."""
    return docs.join(broadcast_if_small(judged.where("not kept").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are text in one of the corpus's languages."""
    model = language_id.fit(docs, "text", "lang")
    return _without(docs, language_id.identify(docs, model, "doc_id", "text", declared=F.col("lang"), host=F.col("source")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold, and without those that nothing is left of; n_chars follows."""
    found = line_dedup.without_repeated_lines(docs).where(r"lines_removed = 0 or text rlike '\\S'")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, minhash.near_duplicates(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, checked by decoding them."""
    found = docs.withColumn("trip", bpe.round_trip(F.col("text"), vocabulary_path())).select("*", "trip.*")
    same = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
    return found.select("doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("language", identified),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixture", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents of ``sf_dir``, stored under the session's shared folder."""
    root = f"{shared_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

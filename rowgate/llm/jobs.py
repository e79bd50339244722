"""The operators with production parameters over the tables of a folder: job(spark, tables_dir)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import bpe, exact, hard_negatives as mining, html_text, language_id, line_dedup, merkle, minhash, mixing, piece_bpe, sharding, vectors
from rowgate.sources.tables import read_input

SHARDS = 16
VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal document that stays for it."""
    return exact.exact_duplicates(read_input(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mixture(read_input(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it; the shards' row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_input(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shard_rows(docs, "doc_id", SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_input(spark, tables_dir, "documents")
    found = docs.select("doc_id", bpe.round_trip(F.col("text"), vocabulary_path()).alias("trip")).select("doc_id", "trip.*")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every document's SentencePiece tokens, with digests of their ids and of the text decoded from them."""
    docs = read_input(spark, tables_dir, "documents")
    found = docs.select("doc_id", piece_bpe.round_trip(F.col("text"), vocabulary_path(PIECE_VOCABULARY)).alias("trip")).select("doc_id", "trip.*")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its proof in the manifest of all, checked against a copy in which some texts have changed.

    In the copy, a fifth of the documents have their capital letters lowered.
    A document is verified when its copy leads to the manifest's root.
    """
    docs = read_input(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    copies = docs.withColumn("copy", F.when(changed, lowered).otherwise(F.col("text")))
    copy = merkle.row_digest([*columns[:-1], "copy"])
    found = merkle.proofs(merkle.manifest(copies, "doc_id", "source", merkle.row_digest(columns), claimed=copy))
    folded = merkle.folded(F.col("claimed"), F.col("path"))
    found = found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source."""
    docs = read_input(spark, tables_dir, "documents")
    model = language_id.fit(docs, "text", "lang")
    return language_id.identify(docs, model, "doc_id", "text", declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address, host and site.

    The text model comes from the documents, so no page vouches for itself.
    """
    pages = read_input(spark, tables_dir, "pages")
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    body = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    pages = pages.select("page_id", body.alias("text"), url, html.alias("html"), host.alias("host"))
    return language_id.identify(
        pages,
        language_id.fit(read_input(spark, tables_dir, "documents"), "text", "lang"),
        "page_id",
        "text",
        declared=F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1)),
        address=F.lower(F.regexp_extract("url", r"(?i)://[^/?#]+/([a-z]{2})(?:[/?#]|$)", 1)),
        host=F.col("host"),
        site=F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return minhash.near_duplicates(read_input(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its links and its group of near duplicates of the same label."""
    return vectors.near_duplicate_vectors(read_input(spark, tables_dir, "embeddings"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector and each of its closest neighbours of the same label, the closest ones of other labels.

    A seventh of the labels is changed first, as wrongly labelled rows would be.
    """
    rows = read_input(spark, tables_dir, "embeddings").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 256))).alias("embedding"),
    )
    return mining.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_texts(read_input(spark, tables_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones hold already."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)

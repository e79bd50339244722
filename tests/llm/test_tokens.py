"""Token encoders against the libraries that define their vocabularies."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgate.llm import bpe, jobs, piece_bpe

# Made-up texts: control tokens by name, bytes without a piece, marks, and a word that is very long.
ODD = ["", " ", "  a  b ", "▁a\n\t<s></s>", "größe 漢字 🙂 \0", "<unk><0x0A>", "x" * 50_000, "ab " * 30_000, None]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    pieces = [*"ab \n\t▁é漢🙂/0Ａ　", "the ", "ing", "  ", "</s>", "<|endoftext|>", "don't"]
    return ODD + ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def rows(spark, texts):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_equal_the_library(rows, texts, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    known = piece_bpe.library(path)
    encoded = rows.withColumn("ids", piece_bpe.encode(F.col("text"), path))
    found = encoded.withColumns(
        {
            "back": piece_bpe.decode(F.col("ids"), path),
            "digest": piece_bpe.ids_digest(F.col("ids")),
            "same": piece_bpe.same_as_library(F.col("text"), F.col("ids"), path),
        }
    )
    for row in found.collect():
        ids = known.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.ids == ids and row.same
        assert row.back == known.decode(ids)
        assert row.digest == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()


def test_pieces_of_any_ids_decode_as_in_the_library(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    known, decoder, draw = piece_bpe.library(path), piece_bpe.decoder(path), random.Random(3)
    for _ in range(3000):
        ids = [draw.choice([draw.randrange(32_000), draw.randrange(3, 259), draw.randrange(3)]) for _ in range(draw.randint(0, 8))]
        assert decoder.text(np.array(ids, np.int32)) == known.decode(ids)


def test_byte_level_tokens_equal_the_library(rows, texts, folder):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(folder, "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    found = rows.withColumn("ids", bpe.encode(F.col("text"), path)).withColumn("back", bpe.decode(F.col("ids"), path))
    for row in found.collect():
        assert row.ids == known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.back == (texts[row.doc_id] or "")


def test_one_worker_encodes_and_decodes(rows, folder, capsys):
    path = os.path.join(folder, "byte_bpe_50k.json")
    trip = rows.withColumn("trip", bpe.round_trip(F.col("text"), path)).select("doc_id", "trip.*")
    apart = rows.select("doc_id", bpe.encode(F.col("text"), path).alias("ids")).withColumn("decoded", bpe.decode(F.col("ids"), path))
    assert sorted(trip.collect()) == sorted(apart.collect())
    trip.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_one_worker_makes_pieces_digests_and_texts(rows, folder, capsys):
    path = os.path.join(folder, "piece_bpe_32k.model")
    trip = rows.withColumn("trip", piece_bpe.round_trip(F.col("text"), path)).select("doc_id", "trip.*")
    apart = rows.select("doc_id", piece_bpe.encode(F.col("text"), path).alias("ids"))
    apart = apart.select("*", piece_bpe.ids_digest(F.col("ids")).alias("ids_sha256"), piece_bpe.decode(F.col("ids"), path).alias("decoded"))
    assert sorted(trip.collect()) == sorted(apart.collect())
    trip.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_a_word_is_encoded_once_whatever_follows_it(folder, monkeypatch):
    encoder, worked_on = bpe.Encoder(bpe.Vocabulary(os.path.join(folder, "byte_bpe_50k.json"))), []
    encode_word = encoder.vocabulary.encode_word
    monkeypatch.setattr(encoder.vocabulary, "encode_word", lambda word: worked_on.append(word) or encode_word(word))
    monkeypatch.setattr(bpe, "REMEMBERED", 4)
    encoder.encode(" zyxwv, zyxwv. zyxwv zyxwv; zyxwv")
    assert worked_on.count(" zyxwv") == 1


def test_new_words_are_encoded_together(texts, folder, monkeypatch):
    encoder = bpe.Encoder(bpe.Vocabulary(os.path.join(folder, "byte_bpe_50k.json")))
    known = [text or "" for text in texts if len(text or "") < 1000]
    alone = [encoder.encode(text) for text in known]
    encoder = bpe.Encoder(encoder.vocabulary)
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    one_by_one = []
    encode_word = encoder.vocabulary.encode_word
    monkeypatch.setattr(encoder.vocabulary, "encode_word", lambda word: one_by_one.append(word) or encode_word(word))
    assert [found for i in range(0, len(known), 40) for found in encoder.encode_all(known[i : i + 40])] == alone
    assert all(len(word) > bpe.SHORT / 2 for word in one_by_one) and len(one_by_one) < len(known) / 10


def test_documents_keep_their_texts(spark, data_dir, folder):
    tables = os.path.join(data_dir, "odd")
    texts = spark.read.parquet(f"{tables}/documents.parquet").select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256"))
    for job in (jobs.document_pieces, jobs.document_tokens):
        assert job(spark, tables).select("decoded_sha256").exceptAll(texts).count() == 0

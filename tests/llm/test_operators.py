"""Text collection operators against plain Python on small invented rows, odd ones included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from rowgate.llm import bpe, exact, html_text, language_id, licences, line_dedup, minhash, mixing, sharding, vectors

DOCS = "doc_id long, text string, source string, kept boolean"


@pytest.fixture(scope="module", autouse=True)
def library_on_workers(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(count)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 2}", True) for i, t in enumerate(texts)], DOCS)


def test_exact_duplicates(spark):
    found = exact.exact_duplicates(table(spark, ["a  b", "a\tb", None, "", "c"])).orderBy("doc_id").collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in found] == [(0, 2, True), (0, 2, False), (2, 2, True), (2, 2, False), (4, 1, True)]
    assert exact.exact_duplicates(table(spark, ["x"]).limit(0)).count() == 0


def test_shards_are_even_despite_a_hot_key(spark):
    rows = spark.range(1003).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"))
    counts = sharding.shard_rows(rows, "key", 8).groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("slot").alias("s"), F.max("slot").alias("m")).collect()
    assert sorted(r.n for r in counts) == [125] * 5 + [126] * 3
    assert all(r.n == r.s == r.m + 1 for r in counts)


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("key"))
    before, after = (sharding.shard_rows(rows, "key", shards) for shards in (16, 17))
    moved = before.join(after.withColumnRenamed("shard", "then"), "key").where("shard <> then")
    assert moved.count() < 2000


def test_exact_duplicates_over_many_runs(spark):
    # A third of all rows are copies of one text; the runs take several rounds to merge.
    texts = [None if i % 7 == 0 else "same  text" if i % 3 == 0 else f"text {i % 50}" for i in range(900)]
    found = exact.exact_duplicates(table(spark, texts).repartition(70)).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").replace("  ", " "), []).append(i)
    expected = {(i, same[0], len(same), i == same[0]) for same in groups.values() for i in same}
    assert {tuple(r)[:4] for r in found} == expected


def test_mixture_meets_its_targets(spark):
    docs = table(spark, [" ".join(words(i, 20 + i)) for i in range(30)] + [None, ""])
    rows = mixing.mixture(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert all(r.taken == int(r.target) for r in rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(r.taken for r in rows)


def test_bpe_round_trip_and_library_agreement(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's  12 o'clock\n\n now", "größe 漢字 🙂", "<|endoftext|> aaaaaaa", "", " \t "]
    ids = table(spark, texts).withColumn("ids", bpe.encode(F.col("text"), path))
    found = ids.withColumn("back", bpe.decode(F.col("ids"), path)).orderBy("doc_id").collect()
    known = tokenizers.Tokenizer.from_file(path)
    assert [r.ids for r in found] == [known.encode(t, add_special_tokens=False).ids for t in texts]
    assert [r.back for r in found] == texts


def test_near_duplicates(spark):
    base = words(1, 100)
    near, far = [*base[:50], "changed", *base[51:]], [*base[:40], *words(2, 60)]
    texts = [" ".join(base), " ".join(near), " ".join(far), None, " ", "one two", "ONE  two"]
    found = minhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, 0, 2, 3, 4, 5, 5]
    assert [r.n_shingles for r in found] == [96, 96, 96, 0, 0, 1, 1]


def test_near_duplicate_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.1], 1), (2, [1.0, 0.0], 2), (3, [1.0, 0.0], 1), (4, None, 1), (5, [0.0, 0.0], 1), (6, [float("nan"), 1.0], 1), (7, [1.0, 0.0], None)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(2, 0), (2, 0), (0, 2), (2, 0), (0, 4), (0, 5), (0, 6), (0, 7)]


def test_repeated_lines(spark):
    line, own = "This line stands in many documents", ["x" * 80, "y" * 80, "z" * 80]
    texts = [f"{own[0]}\n{line}", f"{line}!\n{own[1]}\n", f"{own[2]}\nshort", None]
    found = line_dedup.without_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], f"{own[1]}\n", texts[2], None]


def test_repeated_lines_go_whatever_their_share(spark):
    line = "This line stands in many documents"
    found = line_dedup.without_repeated_lines(table(spark, [line, f"{line}\nown", line])).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in found] == [(line, 0), ("own", 1), ("", 1)]


def test_short_lines_go_if_they_are_equal(spark):
    texts = ["Read more here\n\nown", "Read more here\n\nOwn", "Read more hers\n \nRead more hers"]
    found = line_dedup.without_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "\nOwn", "Read more hers\n "]


def test_similar_lines_of_one_template(spark):
    # Made-up notices: all share their middle, and each has one partner within two edits.
    names = [" ".join(words(seed, 4)) for seed in range(300)]
    lines = [f"{a[:11]} was delivered to the depot by {a[12:]}" for a in names]
    lines += [f"{line[:3]}Z{line[4:-2]}{line[-1:]}" for line in lines]
    rows = table(spark, lines).select(F.col("doc_id").alias("id"), F.col("text").alias("line"), F.length("text").alias("size"))
    found = {r.id: r.group for r in line_dedup.similar_lines(rows).collect()}
    assert found == {i: i % 300 for i in range(600)}


def test_segment_keys_bring_all_similar_lines_together(spark):
    draw, pairs = random.Random(4), []
    for _ in range(300):
        line = "".join(draw.choice("abc") for _ in range(draw.randint(20, 45)))
        other = line
        for _ in range(2):
            at, kind = draw.randrange(len(other) + 1), draw.randrange(3)
            other = other[:at] + ("" if kind == 0 else "z") + other[at + (kind < 2) :]
        pairs += [line, other]
    rows = table(spark, pairs).select(F.col("doc_id").alias("id"), F.col("text").alias("line"), F.length("text").alias("size"))
    for cuts in (3, 6, 24):
        keys = line_dedup.segment_keys(rows, 2, cuts).distinct().withColumn("pair", F.floor(F.col("id") / 2))
        met = keys.groupBy("pair", "bucket").count().where("count = 2").select("pair").distinct()
        assert met.count() == 300


def test_main_text(spark):
    page = "<body><nav>Menu</nav><article><h1>A &amp; b</h1><p>One <b>two</b><p>Three<div class='ad'>Buy</div></article><footer>End"
    rows = spark.createDataFrame([(1, "https://a.example/x", page), (2, None, None)], "page_id long, url string, html string")
    assert [r.text for r in html_text.main_texts(rows).orderBy("page_id").collect()] == ["A & b\nOne two\nThree", ""]


def test_languages_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    model = language_id.fit(docs.where("doc_id % 2 = 0"), "text", "lang")
    held_out = docs.where("doc_id % 2 = 1")
    found = language_id.identify(held_out, model, "doc_id", "text").join(held_out, "doc_id")
    assert found.where("language = lang").count() >= 0.95 * found.count()


def test_texts_in_no_known_language_are_rejected(spark, data_dir):
    model = language_id.fit(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")), "text", "lang")
    texts = [
        "This morning we went to the shop and bought bread, milk and a little cheese for our breakfast",
        "Сегодня утром мы пошли в магазин и купили хлеб, молоко и немного сыра",
        "Dzisiaj rano poszliśmy do sklepu i kupiliśmy chleb, mleko oraz trochę sera na śniadanie",
        "今朝私たちは店に行ってパンと牛乳を買いました",
        "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=600)),
        "123 !",
    ]
    found = language_id.identify(table(spark, texts), model, "doc_id", "text", declared=F.lit("en")).orderBy("doc_id").collect()
    assert [(r.language, r.kept) for r in found] == [("en", True)] + [(None, False)] * 5


def test_rare_languages_stay_known_in_a_small_sample(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") == 7, "xx").otherwise("en").alias("lang"), F.lit("some text").alias("text"))
    assert language_id.fit(rows, "text", "lang", fitted_rows=100).languages == ["en", "xx"]


def test_full_licence_texts_and_wrapped_headers(spark):
    texts = dict(licences.full_texts())
    header = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os
"""
    files = [(i, f"{name}/COPYING", f"Copyright (c) 2020 A. Writer\n\n{text}") for i, (name, text) in enumerate(texts.items())]
    files.append((len(files), "a.py", header))
    found = licences.file_licences(spark.createDataFrame(files, "id long, path string, text string"), "id", "path", "text").orderBy("id").collect()
    assert [r.licence for r in found] == [*texts, "GPL-2.0"]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.txt", "text"), (3, "a/d.txt", "Licensed under the Apache License, Version 2.0."), (4, "e.txt", None)]
    found = licences.file_licences(spark.createDataFrame(files, "id long, path string, text string"), "id", "path", "text").orderBy("id").collect()
    assert [(r.licence, r.inherited_from) for r in found] == [("MIT", None), ("MIT", "a"), ("Apache-2.0", None), (None, None)]


def test_usual_headers(spark):
    # Headers as they stand in source files, below a copyright line.
    headers = {
        "BSD-3-Clause": """# Copyright (c) 2020, The Authors. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
""",
        "MIT": """/* Copyright (c) 2020 A. Writer. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction.
 */
""",
        "Apache-2.0": """// Copyright 2020 The Authors. All rights reserved.
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
""",
        "LicenseRef-All-Rights-Reserved": "# Copyright 2020 A. Writer\n# All rights reserved.\n",
    }
    files = [(i, f"d{i}/a.py", text) for i, text in enumerate(headers.values())]
    found = licences.file_licences(spark.createDataFrame(files, "id long, path string, text string"), "id", "path", "text").orderBy("id").collect()
    assert [r.licence for r in found] == [*headers]

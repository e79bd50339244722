"""Licences of files: notices matched to templates, and inheritance along directories.

Notices are compared with usual ones, and licence files as a whole with full
licence texts, by the cosine of sparse TF-IDF vectors.  A file without a notice
of its own takes the licence of the nearest directory above it that holds a
licence file.
"""

from __future__ import annotations

import re
from math import log
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.storage import broadcast_if_small, checkpointed

#: Says nothing of terms, which often stand right below it.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Usual notices of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    (RESERVED, "All rights reserved"),
]
#: A line that has none of these words is no notice.
NOTICE = r"(?i)licen[sc]|copyright|permission|redistribut|rights reserved|public domain"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying|notice)(?:[.-][^/]*)?$"
LEAST_COSINE = 0.7
#: Full texts have many words in common.
LEAST_TEXT_COSINE = 0.9
#: What begins a line of a comment.
MARK = r"[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+|%+|<!--)"


def full_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier."""
    texts = {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    # It differs from the GPL by its name and one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU (General)", r"GNU Affero \1", texts["GPL-3.0"])
    return sorted(texts.items())


def paragraphs(text: Column) -> Column:
    """Lines joined up to the next blank one or the end of a comment, without comment marks."""
    parted = F.regexp_replace(text, rf"(?m)^({MARK}.*\n)(?!{MARK})", "$1\n")
    return F.split(F.regexp_replace(parted, rf"(?m)^{MARK}", ""), r"\n\s*\n")


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+[0-9]*(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _weights(passages: DataFrame, by: list[str], frequencies: DataFrame, unseen: float) -> DataFrame:
    """TF-IDF weight of every term of a passage as a share of the passage's length, so that cosines are plain sums."""
    counted = passages.select(*by, F.explode(terms(F.col("passage"))).alias("term")).groupBy(*by, "term").count()
    weighed = counted.join(F.broadcast(frequencies), "term", "left").withColumn(
        "weight", F.col("count") * F.coalesce("idf", F.lit(unseen))
    )
    lengths = weighed.groupBy(*by).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighed.join(lengths, by).select(*by, "term", (F.col("weight") / F.col("length")).alias("weight"))


def match_templates(
    spark: SparkSession, passages: DataFrame, known_texts: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE
) -> DataFrame:
    """(digest, licence, cosine) of the template nearest to each of the ``passages`` (digest, passage) that has one near enough.

    Ties go to the licence first by name.
    """
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(known_texts)], "template int, licence string, passage string")
    spread = templates.select("template", F.explode(F.array_distinct(terms(F.col("passage")))).alias("term"))
    # One row per word of the templates: small whatever the input.
    idf = F.log(F.lit(1.0 + len(known_texts)) / (1 + F.count(F.lit(1)))) + 1
    frequencies = spread.groupBy("term").agg(idf.alias("idf"))
    unseen = log(1.0 + len(known_texts)) + 1
    known = _weights(templates, ["template", "licence"], frequencies, unseen).withColumnRenamed("weight", "known")
    given = _weights(passages.dropDuplicates(["digest"]), ["digest"], frequencies, unseen)
    cosines = given.join(F.broadcast(known), "term").groupBy("digest", "template", "licence").agg(F.sum(F.col("weight") * F.col("known")).alias("cosine"))
    best = F.min(F.struct((-F.round("cosine", 9)).alias("order"), "licence")).alias("best")
    found = cosines.where(F.col("cosine") >= least).groupBy("digest").agg(best)
    return found.select("digest", F.col("best.licence").alias("licence"), (-F.col("best.order")).alias("cosine"))


def file_licences(files: DataFrame, key: str, path: str, text: str) -> DataFrame:
    """Per row: ``key``, ``path``, licence, cosine and inherited_from.

    A file's own notice counts first; of several, the one nearest to its
    template.  The full text of a licence file outranks its notices, and a notice
    over several lines outranks single lines; "all rights reserved" counts only
    if nothing else is found.  inherited_from is the directory whose licence
    file decides for a file without one.  Null, empty and unlicensed texts inherit like others; a
    null path inherits nothing.  Of several licence files in a directory the
    nearest match counts.  Keys are unique and not null.
    """
    spark = files.sparkSession
    licence_file = F.coalesce(F.col(path).rlike(LICENCE_FILE), F.lit(False))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE))
    joined = F.filter(paragraphs(F.col(text)), lambda passage: passage.rlike(NOTICE))
    whole = F.when(licence_file, F.array(F.col(text))).otherwise(F.array().cast("array<string>"))

    def ranked(rank: int, found: Column) -> Column:
        return F.transform(found, lambda passage: F.struct(F.lit(rank).alias("rank"), passage.alias("passage")))

    noticed = files.where(F.col(text).rlike(NOTICE))
    notices = checkpointed(noticed.select(F.col(key).alias("id"), F.inline(F.concat(ranked(0, whole), ranked(1, joined), ranked(2, lines)))).withColumn("digest", F.sha2("passage", 256)))
    texts, shorter = notices.where("rank = 0"), notices.where("rank > 0")
    matched = texts.join(match_templates(spark, texts.select("digest", "passage"), full_texts(), LEAST_TEXT_COSINE), "digest").select("id", "rank", "licence", "cosine")
    notice = shorter.join(match_templates(spark, shorter.select("digest", "passage")), "digest")
    rank = F.when(F.col("licence") == RESERVED, 3).otherwise(F.col("rank")).alias("rank")
    matched = matched.unionByName(notice.select("id", rank, "licence", "cosine"))
    best = F.min(F.struct("rank", (-F.col("cosine")).alias("order"), "licence")).alias("best")
    own = matched.groupBy("id").agg(best).select("id", "best.rank", F.col("best.licence").alias("licence"), (-F.col("best.order")).alias("cosine"))
    own = checkpointed(own)

    # Directories with a licence file, and for every file without a notice the deepest of them above it.
    places = files.select(F.col(key).alias("id"), F.col(path).alias("path"))
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    directories = (
        places.where(F.col("path").rlike(LICENCE_FILE))
        .join(own, "id")
        .groupBy(parent.alias("directory"))
        .agg(best)
        .select("directory", F.col("best.licence").alias("directory_licence"))
    )
    steps = F.split(parent, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    open_files = places.where("path is not null").join(own.select("id"), "id", "left_anti")
    inherited = (
        open_files.select("id", F.explode(F.array_distinct(above)).alias("directory"))
        .join(broadcast_if_small(directories), "directory")
        .groupBy("id")
        .agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "directory_licence")).alias("nearest"))
    )
    return (
        places.join(own.drop("rank"), "id", "left")
        .join(inherited, "id", "left")
        .select(
            F.col("id").alias(key),
            F.col("path").alias(path),
            F.coalesce("licence", "nearest.directory_licence").alias("licence"),
            "cosine",
            F.col("nearest.directory").alias("inherited_from"),
        )
    )

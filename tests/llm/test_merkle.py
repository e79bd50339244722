"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from rowgate.llm import jobs, merkle

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, tree int, path string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of ``nodes``, and for each the siblings before and after it, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, at in zip(paths, places):
            path.append((runs[at // 16][: at % 16], runs[at // 16][at % 16 + 1 :]))
        nodes, places = [digest(*run) for run in runs], [at // 16 for at in places]
    return nodes[0], paths


def expected(rows) -> set[tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))):
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: grown([leaf(r, r.text) for r in groups[name]]) for name in names}
    root, tops = grown([trees[name][0] for name in names])
    found = set()
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            text = row.text
            if text and zlib.crc32(str(row.doc_id).encode()) % 5 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf(row, text)
            for before, after in path + top:
                node = digest(*before, node, *after)
            proof = digest(*[s for before, after in path + top for s in before + after])
            found.add((row.doc_id, leaf(row, row.text), trees[name][0], root, proof, node, node == root))
    return found


# Made-up rows: a group of 300, groups of one row, names that sort by bytes, null fields, repeated rows.
def rows(spark, copies: int):
    sources = ["hot"] * 300 + [None, "", "é", "Z", "a"] + [f"s{i}" for i in range(copies)]
    made = [(i * 7, f"Text {i} É", s, "en" if i % 3 else None, i, 1, "p") for i, s in enumerate(sources)]
    made += [(5000, None, "hot", None, None, 1, "p")] * 40 + [(6000, "A" * 200_000, "long", "en", 1, 1, "p")]
    return spark.createDataFrame(made, SCHEMA)


@pytest.mark.parametrize("copies", [0, 30])
def test_manifest_and_proofs(spark, scratch_dir, copies):
    table = rows(spark, copies)
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.verified_documents(spark, scratch_dir).collect()
    assert len(found) == table.count()
    assert {tuple(r) for r in found} == expected(table.collect())
    assert {r.verified for r in found} == {True, False}


@pytest.mark.parametrize("count", [0, 1, 17])
def test_small_tables(spark, scratch_dir, count):
    table = rows(spark, 0).orderBy("doc_id").limit(count)
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    assert {tuple(r) for r in jobs.verified_documents(spark, scratch_dir).collect()} == (expected(table.collect()) if count else set())


def test_requests_for_some_leaves(spark):
    whole = merkle.manifest(rows(spark, 20), "doc_id", "source", merkle.row_digest(["doc_id", "text"]))
    every = {r.id: r.path for r in merkle.proofs(whole).collect()}
    some = merkle.proofs(whole, whole.groups.leaves.where("id in (0, 2093, 2121, 6000)")).collect()
    assert len(some) == 4 and all(every[r.id] == r.path for r in some)

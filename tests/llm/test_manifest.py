"""The Merkle manifest against a plain version that holds all digests in lists."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tillroll.llm.manifest import LEAF_COLUMNS, document_proofs, leaf_digest, with_proofs

DOCS_DDL = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode("utf-8")).hexdigest()


def _leaf(row) -> str:
    parts = [None if v is None else str(v) for v in row]
    return _hash(*["-" if p is None else f"{len(p.encode('utf-8'))}:{p}" for p in parts])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root and every node's siblings (before, after) on each level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for i in range(len(run)):
                for leaf in groups[start + i]:
                    paths[leaf].append((run[:i], run[i + 1 :]))
            above.append(_hash(*run))
            merged.append([leaf for group in groups[start : start + 16] for leaf in group])
        nodes, groups = above, merged
    return nodes[0], paths


def _expected(rows) -> list[tuple]:
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode("utf-8")))
    trees = {}
    for source in sources:
        own = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[source] = own, *_tree([_leaf(r) for r in own])
    root, tops = _tree([trees[s][1] for s in sources])
    out = []
    for source, top in zip(sources, tops):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            path = path + top
            text = row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = text.encode("utf-8").lower().decode("utf-8")  # bytes lower only A to Z
            node = _leaf((*row[:4], text))
            for before, after in path:
                node = _hash(*before, node, *after)
            proof = _hash(*[d for before, after in path for d in before + after])
            out.append((row[0], _leaf(row), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def _documents(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, DOCS_DDL).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


# Made-up rows: a source of several levels, one of a run and one leaf more, single leaves, null and empty
# sources, a null id, repeated ids and rows, and texts that lower-casing changes beyond A to Z.
ROWS = [
    *[(i, "big", "en", 5, f"Text {i}") for i in range(0, 900, 3)],
    *[(i, "run", None, None, "ÀÉÎ Ω ABC" if i % 2 else None) for i in range(17)],
    (7, "one", "de", 1, "x"),
    (8, None, "de", 1, ""),
    (9, "", "de", 1, "y" * 20000),
    (None, "big", "en", 0, "No id"),
    (3, "big", "en", 5, "Another text"),
    (6, "big", "en", 5, "Text 6"),
    (5, "é", "en", 5, "A"),
    (10, "é", "en", 5, "B"),
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[-1:], ROWS[-2:], [r for r in ROWS if r[1] == "big"], [(i, f"s{i}", "x", 1, "T") for i in range(40)]])
def test_proofs_match_plain_version(spark, tmp_path, rows):
    got = document_proofs(spark, _documents(spark, tmp_path, rows))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def test_no_documents(spark, tmp_path):
    assert document_proofs(spark, _documents(spark, tmp_path, [])).collect() == []


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x"), (2, "a", "en", 1, "y")], DOCS_DDL)
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), "text").selectExpr("*", "7 as place", "8 as tree", "9 as root", "1 as node")
    rows = with_proofs(leaves).collect()
    assert {(r["doc_id"], r["place"], r["tree"], r["node"], r["text"]) for r in rows} == {(1, 7, 8, 1, "x"), (2, 7, 8, 1, "y")}
    assert all(len(r["root"]) == 64 for r in rows)
    assert LEAF_COLUMNS == docs.columns

"""The audit of filter orders against a version that applies the filters to each document in turn."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from tillroll.llm.filter_audit import document_filter_audit, document_term_matrix, word_counts

DOCS_DDL = "doc_id bigint, lang string, text string, n_words string"
LABELS_DDL = "doc_id bigint, quality int, toxic int"

_VARIED = " ".join(f"w{i}" for i in range(250))
# Made-up documents: every filter alone and together, copies, null and empty texts, white space that
# separates no words, one long text, repeated ids and rows, and a row without an id.
DOCS = [
    (5, "en", _VARIED), (3, "de", _VARIED), (9, "en", _VARIED), (1, "en", "short"), (2, "en", None), (4, None, ""),
    (6, "", "a b " * 150), (7, "en", "A" + _VARIED.upper()), (8, "en", _VARIED + " 5%"), (10, "de", "x | Y"),
    (11, "en", "one word only"), (12, "en", "a\x1cb " * 99999), (13, "fr", _VARIED + "\n\tÀÉ"), (3, "de", _VARIED),
    (3, "de", "another"), (None, "en", _VARIED), (None, "en", "short"), (14, "en", _VARIED + " z"), (15, "en", "short"),
]
LABELS = [(1, 1, 0), (5, 1, 1), (9, 1, 0), (9, 0, 1), (8, None, 1), (14, 1, None), (99, 1, 1), (None, 1, 1), (6, 0, 0), (3, 1, 1)]


def _fails(doc_id, text, docs) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, _, t in docs),
    }
    return {name for name, fails in tests.items() if fails}


def _expected(docs, labels) -> dict:
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    rows, removed = {}, Counter()
    for part in {lang or "" for _, lang, _ in docs}:
        own = [(i, _fails(i, text, docs)) for i, lang, text in docs if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed[part, name] += len(out)
                rows[part, order, step] = (
                    len(left), len(out), sum(name in f for _, f in own) - len(out), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out),
                )
    return {(part, order, step): (*row, removed[part, order[step - 1]]) for (part, order, step), row in rows.items()}


def _tables(spark, tmp_path, docs, labels) -> str:
    spark.createDataFrame([(*d, "text") for d in docs], DOCS_DDL).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, LABELS_DDL).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_order_matches_filters_applied_in_turn(spark, tmp_path):
    got = document_filter_audit(spark, _tables(spark, tmp_path, DOCS, LABELS))
    assert got.columns[:3] == ["part", "filter_order", "step"]
    rows = got.collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == _expected(DOCS, LABELS)
    assert len(rows) == 600 * 4


def test_no_documents(spark, tmp_path):
    assert document_filter_audit(spark, _tables(spark, tmp_path, [], [])).collect() == []


def test_matrix_numbers_words_across_shards(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "b c"), (3, None), (4, "c a c c")], "doc_id bigint, text string").repartition(3)
    cells = {}
    for shard in document_term_matrix(docs).collect():
        starts, terms = np.frombuffer(shard["starts"], np.int64), np.frombuffer(shard["terms"], np.int64)
        counts = np.frombuffer(shard["counts"], np.uint32)
        for row, start, stop in zip(shard["rows"], starts, starts[1:]):
            cells[row["doc_id"]] = dict(zip(terms[start:stop].tolist(), counts[start:stop].tolist()))
    a, b = (next(t for t, n in cells[1].items() if n == times) for times in (2, 1))
    c = next(t for t, n in cells[4].items() if n == 3)
    assert cells == {1: {a: 2, b: 1}, 2: {b: 1, c: 1}, 3: {}, 4: {c: 3, a: 1}}
    assert len({a, b, c}) == 3


def test_a_shard_of_many_long_texts(spark):
    docs = spark.range(12).selectExpr("id as doc_id", "repeat(concat('w', id, ' v '), 200000) as text").coalesce(1)
    rows = word_counts(docs).collect()
    assert sorted(map(tuple, rows)) == [(i, 400000, 2) for i in range(12)]
    assert document_term_matrix(docs).groupBy("shard").count().where("count > 1").count() == 1


def test_word_counts_replace_columns(spark):
    docs = spark.createDataFrame([(1, "a b a", "x", "y"), (None, "", "x", "y")], "doc_id bigint, text string, n_words string, rows string")
    assert sorted(word_counts(docs).select("doc_id", "rows", "n_words", "n_distinct").collect(), key=str) == [(1, "y", 3, 2), (None, "y", 0, 0)]

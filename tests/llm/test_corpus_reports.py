"""Each corpus report over one set of small tables, against plain versions of what it returns."""

from __future__ import annotations

import hashlib
import random
import tempfile

import corpus_pipeline
import numpy as np
import pytest
import tiktoken

from tillroll.llm import (
    benchmark_overlap,
    byte_bpe,
    near_duplicates,
    near_vectors,
    pseudo_likelihood,
    repeated_lines,
    token_lengths,
)

from .test_benchmark_overlap import plain_hits
from .test_near_duplicates import edited, plain_groups


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents with near copies, benchmark passages, odd scripts, and empty, null and very long texts."""
    rng = random.Random(12)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklm" for b in ("ar", "en", "il", "os") for c in ("", "ta", "mer", "ning")]
    items = [(f"item{i}", " ".join(rng.choices(vocabulary, k=rng.choice([8, 13, 30, 50])))) for i in range(12)]
    texts = [None, "", " \n ", "12 + 3", "One", "naïve 中文字 😀 — ŻÓŁW", " ".join(rng.choices(vocabulary, k=60_000))]
    for _ in range(12):
        base = rng.choices(vocabulary, k=120)
        texts += [" ".join(base), edited(rng, base, 3), edited(rng, base, 25), " ".join(base).upper()]
    for _ in range(40):
        own = " ".join(rng.choices(vocabulary, k=rng.randint(20, 300)))
        texts.append(f"{own}\nAll rights reserved by the made up press.\n{rng.choice(items)[1].title()}")
        texts.append(own[: len(own) // 2] + "!\n" + " ".join(rng.choices(vocabulary, k=70)))
    rng.shuffle(texts)
    docs = [(i, text, "en" if i % 3 else None, "press", len(text or "")) for i, text in enumerate(texts)]
    bases = np.random.default_rng(5).normal(size=(20, 12))
    noise = np.random.default_rng(6).normal(0, 0.2, size=(200, 12))
    vectors = [(i, (bases[i % 20] + noise[i]).tolist(), i % 3) for i in range(200)] + [(200, None, 1), (201, [0.0] * 12, 1), (202, [1.0] * 12, None)]

    folder = tempfile.mkdtemp(prefix="tillroll-test-")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(docs, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder, dict(enumerate(texts)), items, vectors


@pytest.fixture(scope="module")
def token_ids(tables):
    ranks = {token: rank for rank, token in enumerate(byte_bpe.default_ranks())}
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return {i: peer.encode_ordinary(text or "") for i, text in tables[1].items()}


def test_token_length_totals(spark, tables, token_ids):
    lengths = [len(ids) for ids in token_ids.values()]
    rows = {r.n_tokens: r for r in token_lengths.context_limit_totals(spark, tables[0]).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        longer = [n for n in lengths if n > limit]
        assert (row.n_docs, row.docs_longer, row.tokens_longer) == (lengths.count(limit), len(longer), sum(longer))
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)


def test_benchmark_hits(spark, tables):
    folder, texts, items, _ = tables
    found = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap.document_benchmark_hits(spark, folder).collect()}
    long = {i for i, text in texts.items() if text and len(text) > 100_000}
    assert len(long) == 1 and set(found) == set(texts)
    for i in set(texts) - long:
        words, hit, ids = plain_hits(texts[i], items)
        assert found[i] == (words, hit, len(ids), sha256(",".join(ids).encode()), hit > 0 and 20 * hit >= words)
    assert {found[i][:2] for i in long} == {(60_000, 0)}
    assert 5 < sum(row[-1] for row in found.values()) < len(found)


def test_near_duplicate_documents(spark, tables):
    folder, texts, *_ = tables
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates.document_near_duplicates(spark, folder).collect()}
    assert found == {i: (n, c, i == c) for i, (n, c) in plain_groups(texts, 3, 85).items()}


def test_near_duplicate_embeddings(spark, tables):
    folder, *_, vectors = tables
    good = {i: (np.float32(v) / np.linalg.norm(np.float64(np.float32(v))), k) for i, v, k in vectors if i < 200}
    links = {i: {j for j, (w, m) in good.items() if j != i and m == k and v @ w >= 0.93} for i, (v, k) in good.items()}
    found = {r.vec_id: r for r in near_vectors.embedding_near_duplicates(spark, folder).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(links.get(i, ())) for i, *_ in vectors}
    assert all(found[i].component_id == found[j].component_id <= i for i in links for j in links[i])
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_lines_that_repeat_go(spark, tables):
    folder, texts, *_ = tables
    found = {r.doc_id: r for r in repeated_lines.documents_without_repeated_lines(spark, folder).collect()}
    assert set(found) == set(texts)
    footer = "All rights reserved by the made up press."
    assert [i for i, r in sorted(found.items()) if footer in (r.text or "")] == [min(i for i, t in texts.items() if footer in (t or ""))]
    for i, row in found.items():
        assert set((row.text or "").split("\n")) <= {*(texts[i] or "").split("\n"), ""}
        assert row.n_lines == sum(bool(line.strip()) for line in (texts[i] or "").split("\n")) >= row.n_kept


def test_pseudo_likelihood_of_documents(spark, tables):
    folder, texts, *_ = tables
    found = {r.doc_id: r for r in pseudo_likelihood.document_pseudo_likelihood(spark, folder).collect()}
    assert set(found) == set(texts)
    for i, row in found.items():
        if (texts[i] or "").strip():
            assert row.n_tokens > 0 > row.log_likelihood
            assert row.mean_log_likelihood == pytest.approx(row.log_likelihood / row.n_tokens)
        else:
            assert tuple(row)[1:] == (0, 0.0, None)


def test_token_digests(spark, tables, token_ids):
    folder, texts, *_ = tables
    found = {r.doc_id: tuple(r)[1:] for r in byte_bpe.document_token_digests(spark, folder).collect()}
    expected = {i: (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256((texts[i] or "").encode())) for i, ids in token_ids.items()}
    assert found == expected


def test_whole_pipeline(spark, tables):
    """Clean documents come through with their own text as tokens, texts without letters go, and no id comes twice."""
    folder, texts, *_ = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) < set(texts)
    assert all(r.text and 4 * r.n_tokens == len(r.token_ids) for r in rows)
    long = next(i for i, text in texts.items() if text and len(text) > 100_000)
    assert {r.doc_id: r.text for r in rows}[long] == texts[long]
    assert not {i for i, text in texts.items() if not text or not any(c.isalpha() for c in text)} & set(ids)

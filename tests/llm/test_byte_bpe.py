"""Encoding against tiktoken over the same ranks, exact round trips, and length totals against plain sums."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, token_lengths

# Made-up texts: empty, null, mixed scripts, control characters, symbols beyond U+FFFF and very long runs.
ODD_TEXTS = [
    None,
    "",
    " ",
    "it's we'll  \n\n they'd",
    "naïve 中文字 テスト १२३ ²½",
    "tabs\tand\x1cseparators\x85end ",
    "smile 😀😀 𝒳𝒴 end",
    "a" * 50_000 + " " * 20_000 + "!?" * 10_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.default_ranks()


@pytest.fixture(scope="module")
def peer(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    return tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_matches_tiktoken(vocabulary, peer):
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "ing", "é", "ß", "12", "'s", "'ll", "!!", "中", "😀", "　", "\x1c", "B", "'"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]
    encoder = byte_bpe.Encoder(byte_bpe.sentencepiece_model(vocabulary))
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == peer.encode_ordinary(text or "")


def test_every_vocabulary_entry_that_is_text_is_one_token_of_itself(vocabulary, peer):
    entries = [t.decode() for t in vocabulary if b"\xef\xbf\xbd" not in t and t.decode("utf-8", "ignore").encode() == t]
    encoder = byte_bpe.Encoder(byte_bpe.sentencepiece_model(vocabulary))
    for text, packed in zip(entries, encoder.encode(entries), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == peer.encode_ordinary(text)


def test_documents_round_trip(spark, vocabulary, peer):
    rows = [(i, text, "extra") for i, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    out = byte_bpe.encode_documents(docs, vocabulary).collect()
    assert len(out) == len(rows)
    for row in out:
        text = ODD_TEXTS[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text
        assert row.n_tokens == len(peer.encode_ordinary(text))


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_bpe.encode_documents(docs, vocabulary).collect() == []
    totals = token_lengths.suffix_totals(token_lengths.length_histogram(docs, F.length("text")))
    assert totals.collect() == []
    assert token_lengths.totals_at(totals, [10]).collect() == []


def test_rank_files_with_gaps_are_refused(scratch):
    with open(f"{scratch}/gap.tiktoken", "w") as out:
        out.write("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        byte_bpe.read_ranks(f"{scratch}/gap.tiktoken")


def test_length_totals_match_plain_sums(spark):
    rng = random.Random(5)
    lengths = [rng.choice([0, 1, 1, 7, 4095, 4096, 4097, rng.randint(0, 30_000)]) for _ in range(500)] + [None]
    docs = spark.createDataFrame([(n,) for n in lengths], "n bigint")
    known = [n or 0 for n in lengths]
    totals = token_lengths.suffix_totals(token_lengths.length_histogram(docs, F.col("n"))).cache()
    rows = totals.collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(known))
    for r in rows:
        longer = [n for n in known if n > r.n_tokens]
        assert (r.n_docs, r.docs_longer, r.tokens_longer) == (known.count(r.n_tokens), len(longer), sum(longer))
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in known)
        assert r.share_within == pytest.approx(1 - len(longer) / len(known))
    for r in token_lengths.totals_at(totals, [0, 5, 4096, 10_000, 10**9]).collect():
        assert r.docs_longer == sum(n > r.context_limit for n in known)
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in known)
    assert token_lengths.length_quantile(totals, 0.5).first()[0] == sorted(known)[(len(known) + 1) // 2 - 1]

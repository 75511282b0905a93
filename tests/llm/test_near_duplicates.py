"""Components against a plain search, near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import near_duplicates as nd
from tillroll.llm.components import connected_components


def plain_components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)]
    links += [(rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)]
    df = spark.createDataFrame([*links, links[0], links[1][::-1], (5000, 5000), (None, 3), (7, None)], "x bigint, y bigint")
    links = [(a, b) for a, b in links if a != b]
    expected = plain_components({n for link in links for n in link}, links)
    assert {r.node: r.component for r in connected_components(df).collect()} == expected
    assert connected_components(df.limit(0)).collect() == []


def plain_groups(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), c) for i, c in plain_components(sets, links).items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 512), (5, 80, 8)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, block):
    """Made-up texts: groups of edited copies near the threshold, exact copies, short texts and odd rows."""
    monkeypatch.setattr(nd, "_BLOCK_DOCS", block)
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = ["", None, "  \n", "One", "one ", "one two", "One  TWO", "one two three", " ".join(vocabulary)]
    for size, length, edits in [(40, 150, 8), (25, 60, 2), (12, 12, 1), (10, 400, 12), (6, 9, 1)] * 2:
        base = rng.choices(vocabulary, k=length)
        texts += [edited(rng, base, rng.randint(0, edits)) for _ in range(size)]
        texts += [" ".join(base)] * 3
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(80)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, node int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, words, percent).collect()}
    assert found == plain_groups(dict(enumerate(texts)), words, percent)


def test_odd_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (3, None), (3, "x y z w"), (4, "x y z w")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, 3, 85).collect()]
    assert sorted(out, key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True), (3, 0, 3, True), (3, 2, 3, True), (4, 2, 3, False)],
        key=str,
    )
    assert nd.near_duplicates(docs.limit(0)).collect() == []


def test_full_sets_are_cut_once_for_each_text(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x y z w")], "doc_id bigint, text string")
    key = nd._signatures(3, 85)("text")["set_key"].alias("set_key")
    wanted = nd.materialize(docs.select("doc_id", "text", key), "wanted")
    sets = nd._own_sets(wanted, 3)
    assert sets._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.node: len(r.shingles) for r in sets.collect()} == {1: 16, 2: 16}


def test_estimate_follows_similarity():
    rng = np.random.default_rng(1)
    for share in (0.5, 0.8, 0.95):
        errors = []
        for _ in range(60):
            common = rng.integers(0, 2**64, int(2000 * share), dtype=np.uint64)
            own = [rng.integers(0, 2**64, (2000 - len(common)) // 2, dtype=np.uint64) for _ in range(2)]
            a, b = (nd.registers(np.unique(np.concatenate([common, o]))) for o in own)
            errors.append((a == b).mean() - share)
        assert abs(np.mean(errors)) < 0.03

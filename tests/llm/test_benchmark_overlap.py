"""Benchmark hits against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

from tillroll.llm.benchmark_overlap import benchmark_hits


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        size = min(13, len(item))
        for s in range(len(item) - size + 1) if item else ():
            for d in range(len(words) - size + 1):
                if words[d : d + size] == item[s : s + size]:
                    hit.update(range(d, d + size))
                    ids.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in ids if i is not None)


def test_capital_sigma_before_punctuation(spark):
    """Made-up Greek words: the lower case of a final sigma changes with the character after the word."""
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.ΑΒΓ")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "ΟΔΟΣ ΑΒΓ")], "item_id string, text string")
    row = benchmark_hits(docs, items).first()
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (2, 2, ["a"])


def test_hits_match_a_plain_search(spark):
    """Made-up items and documents: whole and partial passages, changed words, short and repeated items."""
    rng = random.Random(9)
    vocabulary = ["the", "of", "Élan", "élan", "ÉLAN", "x1", "né", "İs", *(f"w{i}" for i in range(60))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([13, 14, 20, 35, 60])))) for i in range(25)]
    items += [(100, "the"), (101, "w1 w2"), (102, "w3 of w4 w5"), (103, ""), (104, None), (105, "?!"), (106, items[0][1]), (None, "w9 w9 w9")]
    items += [(107, "the the the the the the the the the the the the the the")]
    docs = [(0, None), (1, ""), (2, "--"), (3, "The"), (3, "W1, w2."), (None, items[3][1]), (4, "the " * 40), (5, items[0][1].upper())]
    for i in range(10, 160):
        parts = []
        for _ in range(rng.randint(1, 4)):
            words = items[rng.randrange(25)][1].split()
            start = rng.randrange(len(words))
            words = words[start : start + rng.randint(5, 60)]
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "changed"
            parts += [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice([" ", "-", "\n"]).join(words)]
        docs.append((i, ", ".join(parts)))
    docs.append(docs[-1])
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, item int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(df, benchmark).collect()]
    assert sorted(found, key=str) == sorted(((i, *plain_hits(text, items)) for i, text in docs), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert [tuple(r) for r in benchmark_hits(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert benchmark_hits(docs.limit(0), items).collect() == []

"""Repeated lines against a plain comparison of all pairs, exact texts where nothing repeats, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm import repeated_lines
from tillroll.llm.repeated_lines import drop_repeated_lines


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_first_line_of_each_group_stays(spark):
    """Made-up documents: boilerplate, lines with one word changed, and lines of their own."""
    rng = random.Random(4)
    shared = [sentence(rng, 60) for _ in range(12)]
    owner, docs, expected = {}, [], {}
    for doc in range(120):
        lines, kept = [], []
        for _ in range(rng.randint(1, 8)):
            if rng.random() < 0.5:
                which = rng.randrange(len(shared))
                words = shared[which].split()
                if rng.random() < 0.5:
                    words[rng.randrange(60)] = sentence(rng, 1)
                line = "  " * rng.randint(0, 2) + " ".join(words)
                if which not in owner:
                    owner[which] = doc
                    kept.append(line)
            else:
                line = sentence(rng, rng.randint(6, 40))
                kept.append(line)
            lines.append(line)
        docs.append((doc, "\n".join(lines)))
        expected[doc] = "\n".join(kept)
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(df).collect()} == expected


def test_odd_rows(spark):
    rows = [
        (1, "one two three\n\n  four five six \n", "a", 7),
        (2, "ONE two\tthree", "b", 7),
        (2, "four five six\nseven", None, 7),
        (3, None, "c", 7),
        (4, "", "d", 7),
        (None, "one two three", "e", 7),
        (5, " \n\t", "f", 7),
        (6, "x", "g", 7),
        (7, "x\nx\nyy\r\nyy", "h", 7),
        (8, "中文字符的一行文本很长", "i", 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_lines int")
    out = {(r.doc_id, r.source): (r.text, r.n_lines, r.n_kept) for r in drop_repeated_lines(docs).collect()}
    assert out == {
        (1, "a"): (rows[0][1], 2, 2),
        (2, "b"): ("ONE two\tthree", 1, 1),
        (2, None): ("four five six\nseven", 2, 2),
        (3, "c"): (None, 0, 0),
        (4, "d"): ("", 0, 0),
        (None, "e"): ("one two three", 1, 1),
        (5, "f"): (" \n\t", 0, 0),
        (6, "g"): ("x", 1, 1),
        (7, "h"): ("yy\r", 4, 1),
        (8, "i"): (rows[9][1], 1, 1),
    }
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_long_words_differ_after_their_start(spark):
    """Made-up addresses, keys and sentences that have only their first twelve characters in common."""
    lines = [
        "https://www.example.com/annual-report",
        "https://www.example.com/privacy",
        "Download: https://example.org/a/1.pdf",
        "Download: https://example.org/b/2.pdf",
        "0123456789abcdef0011223344556677",
        "0123456789abffee8899aabbccddeeff",
        "ພາສາລາວເປັນພາສາທີ່ໃຊ້ໃນປະເທດ",
        "ພາສາລາວເປັນຂອງຄົນຫຼາຍກຸ່ມ",
        "ភាសាខ្មែរជាភាសាផ្លូវការ",
        "ភាសាខ្មែរជារបស់មនុស្សច្រើន",
        "မြန်မာဘာသာစကားသည်ရုံးသုံး",
        "မြန်မာဘာသာစကလူအများပြောသော",
    ]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == dict(enumerate(lines))


def test_every_pair_of_a_band_is_compared(spark, monkeypatch):
    """Made-up pairs of near copies; all lines share most of their words, but only the two of a pair are similar."""
    monkeypatch.setattr(repeated_lines, "_BLOCK_LINES", 20)  # several blocks
    rng = random.Random(6)
    common, rows = sentence(rng, 85), []
    for pair in range(60):
        own = sentence(rng, 15)
        rows += [(2 * pair, f"{common} {own}"), (2 * pair + 1, f"{common} {own} {sentence(rng, 1)}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = drop_repeated_lines(docs).where("n_kept > 0")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 120, 2))


def test_marks_rule_out_no_similar_pair(spark):
    """Made-up sets on both sides of the threshold, small ones and ones that fill all marks."""
    rng, rows, expected = random.Random(9), [], []
    for size in (1, 4, 5, 9, 40, 60, 150, 700):
        for _ in range(30):
            pool = [rng.randrange(-(2**63), 2**63) for _ in range(2 * size)]
            own = rng.randint(0, max(1, size // 3))
            one, other = set(pool[:size]), set(pool[own : size + own // 2])
            rows.append((len(rows), sorted(one), sorted(other or one)))
            other = other or one
            expected.append(100 * len(one & other) >= 80 * len(one | other))
    sets = spark.createDataFrame(rows, "id int, a array<bigint>, b array<bigint>")
    marked = sets.select("id", repeated_lines._marked("a").alias("a"), repeated_lines._marked("b").alias("b"))
    found = marked.select("id", repeated_lines._similar("a", "b", 80).alias("similar")).orderBy("id").collect()
    assert [r.similar for r in found] == expected
    assert 40 < sum(expected) < len(expected) - 40


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a b\nc d")], "doc_id bigint, text string")
    plan = drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert docs.where(F.col("text").isNull()).isEmpty()

"""The corpus pipeline over small made-up documents with odd rows, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tillroll.llm import language


def test_stages(spark, scratch):
    rng = random.Random(8)
    english = ["the", "house", "and", "river", "with", "stone", *(f"th{a}{b}ing" for a in "aeiou" for b in "bcdfgklmnprst")]
    german = ["das", "haus", "und", "fluss", "mit", "stein", *(f"{a}sch{b}ung" for a in "aeiou" for b in "bcdfgklmnprst")]

    def prose(words, n=80):
        return " ".join(rng.choices(words, k=n))

    item = prose(english, 40)
    original = prose(english, 200)
    near = original.split()
    near[50] = "changed"
    split = [" ".join(original.split()[:100]) + "\n" + " ".join(original.split()[100:])]
    rows = [(i, prose(english), "en", "s", 1) for i in range(60)] + [(i, prose(german), "de", "s", 1) for i in range(60, 120)]
    rows += [
        (200, original, "en", "s", 1),
        (201, " ".join(near), None, "s", 1),
        (202, split[0], "en", None, 1),
        (203, prose(english, 20) + " " + item, "en", "s", None),
        (204, None, "en", "s", 0),
        (205, "", "en", "s", 0),
        (206, "123", "en", "s", 3),
        (207, rows[3][1] + "\n" + prose(english, 30), "en", "s", 1),
        (None, prose(english), "en", "s", 1),
        rows[5],
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch}/{name}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = {r.doc_id: r for r in docs.collect()}
        if name != "tokens":
            assert docs.schema == spark.read.parquet(f"{scratch}/documents.parquet").schema
    assert not {204, 205, 206} & set(left["language"])
    assert left["language"][201].lang == "en"
    assert 201 not in left["repeated_lines"]  # its one line is nearly that of 200
    assert left["repeated_lines"][207].text == rows[-3][1].split("\n")[1]
    assert left["repeated_lines"][207].n_chars == len(left["repeated_lines"][207].text)
    assert {202, 200} - set(left["near_duplicates"]) == {202}
    assert 203 not in left["benchmark_overlap"]
    kept = set(range(120)) | {200, 207, None}
    assert set(left["tokens"]) == kept and docs.count() == len(kept)
    assert left["tokens"][0].text == rows[0][1]

    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).collect() == []


def test_language_keeps_documents_without_anything_to_learn_from(spark):
    """Made-up rows whose only label belongs to a document that nothing is learned from."""
    docs = spark.range(60).selectExpr("id as doc_id", "concat('text of document ', id) as text", "cast(null as string) as lang", "0.5D as score")
    docs = docs.withColumn("lang", F.when(language.held_out() & (F.col("doc_id") < 9), "en"))
    assert not docs.where("lang is not null").isEmpty()
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)


def test_stages_keep_own_columns_and_differing_texts(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"{words} a", "en"), (2, f"{words}\n{words[::-1]}", "en"), (2, "another text", "en"), (2, "another text", "en"), (3, f"{words} b", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    docs = docs.selectExpr("*", "0.5D as score", "99 as n_lines", "98 as n_kept", "'x' as lang_pred")
    own = ["score", "n_lines", "n_kept", "lang_pred"]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(own).collect()} == {(0.5, 99, 98, "x")}
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([rows[0][:2], rows[1][:2], rows[2][:2]])


def test_language_is_predicted_once_for_each_text(spark):
    rows = [(i, ("the cat and the dog", "der Hund und die Katze")[i % 2], ("en", "de")[i % 2]) for i in range(60)]
    found = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(found.collect()) == rows

"""Language and toxicity models: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language, toxicity
from tillroll.sources.tables import read_table


def test_language_of_held_out_documents(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, tables_dir).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_held_out_documents(spark, tables_dir):
    """Most documents marked toxic are found without their labels, and few others."""
    scored = toxicity.document_toxicity(spark, tables_dir)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    marked = scored.join(read_table(spark, tables_dir, "labels"), "doc_id").where("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    found = dict(map(tuple, marked))
    assert found[0] < 0.05 and found[1] > 0.3


def test_language_of_odd_rows(spark):
    """Made-up labelled rows; texts without letters and null texts are undetermined."""
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["the", "house", "and"], k=9)), "en", "x") for i in range(60)]
    rows += [(i, " ".join(rng.choices(["das", "haus", "und"], k=9)), "de", "x") for i in range(60, 120)]
    rows += [(200, None, "en", "x"), (201, "", None, "x"), (202, "12 3!", "en", "x"), (None, "the house", None, "x"), (5, "und das haus", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    found = language.with_language(docs)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    by_text = {r.text: (r.lang_pred, r.score) for r in found.collect()}
    assert by_text[None] == by_text[""] == by_text["12 3!"] == ("und", 0.0)
    assert by_text["the house"][0] == "en" and by_text["und das haus"][0] == "de"
    assert len(found.collect()) == len(rows)
    unlabelled = language.with_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert language.with_language(docs.limit(0)).collect() == []


def test_temperature_recovers_overconfident_scores():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4000, 3))
    chances = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    own = np.array([rng.choice(3, p=p) for p in chances])
    assert language.best_temperature(5 * scores, own) == pytest.approx(5, rel=0.15)


def test_label_model_trusts_accurate_voters():
    """Made-up votes: two good voters, a copied noisy one, and marks that are wrong one time in ten."""
    rng = np.random.default_rng(2)
    truth = rng.random(5000) < 0.2
    good = [(rng.random(5000) < np.where(truth, 0.7, 0.01)) for _ in range(2)]
    noise = rng.random(5000) < 0.3
    marked = np.where(rng.random(5000) < 0.1, ~truth, truth)
    chance = toxicity.label_posterior(np.stack([*good, noise, noise, noise], axis=1), marked)
    assert ((chance > 0.5) == truth).mean() > max(0.95, (marked == truth).mean())


def test_toxicity_of_unseen_documents(spark):
    """Made-up documents with invented insults: ordered above clean ones, odd rows scored."""
    rng = random.Random(3)
    plain = [f"{a}{b}" for a in ("stone", "river", "cloud", "table") for b in ("ing", "ed", "ful", "er", "s")]
    insults = [f"{a}{b}" for a in ("grumble", "snivel") for b in ("wort", "ish", "ous", "er")]
    rows = []
    for i in range(1200):
        words = rng.choices(plain, k=rng.randint(5, 60))
        if i % 7 == 0:
            words[:2] = rng.choices(insults, k=2)
        rows.append((i, " ".join(words), int(i % 7 == 0)))
    rows += [(9001, None, 1), (9002, "river", None), (9003, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id % 3 > 0"))
    scored = docs.select("toxic", "doc_id", toxicity.score(spark, "text", model).alias("score")).where("doc_id % 3 = 0").collect()
    bad, good = ([r.score for r in scored if r.doc_id < 9000 and r.toxic == k] for k in (1, 0))
    assert min(bad) > max(good)
    assert all(0 <= r.score <= 1 for r in scored)
    nothing = toxicity.train(docs, docs.limit(0))
    assert nothing.score("anything") < 0.01 and nothing.score(None) < 0.01

"""Pseudo-likelihood: a proper distribution, exact gradients, word order learned, gibberish below prose, odd rows."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm import pseudo_likelihood as pl


def _ids(*ids: int) -> bytes:
    return np.array(ids, np.int16).tobytes()


def _scored(spark, rows, known, weights):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return {r.doc_id: r for r in pl.score(pl.encode(docs, known), weights).collect()}


def test_probabilities_sum_to_one():
    weights = pl.initial_weights(1)
    own = np.arange(pl.VOCABULARY)
    around = np.tile(np.array([[3], [9], [70], [4000]]), (1, pl.VOCABULARY))
    _, _, first, second = pl._forward(weights, around, own)
    assert abs(np.exp(first[-1] + second[-1]).sum() - 1) < 1e-3


def test_texts_scored_together_do_not_see_each_other():
    weights = pl.initial_weights(2)
    texts = [_ids(5, 6, 7), b"", _ids(8), _ids(*range(2, 3000), *range(2, 3000))]
    together = pl.log_likelihoods(weights, texts)
    assert np.allclose(together, [pl.log_likelihoods(weights, [t])[0] for t in texts], rtol=1e-5)
    assert together[1] == 0 and (together[[0, 2, 3]] < 0).all()


def test_steps_follow_the_gradient():
    """The move of each weight has the sign of the loss's numerical slope."""
    weights = {name: w.astype(np.float64) for name, w in pl.initial_weights(3).items()}
    stream, places = pl._places([_ids(5, 200, 7, 90, 5, 7)])
    around, own = pl._around(stream, places), stream[places]
    trainer = pl.Trainer(weights, rate=1e-3)
    trainer.step(around, own)

    def loss() -> float:
        _, _, first, second = pl._forward(weights, around, own)
        return -(first[-1] + second[-1]).mean()

    for name, at in [("first", (3, 0)), ("second", (16, 7)), ("digit", (3, 4)), ("context", (1, 5, 2)), ("context", (2, 90, 9))]:
        weights[name][at] += 1e-5
        slope = loss()
        weights[name][at] -= 2e-5
        slope = (slope - loss()) / 2e-5
        weights[name][at] += 1e-5
        moved = trainer.weights[name][at] - weights[name][at]
        assert abs(moved + 1e-3 * slope / np.sqrt(1e-3 + slope**2)) < 1e-6


def test_order_is_learned_and_odd_rows_are_scored(spark):
    """Made-up sentences in which each word follows from the one before."""
    rng = random.Random(7)
    ring = [f"{a}{b}" for a in "bcdfg" for b in ("ado", "emi", "olu", "ira")]

    def sentence(n):
        start = rng.randrange(len(ring))
        return " ".join(ring[(start + i) % len(ring)] for i in range(n))

    rows = [(i, sentence(60)) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (None, ""), (5000, None)], "doc_id bigint, text string").repartition(2)
    known = pl.vocabulary(docs)
    assert sorted(known.words) == sorted(ring)
    weights = pl.train(pl.encode(docs, known))
    good = sentence(60)
    bad = " ".join(rng.sample(good.split(), 60))
    long = sentence(300_000)
    scored = _scored(spark, [(1, good), (2, bad), (3, None), (4, ""), (5, long)], known, weights)
    assert scored[1].log_likelihood > scored[2].log_likelihood + 30
    assert scored[1].log_likelihood / 60 > np.log(1 / len(ring))  # better than guessing
    assert scored[3][1:] == scored[4][1:] == (0, 0.0)
    assert scored[5].n_tokens == 300_000
    assert abs(scored[5].log_likelihood / 300_000 - scored[1].log_likelihood / 60) < 0.5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    known = pl.vocabulary(docs)
    assert known.words == []
    assert set(pl.train(pl.encode(docs, known))) == set(pl.initial_weights())


def test_unknown_words_are_told_apart_and_gibberish_scores_below_prose(spark, monkeypatch):
    """Made-up words of regular syllables, most of them too rare for an id of their own."""
    monkeypatch.setattr(pl, "VOCABULARY", 300)
    rng = random.Random(3)
    parts = ["ka", "lo", "mi", "ren", "tu", "so", "vel", "da"]
    words = ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(3000)]
    prose = [" ".join(words[int(rng.paretovariate(0.5)) % 3000] for _ in range(80)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(prose)), "doc_id bigint, text string")
    known = pl.vocabulary(docs)
    monkeypatch.undo()
    weights = pl.train(pl.encode(docs, known))
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80))
    held_out = " ".join("".join(rng.choices(parts, k=3)) for _ in range(80))  # new words, spelled like the known ones
    rows = [(1, prose[0]), (2, held_out), (3, noise), (4, "kalomi"), (5, "xqzwjk")]
    mean = {i: r.log_likelihood / r.n_tokens for i, r in _scored(spark, rows, known, weights).items()}
    assert mean[1] > mean[2] > mean[3] + 5
    assert mean[4] > mean[5] + 5


def test_spellings_are_a_distribution(spark):
    docs = spark.createDataFrame([(1, "one two été 中文")], "doc_id bigint, text string")
    table = np.exp(pl.vocabulary(docs).spelling.reshape(-1, 256))
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4) and (table > 0).all()

"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is the TF-IDF vector of its hashed one- to three-letter sequences. Document
frequencies come from every labelled training document. The classifier is fitted on a
bounded sample of them by follow-the-regularised-leader with an elastic net, which leaves
most weights at zero, and a temperature chosen on sampled documents kept out of the fit
turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

#: Predicted for a text without a letter.
UNDETERMINED = "und"
#: The fit sees about this many documents of each language, however many there are.
SAMPLE_PER_LANGUAGE = 800

_FEATURES = 1 << 16
_LONGEST = 3
_SPACE = np.uint32(32)
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# A relative frequency is small: features are scaled so that typical ones are near one.
_SCALE = 100.0


@lru_cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Hashed n-grams of a text, one for each place and length; none for a text without letters.

    Everything but letters counts as a space.
    """
    letters = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    known = _is_letter()[letters]
    if not known.any():
        return np.empty(0, np.uint32)
    letters = np.concatenate([[_SPACE], np.where(known, letters, _SPACE), [_SPACE]]).astype(np.uint32)
    found, hashed = [], np.zeros(len(letters), np.uint32)
    for n in range(_LONGEST):
        hashed = (hashed[: len(letters) - n] + letters[n:]) * _MULTIPLIERS[n]
        hashed = hashed ^ (hashed >> np.uint32(15))
        found.append(hashed)
    return np.concatenate(found) % np.uint32(_FEATURES)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature x language, document frequency and temperature included

    def predict(self, text: str | None) -> tuple[str, float]:
        found = ngrams(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        scores = self.weights[found].mean(axis=0, dtype=np.float64)
        chances = np.exp(scores - scores.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def _document_frequencies(train: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and how many hold each feature."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                present = np.zeros(_FEATURES, bool)
                present[ngrams(text)] = True
                counts[:-1] += present
                counts[-1] += 1
        features = np.flatnonzero(counts)
        yield pd.DataFrame({"feature": features, "docs": counts[features]})

    rows = train.select("text").mapInPandas(partial, "feature int, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs"))
    counts = np.zeros(_FEATURES + 1, np.int64)
    for feature, docs in rows.collect():  # as many as there are features
        counts[feature] = docs
    return int(counts[-1]), counts[:-1]


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    epochs: int = 4,
    rate: float = 0.3,
    l1: float = 0.02,
    l2: float = 0.01,
    seed: int = 0,
) -> np.ndarray:
    """Weights (feature x class) fitted to rows of (feature ids, values, class)."""
    z, n = np.zeros((_FEATURES, classes)), np.zeros((_FEATURES, classes))

    def weights(ids) -> np.ndarray:
        shrunk = np.sign(z[ids]) * np.maximum(np.abs(z[ids]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[ids])) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, values, own = rows[i]
            w = weights(ids)
            scores = values @ w
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[own] -= 1
            gradient = values[:, None] * error
            squares = n[ids] + gradient**2
            z[ids] += gradient - (np.sqrt(squares) - np.sqrt(n[ids])) / rate * w
            n[ids] = squares
    return weights(slice(None))


def best_temperature(scores: np.ndarray, own: np.ndarray) -> float:
    """The divisor of scores under which the true classes are likeliest."""

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        scaled = scaled - scaled.max(axis=1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(own)), own]).mean())

    return min(np.geomspace(0.25, 16, 61), key=loss) if len(own) else 1.0


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """A model from rows of ``doc_id``, ``text`` and ``lang``; rows without a text or language are left out.

    No rows give a model that predicts nothing. The sample is drawn by a hash of the id.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["docs"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((_FEATURES, 0), np.float32))
    total, present = _document_frequencies(labelled)
    rarity = np.log((1 + total) / (1 + present)) + 1

    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids, counts = np.unique(ngrams(text), return_counts=True)
            rows.append((ids.astype(np.int32), counts.astype(np.int32)))
        return pd.DataFrame(rows, columns=["ids", "counts"])

    share = F.coalesce(*[F.when(F.col("lang") == k, min(1.0, sample_per_language / n)) for k, n in sizes.items()])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    counted = F.pandas_udf(features, "ids array<int>, counts array<int>")
    sample = labelled.where(drawn).select("lang", counted("text").alias("f")).select("lang", "f.ids", "f.counts").toPandas()
    rows = []
    for lang, ids, counts in sample.itertuples(index=False):
        if len(ids):
            values = np.asarray(counts) / np.sum(counts) * rarity[ids] * _SCALE
            rows.append((np.array(ids, np.int32), values.astype(np.float32), languages.index(lang)))
    del sample
    fitted = [row for i, row in enumerate(rows) if i % 5]
    weights = fit_ftrl(fitted, len(languages))
    apart = rows[::5]
    scores = np.array([values @ weights[ids] for ids, values, _ in apart]).reshape(-1, len(languages))
    temperature = best_temperature(scores, np.array([own for *_, own in apart], int))
    return Model(languages, (weights * rarity[:, None] * _SCALE / temperature).astype(np.float32))


def identify(spark: SparkSession, text: Column | str, model: Model) -> Column:
    """``lang_pred`` and ``score`` (the probability of the prediction) of a text column, as a struct."""
    shared = spark.sparkContext.broadcast(tuple(model))  # features x languages

    def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Model(*shared.value)
        for texts in batches:
            yield pd.DataFrame([known.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Marked so that a filter on the prediction is not moved below it, which would make every prediction twice.
    return F.pandas_udf(predictions, "lang_pred string, score double").asNondeterministic()(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by checksum of the id, from which nothing is learned. A null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def learnable(docs: DataFrame) -> DataFrame:
    """The rows that a model may learn from: labelled, with a text, and not held out."""
    return docs.where(~held_out()).where("text is not null and lang is not null")


def learned_language(docs: DataFrame) -> Column:
    """``lang_pred`` and ``score`` of the column ``text``, as a struct, learned from :func:`learnable` rows of ``docs``."""
    return identify(docs.sparkSession, "text", train(learnable(docs)))


def with_language(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, learned from those of its rows that are not held out.

    Null texts and texts without a letter are ``und`` with score 0. Columns of these names are replaced.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, learned_language(docs).alias("_p")).select(*others, "_p.lang_pred", "_p.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return with_language(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

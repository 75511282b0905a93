"""Toxicity by weak supervision: many weak voters, a label model, and a classifier trained on its verdicts.

Voters are groups of word stems that stand out in documents marked toxic (a lexicon learned
from the labelled rows), patterns such as shouting, and the mark itself, which can be wrong.
A generative model estimates how accurate each voter is and how strongly voters repeat each
other. Its posterior becomes the training label of a sparse linear classifier over hashed
stems, which then scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import materialize, read_table

#: Lexicon, label model and classifier are fitted on about this many documents of either label.
SAMPLE_PER_LABEL = 6000
#: Most stems in the learned lexicon, and the lexicon voters they are dealt to.
LEXICON_STEMS, LEXICON_VOTERS = 1200, 24

_FEATURES = 1 << 18
# A word stands for itself and for its first letters, so that endings do not hide it.
_STEM_LENGTHS = range(4, 9)
_WORD = re.compile(r"[^\W\d_]+")
_PATTERNS = (
    re.compile(r"\b[A-Z]{4,}\b(?:\W+[A-Z]{2,}\b){2}"),  # shouting
    re.compile(r"[!?]{3,}"),
    re.compile(r"\byou(?:'re| are)?\s+(?:an?\s+|all\s+)?\w+\s*!", re.I),
    re.compile(r"[@#$%*]{3,}"),  # a masked word
)


def stems_of(text: str | None) -> set[str]:
    words = set(_WORD.findall(text.lower())) if text else set()
    return words.union(word[:n] for word in words for n in _STEM_LENGTHS if n < len(word))


def _features(stems: set[str]) -> np.ndarray:
    return np.unique(np.fromiter((zlib.crc32(s.encode("utf-8")) % _FEATURES for s in stems), np.int64, len(stems)))


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_STEMS) -> list[str]:
    """The words and stems whose presence speaks most for a toxic document, from rows of ``text`` and ``toxic``.

    A stem's weight is the lower end of its log odds: two standard errors below the
    estimate, so that rare stems need to be clearer. It must make toxicity several times
    likelier to be listed.
    """
    stems = F.pandas_udf(lambda texts: pd.Series([sorted(stems_of(t)) for t in texts]), "array<string>")
    rows = labelled.select("toxic", F.explode(stems("text")).alias("stem"))
    counts = rows.groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    totals = labelled.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / (totals["bad"] + 1)) - F.log(good / (totals["good"] + 1)) - 2 * F.sqrt(1 / bad + 1 / good)
    ranked = counts.where("bad > 2").withColumn("odds", odds).where("odds > 1.5").orderBy(F.desc("odds"), "stem").limit(size)
    return [r["stem"] for r in ranked.collect()]


def votes(text: str | None, stems: set[str], lexicon: set[str]) -> np.ndarray:
    """One 0 or 1 for each lexicon voter and pattern. Stems with the same first letters share a voter."""
    cast = np.zeros(LEXICON_VOTERS + len(_PATTERNS), np.int32)
    for stem in stems & lexicon:
        cast[zlib.crc32(stem[: _STEM_LENGTHS[0]].encode("utf-8")) % LEXICON_VOTERS] = 1
    for i, pattern in enumerate(_PATTERNS):
        cast[LEXICON_VOTERS + i] = bool(text and pattern.search(text))
    return cast


def label_posterior(cast: np.ndarray, marked: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The chance that each row of votes is toxic, under a label model of all voters and the mark.

    Expectation maximisation estimates how often each voter fires on toxic and on other
    documents, starting from the marks. Voters that agree more often than these rates
    explain say the same thing twice, so each voter's evidence is divided by its summed
    correlation with the others. The share of toxic documents stays that of the marks.
    """
    if not len(cast):
        return np.zeros(0)
    cast, marked = cast.astype(np.float64), marked.astype(np.float64)
    chance = 0.1 + 0.6 * marked
    prior = float(np.clip(marked.mean(), 0.001, 0.999))
    for _ in range(rounds):
        bad, good = chance.sum(), (1 - chance).sum()
        on_bad, on_good = (chance @ cast + 0.1) / (bad + 1), ((1 - chance) @ cast + 0.1) / (good + 1)
        # What is left of the votes once the label is known.
        rest = cast - np.outer(chance, on_bad) - np.outer(1 - chance, on_good)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = np.clip(rest.T @ rest / len(cast) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        weight = 1 / correlation.sum(axis=0)
        evidence = cast @ (weight * np.log(on_bad / on_good))
        evidence += (1 - cast) @ (weight * np.log((1 - on_bad) / (1 - on_good)))
        mark_bad, mark_good = (chance @ marked + 1) / (bad + 2), ((1 - chance) @ marked + 1) / (good + 2)
        evidence += marked * np.log(mark_bad / mark_good) + (1 - marked) * np.log((1 - mark_bad) / (1 - mark_good))
        chance = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
    return chance


def fit_classifier(
    rows: list[np.ndarray], targets: np.ndarray, epochs: int = 4, rate: float = 0.2, l1: float = 1.0, seed: int = 0
) -> tuple[np.ndarray, float]:
    """Sparse logistic regression of soft labels on sets of features; returns weights and bias.

    The leader is followed with an l1 penalty, which keeps the many chance features of long
    documents at zero. The bias is not penalised.
    """
    z, n = np.zeros(_FEATURES), np.zeros(_FEATURES)
    start = float(np.clip(targets.mean(), 0.001, 0.999))
    bias = np.log(start / (1 - start))

    def weights(ids) -> np.ndarray:
        return -np.sign(z[ids]) * np.maximum(np.abs(z[ids]) - l1, 0) * rate / (1 + np.sqrt(n[ids]))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids = rows[i]
            w = weights(ids)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - targets[i]
            grown = n[ids] + error**2
            z[ids] += error - (np.sqrt(grown) - np.sqrt(n[ids])) / rate * w
            n[ids] = grown
            bias -= 0.01 * error
    return weights(slice(None)), float(bias)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        evidence = self.weights[_features(stems_of(text))].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(evidence, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> Model:
    """A model from rows of ``doc_id`` and ``text``, and their ``toxic`` label (0 or 1) in ``labels``.

    The sample is drawn among the labels, by a hash of the id, before any text is read: only
    the sampled texts are looked up. Null texts and labels are left out. Without toxic rows
    every document scores 0.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["docs"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("docs")).collect()}
    if not counts.get(1):
        return Model(np.zeros(_FEATURES), -30.0)
    share = F.coalesce(*[F.when(F.col("toxic") == k, min(1.0, sample_per_label / n)) for k, n in counts.items()])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # As many ids as the sample may have documents, so they can go to every task.
    labelled = materialize(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id"), "toxicity-sample")
    lexicon = set(learn_lexicon(labelled))

    def observed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            stems = stems_of(text)
            rows.append((votes(text, stems, lexicon), _features(stems).astype(np.int32)))
        return pd.DataFrame(rows, columns=["votes", "features"])

    seen = F.pandas_udf(observed, "votes array<int>, features array<int>")
    sample = labelled.select("toxic", seen("text").alias("s")).select("toxic", "s.votes", "s.features").toPandas()
    if not len(sample):
        return Model(np.zeros(_FEATURES), -30.0)
    chance = label_posterior(np.stack(sample["votes"]), sample["toxic"].to_numpy())
    weights, bias = fit_classifier(list(sample["features"]), chance)
    # The sample holds more toxic documents than the whole; the bias goes back to the whole's share.
    sampled = (sample["toxic"] == 1).sum() + 1, (sample["toxic"] == 0).sum() + 1
    return Model(weights, bias + float(np.log((counts[1] + 1) / (counts.get(0, 0) + 1) * sampled[1] / sampled[0])))


def score(spark: SparkSession, text: Column | str, model: Model) -> Column:
    """Toxicity of a text column from 0 to 1; null and empty texts get the score of no words."""
    shared = spark.sparkContext.broadcast(tuple(model))  # one weight a feature

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Model(*shared.value)
        for texts in batches:
            yield pd.Series([known.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(scores, "double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of the id, whose labels are never used. A null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it counts as toxic (0.3 or more).

    Null and empty texts get the score of no words.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = train(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), score(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

"""Masked pseudo-likelihood: how well a small network foretells every word of a text from both sides.

The network sees the two words before and after a place. It has an id for each of the most
frequent words, and one for all others, which are then spelled out byte by byte with the
probabilities of the corpus's own rare words. So every word, seen before or not, has a
probability of its own, and those of all words add up to one.

Training takes place where the documents lie: each task fits the shared weights to its own
documents, the weights are averaged by the number of words, and the next round starts from
the average. Every word of every document is masked and foretold once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import runs, text_runs
from tillroll.sources.tables import materialize, read_table

# A word id is two digits of this base: the second is foretold with the first known.
_BASE = 64
VOCABULARY = _BASE * _BASE
_EDGE, _RARE = 0, 1
_OFFSETS = (-2, -1, 1, 2)
_WIDTH = 16
# Places scored together. Training steps grow from the smaller to the larger number of places.
_BATCH, _FIRST_STEP = 4096, 256
# Output weights stay within this bound, so that no exponential leaves the range of a float.
_STEEPEST = 4.0
# Word ids held at a time by a Python worker, and tasks whose weights are averaged at a time.
_WORDS, _TASKS = 1 << 20, 256
_TOKEN = r"[\p{L}]+|[\p{N}]+|[^\s\p{L}\p{N}]"
_PYTHON_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")
_SHAPES = {
    "context": (len(_OFFSETS), VOCABULARY, _WIDTH),
    "first": (_WIDTH + 1, _BASE),
    "digit": (_BASE, _WIDTH),
    "second": (_WIDTH + 1, _BASE),
}
# A byte of a spelled word depends on the two before it, which share this many contexts.
_CONTEXTS, _END = 4096, ord("\n")


class Vocabulary(NamedTuple):
    """The words with an id of their own, and the log-probability of each byte in each spelling context."""

    words: list[str]
    spelling: np.ndarray


def _spelled_places(words: list[str]) -> np.ndarray:
    """For every byte of the words and their ends, its cell in the table of contexts and bytes."""
    own = np.frombuffer("\n".join([*words, ""]).encode("utf-8", "replace"), np.uint8).astype(np.int32)
    last = np.concatenate([[_END], own[:-1]])
    before = np.where(last == _END, _END, np.concatenate([[_END], last[:-1]]))
    # No two pairs of lower-case Latin letters share a context.
    return (before * 33 + last) % _CONTEXTS * 256 + own


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Learned from the words of all documents; without any word, every spelling is equally likely."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN), F.lit(0))).alias("word"))
    counts = materialize(words.groupBy("word").count(), "word-counts")
    common = [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(VOCABULARY - 2).collect()]
    known = docs.sparkSession.sparkContext.broadcast(frozenset(common))

    def spellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(_CONTEXTS * 256, np.int64)
        for batch in batches:
            batch = batch[[w not in known.value for w in batch["word"]]]
            places = _spelled_places(list(batch["word"]))
            times = np.repeat(batch["count"].to_numpy(), [len(w.encode("utf-8", "replace")) + 1 for w in batch["word"]])
            seen += np.bincount(places, times, len(seen)).astype(np.int64)
        cells = np.flatnonzero(seen)
        yield pd.DataFrame({"cell": cells, "times": seen[cells]})

    cells = counts.mapInPandas(spellings, "cell int, times bigint").groupBy("cell").agg(F.sum("times").alias("times"))
    found = cells.toArrow()  # at most one row for each cell of the table
    seen = np.zeros(_CONTEXTS * 256)
    seen[found["cell"].to_numpy()] = found["times"].to_numpy()
    seen = seen.reshape(_CONTEXTS, 256)
    anywhere = (seen.sum(axis=0) + 1) / (seen.sum() + 256)
    return Vocabulary(common, np.log((seen + 4 * anywhere) / (seen.sum(axis=1, keepdims=True) + 4)).astype(np.float32).ravel())


def encode(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``text`` replaced by ``word_ids``, two bytes a word, and ``spelling``, the log-probability of its rare words' letters.

    Null and empty texts have no ids and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids = {word: i + 2 for i, word in enumerate(shared.value.words)}
        for texts in text_runs(batches):
            rows = []
            for text in texts:
                words = _PYTHON_TOKEN.findall(text.lower()) if text else []
                own = np.fromiter(map(ids.get, words, repeat(_RARE)), np.int16, len(words))
                rare = [words[i] for i in np.flatnonzero(own == _RARE)]
                rows.append((own.tobytes(), float(shared.value.spelling[_spelled_places(rare)].sum(dtype=np.float64)) if rare else 0.0))
            yield pd.DataFrame(rows, columns=["word_ids", "spelling"])

    found = F.pandas_udf(encoded, "word_ids binary, spelling double")("text")
    return docs.withColumn("_found", found).drop("text").select("*", "_found.*").drop("_found")


def initial_weights(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in _SHAPES.items()}


def _digit(weights: np.ndarray, hidden: np.ndarray, own: np.ndarray):
    """Probabilities of a digit, one column a place, and the log-probability of each place's own."""
    scores = weights[:-1].T @ hidden.T
    scores += weights[-1][:, None]
    mine = scores[own, np.arange(len(own))]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    return scores, total, mine - np.log(total)


def _forward(weights: dict, around: np.ndarray, own: np.ndarray):
    hidden = sum(np.take(table, ids, axis=0) for table, ids in zip(weights["context"], around, strict=True))
    informed = np.tanh(hidden + np.take(weights["digit"], own // _BASE, axis=0))
    hidden = np.tanh(hidden)
    return hidden, informed, _digit(weights["first"], hidden, own // _BASE), _digit(weights["second"], informed, own % _BASE)


def _places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts with two edges around each, and where the words are."""
    edge = np.full(2, _EDGE, np.int16).tobytes()
    stream = np.frombuffer(edge + edge.join(texts) + edge, np.int16)
    return stream, np.flatnonzero(stream != _EDGE)


def _around(stream: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.stack([stream[places + o] for o in _OFFSETS])


def log_likelihoods(weights: dict, texts: list[bytes]) -> np.ndarray:
    """For each text's word ids, the summed log-probability of every id given the words around it."""
    stream, places = _places(texts)
    sums = np.zeros(len(places) + 1)
    for i in range(0, len(places), _BATCH):
        at = places[i : i + _BATCH]
        _, _, first, second = _forward(weights, _around(stream, at), stream[at])
        sums[i + 1 : i + 1 + len(at)] = first[-1] + second[-1]
    sums, ends = np.cumsum(sums), np.cumsum([0, *(len(t) // 2 for t in texts)])
    return np.diff(sums[ends])


class Trainer:
    """Adagrad steps on batches of masked places."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.2):
        self.weights = {name: w.copy() for name, w in weights.items()}
        self._squares = {name: np.full(w.shape, 1e-3, np.float32) for name, w in weights.items()}
        self._rate = rate

    def _move(self, name: str, gradient: np.ndarray) -> None:
        self._squares[name] += gradient**2
        moved = self.weights[name] - self._rate * gradient / np.sqrt(self._squares[name])
        self.weights[name] = np.clip(moved, -_STEEPEST, _STEEPEST)

    def _move_rows(self, weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        start = np.flatnonzero(np.diff(rows, prepend=-1))
        ids, gradient = rows[start], np.add.reduceat(gradient[order], start, axis=0)
        squares[ids] += gradient**2
        weights[ids] -= self._rate * gradient / np.sqrt(squares[ids])

    def step(self, around: np.ndarray, own: np.ndarray) -> None:
        w, at = self.weights, np.arange(len(own))
        hidden, informed, (error_1, total_1, _), (error_2, total_2, _) = _forward(w, around, own)
        for error, total, digit in ((error_1, total_1, own // _BASE), (error_2, total_2, own % _BASE)):
            error /= total
            error[digit, at] -= 1
            error /= len(own)
        back_2 = (error_2.T @ w["second"][:-1].T) * (1 - informed**2)
        back_1 = (error_1.T @ w["first"][:-1].T) * (1 - hidden**2)
        # The hidden sum reaches the second digit through its own activation.
        back_1 += back_2
        self._move("second", np.vstack([(error_2 @ informed).T, error_2.sum(axis=1)]))
        self._move("first", np.vstack([(error_1 @ hidden).T, error_1.sum(axis=1)]))
        self._move_rows(w["digit"], self._squares["digit"], own // _BASE, back_2)
        for table, squares, ids in zip(w["context"], self._squares["context"], around, strict=True):
            self._move_rows(table, squares, ids, back_1)


def _flat(weights: dict) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in _SHAPES])


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()])
    return {n: part.reshape(s).astype(np.float32) for (n, s), part in zip(_SHAPES.items(), np.split(flat, ends[:-1]), strict=True)}


def _mean_weights(rows: pd.DataFrame) -> pd.DataFrame:
    mean = np.average(np.stack(rows["weights"]), axis=0, weights=rows["words"])
    return pd.DataFrame({"part": rows["part"].iloc[:1], "words": [rows["words"].sum()], "weights": [mean.astype(np.float32)]})


def _id_runs(texts: pd.Series) -> Iterator[list[bytes]]:
    for start, stop in runs(np.fromiter(map(len, texts), np.int64, len(texts)), 2 * _WORDS):
        yield list(texts.iloc[start:stop])


def train(encoded: DataFrame, rounds: int = 2) -> dict[str, np.ndarray]:
    """Weights after averaged training rounds over ``word_ids``; every document belongs to one round by a hash of its words."""
    context, weights = encoded.sparkSession.sparkContext, initial_weights()
    for turn in range(rounds):
        start = context.broadcast(weights)  # of a fixed size

        def fit(batches: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            trainer, seen = Trainer(start.value), 0
            for batch in batches:
                for texts in _id_runs(batch["word_ids"]):
                    stream, places = _places(texts)
                    done = 0
                    while done < len(places):
                        at = places[done : done + min(_BATCH, max(_FIRST_STEP, seen // 16))]
                        trainer.step(_around(stream, at), stream[at])
                        done, seen = done + len(at), seen + len(at)
            if seen:
                flat = _flat(trainer.weights)
                parts = np.array_split(flat, len(flat) // _BATCH)
                yield pd.DataFrame({"part": range(len(parts)), "words": seen, "weights": parts})

        fitted = encoded.where(F.pmod(F.xxhash64("word_ids"), F.lit(rounds)) == turn).select("word_ids")
        row = "part int, words bigint, weights array<float>"
        fitted = fitted.mapInPandas(fit, row).withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS))
        mean = fitted.groupBy("part", "tasks").applyInPandas(_mean_weights, row).groupBy("part").applyInPandas(_mean_weights, row)
        if parts := sorted(mean.collect()):
            weights = _shaped(np.concatenate([p["weights"] for p in parts]))
    return weights


def score(encoded: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``word_ids`` and ``spelling`` replaced by ``n_tokens`` and ``log_likelihood``; texts without words have 0 of both."""
    shared = encoded.sparkSession.sparkContext.broadcast(weights)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [log_likelihoods(shared.value, texts) for texts in _id_runs(batch)]
            yield pd.Series(np.concatenate([*found, np.empty(0)]))

    likelihood = F.pandas_udf(scores, "double")("word_ids") + F.col("spelling")
    found = encoded.withColumns({"n_tokens": (F.octet_length("word_ids") / 2).cast("bigint"), "log_likelihood": likelihood})
    return found.drop("word_ids", "spelling")


def document_pseudo_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed and mean log-probability of every document's words under a network trained on all documents.

    Null and empty texts have no words, a sum of 0 and no mean.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = materialize(encode(docs, vocabulary(docs)), "word-ids")
    return score(encoded, train(encoded)).withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))

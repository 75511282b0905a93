"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles. The hash range is cut into buckets; a register
keeps each bucket's smallest hash as a count of leading zeros and a few mantissa bits. Equal
runs of registers (bands) bring documents together, the share of equal registers, corrected
for chance collisions, estimates their similarity, and the full sets confirm it.

Links are found without listing the pairs of a group of copies:

1. Documents with equal sets become one.
2. Documents that share one of the first bands are compared in blocks of bounded size,
   the likeliest pairs first; pairs that are already connected are skipped.
3. Any two documents that share a band and are still apart meet once more: those outside
   the largest component of their band visit the whole of that component.

So every pair that shares a band ends up connected, or compared and found different.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import text_runs
from tillroll.llm.components import connected_components
from tillroll.operators.joins import join_small_side
from tillroll.sources.tables import materialize, read_table

_REGISTERS = 128
_MANTISSA_BITS = 10
# 25 bands of 5 registers miss a pair of similarity 0.8 with probability 5e-5, one of 0.85 with 4e-7.
_BANDS, _ROWS = 25, 5
# Bands compared first; the others only have to join what these leave apart.
_FIRST_BANDS = 3
# Two different registers agree by chance when leading zeros and mantissa do: 2^-10 times the
# chance of equal leading zeros, the sum of 4^-k.
_CHANCE = 2.0**-_MANTISSA_BITS / 3
# A block holds at most this many documents and about this many shingles.
_BLOCK_DOCS, _BLOCK_SHINGLES = 512, 1 << 20
_REMEMBERED_WORDS = 100_000

_random = np.random.default_rng(20)
_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BAND_MULTIPLIERS = _random.integers(1, 2**63, _ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = _random.integers(1, 2**63, _BANDS, dtype=np.uint64)
# Where an empty register looks for a value: itself first, then all others in a fixed random order.
_DONORS = np.array([[i, *(j for j in _random.permutation(_REGISTERS) if j != i)] for i in range(_REGISTERS)])
_BUCKET_STARTS = np.arange(_REGISTERS, dtype=np.uint64) << np.uint64(64 - 7)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a null text or one without words has none.
    """

    def __init__(self, words: int):
        self._words = words
        self._known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = text.encode("utf-8").lower().split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        known = self._known
        if len(known) > _REMEMBERED_WORDS:
            known.clear()
        known.update({word: xxhash.xxh3_64_intdigest(word) for word in set(words).difference(known)})
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self._words, len(words))
        shingles = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            shingles = _mixed(shingles * _WORD_MULTIPLIER + hashes[i : len(words) - size + 1 + i])
        return np.unique(shingles)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty shingle set; empty buckets borrow from a fixed order of others."""
    first = np.searchsorted(shingles, _BUCKET_STARTS)
    filled = np.diff(first, append=len(shingles)) > 0
    smallest = (shingles[np.minimum(first, len(shingles) - 1)] << np.uint64(7)) >> np.uint64(11)
    fraction, exponent = np.frexp(smallest.astype(np.float64))  # exact: at most 53 bits
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).clip(0).astype(np.uint16)
    codes = (53 - exponent).astype(np.uint16) << _MANTISSA_BITS | mantissa
    donors = _DONORS[np.arange(_REGISTERS), filled[_DONORS].argmax(axis=1)]
    return codes[donors]


def bands(codes: np.ndarray) -> np.ndarray:
    """One key for each run of registers."""
    rows = codes[: _BANDS * _ROWS].reshape(_BANDS, _ROWS).astype(np.uint64) + np.uint64(1)
    return _mixed((rows * _BAND_MULTIPLIERS).sum(axis=1, dtype=np.uint64) ^ _BAND_SEEDS)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted distinct sets is at least ``percent`` in 100, exactly."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _signatures(shingle_words: int, percent: int):
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for texts in text_runs(batches):
            rows = []
            for text in texts:
                shingles = shingler(text)
                # Between fewer shingles than this, one that differs is already too many.
                alone = len(shingles) * (100 - percent) < percent
                rows.append(
                    (
                        len(shingles),
                        xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None,
                        [] if alone else bands(registers(shingles)).view(np.int64),
                    )
                )
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])

    return F.pandas_udf(signatures, "n_shingles bigint, set_key binary, bands array<bigint>")


def _full_sets(shingle_words: int):
    def full_sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for texts in text_runs(batches):
            packed = [shingler(text).tobytes() for text in texts]
            yield pd.DataFrame({"key": [xxhash.xxh3_128_digest(s) for s in packed], "shingles": packed})

    # Marked so that a filter on the key is not moved below it, which would cut every text twice.
    return F.pandas_udf(full_sets, "key binary, shingles binary").asNondeterministic()


def _own_sets(rows: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles`` of the rows whose ``text`` has the set named by ``set_key``."""
    sets = rows.select("doc_id", "set_key", _full_sets(shingle_words)("text").alias("s")).where("s.key = set_key")
    return sets.select(F.col("doc_id").alias("node"), "s.shingles")


def _block_links(percent: int):
    """Links that connect a block as far as its sets allow; ``visits`` marks the rows compared with all others."""
    threshold = percent / 100

    def links(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        sizes = np.array([len(s) for s in sets])
        codes = np.stack([registers(s) for s in sets])
        component = pd.factorize(block["component"])[0]
        filled = _REGISTERS * -np.expm1(-sizes / _REGISTERS)
        pairs = []
        for i in np.flatnonzero(block["visits"].to_numpy()):
            agree = (codes[i] == codes).mean(axis=1)
            estimate = (agree - _CHANCE) / (1 - _CHANCE)
            # Four standard deviations of the estimate, wider for sets that fill few registers.
            margin = 4 * np.sqrt(2 * threshold * (1 - threshold) / np.minimum(filled, filled[i]))
            low, high = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
            j = np.flatnonzero((estimate >= threshold - margin) & (100 * low >= percent * high) & (component != component[i]))
            pairs.append(np.stack([estimate[j], np.full(len(j), i), j], axis=1))
        pairs = np.concatenate(pairs) if pairs else np.empty((0, 3))
        parent = list(range(len(sets)))
        nodes, found = block["node"].to_numpy(), []

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for i, j in pairs[np.argsort(-pairs[:, 0], kind="stable"), 1:].astype(int).tolist():
            a, b = root(component[i]), root(component[j])
            if a != b and similar(sets[i], sets[j], percent):
                parent[a] = b
                found.append((nodes[i], nodes[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _blocks(docs: Column, shingles: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(docs / _BLOCK_DOCS), F.ceil(shingles / _BLOCK_SHINGLES)).cast("int")


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "group"), blocks).cast("int")


def _compared(rows: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links found in every block of ``rows``: group, block, node, component, visits."""
    return rows.join(full, "node").groupBy("group", "block").applyInPandas(_block_links(percent), "a bigint, b bigint")


def _first_blocks(banded: DataFrame) -> DataFrame:
    """Documents sharing one of the first bands, in blocks; bands shared by the same documents count once."""
    rows = banded.where(F.col("band") < _FIRST_BANDS)
    members = rows.groupBy("key", "docs").agg(F.bit_xor(F.xxhash64("node")).alias("members"))
    groups = members.groupBy("members", "docs").agg(F.min("key").alias("key")).select("key")
    return rows.join(groups, "key").withColumnRenamed("key", "group").select(
        "group",
        _block_of(_blocks(F.col("docs"), F.col("shingles"))).alias("block"),
        "node",
        F.col("node").alias("component"),
        F.lit(True).alias("visits"),
    )


def _visiting_blocks(banded: DataFrame, components: DataFrame) -> DataFrame:
    """For each band still holding several components: its largest as host, the documents of the others as visitors.

    A block pairs a share of the visitors with a share of hosts and visitors together, so
    that every visitor meets every other document of its group in some block.
    """
    placed = banded.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed.select("key", "node", "n_shingles", "component"), "placed")
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("docs"))
    hosts = parts.groupBy("key").agg(F.max(F.struct("docs", "component"))["component"].alias("group"), F.count(F.lit(1)).alias("parts"))
    visitors = placed.join(hosts.where("parts > 1"), "key").where(F.col("component") != F.col("group"))
    visitors = visitors.select("group", "node", "component", "n_shingles", F.lit(True).alias("visitor")).distinct()
    visitors = materialize(visitors, "visitors")
    members = placed.select(F.col("component").alias("group"), "node", "component", "n_shingles", F.lit(False).alias("visitor"))
    members = members.distinct().join(visitors.select("group").distinct(), "group", "left_semi")
    rows = members.unionByName(visitors)
    sizes = rows.groupBy("group").agg(
        _blocks(F.count_if("visitor"), F.sum(F.when(F.col("visitor"), F.col("n_shingles")))).alias("shares"),
        _blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("all_shares"),
    )
    rows = rows.join(sizes, "group").withColumns(
        {"own_share": _block_of(F.col("shares")), "own_all": _block_of(F.col("all_shares"))}
    )
    as_visitor = F.transform(
        F.sequence(F.lit(0), F.col("all_shares") - 1),
        lambda j: F.struct((F.col("own_share") * F.col("all_shares") + j).alias("block"), F.lit(True).alias("visits")),
    )
    as_host = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("shares") - 1), lambda i: ~F.col("visitor") | (i != F.col("own_share"))),
        lambda i: F.struct((i * F.col("all_shares") + F.col("own_all")).alias("block"), F.lit(False).alias("visits")),
    )
    places = F.when(F.col("visitor"), F.concat(as_visitor, as_host)).otherwise(as_host)
    return rows.select("group", "node", "component", F.inline(places)).select("group", "block", "node", "component", "visits")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, carried: Sequence[str] = ()) -> DataFrame:
    """One row per document row: ``doc_id``, the ``carried`` columns, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` in 100. ``component_id`` is the smallest document reachable over links and
    ``kept`` marks that one. Texts without words, null texts and rows without an id are
    linked with nothing and kept. Repeated rows share a component; rows that carry one id
    with different texts are each placed by their own text.
    """
    text = docs.select("doc_id", "text")
    signed = docs.select("doc_id", *carried, _signatures(shingle_words, percent)("text").alias("_s")).select("doc_id", *carried, "_s.*")
    signed = materialize(signed, "signatures")
    sets = signed.where("doc_id is not null and set_key is not null").groupBy("set_key")
    sets = sets.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sets = materialize(sets, "shingle-sets")

    banded = sets.select("node", "set_key", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
    banded = materialize(banded.join(shared.where("docs > 1"), "key"), "shared-bands")

    # Only documents that share a band are needed in full. An id may come with several texts: take the set's own.
    wanted = banded.select(F.col("node").alias("doc_id"), "set_key").distinct()
    full = materialize(_own_sets(join_small_side(text, wanted, "doc_id"), shingle_words), "full-sets")

    links = materialize(_compared(_first_blocks(banded), full, percent), "first-links")
    more = _compared(_visiting_blocks(banded, connected_components(links)), full, percent)
    components = connected_components(links.unionByName(more))

    placed = sets.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(placed, "set_key", "left").select(
        "doc_id",
        *carried,
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies: 85 in 100 of their three-word shingles in common, chained."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)

"""Near-duplicate embeddings: spherical k-means cells, cosine products between packed blocks.

Every vector belongs to the cell of its nearest centre. The vectors of a cell are packed into
blocks once, and every two blocks of a label meet by reading the packed table again, so the
disk space taken follows the number of vectors, not that of the compared pairs. Of two cells
only vectors near the plane between the centres are compared: a vector and its partner lie
on either side of it, so neither is further from the plane than from the other. No pair
above the threshold is missed, whatever the centres.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tillroll.llm.components import connected_components
from tillroll.operators.joins import join_small_side
from tillroll.sources.tables import materialize, read_table

#: Centres are fitted on about this many vectors; all vectors are assigned and compared.
CENTRE_SAMPLE = 20_000
#: Vectors of one label that a cell is meant to hold; a label with no more than these is compared as a whole.
CELL_SIZE = 2048
# Vectors packed into one row, at most about so many.
_BLOCK = 2048


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors; a cell that empties keeps its centre."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _stacked(values: pd.Series) -> np.ndarray:
    return _unit(np.stack([np.asarray(v, np.float64) for v in values]))


def _nearest(centres: np.ndarray):
    def nearest(values: pd.Series) -> pd.Series:
        return pd.Series((_stacked(values) @ centres.T).argmax(axis=1))

    return nearest


def _links(close: np.ndarray, nodes: np.ndarray, others: np.ndarray, copies: np.ndarray, other_copies: np.ndarray):
    """For each row and each column of ``close``: its node, how many vectors it is linked with, and the first node it hangs together with."""
    rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    close, nodes, others = close[np.ix_(rows, columns)], nodes[rows], others[columns]
    first, last = nodes, np.iinfo(np.int64).max
    while len(rows):
        other_first = np.minimum(others, np.where(close, first[:, None], last).min(axis=0))
        lower = np.minimum(first, np.where(close, other_first, last).min(axis=1))
        if (lower == first).all():
            break
        first = lower
    if not len(rows):
        other_first = others
    weights = close.astype(np.float64)
    return (nodes, weights @ other_copies[columns], first), (others, copies[rows] @ weights, other_first)


def _block_links(centres: dict[int, np.ndarray], cosine: float, reach: float):
    """Links within a block (``b_node`` is null) or between two blocks of a label."""

    def side(batch: pa.RecordBatch, i: int, name: str) -> list[np.ndarray]:
        nodes, copies = (batch.column(f"{name}_{c}")[i].values.to_numpy(zero_copy_only=False) for c in ("node", "copies"))
        vectors = batch.column(f"{name}_embedding")[i].values.flatten().to_numpy(zero_copy_only=False)
        return [nodes, copies, _unit(vectors.reshape(len(nodes), -1).astype(np.float64))]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes, copies, vectors = side(batch, i, "a")
                if not batch.column("b_node")[i].is_valid:
                    close = vectors @ vectors.T >= cosine
                    np.fill_diagonal(close, False)
                    found = _links(close, nodes, nodes, copies, copies)[:1]
                else:
                    others, other_copies, other_vectors = side(batch, i, "b")
                    own, other = batch.column("a_cell")[i].as_py(), batch.column("b_cell")[i].as_py()
                    if own != other:
                        across = centres[vectors.shape[1]][own] - centres[vectors.shape[1]][other]
                        far = reach * np.linalg.norm(across) + 1e-9
                        near, other_near = vectors @ across <= far, other_vectors @ across >= -far
                        nodes, copies, vectors = nodes[near], copies[near], vectors[near]
                        others, other_copies, other_vectors = others[other_near], other_copies[other_near], other_vectors[other_near]
                    found = _links(vectors @ other_vectors.T >= cosine, nodes, others, copies, other_copies)
                for node, count, first in found:
                    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(count.astype(np.int64)), pa.array(first)], ["node", "links", "other"])

    return links


def _in_cells(vectors: DataFrame, sizes: DataFrame) -> tuple[DataFrame | None, dict[int, np.ndarray]]:
    """``vectors`` with the ``home`` cell of each, and the centres for each length of vector."""
    placed, centres = None, {}
    lengths = sizes.groupBy("dims").agg(F.sum("n").alias("n"), F.max("n").alias("largest"))
    for row in lengths.collect():  # one row for each length
        part = vectors.where(F.col("dims") == row["dims"])
        share = min(1.0, CENTRE_SAMPLE / row["n"])
        sample = part.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toPandas()
        if not len(sample):
            sample = part.select("embedding").limit(1).toPandas()
        cells = min(int(np.ceil(row["largest"] / CELL_SIZE)), max(1, len(sample) // 10))
        centres[row["dims"]] = spherical_kmeans(_stacked(sample["embedding"]), cells)
        part = part.withColumn("home", F.pandas_udf(_nearest(centres[row["dims"]]), "int")("embedding"))
        placed = part if placed is None else placed.unionAll(part)
    return placed, centres


def _blocks(placed: DataFrame) -> DataFrame:
    """The vectors of each cell of a label packed into rows of bounded size; ``whole`` marks a label that one row holds."""
    key = ["label", "dims", "home"]
    sizes = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    whole = F.sum("n").over(Window.partitionBy("label", "dims")) <= CELL_SIZE
    sizes = materialize(sizes.select(*key, F.ceil(F.col("n") / _BLOCK).alias("shares"), whole.alias("whole")), "cell-sizes")
    rows = join_small_side(placed, sizes, key)
    cell = F.when(F.col("whole"), -1).otherwise(F.col("home")).alias("cell")
    share = F.when(F.col("whole"), 0).otherwise(F.pmod(F.xxhash64("node"), "shares")).alias("share")
    # As a set, so that a row that was repeated in the input counts once.
    members = F.collect_set(F.struct("node", "copies", "embedding")).alias("m")
    rows = rows.groupBy("label", "dims", "whole", cell, share).agg(members)
    return rows.select("label", "dims", "whole", "cell", "share", "m.node", "m.copies", "m.embedding")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vec_id``, ``embedding`` and ``label``: ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and their cosine is at least ``cosine``.
    Vectors without a label or id, null, empty and zero vectors, and those with a null or
    infinite component are linked with nothing and kept. Vectors of different length are
    never compared. A repeated row counts once; ``component_id`` is the smallest id reachable.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    embedding = F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding")
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", embedding)
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(~bad)
    usable = usable.where(F.exists("embedding", lambda v: v != 0))
    # Equal vectors are told by 128 bits, so that only ids travel to find them. The first id stands for all.
    value = ["label", "dims", "hash", "hash2"]
    usable = usable.select("*", F.size("embedding").alias("dims"), F.xxhash64("embedding").alias("hash"), F.xxhash64("embedding", F.lit(1)).alias("hash2"))
    ids = materialize(usable.select("vec_id", *value).distinct(), "vector-ids")
    same = ids.groupBy(*value).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    same = materialize(same, "equal-vectors")
    copied = materialize(join_small_side(ids, same.where("copies > 1"), value), "copied-vectors")
    one = (F.coalesce("node", "vec_id").alias("node"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"))

    distinct = join_small_side(usable, copied, ["vec_id", *value], "left").where("node is null or node = vec_id")
    sizes = same.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n"))
    placed, centres = _in_cells(distinct.select("label", "dims", *one, "embedding"), sizes)
    found = same.select("node", F.lit(0).cast("bigint").alias("links"), F.col("node").alias("other"))
    if placed is not None:
        blocks = materialize(_blocks(materialize(placed, "cells")), "vector-blocks")
        columns = ["cell", "share", "node", "copies", "embedding"]
        a, b = (blocks.withColumnsRenamed({c: f"{s}_{c}" for c in columns}) for s in "ab")
        # Reads the packed rows anew for each pair of partitions; nothing is copied or shuffled.
        earlier = F.struct("a_cell", "a_share") < F.struct("b_cell", "b_share")
        parted = a.where("not whole").hint("shuffle_replicate_nl").join(b.where("not whole"), ["label", "dims"]).where(earlier)
        sides = [f"{s}_{c}" for c in ("cell", "node", "copies", "embedding") for s in "ab"]
        pairs = a.select(*[F.col(c) if c[0] == "a" else F.lit(None).cast(b.schema[c].dataType).alias(c) for c in sides])
        reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
        links = _block_links(centres, cosine, reach)
        found = pairs.unionAll(parted.select(*sides)).mapInArrow(links, "node bigint, links bigint, other bigint")
        found = materialize(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = counts.join(connected_components(found.select("node", "other")), "node", "left")
    members = ids.join(copied, ["vec_id", *value], "left").select("vec_id", *one).join(linked, "node", "left")
    members = members.groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "node")).alias("component_id")
    )
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the number of near copies under the same label and its group."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))

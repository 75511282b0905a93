"""What each quality filter removes, and what it would remove in any other order of the filters.

Two of the filters count words. Their counts come from a sparse document-term matrix: tasks
cut the documents into shards, number the words of each shard and store it as compressed
sparse rows; a dictionary over all shards then gives every word of the corpus one number.
Row sums are words, non-zero cells different words.

The filters don't depend on each other, so a document is told by the set of filters it fails
and its labels. A small table of these sets answers every order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import arrow_runs
from tillroll.sources.tables import materialize, read_table

FILTERS = "ABCDE"
# A shard holds the documents of about this many bytes of text, or a single longer one.
_SHARD_BYTES = 32 << 20
# A shard's number holds that of its task above this bit.
_TASK_BIT = 33
_SHARD_COLUMNS = ["shard", "rows", "starts", "terms", "counts", "local", "word"]
# Words that one batch passes on.
_WORD_ROWS = 1 << 14


def _shards(text: str, others: Sequence[str]):
    """For each shard its matrix, cut into rows of bounded size, and a row for each of its words.

    Words are numbered in order of appearance. ``terms`` holds the steps from one number to the
    next, which are small and compress well. ``rows`` keeps the documents' other columns.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << _TASK_BIT
        for batch in arrow_runs(batches, text, _SHARD_BYTES):
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            for piece in arrow_runs(iter([batch]), text):
                starts, terms, counts = [0], [], []
                for value in piece.column(text):
                    words = (value.as_py() or "").encode("utf-8").split()  # at ASCII white space
                    own = np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
                    own, times = np.unique(own, return_counts=True)
                    terms.append(own)
                    counts.append(times.astype(np.uint32))
                    starts.append(starts[-1] + len(own))
                documents = pa.StructArray.from_arrays([piece.column(c) for c in others], list(others))
                steps = np.diff(np.concatenate(terms), prepend=np.uint32(0))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
                        *(pa.array([values.tobytes()]) for values in (np.array(starts, np.int64), steps, np.concatenate(counts))),
                        pa.nulls(1, pa.int32()),
                        pa.nulls(1, pa.string()),
                    ],
                    _SHARD_COLUMNS,
                )
            words = pa.array(numbers, pa.binary(), size=len(numbers)).cast(pa.string())
            for start in range(0, len(words), _WORD_ROWS):
                part = words.slice(start, _WORD_ROWS)
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, shard)),
                        pa.nulls(n, pa.list_(documents.type)),
                        *(pa.nulls(n, pa.binary()) for _ in range(3)),
                        pa.array(np.arange(start, start + n, dtype=np.int32)),
                        part,
                    ],
                    _SHARD_COLUMNS,
                )
            shard += 1

    return shards


def _numbered(words: DataFrame, shards: int) -> DataFrame:
    """``shard``, ``local`` and ``term``, the number of the word in the dictionary of all shards.

    The dictionary is cut by hash into as many parts as there are shards, so a part stays as
    small as a shard's vocabulary. The words of part p have the numbers p, p + shards, and so on.
    """
    part = F.pmod(F.xxhash64("word"), F.lit(max(shards, 1)))
    place = F.dense_rank().over(Window.partitionBy("part").orderBy("word")) - 1
    return words.withColumn("part", part).select("shard", "local", (place * shards + F.col("part")).alias("term"))


def _renumbered(shards: pa.Table, terms: pa.Table) -> pa.Table:
    """A shard with the numbers that the dictionary gives its words."""
    known = np.zeros(len(terms), np.int64)
    known[terms["local"].to_numpy()] = terms["term"].to_numpy()
    own = (np.cumsum(np.frombuffer(steps.as_py(), np.uint32), dtype=np.uint32) for steps in shards["terms"])
    return shards.set_column(shards.schema.get_field_index("terms"), "terms", pa.array([known[i].tobytes() for i in own]))


def _ddl(docs: DataFrame, text: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)


def _with_dictionary(docs: DataFrame, text: str, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``function`` makes of every shard and the dictionary's numbers for its words."""
    kept = f"shard bigint, rows array<struct<{_ddl(docs, text)}>>, starts binary, terms binary, counts binary, local int, word string"
    others = [c for c in docs.columns if c != text]
    # Written once: the dictionary and the matrix must see the same shards.
    written = materialize(docs.select(text, *others).mapInArrow(_shards(text, others), kept), "term-shards")
    shards = written.where("word is null").drop("local", "word")
    terms = _numbered(written.where("word is not null"), shards.count()).withColumnRenamed("shard", "of")
    return shards.groupBy("shard").cogroup(terms.groupBy("of")).applyInArrow(function, schema)


def document_term_matrix(docs: DataFrame, text: str = "text") -> DataFrame:
    """The matrix of documents by words, as shards of compressed sparse rows.

    A ``shard`` has one or more rows, each with its documents' other columns in ``rows`` and
    three packed arrays. ``starts`` (64-bit) says where each document begins and ends, ``terms`` (64-bit)
    holds the numbers of its different words, and ``counts`` (unsigned 32-bit) how often each
    occurs. Words are runs without ASCII white space, case-sensitive; null texts have none.
    """
    schema = f"shard bigint, rows array<struct<{_ddl(docs, text)}>>, starts binary, terms binary, counts binary"
    return _with_dictionary(docs, text, _renumbered, schema)


def _row_sums(shards: pa.Table, terms: pa.Table) -> pa.Table:
    """The documents of a shard with the sum and the number of non-zero cells of their rows."""
    matrix, sums, cells = _renumbered(shards, terms), [], []
    for starts, counts in zip(matrix["starts"], matrix["counts"]):
        starts, counts = np.frombuffer(starts.as_py(), np.int64), np.frombuffer(counts.as_py(), np.uint32)
        upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        sums.append(np.diff(upto[starts]))
        cells.append(np.diff(starts))
    rows = matrix["rows"].combine_chunks().flatten()
    return pa.table([*rows.flatten(), np.concatenate(sums), np.concatenate(cells)], names=[*(f.name for f in rows.type), "n_words", "n_distinct"])


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without their text, with ``n_words`` and ``n_distinct``, the row sums and non-zero cells of the matrix.

    Columns of these names are replaced.
    """
    docs = docs.drop("n_words", "n_distinct")
    return _with_dictionary(docs, text, _row_sums, f"{_ddl(docs, text)}, n_words bigint, n_distinct bigint")


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part``, the bit set ``failed`` of filters they fail, and their labels ``good`` and ``toxic``.

    A filter's bit is its place in ``FILTERS``. ``part`` is the language, null as an empty
    string. A null text is an empty one. Rows without an id fail E for no text and make none
    fail it. Where ``labels`` repeats an id, one row with the label is enough.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    docs = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        F.when(100 * capitals > 3 * F.length(text), 4).otherwise(0).alias("shouts"),
        F.when(text.rlike("[#$%&*|]"), 8).otherwise(0).alias("symbols"),
        "text",
    )
    counted = word_counts(docs)
    short = F.when(F.col("n_words") < 200, 1).otherwise(0)
    repeats = F.when(100 * F.col("n_distinct") < 50 * F.col("n_words"), 2).otherwise(0)
    marked = counted.select("doc_id", "part", "content", (short + repeats + F.col("shouts") + F.col("symbols")).alias("failed"))
    marked = marked.groupBy("doc_id", "part", "content", "failed").agg(F.count(F.lit(1)).alias("docs"))
    flags = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    marked = marked.join(flags, "doc_id", "left").fillna(False, ["good", "toxic"])

    # Copies of a text are added up before they meet, so a text has few rows however often it occurs.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "docs")))
    nameless = F.sum(F.when(F.col("doc_id").isNull(), F.col("docs")).otherwise(0))
    texts = marked.groupBy("content", "part", "failed", "good", "toxic").agg(
        F.sum("docs").alias("docs"), first.alias("first"), nameless.alias("nameless")
    )
    earliest = F.min("first.doc_id").over(Window.partitionBy("content"))
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == earliest, F.col("first.docs")).otherwise(0)
    texts = texts.withColumn("originals", originals)
    both = F.array(
        F.struct("failed", F.col("originals").alias("docs")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("docs") - F.col("originals")).alias("docs")),
    )
    cells = texts.select("part", "good", "toxic", F.inline(both)).groupBy("part", "failed", "good", "toxic").agg(F.sum("docs").alias("docs"))
    return cells.where("docs > 0")


def _turns() -> list[tuple[str, int, int, int]]:
    """Every order of the filters and step in it: the filter's bit and the bits of those before it."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    return [
        ("".join(order), step + 1, bits[name], sum(bits[other] for other in order[:step]))
        for order in permutations(FILTERS)
        for step, name in enumerate(order)
    ]


def order_audit(cells: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what the filter removes there, and what it shares with others.

    ``cells`` comes from :func:`failed_filters`. A part's rows cover all orders; without
    documents there are no parts.
    """
    spark = cells.sparkSession
    orders = spark.createDataFrame(_turns(), "filter_order string, step int, filter int, before int")  # 600 rows
    # How often a filter comes right after a given set of others, in any order.
    turns = sorted({(bit, before) for _, _, bit, before in _turns()})
    turn = F.array(*[
        F.struct(
            F.lit(bit).alias("filter"),
            F.lit(before).alias("before"),
            F.lit(factorial(before.bit_count()) * factorial(len(FILTERS) - 1 - before.bit_count())).alias("orders"),
        )
        for bit, before in turns
    ])
    fails = F.col("failed").bitwiseAND(F.col("filter")) > 0
    gone = F.col("failed").bitwiseAND(F.col("before")) > 0

    def docs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("docs")).otherwise(0))

    found = cells.select("*", F.inline(turn)).groupBy("part", "filter", "before", "orders").agg(
        docs(~gone & ~fails).alias("kept"),
        docs(~gone & fails).alias("removed"),
        docs(gone & fails).alias("redundant"),
        docs(F.col("failed") == F.col("filter")).alias("unique_fails"),
        docs(~gone & fails & F.col("good")).alias("good_lost"),
        docs(~gone & fails & F.col("toxic")).alias("toxic_lost"),
    )
    everywhere = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    return found.withColumn("shapley", everywhere).join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters over all documents, in every order, for each language.

    A: under 200 words. B: under half of the words different. C: over 3 in 100 characters
    are capitals A to Z. D: holds one of ``#$%&*|``. E: repeats the text of a smaller id.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return order_audit(failed_filters(docs, read_table(spark, tables_dir, "labels")))

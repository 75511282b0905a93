"""Benchmark passages inside documents: a prefix-filtered join of word shingles, then exact comparison.

A passage of an item is a window of thirteen consecutive words (a shorter item is one window
as a whole). A document that holds a window holds every shingle of it, so one is enough to
look for: the rarest, by how often its rarest word occurs in all documents. Only these
shingles are joined. A match fixes where the item would lie in the document; windows that
would reach over either end are ruled out and the rest are compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_small_side
from tillroll.sources.tables import materialize, read_table

WINDOW = 13
_SHINGLE = 3
# Words are runs of ASCII letters, digits and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))


def _loose_words(text: str) -> Column:
    """Words in full lower case: quick, and equal wherever the exact words are.

    The lower case of a capital sigma depends on what follows the word, so both forms become one.
    """
    return _words(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def _exact_words(text: str) -> Column:
    """Words with only A-Z lower-cased."""
    return _words(F.translate(text, _UPPER, _LOWER))


def _row_key() -> Column:
    """Tells document rows apart by id and text, so that repeated ids and rows without an id do no harm."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b")).alias("row_key")


def _word_counts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How often each word of the items occurs in all documents; words that never do are missing."""
    wanted = items.select(F.explode("loose").alias("word")).distinct()
    words = docs.select(F.explode(_loose_words("text")).alias("word"))
    return join_small_side(words, wanted, "word").groupBy("word").agg(F.count(F.lit(1)).alias("uses"))


def _anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """``item``, ``place``, ``size`` and ``shingle``: the rarest shingle of every window that can occur at all."""
    placed = items.select("item", F.posexplode("loose").alias("place", "word")).join(counts, "word", "left")
    uses = placed.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("uses", F.lit(0)).alias("uses"))))["uses"].alias("uses"))
    sized = items.join(uses, "item").withColumns(
        {"window": F.least(F.size("loose"), F.lit(window)), "size": F.least(F.size("loose"), F.lit(_SHINGLE))}
    )
    rarity = F.transform(
        F.sequence(F.lit(0), F.size("loose") - F.col("size")),
        lambda q: F.struct(F.array_min(F.slice("uses", q + 1, F.col("size"))).alias("uses"), q.alias("place")),
    )
    rarest = F.transform(
        F.sequence(F.lit(0), F.size("loose") - F.col("window")),
        lambda s: F.array_min(F.slice("rarity", s + 1, F.col("window") - F.col("size") + 1)),
    )
    anchors = sized.withColumn("rarity", rarity).select("item", "loose", "size", F.explode(F.array_distinct(rarest)).alias("rarest"))
    words = [F.get("loose", F.col("rarest.place") + i) for i in range(_SHINGLE)]
    by_size = F.coalesce(*[F.when(F.col("size") == n, F.xxhash64(*words[:n])) for n in range(1, _SHINGLE + 1)])
    return anchors.where("rarest.uses > 0").select("item", "rarest.place", "size", by_size.alias("shingle"))


def _shingles(docs: DataFrame, size: int) -> DataFrame:
    """Every shingle of ``size`` words of every document, with its place."""
    words = docs.select(_row_key(), _loose_words("text").alias("words"))
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(size)]
    rows = words.select("row_key", *shifted)
    rows = rows.select("row_key", F.posexplode(F.arrays_zip(*[f"w{i}" for i in range(size)])).alias("at", "s"))
    rows = rows.where(F.col(f"s.w{size - 1}").isNotNull())
    return rows.select("row_key", "at", F.xxhash64(*[f"s.w{i}" for i in range(size)]).alias("shingle"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_words``, ``n_hit`` and the ``item_ids`` whose windows it holds.

    ``n_hit`` counts the words inside any occurrence of any window. ``item_ids`` are sorted
    as text. Null and empty texts have no words and no hits; items without words never
    occur; items without an id count towards ``n_hit`` only; equal items are one window set
    with all their ids.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), _exact_words("text").alias("words"), _loose_words("text").alias("loose")
    )
    items = items.where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("ids"), F.first("loose").alias("loose"))
    items = materialize(items.withColumn("item", F.struct(F.xxhash64("words"), F.size("words"))), "benchmark-items")
    anchors = materialize(_anchors(items, _word_counts(docs, items), window), "benchmark-anchors")

    found = None
    for row in anchors.select("size").distinct().collect():  # one to three sizes
        rows = join_small_side(_shingles(docs, row["size"]), anchors.where(F.col("size") == row["size"]), "shingle")
        rows = rows.select("row_key", "item", (F.col("at") - F.col("place")).alias("shift"))
        found = rows if found is None else found.unionAll(rows)
    counted = docs.select("doc_id", _row_key(), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("bigint").alias("n_words"))
    if found is None:
        return counted.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))

    # Where an item would lie in a document; many windows of one passage agree on it.
    places = found.groupBy("row_key").agg(F.collect_set(F.struct("item", "shift")).alias("places"))
    places = materialize(places, "benchmark-places")
    words = join_small_side(docs.select(_row_key(), "text"), places, "row_key").dropDuplicates(["row_key"])
    words = words.select("row_key", "places", _exact_words("text").alias("doc_words"))
    words = words.select("row_key", "doc_words", F.explode("places").alias("p")).select("row_key", "doc_words", "p.item", "p.shift")
    aligned = join_small_side(words, items.select("item", "ids", "words"), "item")
    size = F.least(F.size("words"), F.lit(window))
    first = F.greatest(F.lit(0), -F.col("shift"))
    last = F.least(F.size("words"), F.size("doc_words") - F.col("shift")) - size
    starts = F.filter(
        F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>")),
        lambda s: F.slice("doc_words", s + F.col("shift") + 1, size) == F.slice("words", s + 1, size),
    )
    spans = F.transform(starts, lambda s: F.struct((s + F.col("shift")).alias("start"), (s + F.col("shift") + size).alias("end")))
    hits = aligned.select("row_key", "ids", spans.alias("spans")).where(F.size("spans") > 0)
    hits = hits.groupBy("row_key").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("item_ids"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("words"),
        ),
        lambda seen: seen["words"],
    )
    hits = materialize(hits.select("row_key", covered.alias("n_hit"), "item_ids"), "benchmark-hits")
    return join_small_side(counted, hits, "row_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """At least a twentieth of a document's words, and at least one, lie inside benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages, a digest of the items, and whether it is contaminated."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )

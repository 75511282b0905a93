"""A text corpus made ready for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, changed as it
decides; the last one returns their tokens. Every stage's result is written as Parquet and
read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import benchmark_overlap, byte_bpe, language, near_duplicates, repeated_lines
from tillroll.operators.joins import join_small_side
from tillroll.sources.tables import materialize, read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in a known language; those without a letter and null texts go.

    ``lang`` becomes the predicted language, learned from the labelled documents themselves.
    Where nothing can be learned nothing can be told apart, and every text with a letter stays.
    """
    if language.learnable(docs).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.learned_language(docs)["lang_pred"])
    return found.where(F.col("_found") != language.UNDETERMINED).withColumn("lang", F.col("_found")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has; those left without any line go.

    ``n_chars`` follows the new text.
    """
    own = {c: f"_own_{c}" for c in ("n_lines", "n_kept") if c in docs.columns}
    kept = repeated_lines.drop_repeated_lines(docs.withColumnsRenamed(own)).where("n_kept > 0")
    kept = kept.drop("n_lines", "n_kept").withColumnsRenamed({new: old for old, new in own.items()})
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more.

    Rows that repeat an id and its text become one. Rows without an id stay.
    """
    docs = docs.withColumn("_text", F.xxhash64("text"))
    groups = near_duplicates.near_duplicates(docs, carried=["_text"]).where("doc_id is not null")
    rows = groups.groupBy("doc_id", "_text").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    rows, key = materialize(rows.where("not kept or rows > 1"), "near-duplicate-rows"), ["doc_id", "_text"]
    single = join_small_side(docs, rows.select(*key), key, "left_anti")
    repeated = join_small_side(docs, rows.where("kept").select(*key), key, "left_semi")
    return single.unionByName(repeated.dropDuplicates(key)).drop("_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies inside passages of the ``benchmark`` table."""
    hits = benchmark_overlap.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    found = materialize(hits.where(benchmark_overlap.is_contaminated()).select("doc_id").distinct(), "contaminated")
    return join_small_side(docs, found, "doc_id", "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, packed as little-endian unsigned 32-bit integers, and their decoded text."""
    tokens = byte_bpe.encode_documents(docs, byte_bpe.default_ranks())
    return tokens.select("doc_id", "n_tokens", "token_ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("language", identify_language),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_overlap", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs

"""Exact token-length histograms, and what every context limit keeps or cuts.

Documents are aggregated by encoded length once. Suffix sums over the lengths then answer,
for any context limit, how many documents are longer, how many tokens fit when documents
are cut at the limit, and which length stands at any quantile, without touching the
documents again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import default_ranks, encode
from tillroll.sources.tables import materialize, read_table

# Lengths are summed in blocks of this many, so that no task holds all lengths.
_BLOCK = 4096


def length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """``n_tokens`` and ``n_docs``: documents of each exact length; a null length counts as 0."""
    lengths = docs.select(F.coalesce(n_tokens.cast("bigint"), F.lit(0)).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def suffix_totals(histogram: DataFrame) -> DataFrame:
    """Totals for the context limit equal to each length of ``histogram``.

    ``docs_longer`` and ``tokens_longer`` cover the documents over the limit;
    ``tokens_kept`` is the sum of all lengths cut at the limit; ``share_within`` is the
    share of documents that fit whole, so the first length whose share reaches q is the
    q-quantile. Between two lengths, :func:`totals_at` derives the answer exactly. An empty
    histogram gives an empty table.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum(tokens).alias("block_tokens"))
    # One row for each 4096 lengths: bounded by the longest document, not by their number.
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("block_tokens").over(after), F.lit(0)).alias("tokens_after"),
        F.sum("block_docs").over(everything).alias("all_docs"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_after")).alias("docs_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_after")).alias("tokens_longer"),
        "all_docs",
        "all_tokens",
    )
    return summed.select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"),
    )


def totals_at(totals: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``docs_longer`` and ``tokens_kept`` for each stated context limit, from :func:`suffix_totals`.

    The nearest length above a limit holds all it needs: what is longer than the limit is
    that length and what is longer than it. A limit that no document exceeds cuts nothing.
    """
    above = [
        F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"),
            F.min_by(F.col("docs_longer") + F.col("n_docs"), F.when(F.col("n_tokens") > limit, F.col("n_tokens"))).alias(
                "docs"
            ),
            F.min_by(
                F.col("tokens_longer") + F.col("n_docs") * F.col("n_tokens"),
                F.when(F.col("n_tokens") > limit, F.col("n_tokens")),
            ).alias("tokens"),
            F.max(F.when(F.col("n_tokens") <= limit, 0).otherwise(1)).alias("any_longer"),
        )
        for limit in limits
    ]
    summary = totals.agg(F.array(*above).alias("limits"), F.sum(F.col("n_tokens") * F.col("n_docs")).alias("all_tokens"))
    each = summary.select(F.explode("limits").alias("at"), "all_tokens").where(F.col("all_tokens").isNotNull())
    over = F.col("at.any_longer") == 1
    return each.select(
        "at.context_limit",
        F.when(over, F.col("at.docs")).otherwise(0).alias("docs_longer"),
        F.when(over, F.col("all_tokens") - F.col("at.tokens") + F.col("at.context_limit") * F.col("at.docs"))
        .otherwise(F.col("all_tokens"))
        .alias("tokens_kept"),
    )


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed; null for no documents."""
    return totals.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def context_limit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document length in tokens: documents that long, documents and tokens beyond it, tokens kept by a cut there."""
    docs = read_table(spark, tables_dir, "documents")
    packed = encode(spark, "text", default_ranks())
    histogram = length_histogram(docs, F.length(packed) / 4)
    return suffix_totals(materialize(histogram, "token-lengths"))

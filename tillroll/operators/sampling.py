"""Seeded sampling: Bernoulli and Poisson fractions, per-stratum fractions, and fixed-size samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import band_join, join_small_side
from tillroll.sources.tables import materialize


def sample_fraction(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """About ``fraction`` of the rows; with replacement a row may appear several times (Poisson draws)."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def sample_by_stratum(df: DataFrame, column: str, fractions: dict, seed: int) -> DataFrame:
    """Keeps each row of stratum ``s`` with probability ``fractions[s]``; unlisted strata are dropped."""
    return df.sampleBy(column, fractions=fractions, seed=seed)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, each row equally likely.

    Every row gets a seeded uniform key and the ``n`` smallest keys win. Spark plans
    ``orderBy(...).limit(n)`` as a per-task top-n followed by a merge of at most
    ``n`` rows per task, so no full sort or shuffle of the table happens.
    """
    keyed = df.withColumn("_draw", F.rand(seed))
    return keyed.orderBy("_draw").limit(n).drop("_draw")


def sample_exact_with_replacement(table: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows drawn with replacement, each draw equally likely to be any row.

    ``table`` is a table as read from Parquet files: its rows already have a place, their file
    and their number in it. ``n`` seeded draws are dealt to the files by their number of rows,
    and the drawn places are then looked up. The table is neither sorted nor copied; a row
    drawn k times appears k times. An empty table gives no rows. Write the result of a query
    first (:func:`tillroll.sources.tables.materialize`) to draw from it.
    """
    files = table.select(F.col("_metadata.file_path").alias("_file")).groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per file, so this window stays small.
    files = materialize(files.withColumn("_end", F.sum("_rows").over(Window.orderBy("_file"))), "file-rows")
    files = files.select("_file", (F.col("_end") - F.col("_rows")).alias("_start"), "_end")
    total = files.agg(F.max("_end")).first()[0]
    if not total:
        return table.limit(0)
    draws = table.sparkSession.range(n).select(F.floor(F.rand(seed) * total).alias("_draw"))
    places = band_join(draws, "_draw", files, "_start", "_end").select("_file", (F.col("_draw") - F.col("_start")).alias("_index"))
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    return join_small_side(rows, materialize(places, "drawn-places"), ["_file", "_index"]).select(*table.columns)

"""Pairs of items that occur in one list, such as the products of a basket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pairs_in_lists(df: DataFrame, items: str, one: str, other: str, block: int = 256) -> DataFrame:
    """Every row once for each pair of its list ``items``, as ``one`` < ``other``; the list itself is dropped.

    ``items`` holds each item once, in ascending order, without nulls. A list longer than
    ``block`` is cut into blocks, and every two blocks travel on their own: a list of any
    length spreads over the cluster, and a row never makes more than the pairs of two blocks.
    """
    columns = [c for c in df.columns if c != items]
    blocks = F.ceil(F.size(items) / block).cast("int")

    def cut(place: str) -> Column:
        return F.slice(items, F.col(place) * block + 1, F.lit(block))

    whole = df.where(F.size(items) <= block).select(*columns, F.col(items).alias("_a"), F.col(items).alias("_b"))
    long = df.where(F.size(items) > block).select(*columns, items, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_i"))
    long = long.select(*columns, items, "_i", F.explode(F.sequence(F.col("_i"), blocks - 1)).alias("_j"))
    long = long.select(*columns, cut("_i").alias("_a"), cut("_j").alias("_b"))
    # These rows are small but each makes many, so a set number of tasks keeps them from being merged by size.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = whole.unionAll(long.repartition(tasks, F.xxhash64("_a", "_b")))
    pairs = F.transform("_a", lambda a: F.transform(F.filter("_b", lambda b: b > a), lambda b: F.struct(a.alias(one), b.alias(other))))
    return rows.select(*columns, F.inline(F.flatten(pairs)))

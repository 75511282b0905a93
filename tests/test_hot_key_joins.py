"""Joins with one dominant key give the same rows whether their small side is copied or not."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators.joins import join_small_side, join_splitting_hot_keys


@pytest.fixture(scope="module")
def sides(spark):
    """Half of the left rows share key 1, a fifth have none; keys above 30 are missing on the right."""
    k = F.when(F.col("id") % 5 == 4, None).when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 40)
    left = spark.range(2000).select("id", k.alias("k"), (F.col("id") % 3).alias("m"))
    right = spark.range(31).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), (F.col("id") % 3).alias("m"), F.col("id").alias("v"))
    right = right.unionAll(spark.createDataFrame([(1, 1, 100), (1, 2, 101)], right.schema))

    def with_struct(df):
        return df.withColumn("s", F.when(F.col("k").isNotNull(), F.struct("k", "m")))

    return with_struct(left).repartition(6).cache(), with_struct(right).cache()


def _rows(df):
    return Counter(str(sorted(r.asDict().items(), key=lambda item: item[0])) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["k"], ["k", "m"], ["s"]])
@pytest.mark.parametrize("null_safe", [False, True])
def test_hot_keys_of_every_kind(sides, how, keys, null_safe):
    left, right = sides[0].select("id", *keys), sides[1].select("v", *keys)
    copied = join_small_side(left, right, keys, how, null_safe=null_safe)
    split = join_small_side(left, right, keys, how, null_safe=null_safe, max_bytes=1)
    want = _rows(copied)
    assert sum(want.values()) > 0
    assert _rows(split) == want
    assert split.columns == copied.columns


def test_null_safe_join_matches_nulls_only_on_request(sides):
    left, right = sides[0].select("id", "k"), sides[1].select("k", "v")
    plain = join_splitting_hot_keys(left, right, "k", "left", sample_fraction=0.5)
    assert plain.where("k is null and v is not null").isEmpty()
    safe = join_splitting_hot_keys(left, right, "k", "left", sample_fraction=0.5, null_safe=True)
    assert safe.where("k is null").select("v").distinct().collect() == [(0,)]


def test_a_hot_key_too_large_to_copy_is_dealt_to_several_tasks(spark, sides):
    left, right = sides[0].select("id", "k"), sides[1].select("k", "v")
    split = join_splitting_hot_keys(left, right, "k", max_bytes=1, sample_fraction=0.5)
    tasks = split.where("k = 1").select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_empty_sides(sides):
    left, right = sides[0].select("id", "k"), sides[1].select("k", "v")
    assert join_small_side(left.limit(0), right, "k", max_bytes=1).isEmpty()
    assert join_small_side(left, right.limit(0), "k", "left_anti", max_bytes=1).count() == 2000

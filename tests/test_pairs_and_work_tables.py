"""Pairs of long lists, and work tables that a finished job gives back."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.operators.pairs import pairs_in_lists
from tillroll.operators.ranking import group_stats_on_rows
from tillroll.sources.tables import materialize, release_work_tables


def test_every_pair_once(spark):
    lists = {1: [], 2: [5], 3: [1, 2, 3], 4: list(range(0, 150, 3)), 5: list(range(16)), 6: list(range(17)), 7: None}
    df = spark.createDataFrame(list(lists.items()), "id bigint, items array<bigint>")
    got = sorted(map(tuple, pairs_in_lists(df, "items", "a", "b", block=16).collect()))
    assert got == sorted((i, a, b) for i, items in lists.items() for a, b in combinations(items or [], 2))


def test_one_large_basket_takes_many_tasks(spark):
    df = spark.range(1).select("id", F.sequence(F.lit(1), F.lit(2000)).alias("items"))
    tasks = pairs_in_lists(df, "items", "a", "b").groupBy(F.spark_partition_id()).count().collect()
    counts = [r["count"] for r in tasks]
    assert sum(counts) == 2000 * 1999 // 2
    assert len(counts) > 3 and max(counts) < 0.6 * sum(counts)


def test_work_tables_are_released(spark):
    df = spark.range(10).selectExpr("id", "id % 3 as g")
    kept = materialize(df, "kept")
    with release_work_tables(spark) as written:
        assert group_stats_on_rows(df, "g", {"n": F.count(F.lit(1))}).count() == 10
        assert written and all(os.path.exists(path.removeprefix("file:")) for path in written)
    assert not any(os.path.exists(path.removeprefix("file:")) for path in written)
    assert kept.count() == 10
    with pytest.raises(RuntimeError, match="stop"), release_work_tables(spark) as written:
        materialize(df, "lost")
        raise RuntimeError("stop")
    assert len(written) == 1 and not os.path.exists(written[0].removeprefix("file:"))

"""Rank statistics and value frames of a group with very many different values, spread over tasks."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import order_statistics, value_range_sum


@pytest.fixture(scope="module")
def amounts(spark):
    """One group with nearly as many values as rows, a null group, small groups, ties and null values."""
    value = F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") * 7919 % 20011)
    group = F.when(F.col("id") % 10 < 8, "large").when(F.col("id") % 10 == 8, F.concat(F.lit("g"), F.col("id") % 7))
    return spark.range(30000).select("id", group.alias("g"), value.alias("v")).cache()


def _duck(amounts, columns: str) -> dict:
    con = duckdb.connect()
    con.register("t", amounts.toPandas().astype({"v": "Int64"}))
    window = "w AS (PARTITION BY g ORDER BY v DESC NULLS LAST)"
    return {r[0]: r[1:] for r in con.execute(f"SELECT id, {columns} FROM t WINDOW {window}").fetchall()}


def test_ranks_match_windows(amounts):
    got = order_statistics(amounts, "g", "v", max_bytes=1)
    got = got.select("id", "rank", "dense_rank", "group_size", "percent_rank", "cume_dist").collect()
    want = _duck(amounts, "rank() OVER w, dense_rank() OVER w, count(*) OVER (PARTITION BY g), percent_rank() OVER w, cume_dist() OVER w")
    assert len(got) == len(want)
    for row in got:
        expected = want[row["id"]]
        assert tuple(row)[1:4] == expected[:3]
        assert all(math.isclose(a, b) for a, b in zip(tuple(row)[4:], expected[3:]))


def test_value_frames_match_windows(amounts):
    got = {r["id"]: (r["s"],) for r in value_range_sum(amounts, "g", "v", 500, "s", max_bytes=1).collect()}
    frame = "CASE WHEN v IS NOT NULL THEN sum(v) OVER (PARTITION BY g ORDER BY v RANGE BETWEEN CURRENT ROW AND 500 FOLLOWING) END"
    assert got == _duck(amounts, frame)


def test_a_large_group_takes_several_tasks(spark, amounts, monkeypatch):
    from tillroll.operators import ranking

    spreads = []
    own = ranking._range_spread
    monkeypatch.setattr(ranking, "_range_spread", lambda *args: spreads.append(own(*args)) or spreads[-1])
    # Small partitions are otherwise merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        order_statistics(amounts, "g", "v", max_bytes=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = [r["count"] for r in spreads[0].where("g = 'large'").groupBy("_part").count().collect()]
    assert len(tasks) > 2 and max(tasks) < 0.5 * sum(tasks)

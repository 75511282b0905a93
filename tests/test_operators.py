"""Operators on small hand-made tables with ties, nulls, NaN, cycles and empty groups.

Expected values come from SQL window functions and aggregates run by DuckDB over the
same rows, or are worked out by hand where stated.
"""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators.aggregates import arg_max_by_key, bag_counts, column_summary, guarded_correlation
from tillroll.operators.hierarchy import chain_to_top
from tillroll.operators.joins import band_join, cogroup_lists, join_small_side, presence_flag, size_in_bytes
from tillroll.operators.ranking import (
    group_stats_on_rows,
    neighbour_value,
    ntile_from_position,
    order_statistics,
    top_n_per_group,
    value_range_sum,
)
from tillroll.operators.sampling import sample_exact

# Made-up employees: the Sales salaries 8100, 8100, 8600, 8600, 9000 give the classic
# tie patterns; a null department, null salaries and a one-person department are added.
STAFF = [
    (1, "Sales", 9000),
    (2, "Sales", 8600),
    (3, "Sales", 8600),
    (4, "Sales", 8100),
    (5, "Sales", 8100),
    (6, "Finance", 9900),
    (7, "Finance", None),
    (8, "Finance", 3000),
    (9, "Finance", 3000),
    (10, None, 4600),
    (11, None, None),
    (12, None, 4600),
    (13, "Marketing", 8000),
    (14, "Finance", None),
]
STAFF_DDL = "emp_id bigint, dept string, salary bigint"


@pytest.fixture()
def staff(spark):
    return spark.createDataFrame(STAFF, STAFF_DDL)


def _duck(sql: str):
    con = duckdb.connect()
    con.register("staff", pd.DataFrame(STAFF, columns=["emp_id", "dept", "salary"]).astype({"salary": "Int64"}))
    return con.execute(sql).fetchall()


def _by_id(rows):
    return {r[0]: tuple(r[1:]) for r in rows}


def test_rank_statistics_match_sql_windows(staff):
    got = order_statistics(staff, "dept", "salary", descending=True, nulls_last=True, tiebreak="emp_id")
    got = _by_id(
        got.select(
            "emp_id", "row_num", "rank", "dense_rank", "percent_rank", "cume_dist",
            ntile_from_position("row_num", "group_size", 4),
        ).collect()
    )
    want = _by_id(
        _duck(
            """SELECT emp_id,
                 row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id),
                 rank() OVER w, dense_rank() OVER w, percent_rank() OVER w, cume_dist() OVER w,
                 ntile(4) OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id)
               FROM staff WINDOW w AS (PARTITION BY dept ORDER BY salary DESC NULLS LAST)"""
        )
    )
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][:3] == want[k][:3]
        assert math.isclose(got[k][3], want[k][3]) and math.isclose(got[k][4], want[k][4])
        assert got[k][5] == want[k][5]
    # Sales, salary descending: rank 1 2 2 4 4, dense 1 2 2 3 3, ntile(4) 1 1 2 3 4.
    sales = [got[i] for i in (1, 2, 3, 4, 5)]
    assert [r[1] for r in sales] == [1, 2, 2, 4, 4]
    assert [r[2] for r in sales] == [1, 2, 2, 3, 3]
    assert [r[5] for r in sales] == [1, 1, 2, 3, 4]


@pytest.mark.parametrize("n", range(1, 10))
def test_ntile_formula_matches_sql(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").cast("int").alias("r"), F.lit(n).alias("n"))
    got = [r[0] for r in df.orderBy("r").select(ntile_from_position("r", "n", 4)).collect()]
    want = [r[0] for r in duckdb.sql(f"SELECT ntile(4) OVER (ORDER BY i) FROM range({n}) t(i) ORDER BY i").fetchall()]
    assert got == want


def test_neighbours_match_lag_and_lead(staff):
    pos = order_statistics(staff, "dept", "salary", descending=True, nulls_last=True, tiebreak="emp_id").select(
        "emp_id", "dept", "salary", "row_num"
    )
    pos = neighbour_value(pos, "dept", "row_num", "salary", -1, "lag")
    pos = neighbour_value(pos, "dept", "row_num", "salary", 2, "lead", default=0)
    got = _by_id(pos.select("emp_id", "lag", "lead").collect())
    want = _by_id(
        _duck(
            """SELECT emp_id, lag(salary) OVER w, lead(salary, 2, 0) OVER w FROM staff
               WINDOW w AS (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id)"""
        )
    )
    assert got == want


def test_range_frame_sum(staff):
    got = _by_id(value_range_sum(staff, "dept", "salary", 500, "s").select("emp_id", "s").collect())
    # Sales ascending: 8100, 8100, 8600, 8600, 9000 give 33400, 33400, 26200, 26200, 9000.
    assert [got[i][0] for i in (5, 4, 3, 2, 1)] == [33400, 33400, 26200, 26200, 9000]
    assert got[7] == (None,) and got[11] == (None,)
    assert got[10] == (9200,) and got[12] == (9200,)


def test_group_stats_keep_null_group(staff):
    out = group_stats_on_rows(staff, "dept", {"total": F.sum("salary"), "n": F.count(F.lit(1))})
    got = _by_id(out.select("emp_id", "total", "n").collect())
    assert got[1] == (42400, 5)
    assert got[10] == (9200, 3) and got[11] == (9200, 3)
    assert got[6] == (15900, 5)


def test_top_n_per_group_takes_first_rows(staff):
    top = top_n_per_group(staff.where("salary is not null"), ["dept"], [F.col("salary").desc(), F.col("emp_id")], 2)
    got = sorted((r["dept"], r["position"], r["emp_id"]) for r in top.collect() if r["dept"] == "Sales")
    assert got == [("Sales", 1, 1), ("Sales", 2, 2)]


def test_chain_to_top_with_cycles_and_missing_managers(spark):
    # Made-up reporting lines: 1 is a top manager, 5 points at a missing id, 6-7 form a
    # cycle that 8 reports into, and 9 manages itself.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9), (10, 4)]
    df = spark.createDataFrame(rows, "emp_id bigint, manager_id bigint")
    got = _by_id(chain_to_top(df, "emp_id", "manager_id").collect())
    assert got[1] == (0, 1) and got[2] == (1, 1) and got[4] == (3, 1) and got[10] == (4, 1)
    assert got[5] == (0, 5)
    assert got[6] == (None, None) and got[7] == (None, None) and got[8] == (None, None) and got[9] == (None, None)


def test_long_chain_resolves(spark):
    n = 300
    rows = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    df = spark.createDataFrame(rows, "emp_id bigint, manager_id bigint")
    got = _by_id(chain_to_top(df, "emp_id", "manager_id").collect())
    assert all(got[i] == (i - 1, 1) for i in range(1, n + 1))


def test_cogroup_lists(spark):
    left = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (2, "c"), (None, "z")], "k bigint, v string")
    right = spark.createDataFrame([(1, 2.0), (1, None), (3, 1.0), (3, 0.5)], "k bigint, w double")
    got = {r["k"]: (r["vs"], r["ws"]) for r in cogroup_lists(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert got == {1: ([None, "a", "b"], [2.0]), 2: (["c"], []), 3: ([], [0.5, 1.0])}


def test_presence_flag_never_multiplies(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(1,), (1,), (1,), (None,)], "k bigint")
    got = Counter((r["k"], r["f"]) for r in presence_flag(left, right, "k", "f").collect())
    assert got == Counter({(1, True): 2, (2, False): 1, (None, False): 1})


def test_join_small_side_same_result_either_way(spark):
    big = spark.createDataFrame([(i, i % 3) for i in range(50)], "id bigint, k bigint")
    small = spark.createDataFrame([(0, "zero"), (1, "one")], "k bigint, name string")
    copied = join_small_side(big, small, "k", "left", max_bytes=10_000)
    shuffled = join_small_side(big, small, "k", "left", max_bytes=1)
    assert "BroadcastHashJoin" in copied._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, copied.collect())) == Counter(map(tuple, shuffled.collect()))


def test_arg_max_ties_and_nan(spark):
    df = spark.createDataFrame(
        [(1, 10, 5.0), (1, 11, 5.0), (1, 9, 4.0), (2, 1, float("nan")), (2, 2, 1.0), (3, 3, None), (None, 4, 9.0)],
        "k bigint, item bigint, v float",
    )
    got = {r["k"]: (r["item"], r["v"]) for r in arg_max_by_key(df, "k", "v", "item").collect()}
    assert got == {1: (11, 5.0), 2: (2, 1.0)}


def test_bag_counts_give_intersect_and_except_all(spark):
    rows = [(1, True), (1, True), (1, False), (2, False), (3, True), (None, True)]
    df = spark.createDataFrame(rows, "k bigint, left boolean")
    got = {r["k"]: (r["m"], r["n"]) for r in bag_counts(df, "k", F.col("left"), "m", "n").collect()}
    assert got == {1: (2, 1), 2: (0, 1), 3: (1, 0)}


def test_band_join_edges(spark):
    bands = spark.createDataFrame([(0.0, 10.0), (10.0, float("inf"))], "low double, high double")
    df = spark.createDataFrame([(1, 0.0), (2, 9.99), (3, 10.0), (4, 1e9), (5, -1.0)], "id bigint, p double")
    got = {r["id"]: r["low"] for r in band_join(df, "p", bands).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 10.0, 4: 10.0}


def test_sample_exact_size_membership_and_repeatability(spark):
    df = spark.createDataFrame([(i % 40, f"r{i % 40}") for i in range(500)], "k bigint, v string")
    a = sample_exact(df, 100, 7)
    rows = a.collect()
    assert len(rows) == 100
    source = Counter(map(tuple, df.collect()))
    assert all(Counter(map(tuple, rows))[r] <= source[r] for r in source)
    assert Counter(map(tuple, sample_exact(df, 100, 7).collect())) == Counter(map(tuple, rows))
    assert sample_exact(df, 1000, 7).count() == 500


def test_column_summary_quartiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 1001)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = column_summary(df, ["x"]).first()
    assert row["n"] == 1000 and row["min"] == 1.0 and row["max"] == 1000.0
    assert abs(row["q25"] - 250) <= 10 and abs(row["q50"] - 500) <= 10 and abs(row["q75"] - 750) <= 10
    assert math.isclose(row["mean"], 500.5)


def test_guarded_correlation_on_constant_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (1, 2.0, 4.0), (2, 1.0, 1.0), (2, 2.0, 2.0), (3, 5.0, 5.0)], "k bigint, x double, y double")
    n, corr, cs, cp = guarded_correlation("x", "y")
    got = {r["k"]: tuple(r)[1:] for r in df.groupBy("k").agg(n, corr, cs, cp).collect()}
    assert got[1][0] == 2 and got[1][1] is None
    assert math.isclose(got[2][1], 1.0)
    assert got[3] == (1, None, None, 0.0)


def test_positions_spread_a_hot_group_over_tasks(spark):
    from tillroll.operators.ranking import sorted_positions

    # Made-up rows: one group holds most rows and many value ties.
    rows = [(i, "hot" if i % 10 else "cold", (i * 37) % 50) for i in range(6000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v bigint")
    # Keep the range partitions apart, as they would be on a large input.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = sorted_positions(df, "g", [F.col("v").desc(), F.col("id").asc()])
        parts = out.select(F.spark_partition_id().alias("p"), "g").where("g = 'hot'").distinct().count()
        got = {r["id"]: r["row_num"] for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    con = duckdb.connect()
    con.register("t", pd.DataFrame(rows, columns=["id", "g", "v"]))
    want = dict(con.execute("SELECT id, row_number() OVER (PARTITION BY g ORDER BY v DESC, id) FROM t").fetchall())
    assert got == want
    assert parts > 1


def test_running_total_over_a_hot_group(spark):
    from tillroll.operators.ranking import running_total

    # Made-up rows: one hot group, null values (including a leading run of nulls) and a small group.
    rows = [(i, "hot" if i % 7 else "cold", None if i % 11 == 0 or i < 3 else float(i % 13)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["id"]: r["run"] for r in running_total(df, "g", [F.col("id").asc()], "v", "run").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    con = duckdb.connect()
    con.register("t", pd.DataFrame(rows, columns=["id", "g", "v"]))
    want = dict(con.execute("SELECT id, sum(v) OVER (PARTITION BY g ORDER BY id ROWS UNBOUNDED PRECEDING) FROM t").fetchall())
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert (got[k] is None and (w is None or math.isnan(w))) or math.isclose(got[k], w)


def test_running_first_and_last_skip_nulls(spark):
    from tillroll.operators.ranking import running_first_last

    # Made-up rows: one hot group, long runs of nulls, also at the start, and a group without any value.
    rows = [(i, "hot" if i % 7 else "cold", f"v{i}" if i > 900 and i % 500 < 3 else None) for i in range(5000)]
    rows += [(i, "none", None) for i in range(5000, 5010)]
    df = spark.createDataFrame(rows, "id bigint, g string, v string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_first_last(df, "g", [F.col("id").asc()], "v", "first", "last").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seen, want = {}, {}
    for i, g, v in rows:
        if v is not None:
            seen[g] = (seen.get(g, (v,))[0], v)
        want[i] = seen.get(g, (None, None))
    assert {r["id"]: (r["first"], r["last"]) for r in got} == want


def test_hot_keys_are_split_off(spark):
    from tillroll.operators.joins import join_splitting_hot_keys

    # Made-up facts: key 1 holds about a third of the rows, key None a few, the rest spread out.
    facts = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (None if i % 97 == 0 else i % 50)) for i in range(6000)], "id bigint, k bigint"
    )
    dims = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)], "k bigint, name string")
    for how in ("inner", "left"):
        split = join_splitting_hot_keys(facts, dims, "k", how, sample_fraction=0.2)
        plain = facts.join(dims, "k", how)
        assert Counter(map(tuple, split.select("id", "k", "name").collect())) == Counter(
            map(tuple, plain.select("id", "k", "name").collect())
        )
    plan = join_splitting_hot_keys(facts, dims, "k", "inner", sample_fraction=0.2)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "BroadcastHashJoin" in plan


def test_large_side_falls_back_to_hot_key_split(spark):
    facts = spark.createDataFrame([(i, 1 if i % 2 else i % 10) for i in range(2000)], "id bigint, k bigint")
    dims = spark.createDataFrame([(k, f"name{k}") for k in range(10)], "k bigint, name string")
    out = join_small_side(facts, dims, "k", "left", max_bytes=150)
    assert Counter(map(tuple, out.select("id", "k", "name").collect())) == Counter(
        map(tuple, facts.join(dims, "k", "left").select("id", "k", "name").collect())
    )


def test_subtract_keeping_copies(spark):
    from tillroll.operators.joins import subtract_keeping_copies

    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, "d")], "k bigint, v string")
    right = spark.createDataFrame([(2,), (None,), (5,)], "k bigint")
    got = Counter(map(tuple, subtract_keeping_copies(left, right, ["k"]).collect()))
    # Null equals null here, so the null rows go; every copy of 1 stays.
    assert got == Counter({(1, "a"): 2, (3, "d"): 1})


def test_many_bands(spark):
    df = spark.createDataFrame([(i, i * 7.3 - 50) for i in range(3000)] + [(-1, None)], "id bigint, p double")
    bands = spark.range(2500).select((F.col("id") * 5.0).alias("low"), (F.col("id") * 5.0 + 7).alias("high"))
    bands = bands.unionAll(spark.createDataFrame([(12_500.0, float("inf"))], "low double, high double"))
    got = Counter((r["id"], r["low"]) for r in band_join(df, "p", bands).collect())
    edges = [(5.0 * i, 5.0 * i + 7) for i in range(2500)] + [(12_500.0, float("inf"))]
    assert got == Counter((i, lo) for i in range(3000) for lo, hi in edges if lo <= i * 7.3 - 50 < hi)


def test_many_wide_bands_take_few_rows(spark, monkeypatch):
    from tillroll.operators import joins

    written = []
    own = joins.materialize
    monkeypatch.setattr(joins, "materialize", lambda *args: written.append(own(*args)) or written[-1])
    n = 1500
    bands = spark.range(n).select((F.col("id") * 1.0).alias("low"), (F.col("id") * 1.0 + n / 2).alias("high"))
    df = spark.createDataFrame([(i, i * 41.7 - 20) for i in range(60)], "id bigint, p double")
    got = Counter((r["id"], r["low"]) for r in band_join(df, "p", bands, max_bytes=1).collect())
    assert got == Counter((i, float(lo)) for i in range(60) for lo in range(n) if lo <= i * 41.7 - 20 < lo + n / 2)
    assert written[0].count() < 2 * n * math.log2(n)


def test_chain_with_a_manager_of_half_the_staff(spark):
    people = [(1, None), *((i, 1) for i in range(2, 500)), *((i, i // 2) for i in range(500, 1000))]
    df = spark.createDataFrame(people, "e bigint, m bigint")
    got = {r["e"]: (r["depth"], r["top_id"]) for r in chain_to_top(df, "e", "m", max_bytes=1).collect()}
    assert got == {e: (0 if m is None else 1 if m == 1 else 2, 1) for e, m in people}


def test_size_counts_wide_values(spark):
    assert size_in_bytes(spark.range(100)) == 100 * 24
    assert size_in_bytes(spark.range(10).select(F.repeat(F.lit("x"), 10_000).alias("t"))) > 100_000
    assert size_in_bytes(spark.range(10).select(F.array_repeat(F.lit(1), 10_000).alias("t"))) > 100_000
    assert size_in_bytes(spark.range(0)) == 0


def test_sample_with_replacement_edges(spark, scratch):
    from tillroll.operators.sampling import sample_exact_with_replacement

    def stored(rows, name):
        spark.createDataFrame(rows, "k bigint").repartition(2).write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    empty = stored([], "empty")
    assert sample_exact_with_replacement(empty, 10, 1).count() == 0
    # More draws than rows: every draw is one of the three rows, repeats allowed.
    small = stored([(1,), (2,), (3,)], "small")
    rows = [r["k"] for r in sample_exact_with_replacement(small, 300, 1).collect()]
    assert len(rows) == 300 and set(rows) <= {1, 2, 3}
    counts = Counter(rows)
    assert all(60 <= counts[k] <= 140 for k in (1, 2, 3))

"""Property tests: positions, running totals and rank statistics agree with plain Python on random tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators.ranking import order_statistics, running_total, sorted_positions

# Random small tables: a few groups (one may be null), small values with ties and nulls.
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _table(spark, rows):
    return spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id bigint, g string, v bigint")


def _groups(rows):
    out: dict = {}
    for i, (g, v) in enumerate(rows):
        out.setdefault(g, []).append((i, v))
    return out


@SETTINGS
@given(rows=ROWS)
def test_positions_and_running_totals(spark, rows):
    df = _table(spark, rows)
    pos = {r["id"]: r["row_num"] for r in sorted_positions(df, "g", [F.col("id").asc()]).collect()}
    run = {r["id"]: r["run"] for r in running_total(df, "g", [F.col("id").asc()], "v", "run").collect()}
    for members in _groups(rows).values():
        total = None
        for place, (i, v) in enumerate(sorted(members), start=1):
            assert pos[i] == place
            if v is not None:
                total = (total or 0) + v
            assert run[i] == total


@SETTINGS
@given(rows=ROWS)
def test_rank_statistics(spark, rows):
    df = _table(spark, rows)
    got = {
        r["id"]: r
        for r in order_statistics(df, "g", "v", descending=True, nulls_last=True, tiebreak="id").collect()
    }
    for members in _groups(rows).values():
        n = len(members)
        # Descending with nulls last: a null sorts after every value.
        key = [(-(v) if v is not None else math.inf) for _, v in members]
        for (i, v), k in zip(members, key):
            before = sum(1 for other in key if other < k)
            peers = sum(1 for other in key if other == k)
            r = got[i]
            assert r["rank"] == before + 1
            assert r["dense_rank"] == len({other for other in key if other < k}) + 1
            assert math.isclose(r["cume_dist"], (before + peers) / n)
            assert math.isclose(r["percent_rank"], before / (n - 1) if n > 1 else 0.0)
            ordered = sorted(members, key=lambda m: ((-(m[1]) if m[1] is not None else math.inf), m[0]))
            assert r["row_num"] == ordered.index((i, v)) + 1

"""Reports whose exact rows are not fixed (samples, random values, layouts, sketches) or that
return nested values, checked by invariants and by plain-Python versions of the same rule."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll.plans import order_joins, order_lines, orders, staff
from tillroll.sources.tables import read_table, table_path


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_partition_profile_accounts_for_every_line(spark, tables):
    prof = {r["partition_id"]: r["rows"] for r in order_lines.order_lines_partition_profile(spark, tables).collect()}
    items = read_table(spark, tables, "order_items")
    assert sorted(prof) == list(range(200))
    assert sum(prof.values()) == items.count()
    hottest = items.groupBy("product_id").count().agg(F.max("count")).first()[0]
    assert max(prof.values()) >= hottest


def test_sample_with_replacement_bounds(spark, tables):
    src = Counter(tuple(r) for r in read_table(spark, tables, "staff").select("emp_id", "emp_name", "dept", "salary").collect())
    n = sum(src.values())
    rows = [tuple(r) for r in staff.staff_sample_with_replacement(spark, tables).collect()]
    assert abs(len(rows) - 0.1 * n) <= 5 * math.sqrt(0.1 * n) + 5
    assert all(r in src for r in rows)
    again = [tuple(r) for r in staff.staff_sample_with_replacement(spark, tables).collect()]
    assert Counter(again) == Counter(rows)


def test_stratified_sample_bounds(spark, tables):
    s = read_table(spark, tables, "staff")
    sizes = {r["state"]: r["count"] for r in s.groupBy("state").count().collect()}
    rows = staff.staff_sample_by_state(spark, tables).collect()
    assert len({r["emp_id"] for r in rows}) == len(rows)
    got = Counter(r["state"] for r in rows)
    assert set(got) <= {"NY", "AZ", "CA"}
    for st in ("NY", "AZ", "CA"):
        m = sizes.get(st, 0)
        assert abs(got.get(st, 0) - 0.5 * m) <= 3 * math.sqrt(0.25 * m) + 3


def test_fixed_sample(spark, tables):
    src = Counter(tuple(r) for r in read_table(spark, tables, "retail_orders").collect())
    rows = Counter(tuple(r) for r in orders.orders_fixed_sample(spark, tables).collect())
    assert sum(rows.values()) == min(1000, sum(src.values()))
    assert all(c <= src[r] for r, c in rows.items())


def test_fixed_sample_with_replacement(spark, tables):
    src = Counter(tuple(r) for r in read_table(spark, tables, "retail_orders").collect())
    first = Counter(tuple(r) for r in orders.orders_sample_with_replacement(spark, tables).collect())
    assert sum(first.values()) == 1000
    assert all(r in src for r in first)
    again = Counter(tuple(r) for r in orders.orders_sample_with_replacement(spark, tables).collect())
    assert again == first


def test_random_columns(spark, tables):
    rows = staff.staff_random_columns(spark, tables).collect()
    n = len(rows)
    assert all(0.0 <= r["uniform"] < 1.0 for r in rows)
    assert abs(sum(r["uniform"] for r in rows) / n - 0.5) <= 4 / math.sqrt(12 * n)
    assert abs(sum(r["normal"] for r in rows) / n) <= 4 / math.sqrt(n)


def test_hashes_and_derived_columns(spark, tables):
    names = {r["emp_id"]: (r["emp_name"], r["salary"], r["age"]) for r in read_table(spark, tables, "staff").collect()}
    hashed = staff.staff_hashes(spark, tables)
    assert dict(hashed.dtypes)["name_age_hash"] == "int"
    for r in hashed.collect():
        name = names[r["emp_id"]][0]
        assert r["sha1"] == hashlib.sha1(name.encode("utf-8")).hexdigest()
        assert r["sha256"] == hashlib.sha256(name.encode("utf-8")).hexdigest()
    derived = staff.staff_derived_columns(spark, tables).collect()
    assert len({r["row_uid"] for r in derived}) == len(derived)
    for r in derived:
        name, salary, age = names[r["emp_id"]]
        assert r["salary_age"] == (None if salary is None or age is None else f"{salary}|{age}")
        assert r["name_len"] == len(name)


def test_subtotal_summary_exact_parts_and_quartiles(spark, tables):
    got = {r["column_name"]: r for r in order_lines.subtotal_summary(spark, tables).collect()}
    con = duckdb.connect()
    path = table_path(tables, "order_items")
    for c in ("quantity", "subtotal", "product_price"):
        vals = sorted(
            v[0]
            for v in con.execute(
                f"SELECT CAST({c} AS DOUBLE) FROM read_parquet('{path}') WHERE {c} IS NOT NULL AND NOT isnan({c})"
            ).fetchall()
        )
        r = got[c]
        n = len(vals)
        assert r["n"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        assert math.isclose(r["mean"], sum(vals) / n, rel_tol=1e-9)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo, hi = vals.index(r[name]), n - 1 - vals[::-1].index(r[name])
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_cogroup_against_plain_python(spark, tables):
    o = read_table(spark, tables, "retail_orders").collect()
    i = read_table(spark, tables, "order_items").collect()
    want: dict = {}
    for r in o:
        if r["order_id"] is not None:
            want.setdefault(r["order_id"], ([], []))[0].append(r["order_status"])
    for r in i:
        if r["order_id"] is not None:
            want.setdefault(r["order_id"], ([], []))[1].append(r["subtotal"])
    want = {
        k: (sorted(s, key=lambda x: (x is not None, x or "")), sorted(x for x in t if x is not None))
        for k, (s, t) in want.items()
    }
    got = {r["order_id"]: (r["statuses"], r["subtotals"]) for r in order_joins.order_item_cogroup(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert [x for x in got[k][1] if not math.isnan(x)] == [x for x in want[k][1] if not math.isnan(x)]


def test_collected_values_against_plain_python(spark, tables):
    rows = read_table(spark, tables, "staff").collect()
    want: dict = {}
    for r in rows:
        ages, mgrs = want.setdefault(r["dept"], ([], set()))
        if r["age"] is not None:
            ages.append(r["age"])
        if r["manager_id"] is not None:
            mgrs.add(r["manager_id"])
    want = {k: (sorted(a), sorted(m)) for k, (a, m) in want.items()}
    got = {r["dept"]: (r["ages"], r["manager_ids"]) for r in staff.dept_collected_values(spark, tables).collect()}
    assert got == want


def test_manager_chain_depth_against_walk(spark, tables):
    rows = read_table(spark, tables, "staff").collect()
    parent = {r["emp_id"]: r["manager_id"] for r in rows}
    want = {}
    for e in parent:
        seen, cur, depth = {e}, e, 0
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                depth, cur = None, None
                break
            seen.add(cur)
        want[e] = (depth, cur)
    got = {r["emp_id"]: (r["depth"], r["top_id"]) for r in staff.manager_chain_depth(spark, tables).collect()}
    assert got == want

"""Order-line export rules, team totals on odd reporting lines and sales edge cases, on rows made up for the tests."""

from __future__ import annotations

import functools
import os

from tillroll.operators.hierarchy import totals_below
from tillroll.plans import exports, sales
from tillroll.sources.exports import LINE_EXPORT_FIELDS, parse_line_export


def test_line_export_rules(spark):
    # Deliberately damaged export lines, made up for this test.
    lines = {
        "1,2,3,4,5.50,6.25": (1, 2, 3, 4, 5.5, 6.25, None),
        '"1"," 2 ","3","4","5.50","6.25"\r': (1, 2, 3, 4, 5.5, 6.25, None),
        "9223372036854775807,,3,,,": (2**63 - 1, None, 3, None, None, None, None),
        "1,2,3,-4,-.5,7.": (1, 2, 3, -4, -0.5, 7.0, None),
        "9223372036854775808,2,3,4,5,6": "item_id",
        "item_id,order_id,product_id,quantity,subtotal,product_price": "item_id",
        "1,-,3,4,5,6": "order_id",
        "1,2,,4,5,6": "product_id",
        "1,2,3,2147483648,5,6": "quantity",
        "1,2,3,4,1e3,6": "subtotal",
        "1,2,3,4,5,n/a": "product_price",
        "1,2,3,4,5," + "9" * 400: "product_price",
        "1,2,3,4,5": "field_count",
        "1,2,3,4,5,6,7": "field_count",
        "": "field_count",
    }
    parsed = parse_line_export(spark.createDataFrame([(line,) for line in [*lines, None]], "line string"))
    got = {row["line"]: tuple(row)[1:] for row in parsed.collect()}
    assert got.pop(None)[-1] == "field_count"
    assert {line: row if row[-1] is None else row[-1] for line, row in got.items()} == lines


def test_line_export_load_keeps_every_distinct_line(spark, data_root, scratch):
    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(os.path.join(data_root, folder, "order_items_csv.parquet"))
        loaded = exports.load_export(parse_line_export(lines), LINE_EXPORT_FIELDS, "test_lines", f"{scratch}/{folder}")
        valid = parse_line_export(lines).where("reason is null")
        assert loaded.count() == valid.drop("line", "reason").distinct().count()
        assert spark.table("test_lines_quarantine").count() + valid.select("line").distinct().count() == lines.distinct().count()


def _brute_force_totals(people):
    boss, pay, found = {e: m for e, m, _ in people}, {e: s for e, _, s in people}, {}
    for person in boss:
        at, seen = boss[person], set()
        while at in boss and at not in seen:
            seen.add(at)
            at = boss[at]
        for manager in seen - {person}:
            found.setdefault(manager, []).append(pay[person])
    return {m: (len(s), sum(x for x in s if x is not None) if any(x is not None for x in s) else None) for m, s in found.items()}


def test_totals_below_chains_cycles_and_absent_parents(spark):
    people = [(i, i - 1 if i > 1 else None, i) for i in range(1, 14)]  # a chain
    people += [(20, 21, 5), (21, 22, None), (22, 20, 7), (23, 20, 1), (24, 23, 2), (25, 24, None)]  # a cycle with a tail
    people += [(30, 30, 4), (31, 31, 4), (32, 31, None)]  # their own managers, one with a member
    people += [(40, 999, 8), (41, 40, None), (42, 40, 3)]  # an absent manager
    people += [(50, None, 9), (51, 50, None)]
    rows = totals_below(spark.createDataFrame(people, "e bigint, m bigint, s bigint"), "e", "m", "s").collect()
    assert {r["e"]: (r["members"], r["total"]) for r in rows} == _brute_force_totals(people)
    assert len(rows) == len({r["e"] for r in rows})


def test_totals_below_nobody(spark):
    assert totals_below(spark.createDataFrame([], "e bigint, m bigint, s bigint"), "e", "m", "s").count() == 0


def test_sales_fact_sets_lines_aside_with_a_reason(spark, scratch):
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, 2.0), (1, 1, 1, 1, 2.0), (2, None, 1, 1, 2.0), (3, 9, 9, 1, 2.0), (4, 2, 9, 1, 2.0), (5, 2, 1, None, None)],
        "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal float",
    )
    orders = spark.createDataFrame(
        [(1, " 2021-13-40", None, " closed "), (1, " 2021-13-40", None, " closed "), (2, "soon", 7, " ")],
        "order_id bigint, order_date string, customer_id bigint, order_status string",
    )
    products = spark.createDataFrame([(1, None)], "product_id bigint, category_id int")
    sales.write_sales_fact(lines.limit(0), orders, products, "test_fact", f"{scratch}/1")
    assert spark.table("test_fact").isEmpty() and spark.table("test_fact_quarantine").isEmpty()
    fact = sales.write_sales_fact(lines, orders, products, "test_fact", f"{scratch}/2")
    got = {tuple(r) for r in fact.select("item_id", "order_month", "customer_id", "order_status").collect()}
    assert got == {(1, "2021-13", None, "CLOSED"), (5, None, 7, None)}
    reasons = {r["item_id"]: r["reason"] for r in spark.table("test_fact_quarantine").collect()}
    assert reasons == {2: "no_order", 3: "no_order", 4: "no_product"}


def test_rollup_of_nothing_has_a_grand_total(spark, scratch):
    spark.createDataFrame([], "order_id bigint, order_date string").write.parquet(f"{scratch}/retail_orders.parquet")
    spark.createDataFrame([], "item_id bigint, order_id bigint, product_id bigint, subtotal float").write.parquet(
        f"{scratch}/order_items.parquet"
    )
    spark.createDataFrame([], "product_id bigint, category_id int").write.parquet(f"{scratch}/products.parquet")
    assert [tuple(r) for r in sales.category_sales_rollup(spark, scratch).collect()] == [("all", None, None, 0, None)]


def _sales_tables(spark, folder):
    """Made-up orders and lines, some of them twice."""
    orders = spark.range(1200).selectExpr("id order_id", "concat('2014-0', 1 + id % 7, '-03 00:00:00') order_date", "id % 90 customer_id", "'CLOSED' order_status")
    lines = spark.range(4000).selectExpr("id item_id", "id % 1300 order_id", "id % 40 product_id", "1 quantity", "float(id % 97) subtotal", "float(1) product_price")
    products = spark.range(35).selectExpr("id product_id", "int(id % 6) category_id")
    orders.unionAll(orders.where("order_id < 50")).write.parquet(f"{folder}/retail_orders.parquet")
    lines.unionAll(lines.where("item_id < 99")).write.parquet(f"{folder}/order_items.parquet")
    products.write.parquet(f"{folder}/products.parquet")


def _written_by(monkeypatch, report, spark, folder, label):
    """The table that a report writes under ``label``, as planned, and the report's rows."""
    planned, write = {}, sales.materialize
    monkeypatch.setattr(sales, "materialize", lambda df, name: planned.setdefault(name, df) and write(df, name))
    rows = sorted(map(repr, report(spark, folder).collect()))
    monkeypatch.setattr(sales, "materialize", write)
    return planned[label]._jdf.queryExecution().executedPlan().toString(), rows


def test_category_rollup_deals_orders_to_more_tasks_as_rows_grow(spark, scratch, monkeypatch):
    _sales_tables(spark, scratch)
    _, expected = _written_by(monkeypatch, sales.category_sales_rollup, spark, scratch, "month-categories")
    monkeypatch.setattr(sales, "TASK_ROWS", 100, raising=False)
    plan, rows = _written_by(monkeypatch, sales.category_sales_rollup, spark, scratch, "month-categories")
    assert plan.count("hashpartitioning(order_id") == 2 and ", 54), REPARTITION_BY_NUM" in plan
    assert rows == expected
    # Products too large to copy deal the lines by product; orders are then dealt again, to as many tasks.
    monkeypatch.setattr(sales, "join_small_side", functools.partial(sales.join_small_side, max_bytes=0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan, rows = _written_by(monkeypatch, sales.category_sales_rollup, spark, scratch, "month-categories")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index(", 54), REPARTITION_BY_NUM") < plan.index("Union")
    assert rows == expected


def test_customer_scores_deal_orders_to_more_tasks_as_rows_grow(spark, scratch, monkeypatch):
    _sales_tables(spark, scratch)
    _, expected = _written_by(monkeypatch, sales.customer_rfm_scores, spark, scratch, "customer-sales")
    monkeypatch.setattr(sales, "TASK_ROWS", 100, raising=False)
    plan, rows = _written_by(monkeypatch, sales.customer_rfm_scores, spark, scratch, "customer-sales")
    assert plan.count("hashpartitioning(order_id") == 2 and ", 54), REPARTITION_BY_NUM" in plan
    assert rows == expected

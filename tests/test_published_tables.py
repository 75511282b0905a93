"""Loads under one name: a rerun replaces the table and its quarantine, and earlier results stay readable."""

from __future__ import annotations

import pytest

from tillroll.plans import exports, order_lines
from tillroll.sources.exports import ORDER_EXPORT_FIELDS, parse_order_export
from tillroll.sources.published import point_table


def _load(spark, lines, path):
    parsed = parse_order_export(spark.createDataFrame([(x,) for x in lines], "line string"))
    return exports.load_export(parsed, ORDER_EXPORT_FIELDS, "test_orders", path)


def test_a_second_load_replaces_both_tables(spark, scratch):
    before = spark.catalog.listTables()
    first = _load(spark, ["1,d,2,x", "1,d,2,x", "bad", "bad"], f"{scratch}/1")
    assert [tuple(r) for r in first.collect()] == [(1, "d", 2, "X")]
    assert [tuple(r) for r in spark.table("test_orders_quarantine").collect()] == [("bad", "field_count")]
    second = _load(spark, ["3,d,2,x", "4,d,2,x"], f"{scratch}/2")
    assert {r.order_id for r in second.collect()} == {r.order_id for r in spark.table("test_orders").collect()} == {3, 4}
    assert spark.table("test_orders_quarantine").isEmpty()
    # The first result still reads its own files, and the catalog has one table and one quarantine more.
    assert first.count() == 1
    new = {t.name for t in spark.catalog.listTables()} - {t.name for t in before}
    assert new <= {"test_orders", "test_orders_quarantine"}
    assert _load(spark, [], f"{scratch}/3").isEmpty()


def test_registered_load_run_twice(spark, tables_dir):
    once = exports.orders_csv_load(spark, tables_dir)
    rows = once.count()
    exports.orders_csv_load(spark, tables_dir)
    assert spark.table("orders_export").count() == rows == once.count()


def test_other_tables_are_not_replaced(spark, scratch):
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("test_taken")
    with pytest.raises(ValueError, match="test_taken"):
        point_table(spark, "test_taken", scratch, spark.table("test_taken").schema)
    assert spark.table("test_taken").count() == 1


def test_smallest_quantity_is_no_error(spark, scratch):
    rows = spark.createDataFrame([(1, -(2**31), 1.0), (2, -3, None)], "item_id bigint, quantity int, subtotal float")
    rows.write.parquet(f"{scratch}/order_items.parquet")
    got = {r.item_id: (r.abs_qty, r.sign_qty) for r in order_lines.line_math(spark, scratch).collect()}
    assert got == {1: (None, -1), 2: (3, -1)}

"""Reports over small made-up tables: months no calendar has, years seen only without a status, empty tables."""

from __future__ import annotations

import logging

from tillroll.plans import exports, order_lines, orders, staff
from tillroll.streaming.jobs import monthly_revenue

ORDERS = "order_id bigint, order_date string, customer_id bigint, order_status string"


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_odd_months_and_years(spark, scratch):
    rows = [(1, "2021-11-05", 1, "closed"), (2, "2021-13-05", 1, "CLOSED"), (3, "2022-00-05", 1, None), (4, "2023-02-01", None, None)]
    _save(spark, scratch, "retail_orders", rows, ORDERS)
    got = {(r.activity_month, r.months_since) for r in orders.monthly_customer_cohorts(spark, scratch).collect()}
    assert got == {("2021-11", 0), ("2021-13", 2), ("2022-00", 1)}
    grid = {(r.order_status, r.year): r.orders for r in orders.status_year_grid(spark, scratch).collect()}
    assert grid == {("CLOSED", "2021"): 2, ("CLOSED", "2022"): 0, ("CLOSED", "2023"): 0}
    revenue = spark.createDataFrame([(i, 10.0) for i in range(1, 5)], "order_id bigint, order_revenue double")
    months = monthly_revenue(spark.read.parquet(f"{scratch}/retail_orders.parquet"), revenue).collect()
    assert {r.month: r.revenue for r in months} == {"2021-11": 10.0, "2021-13": 10.0, "2022-00": 10.0, "2023-02": 10.0}


def test_total_rows_of_empty_tables(spark, scratch):
    _save(spark, scratch, "staff", [], "emp_id bigint, state string, salary bigint")
    _save(spark, scratch, "order_items", [], "product_id bigint, quantity int, subtotal float")
    assert [tuple(r) for r in staff.salary_skewness_by_state(spark, scratch).collect()] == [("*ALL*", None)]
    assert [tuple(r) for r in order_lines.quantity_subtotal_correlation(spark, scratch).collect()] == [(None, 0, None, None, None)]


def test_customers_are_read_back_from_both_files(spark, scratch):
    rows = [(1, "2021-07-05", 7, "x"), (2, "2021-08-05", 8, "x"), (3, "2021-08-06", 8, "x"), (4, "2021-09-05", 9, "x")]
    _save(spark, scratch, "retail_orders", rows, ORDERS)
    assert sorted(r.customer_id for r in exports.july_august_customers_export(spark, scratch).collect()) == [7, 8]

"""Physical-plan properties the reports rely on at scale: pushed filters, pruned columns,
top-k without a full sort, chosen join strategies and skew-proof positions."""

from __future__ import annotations

from tillroll.plans import order_joins, order_lines, orders, products, staff


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, tables_dir):
    plan = _plan(orders.orders_id_range(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(order_id), GreaterThanOrEqual(order_id,10), LessThanOrEqual(order_id,20)]" in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(order_lines.product_revenue(spark, tables_dir))
    assert "ReadSchema: struct<product_id:bigint,subtotal:float>" in plan
    plan = _plan(staff.salary_total_by_dept(spark, tables_dir))
    assert "ReadSchema: struct<dept:string,salary:bigint>" in plan


def test_top_k_runs_without_full_sort(spark, tables_dir):
    assert "TakeOrderedAndProject" in _plan(products.top_priced_products(spark, tables_dir))
    assert "TakeOrderedAndProject" in _plan(orders.orders_sorted_by_customer(spark, tables_dir))
    assert "TakeOrderedAndProject" in _plan(orders.orders_fixed_sample(spark, tables_dir))
    plan = _plan(products.top_priced_per_category(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_join_strategies_follow_hints(spark, tables_dir):
    plan = _plan(order_joins.order_line_join_strategies(spark, tables_dir))
    assert "SortMergeJoin" in plan and "ShuffledHashJoin" in plan and "BroadcastHashJoin" in plan


def test_small_product_side_is_copied(spark, tables_dir):
    plan = _plan(order_lines.product_lines_broadcast_join(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_positions_come_from_the_written_range_partitioned_rows(spark, tables_dir):
    plan = _plan(staff.salary_rank_by_dept(spark, tables_dir))
    assert "tillroll/positions-" in plan and "tillroll/position-runs-" in plan
    assert "tillroll/group-value-stats-" in plan


def test_aggregations_combine_before_shuffling(spark, tables_dir):
    plan = _plan(order_lines.order_revenue_and_lines(spark, tables_dir))
    assert "partial_sum" in plan and "partial_count" in plan


def test_bucketed_tables_join_without_shuffle(spark, tables_dir):
    # Keep the planner from copying either side so the bucketed join itself is visible.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(order_joins.order_lines_bucketed_join(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan

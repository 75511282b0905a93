"""Reports joining orders to their lines.

Orders and lines join on ``order_id``; a null id never matches. Both sides can hold
repeated rows, which multiply in a join exactly as SQL does. Where a report needs
only per-order totals, lines are aggregated per order before the join so the join
input shrinks to one row per order.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import order_month, status_key
from tillroll.operators.joins import cogroup_lists, join_small_side, presence_flag, size_in_bytes
from tillroll.operators.ranking import running_total
from tillroll.sources import sinks
from tillroll.sources.tables import fresh_output_dir, read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_orders")


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_items")


def order_customer_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (order row, line row) pair with equal non-null order id: order, item, customer, subtotal."""
    orders = _orders(spark, tables_dir).select("order_id", "customer_id").where(F.col("order_id").isNotNull())
    lines = _items(spark, tables_dir).select("order_id", "item_id", "subtotal").where(F.col("order_id").isNotNull())
    return orders.join(lines, "order_id").select("order_id", "item_id", "customer_id", "subtotal")


ORDER_CUSTOMER_SUBTOTALS_SQL = """
SELECT o.order_id, i.item_id, o.customer_id, i.subtotal
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
"""


def order_item_join_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the inner and full outer join of orders and lines, and of each unmatched side.

    Counts come from per-key row counts on each side (m order rows, n line rows): a key
    contributes m*n inner rows, or m resp. n unmatched rows when the other side lacks
    it. No pair is materialised, so a hot key costs one row, not m*n.
    """
    o = _orders(spark, tables_dir).groupBy("order_id").agg(F.count(F.lit(1)).alias("m"))
    i = _items(spark, tables_dir).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    # A null key never matches, so a side's null group stays unmatched in the full join.
    o = o.select(F.col("order_id").alias("ok"), "m")
    i = i.select(F.col("order_id").alias("ik"), "n")
    both = o.join(i, o["ok"] == i["ik"], "full")
    m = F.coalesce(F.col("m"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    matched = F.col("ok").isNotNull() & F.col("ik").isNotNull()
    inner = F.sum(F.when(matched, m * n).otherwise(0))
    orders_alone = F.sum(F.when(F.col("ik").isNull() & (F.col("m").isNotNull()), m).otherwise(0))
    lines_alone = F.sum(F.when(F.col("ok").isNull() & (F.col("n").isNotNull()), n).otherwise(0))
    return both.agg(
        inner.cast("bigint").alias("inner_rows"),
        (inner + orders_alone + lines_alone).cast("bigint").alias("full_rows"),
        orders_alone.cast("bigint").alias("orders_without_lines"),
        lines_alone.cast("bigint").alias("lines_without_order"),
    )


ORDER_ITEM_JOIN_COUNTS_SQL = """
WITH f AS (SELECT o.order_id AS ok, i.order_id AS ik FROM retail_orders o FULL JOIN order_items i ON o.order_id = i.order_id)
SELECT count(*) FILTER (WHERE ok IS NOT NULL AND ik IS NOT NULL) AS inner_rows, count(*) AS full_rows,
       (SELECT count(*) FROM retail_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)) AS orders_without_lines,
       (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE i.order_id = o.order_id)) AS lines_without_order
FROM f
"""


def order_item_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order id on either side: the sorted statuses of its order rows and subtotals of its lines."""
    return cogroup_lists(
        _orders(spark, tables_dir),
        _items(spark, tables_dir),
        "order_id",
        "order_status",
        "subtotal",
        "statuses",
        "subtotals",
    )


def orders_semi_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with ``has_lines``: true rows are the semi join, false rows the anti join."""
    return presence_flag(
        _orders(spark, tables_dir).select("order_id"), _items(spark, tables_dir), "order_id", "has_lines"
    )


ORDERS_SEMI_ANTI_SQL = """
SELECT order_id, EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id) AS has_lines FROM retail_orders o
"""


def orders_items_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer and lines per status, both fed by one persisted order-line join.

    Lines are combined per order, joined to the deduplicated orders once, kept in memory
    and on disk (one row per order) for the two reports, and released once both reports
    have been written. Because the persisted data must be released within the call, the
    reports are materialised as a small result table before returning.
    """
    orders = _orders(spark, tables_dir).dropDuplicates(["order_id"]).select("order_id", "customer_id", "order_status")
    lines = _items(spark, tables_dir).where(F.col("order_id").isNotNull()).groupBy("order_id")
    lines = lines.agg(F.sum(F.col("subtotal").cast("double")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    joined = orders.join(lines, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_customer = (
            joined.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("revenue").alias("value"))
            .select(F.lit("customer").alias("report"), F.col("customer_id").cast("string").alias("group_key"), "value")
        )
        by_status = (
            joined.groupBy(status_key("order_status").alias("group_key"))
            .agg(F.sum("lines").cast("double").alias("value"))
            .select(F.lit("status").alias("report"), "group_key", "value")
        )
        out = fresh_output_dir(spark, "orders-items-reuse")
        by_customer.unionByName(by_status).write.parquet(out)
    finally:
        joined.unpersist()
    return spark.read.parquet(out)


ORDERS_ITEMS_REUSE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status FROM retail_orders),
j AS (SELECT o.customer_id, o.order_status, i.subtotal FROM o JOIN order_items i ON i.order_id = o.order_id)
SELECT 'customer' AS report, CAST(customer_id AS VARCHAR) AS group_key, sum(CAST(subtotal AS DOUBLE)) AS value
FROM j WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'status', upper(trim(order_status)), CAST(count(*) AS DOUBLE) FROM j GROUP BY upper(trim(order_status))
"""


def sql_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed orders and their line revenue per customer, written in SQL over registered views.

    Orders are registered as a session view and as a global view, lines as a session
    view; the report reads orders through the global view. Line revenue is aggregated per
    order before the join, which gives the same sums as joining every line. The query is
    analysed while the views exist, so they can be dropped before the result is used.
    """
    tag = uuid.uuid4().hex[:12]
    orders_view, items_view, global_view = f"orders_{tag}", f"items_{tag}", f"orders_g_{tag}"
    _orders(spark, tables_dir).createOrReplaceTempView(orders_view)
    _orders(spark, tables_dir).createOrReplaceGlobalTempView(global_view)
    _items(spark, tables_dir).createOrReplaceTempView(items_view)
    try:
        report = spark.sql(
            f"""
            WITH closed AS (
              SELECT order_id, customer_id FROM global_temp.{global_view}
              WHERE upper(trim(order_status)) = 'CLOSED' AND customer_id IS NOT NULL
            ),
            order_revenue AS (
              SELECT order_id, sum(CAST(subtotal AS DOUBLE)) AS revenue, count(subtotal) AS priced
              FROM {items_view} WHERE order_id IN (SELECT order_id FROM closed) GROUP BY order_id
            )
            SELECT c.customer_id, count(*) AS closed_orders,
                   CASE WHEN sum(r.priced) > 0 THEN sum(r.revenue) END AS revenue
            FROM closed c LEFT JOIN order_revenue r ON r.order_id = c.order_id
            GROUP BY c.customer_id
            """
        )
    finally:
        spark.catalog.dropTempView(orders_view)
        spark.catalog.dropTempView(items_view)
        spark.catalog.dropGlobalTempView(global_view)
    return report


SQL_CUSTOMER_REPORT_SQL = """
WITH c AS (SELECT order_id, customer_id FROM retail_orders WHERE upper(trim(order_status)) = 'CLOSED' AND customer_id IS NOT NULL),
n AS (SELECT customer_id, count(*) AS closed_orders FROM c GROUP BY customer_id),
r AS (SELECT c.customer_id, sum(CAST(i.subtotal AS DOUBLE)) AS revenue FROM c JOIN order_items i ON i.order_id = c.order_id GROUP BY c.customer_id)
SELECT n.customer_id, n.closed_orders, r.revenue FROM n LEFT JOIN r USING (customer_id)
"""


def order_line_join_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the order-to-line join under each physical join strategy, and of the right join.

    The inner join is planned as a sort-merge join, as a shuffled hash join and, when
    the order side is proven small, as a broadcast join; all must give the same rows.
    The right outer join keeps every line, with null order columns for lines whose
    order is missing or whose order id is null.
    """
    orders = _orders(spark, tables_dir).select("order_id", "customer_id").where(F.col("order_id").isNotNull())
    lines = _items(spark, tables_dir).select("order_id", "item_id")
    keyed = lines.where(F.col("order_id").isNotNull())
    variants = {
        "sort_merge": orders.join(keyed.hint("merge"), "order_id"),
        "shuffle_hash": keyed.join(orders.hint("shuffle_hash"), "order_id"),
        "broadcast_checked": join_small_side(keyed, orders, "order_id"),
        # Lines without an order id match nothing; kept out of the join, they don't meet in one task.
        "right_outer": orders.join(keyed, "order_id", "right").unionByName(lines.where(F.col("order_id").isNull()), allowMissingColumns=True),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(k).alias("strategy"), "rows") for k, df in variants.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


ORDER_LINE_JOIN_STRATEGIES_SQL = """
WITH j AS (SELECT count(*) AS n FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id)
SELECT 'sort_merge' AS strategy, n AS rows FROM j
UNION ALL SELECT 'shuffle_hash', n FROM j
UNION ALL SELECT 'broadcast_checked', n FROM j
UNION ALL SELECT 'right_outer', count(*) FROM retail_orders o RIGHT JOIN order_items i ON o.order_id = i.order_id
"""


def customer_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known customer's distinct orders in id order, with the order's line revenue and
    the customer's running revenue up to and including it.

    Line revenue is aggregated per order before it meets the orders; the running sum is
    computed without a per-customer window, so the busiest account is spread over tasks.
    """
    o = (
        _orders(spark, tables_dir)
        .dropDuplicates(["order_id"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id")
    )
    revenue = (
        _items(spark, tables_dir)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.col("subtotal").cast("double")).alias("order_revenue"))
    )
    with_revenue = o.join(revenue, "order_id", "left").select("customer_id", "order_id", "order_revenue")
    return running_total(with_revenue, "customer_id", [F.col("order_id").asc()], "order_revenue", "running_revenue")


CUSTOMER_RUNNING_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id FROM retail_orders WHERE customer_id IS NOT NULL),
r AS (SELECT order_id, sum(CAST(subtotal AS DOUBLE)) AS order_revenue FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT o.customer_id, o.order_id, r.order_revenue FROM o LEFT JOIN r USING (order_id))
SELECT customer_id, order_id, order_revenue,
       sum(order_revenue) OVER (PARTITION BY customer_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM j
"""


def order_lines_bucketed_join(spark: SparkSession, tables_dir: str, bucket_bytes: int = 128 << 20) -> DataFrame:
    """Order lines matched to their order's customer through tables bucketed on order id.

    Orders and lines are each saved once as catalog tables bucketed and sorted on
    ``order_id`` in the same number of buckets; every later join on ``order_id`` reads
    matching buckets side by side, without shuffling either table. There are as many
    buckets as keep the lines of one near ``bucket_bytes``. The result has the
    rows of the plain inner join: order id, item id, customer id and subtotal.
    """
    tag = uuid.uuid4().hex[:12]
    orders_table, lines_table = f"orders_by_order_{tag}", f"lines_by_order_{tag}"
    orders = _orders(spark, tables_dir).select("order_id", "customer_id").where(F.col("order_id").isNotNull())
    lines = _items(spark, tables_dir).select("order_id", "item_id", "subtotal").where(F.col("order_id").isNotNull())
    buckets = 1 + size_in_bytes(lines) // bucket_bytes
    sinks.save_bucketed(orders, orders_table, fresh_output_dir(spark, "orders-by-order"), "order_id", buckets)
    sinks.save_bucketed(lines, lines_table, fresh_output_dir(spark, "lines-by-order"), "order_id", buckets)
    joined = spark.table(orders_table).join(spark.table(lines_table), "order_id")
    return joined.select("order_id", "item_id", "customer_id", "subtotal")


ORDER_LINES_BUCKETED_JOIN_SQL = ORDER_CUSTOMER_SUBTOTALS_SQL


def category_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known customers buying in each product category, with their order lines.

    Lines meet the product table through a size-checked copy, are reduced to distinct
    (order, category) pairs, then meet the orders; the busiest product and account are
    combined in each task before any shuffle. Lines of missing products or orders, and
    null categories or customers, are left out.
    """
    products = read_table(spark, tables_dir, "products").where(F.col("category_id").isNotNull()).select(
        "product_id", "category_id"
    )
    lines = _items(spark, tables_dir).where(F.col("order_id").isNotNull()).select("order_id", "product_id")
    per_order = (
        join_small_side(lines, products, "product_id", "inner")
        .groupBy("order_id", "category_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    orders = _orders(spark, tables_dir).where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    # Repeated order rows would multiply lines; one row per (order, customer) keeps each line once.
    orders = orders.distinct()
    bought = per_order.join(orders, "order_id")
    # Per (category, customer) first: customers are then a plain count, not a distinct one.
    per_customer = bought.groupBy("category_id", "customer_id").agg(F.sum("_lines").alias("_lines"))
    return per_customer.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_lines").alias("lines")
    )


CATEGORY_CUSTOMER_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM retail_orders WHERE customer_id IS NOT NULL)
SELECT p.category_id, count(DISTINCT o.customer_id) AS customers, count(*) AS lines
FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN o ON o.order_id = i.order_id
WHERE p.category_id IS NOT NULL
GROUP BY p.category_id
"""


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known customer: distinct orders, line revenue, first and last order month and active months.

    Orders are deduplicated on id and line revenue is aggregated per order before the
    two meet, so the join carries one row per order; the per-customer step is a partial
    aggregation, which combines the busiest account in every task before the shuffle.
    """
    o = (
        _orders(spark, tables_dir)
        .dropDuplicates(["order_id"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", order_month("order_date").alias("month"))
    )
    revenue = (
        _items(spark, tables_dir)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.col("subtotal").cast("double")).alias("order_revenue"))
    )
    joined = o.join(revenue, "order_id", "left")
    # Per (customer, month) first: active months are then a plain count, not a distinct one.
    per_month = joined.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("order_revenue").alias("_revenue")
    )
    return per_month.groupBy("customer_id").agg(
        F.sum("_orders").alias("orders"),
        F.sum("_revenue").alias("revenue"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("month").alias("active_months"),
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = r"""
WITH o AS (
  SELECT DISTINCT customer_id, order_id,
         CASE WHEN regexp_matches(trim(order_date), '^\d{4}-\d{2}') THEN substr(trim(order_date), 1, 7) END AS month
  FROM retail_orders WHERE customer_id IS NOT NULL
), r AS (SELECT order_id, sum(CAST(subtotal AS DOUBLE)) AS order_revenue FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.customer_id, count(*) AS orders, sum(r.order_revenue) AS revenue, min(o.month) AS first_month,
       max(o.month) AS last_month, count(DISTINCT o.month) AS active_months
FROM o LEFT JOIN r USING (order_id) GROUP BY o.customer_id
"""

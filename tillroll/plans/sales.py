"""Sales reports across orders, lines and products: the fact table, roll-ups, customer scores and price histories.

Repeated rows of an order or of a line are copies and count once. Amounts are added as
whole cents, so totals are exact whatever the order in which tasks deliver them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import order_day, order_month, status_key
from tillroll.operators.joins import join_small_side
from tillroll.operators.pairs import pairs_in_lists
from tillroll.operators.ranking import running_first_last, running_total, top_n_per_group
from tillroll.sources import sinks
from tillroll.sources.published import point_table
from tillroll.sources.tables import fresh_output_dir, materialize, read_table

FACT_COLUMNS = [
    "item_id", "order_id", "product_id", "order_month", "customer_id", "order_status", "category_id", "quantity", "subtotal",
]


# Orders and lines are dealt to so many tasks that each gets about this many rows at most.
TASK_ROWS = 1_000_000


def _orders_and_lines(spark: SparkSession, tables_dir: str, *columns: Column | str) -> tuple[DataFrame, DataFrame, int]:
    """Distinct orders, distinct lines that name an order with ``columns``, and the number of tasks they are dealt to.

    Both are dealt by order: removing copies, joining and adding up orders need no further
    shuffle. What a task holds in memory for all of these is bounded, as tasks grow in number with the rows.
    """
    orders, lines = (read_table(spark, tables_dir, name) for name in ("retail_orders", "order_items"))
    rows = orders.count() + lines.count()  # from the files' metadata
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    lines = lines.where(F.col("order_id").isNotNull()).select("order_id", "item_id", *columns)
    orders = orders.repartition(tasks, "order_id").dropDuplicates(["order_id"])
    return orders, lines.repartition(tasks, "order_id").dropDuplicates(["order_id", "item_id"]), tasks


def _cents(amount: str) -> Column:
    """An amount in whole cents, halves away from zero; null for null, NaN and infinite amounts."""
    value = F.col(amount).cast("double")
    usable = ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(usable, F.round(value * 100)).cast("decimal(28,0)")


def _known_price() -> Column:
    return F.when(~F.isnan("product_price"), F.col("product_price"))


def write_sales_fact(lines: DataFrame, orders: DataFrame, products: DataFrame, name: str, path: str) -> DataFrame:
    """The table ``name`` of lines with their order and product, by month; ``<name>_quarantine`` has those lacking either.

    Both are written to new folders under ``path``; the names then point there, so a rerun
    replaces both tables. A reason is ``no_order`` or ``no_product``; a line that lacks both has the first.
    """
    lines = lines.dropDuplicates(["item_id"])
    orders = orders.dropDuplicates(["order_id"]).select(
        "order_id",
        "customer_id",
        F.when(status_key("order_status") != "", status_key("order_status")).alias("order_status"),
        order_month("order_date").alias("order_month"),
        F.lit(True).alias("_order"),
    )
    products = products.select("product_id", "category_id", F.lit(True).alias("_product"))
    # Lines without an order id match nothing; kept out of the join, they don't meet in one task.
    named = lines.where(F.col("order_id").isNotNull()).join(orders, "order_id", "left")
    placed = named.unionByName(lines.where(F.col("order_id").isNull()), allowMissingColumns=True)
    reason = F.when(F.col("_order").isNull(), "no_order").when(F.col("_product").isNull(), "no_product")
    placed = join_small_side(placed, products, "product_id", "left").withColumn("reason", reason)
    placed = materialize(placed.drop("_order", "_product"), "sales-lines")

    accepted = placed.where(F.col("reason").isNull()).select(*FACT_COLUMNS)
    # Gathers a month's rows into few files, and splits a large month over several tasks.
    sinks.write_partitioned_parquet(accepted.hint("rebalance", "order_month"), f"{path}/fact", ["order_month"])
    rejected = placed.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")
    rejected.write.parquet(f"{path}/quarantine")
    point_table(lines.sparkSession, f"{name}_quarantine", f"{path}/quarantine", rejected.schema)
    return point_table(lines.sparkSession, name, f"{path}/fact", accepted.schema)


def sales_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``sales_fact`` by month: every line with its order and product; lines lacking either are set aside."""
    tables = [read_table(spark, tables_dir, name) for name in ("order_items", "retail_orders", "products")]
    return write_sales_fact(*tables, "sales_fact", fresh_output_dir(spark, "sales-fact")).select(*FACT_COLUMNS)


SALES_FACT_LOAD_SQL = r"""
WITH i AS (SELECT DISTINCT ON (item_id) * FROM order_items), o AS (SELECT DISTINCT ON (order_id) * FROM retail_orders)
SELECT i.item_id, i.order_id, i.product_id,
       CASE WHEN regexp_matches(trim(o.order_date), '^\d{4}-\d{2}') THEN substr(trim(o.order_date), 1, 7) END AS order_month,
       o.customer_id, nullif(upper(trim(o.order_status)), '') AS order_status, p.category_id, i.quantity, i.subtotal
FROM i JOIN o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.product_id
"""


def category_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per month and category, with a subtotal for each month and a grand total.

    An order that spans categories counts once in its month. All three levels come from
    one small table of months and categories.
    """
    orders, lines, tasks = _orders_and_lines(spark, tables_dir, "product_id", _cents("subtotal").alias("cents"))
    orders = orders.select("order_id", order_month("order_date").alias("order_month"))
    lines = lines.join(orders.where(F.col("order_month").isNotNull()), "order_id")
    products = read_table(spark, tables_dir, "products").select("product_id", "category_id")
    lines = join_small_side(lines, products, "product_id", "left")
    # Products too large to copy deal the lines by product. Otherwise they are still dealt by order, and Spark leaves this out.
    lines = lines.repartition(tasks, "order_id")
    # One row for each category of an order; the order itself is counted on the lowest of them.
    baskets = lines.groupBy("order_id", "order_month", "category_id").agg(F.sum("cents").alias("cents"))
    counted = baskets.withColumn("position", F.row_number().over(Window.partitionBy("order_id").orderBy("category_id")))
    cells = counted.groupBy("order_month", "category_id").agg(
        F.count(F.lit(1)).alias("in_category"),
        F.count_if(F.col("position") == 1).alias("in_month"),
        F.sum("cents").cast("decimal(38,0)").alias("cents"),
    )
    cells = materialize(cells, "month-categories")

    def level(name: str, rows: DataFrame) -> DataFrame:
        revenue = (F.col("cents").cast("double") / 100).alias("revenue")
        month = F.col("order_month") if "order_month" in rows.columns else F.lit(None).cast("string")
        category = F.col("category_id") if "category_id" in rows.columns else F.lit(None).cast("int")
        return rows.select(F.lit(name).alias("level"), month.alias("order_month"), category.alias("category_id"), "orders", revenue)

    totals = [F.coalesce(F.sum("in_month"), F.lit(0)).alias("orders"), F.sum("cents").alias("cents")]
    by_month = cells.groupBy("order_month").agg(*totals)
    by_category = cells.withColumnRenamed("in_category", "orders")
    return level("category", by_category).unionByName(level("month", by_month)).unionByName(level("all", cells.agg(*totals)))


_CENTS_SQL = "CASE WHEN isfinite(i.subtotal) THEN CAST(round(CAST(i.subtotal AS DOUBLE) * 100) AS BIGINT) END"

CATEGORY_SALES_ROLLUP_SQL = rf"""
WITH i AS (SELECT DISTINCT ON (item_id) * FROM order_items), o AS (SELECT DISTINCT ON (order_id) * FROM retail_orders),
l AS (SELECT o.order_id, substr(trim(o.order_date), 1, 7) AS order_month, p.category_id, {_CENTS_SQL} AS cents
      FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN products p ON i.product_id = p.product_id
      WHERE regexp_matches(trim(o.order_date), '^\d{{4}}-\d{{2}}'))
SELECT 'category' AS level, order_month, category_id, count(DISTINCT order_id) AS orders, CAST(sum(cents) AS DOUBLE) / 100 AS revenue
FROM l GROUP BY order_month, category_id
UNION ALL SELECT 'month', order_month, NULL, count(DISTINCT order_id), CAST(sum(cents) AS DOUBLE) / 100 FROM l GROUP BY order_month
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT order_id), CAST(sum(cents) AS DOUBLE) / 100 FROM l
"""


def score_by_share_below(df: DataFrame, value: str, name: str, rows: int, levels: int = 5) -> DataFrame:
    """Adds ``name``: 1 to ``levels`` by the share of all ``rows`` with a strictly smaller ``value``; ties score alike.

    Counts of the distinct values are added up over range-partitioned tasks, so a value
    that is nearly unique needs no task that holds them all.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_peers")).withColumn("_all", F.lit(0))
    counts = running_total(counts, "_all", [F.col(value).asc()], "_peers", "_up_to")
    score = F.expr(f"1 + ({levels} * (_up_to - _peers)) div {max(rows, 1)}").cast("int")
    return join_small_side(df, materialize(counts.select(value, score.alias(name)), "scores"), value)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's latest order day, orders and revenue, each scored from 1 to 5 against all customers."""
    orders, lines, _ = _orders_and_lines(spark, tables_dir, _cents("subtotal").alias("cents"))
    orders = orders.select("order_id", "customer_id", order_day("order_date").alias("day"))
    orders = orders.where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    spent = lines.groupBy("order_id").agg(F.sum("cents").alias("cents"))
    customers = orders.join(spent, "order_id", "left").groupBy("customer_id").agg(
        F.max("day").alias("last_order_day"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("decimal(38,0)").alias("cents"),
    )
    scored = materialize(customers, "customer-sales")
    rows = scored.count()
    for value, name in [("last_order_day", "recency_score"), ("orders", "frequency_score"), ("cents", "monetary_score")]:
        scored = score_by_share_below(scored, value, name, rows)
    revenue = (F.col("cents").cast("double") / 100).alias("revenue")
    return scored.select(
        "customer_id", "last_order_day", "orders", revenue, "recency_score", "frequency_score", "monetary_score"
    )


CUSTOMER_RFM_SCORES_SQL = rf"""
WITH i AS (SELECT DISTINCT ON (item_id) * FROM order_items),
o AS (SELECT DISTINCT ON (order_id) order_id, customer_id, try_cast(substr(trim(order_date), 1, 10) AS DATE) AS day FROM retail_orders
      WHERE customer_id IS NOT NULL AND regexp_matches(trim(order_date), '^\d{{4}}-\d{{2}}-\d{{2}}')),
s AS (SELECT order_id, sum({_CENTS_SQL}) AS cents FROM i GROUP BY order_id),
c AS (SELECT customer_id, max(day) AS last_order_day, count(*) AS orders, coalesce(sum(cents), 0) AS cents
      FROM o LEFT JOIN s USING (order_id) WHERE day IS NOT NULL GROUP BY customer_id)
SELECT customer_id, last_order_day, orders, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""


def line_prices_carried_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line with its product's first and latest known price among the lines up to it, by line number."""
    lines = read_table(spark, tables_dir, "order_items").select("item_id", "product_id", _known_price().alias("price"))
    carried = running_first_last(
        lines.dropDuplicates(["item_id"]), "product_id", [F.col("item_id").asc()], "price", "first_price", "latest_price"
    )
    return carried.select("item_id", "product_id", "first_price", "latest_price")


LINE_PRICES_CARRIED_FORWARD_SQL = """
WITH i AS (SELECT DISTINCT ON (item_id) item_id, product_id,
                  CASE WHEN NOT isnan(product_price) THEN product_price END AS price FROM order_items)
SELECT item_id, product_id, first_value(price IGNORE NULLS) OVER w AS first_price, last_value(price IGNORE NULLS) OVER w AS latest_price
FROM i WINDOW w AS (PARTITION BY product_id ORDER BY item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def product_first_last_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's first and last known sale price with the order lines they come from; nulls where none is known."""
    known = F.when(_known_price().isNotNull(), F.struct("item_id", "product_price"))
    bounds = read_table(spark, tables_dir, "order_items").groupBy("product_id").agg(F.min(known).alias("a"), F.max(known).alias("z"))
    return bounds.select(
        "product_id",
        F.col("a.item_id").alias("first_item_id"),
        F.col("a.product_price").alias("first_price"),
        F.col("z.item_id").alias("last_item_id"),
        F.col("z.product_price").alias("last_price"),
    )


PRODUCT_FIRST_LAST_PRICE_SQL = """
WITH i AS (SELECT *, product_price IS NOT NULL AND NOT isnan(product_price) AS known FROM order_items)
SELECT product_id, min(item_id) FILTER (WHERE known) AS first_item_id, arg_min(product_price, item_id) FILTER (WHERE known) AS first_price,
       max(item_id) FILTER (WHERE known) AS last_item_id, arg_max(product_price, item_id) FILTER (WHERE known) AS last_price
FROM i GROUP BY product_id
"""


def products_bought_together(spark: SparkSession, tables_dir: str, companions: int = 3) -> DataFrame:
    """For each product, the products most often found in the same order, and their share of its orders.

    Equal baskets are counted first and paired once, so the pairs to add up grow with the
    different baskets, not with the orders. Each pair is counted in one direction, and a
    very large basket is paired in blocks by many tasks.
    """
    lines = read_table(spark, tables_dir, "order_items").where(F.col("order_id").isNotNull())
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    baskets = materialize(baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders")), "baskets")
    held = baskets.select(F.explode("basket").alias("product_id"), "orders").groupBy("product_id").agg(F.sum("orders").alias("held"))

    pairs = pairs_in_lists(baskets, "basket", "a", "b").groupBy("a", "b").agg(F.sum("orders").alias("orders_together"))
    pairs = materialize(pairs, "product-pairs")
    both = pairs.unionAll(pairs.select("b", "a", "orders_together")).toDF("product_id", "companion_id", "orders_together")
    best = top_n_per_group(both, ["product_id"], [F.desc("orders_together"), F.asc("companion_id")], companions, "rank")
    share = (F.col("orders_together") / F.col("held")).alias("share")
    return best.join(held, "product_id").select("product_id", "rank", "companion_id", "orders_together", share)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS held FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank FROM p)
SELECT product_id, rank, companion_id, orders_together, orders_together / held AS share FROM r JOIN n USING (product_id) WHERE rank <= 3
"""

"""Reports over order lines (``order_items``), alone or with the product table.

Order lines are the largest table. Every report here aggregates with a partial
(map-side) step before any shuffle, so the hot product holding a tenth of all lines
is pre-combined in each task rather than sent whole to one reducer. Null and NaN
amounts are skipped where a report says so; negative quantities (returns) count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import arg_max_by_key, column_summary, guarded_correlation, usable
from tillroll.operators.joins import band_join, join_small_side
from tillroll.operators.ranking import group_stats_on_rows, running_total, top_n_per_group
from tillroll.sources.tables import materialize, read_table


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_items")


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue (sum of usable subtotals, null when none) and line count per product."""
    return _items(spark, tables_dir).groupBy("product_id").agg(
        F.sum(usable(F.col("subtotal").cast("double"))).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


PRODUCT_REVENUE_SQL = """
SELECT product_id, sum(CASE WHEN NOT isnan(subtotal) THEN CAST(subtotal AS DOUBLE) END) AS revenue, count(*) AS lines
FROM order_items GROUP BY product_id
"""


def top_revenue_products_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each category (ties to the smaller product id).

    Lines are reduced to one revenue row per product before meeting the product table,
    so the join and the ranking work on products, not lines.
    """
    revenue = (
        _items(spark, tables_dir)
        .groupBy("product_id")
        .agg(F.sum(F.col("subtotal").cast("double")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    products = read_table(spark, tables_dir, "products").where(F.col("category_id").isNotNull()).select(
        "product_id", "category_id", "product_name"
    )
    ranked = top_n_per_group(
        revenue.join(products, "product_id"),
        ["category_id"],
        [F.col("revenue").desc(), F.col("product_id").asc()],
        k,
        name="rank",
    )
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id", "product_name", "revenue")


TOP_REVENUE_PRODUCTS_PER_CATEGORY_SQL = """
WITH r AS (
  SELECT product_id, sum(CAST(subtotal AS DOUBLE)) AS revenue FROM order_items GROUP BY product_id
), j AS (
  SELECT p.category_id, r.product_id, p.product_name, r.revenue,
         row_number() OVER (PARTITION BY p.category_id ORDER BY r.revenue DESC, r.product_id ASC) AS rank
  FROM r JOIN products p ON p.product_id = r.product_id
  WHERE p.category_id IS NOT NULL AND r.revenue IS NOT NULL
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue FROM j WHERE rank <= 3
"""


def product_lines_broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its product's name and category (null when the product is missing).

    The product side is copied to every task when its row count is proven small, so the
    hot product never concentrates lines in one task; otherwise a shuffled join with
    adaptive skew splitting takes over.
    """
    products = read_table(spark, tables_dir, "products").select("product_id", "product_name", "category_id")
    lines = _items(spark, tables_dir).select("item_id", "product_id")
    joined = join_small_side(lines, products, "product_id", "left")
    return joined.select("item_id", "product_id", "product_name", "category_id")


PRODUCT_LINES_BROADCAST_JOIN_SQL = """
SELECT i.item_id, i.product_id, p.product_name, p.category_id
FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
"""


def order_lines_partition_profile(spark: SparkSession, tables_dir: str, partitions: int = 200) -> DataFrame:
    """Rows per partition when lines are hash-distributed by product, empty partitions included.

    Exposes skew: the partition holding the hot product carries at least all of its lines.
    """
    # Counted per product first: hash distribution puts a product where its hash says, so no line has to move.
    products = _items(spark, tables_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    place = F.pmod(F.hash("product_id"), F.lit(partitions)).cast("int")
    counts = products.groupBy(place.alias("partition_id")).agg(F.sum("lines").alias("rows"))
    spine = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return spine.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )


def distinct_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with exact repeated rows removed (null equals null, NaN equals NaN)."""
    return _items(spark, tables_dir).distinct()


DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_items"


def first_orders_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold in orders 1 to 10, and the largest usable line subtotal of order 10."""
    lines = _items(spark, tables_dir).where(F.col("order_id").between(1, 10))
    return lines.agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.max(F.when(F.col("order_id") == 10, usable("subtotal"))).alias("max_subtotal_order_10"),
    )


FIRST_ORDERS_UNITS_SQL = """
SELECT CAST(sum(quantity) FILTER (WHERE order_id BETWEEN 1 AND 10) AS BIGINT) AS units,
       max(subtotal) FILTER (WHERE order_id = 10 AND NOT isnan(subtotal)) AS max_subtotal_order_10
FROM order_items
"""


def line_math(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign, magnitude, roots, powers, logarithms and factorials of quantities and subtotals.

    Domain guards (negative roots, non-positive logarithms, factorials outside 0..20)
    give null instead of an error.
    """
    q = F.col("quantity")
    s = F.col("subtotal").cast("double")
    return _items(spark, tables_dir).select(
        "item_id",
        F.abs(q.cast("bigint")).try_cast("int").alias("abs_qty"),  # the smallest int has no positive counterpart
        F.signum(q).cast("int").alias("sign_qty"),
        F.when(s >= 0, F.sqrt(s)).alias("sqrt_sub"),
        F.pow(s, 2).alias("sq_sub"),
        F.when(s > 0, F.ln(s)).alias("ln_sub"),
        F.exp(q.cast("double")).alias("exp_qty"),
        F.factorial(q).alias("fact_qty"),
    )


LINE_MATH_SQL = """
SELECT item_id, TRY_CAST(abs(CAST(quantity AS BIGINT)) AS INTEGER) AS abs_qty, CAST(sign(quantity) AS INTEGER) AS sign_qty,
       CASE WHEN subtotal >= 0 THEN sqrt(CAST(subtotal AS DOUBLE)) END AS sqrt_sub,
       pow(CAST(subtotal AS DOUBLE), 2) AS sq_sub,
       CASE WHEN subtotal > 0 THEN ln(CAST(subtotal AS DOUBLE)) END AS ln_sub,
       exp(CAST(quantity AS DOUBLE)) AS exp_qty,
       CASE WHEN quantity BETWEEN 0 AND 20 THEN CAST(factorial(quantity) AS BIGINT) END AS fact_qty
FROM order_items
"""


def lines_price_band_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with a usable, non-negative unit price, attached to its price band by a range join."""
    # Price bands: low bound inclusive, high bound exclusive.
    bands = spark.createDataFrame(
        [(0.0, 10.0), (10.0, 50.0), (50.0, 200.0), (200.0, float("inf"))], "band_low double, band_high double"
    )
    lines = _items(spark, tables_dir).select("item_id", "product_price").where(
        usable("product_price").isNotNull() & (F.col("product_price") >= 0)
    )
    return band_join(lines, "product_price", bands, "band_low", "band_high").select(
        "item_id", "product_price", "band_low"
    )


LINES_PRICE_BAND_JOIN_SQL = """
SELECT item_id, product_price,
       CASE WHEN product_price < 10 THEN 0.0 WHEN product_price < 50 THEN 10.0
            WHEN product_price < 200 THEN 50.0 ELSE 200.0 END AS band_low
FROM order_items WHERE product_price IS NOT NULL AND NOT isnan(product_price) AND product_price >= 0
"""


def max_subtotal_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest usable line subtotal per order (negatives included, null when none)."""
    return (
        _items(spark, tables_dir)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(usable("subtotal")).alias("max_subtotal"))
    )


MAX_SUBTOTAL_PER_ORDER_SQL = """
SELECT order_id, max(subtotal) FILTER (WHERE NOT isnan(subtotal)) AS max_subtotal
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""


def order_distinct_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: distinct products, distinct quantities and the sum of the distinct quantities.

    Each distinct count is taken in two steps, distinct (order, value) pairs first and a
    count per order after, so the shuffles carry deduplicated pairs rather than one copy
    of every line per distinct aggregate.
    """
    lines = _items(spark, tables_dir).where(F.col("order_id").isNotNull())
    products = (
        lines.select("order_id", "product_id").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("distinct_products"))
    )
    quantities = (
        lines.where(F.col("quantity").isNotNull())
        .select("order_id", "quantity")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_quantities"),
            F.sum(F.col("quantity").cast("bigint")).alias("sum_distinct_quantity"),
        )
    )
    return products.join(quantities, "order_id", "left").select(
        "order_id",
        "distinct_products",
        F.coalesce(F.col("distinct_quantities"), F.lit(0)).alias("distinct_quantities"),
        "sum_distinct_quantity",
    )


ORDER_DISTINCT_MEASURES_SQL = """
SELECT order_id, count(DISTINCT product_id) AS distinct_products, count(DISTINCT quantity) AS distinct_quantities,
       CAST(sum(DISTINCT quantity) AS BIGINT) AS sum_distinct_quantity
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""


def order_lines_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three measure rows per line: quantity, subtotal and product_price as doubles, nulls kept."""
    measures = ["quantity", "subtotal", "product_price"]
    lines = _items(spark, tables_dir).select("item_id", *[F.col(m).cast("double").alias(m) for m in measures])
    return lines.unpivot("item_id", measures, "measure", "value")


ORDER_LINES_STACK_SQL = """
SELECT item_id, measure, value FROM (
  SELECT item_id, CAST(quantity AS DOUBLE) AS quantity, CAST(subtotal AS DOUBLE) AS subtotal,
         CAST(product_price AS DOUBLE) AS product_price FROM order_items
) UNPIVOT INCLUDE NULLS (value FOR measure IN (quantity, subtotal, product_price))
"""


def order_revenue_and_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and line count per order, both from one aggregation pass."""
    return (
        _items(spark, tables_dir)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.col("subtotal").cast("double")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


ORDER_REVENUE_AND_LINES_SQL = """
SELECT order_id, sum(CAST(subtotal AS DOUBLE)) AS revenue, count(*) AS lines
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""


def price_null_nan_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate NULL and NaN flags on unit prices, and the two fallbacks between price and subtotal."""
    p = F.col("product_price").cast("double")
    s = F.col("subtotal").cast("double")
    return _items(spark, tables_dir).select(
        "item_id",
        F.isnull("product_price").alias("price_is_null"),
        F.isnan("product_price").alias("price_is_nan"),
        F.nanvl(p, s).alias("nan_fallback"),
        F.coalesce(p, s).alias("first_present"),
    )


PRICE_NULL_NAN_CHECKS_SQL = """
SELECT item_id, product_price IS NULL AS price_is_null, coalesce(isnan(product_price), false) AS price_is_nan,
       CASE WHEN isnan(product_price) THEN CAST(subtotal AS DOUBLE) ELSE CAST(product_price AS DOUBLE) END AS nan_fallback,
       coalesce(CAST(product_price AS DOUBLE), CAST(subtotal AS DOUBLE)) AS first_present
FROM order_items
"""


def product_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: quantity extremes, smallest unit price and mean unit price (usable prices only)."""
    price = usable("product_price")
    return _items(spark, tables_dir).groupBy("product_id").agg(
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.min(price).alias("min_price"),
        F.avg(price.cast("double")).alias("avg_price"),
    )


PRODUCT_LINE_STATS_SQL = """
SELECT product_id, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       min(product_price) FILTER (WHERE NOT isnan(product_price)) AS min_price,
       avg(CAST(product_price AS DOUBLE)) FILTER (WHERE NOT isnan(product_price)) AS avg_price
FROM order_items GROUP BY product_id
"""


def products_avg_price_over_200(spark: SparkSession, tables_dir: str, threshold: float = 200.0) -> DataFrame:
    """Products whose mean usable unit price exceeds ``threshold``, with their largest quantity."""
    stats = _items(spark, tables_dir).groupBy("product_id").agg(
        F.max("quantity").alias("max_quantity"),
        F.avg(usable("product_price").cast("double")).alias("avg_price"),
    )
    return stats.where(F.col("avg_price") > threshold)


PRODUCTS_AVG_PRICE_OVER_200_SQL = """
SELECT * FROM (
  SELECT product_id, max(quantity) AS max_quantity,
         avg(CAST(product_price AS DOUBLE)) FILTER (WHERE NOT isnan(product_price)) AS avg_price
  FROM order_items GROUP BY product_id
) WHERE avg_price > 200.0
"""


def quantity_subtotal_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation and covariances of quantity and subtotal, per product and overall.

    A pair counts when the quantity is present and the subtotal is neither null nor NaN;
    a product whose lines hold no such pair still gets a row, with n = 0. A rollup
    computes the per-product rows and the whole-table row (product_id null) in one scan
    and one aggregation.
    """
    items = _items(spark, tables_dir)
    valid = F.col("quantity").isNotNull() & usable("subtotal").isNotNull()
    pairs = items.select(
        "product_id",
        F.when(valid, F.col("quantity").cast("double")).alias("x"),
        F.when(valid, F.col("subtotal").cast("double")).alias("y"),
    )
    n, corr, cov_samp, cov_pop = guarded_correlation("x", "y")
    measures = [n.alias("n"), corr.alias("corr"), cov_samp.alias("covar_samp"), cov_pop.alias("covar_pop")]
    # A rollup over no rows has no total row; an aggregate over none does.
    none = pairs.limit(1).agg(F.count(F.lit(1)).alias("lines"), *measures).where("lines = 0").drop("lines")
    none = none.withColumn("product_id", F.lit(None).cast(pairs.schema["product_id"].dataType))
    return pairs.rollup("product_id").agg(*measures).unionByName(none)


QUANTITY_SUBTOTAL_CORRELATION_SQL = """
WITH p AS (
  SELECT product_id,
         CASE WHEN quantity IS NOT NULL AND subtotal IS NOT NULL AND NOT isnan(subtotal) THEN CAST(quantity AS DOUBLE) END AS x,
         CASE WHEN quantity IS NOT NULL AND subtotal IS NOT NULL AND NOT isnan(subtotal) THEN CAST(subtotal AS DOUBLE) END AS y
  FROM order_items
), g AS (
  SELECT product_id, count(x) AS n, covar_pop(x, y) AS cp, covar_samp(x, y) AS cs, var_pop(x) AS vx, var_pop(y) AS vy
  FROM p GROUP BY ROLLUP (product_id)
)
SELECT product_id, n, CASE WHEN n >= 2 AND vx * vy > 0 THEN cp / sqrt(vx * vy) END AS corr,
       CASE WHEN n >= 2 THEN cs END AS covar_samp, CASE WHEN n >= 1 THEN cp END AS covar_pop
FROM g
"""


def subtotal_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, extremes, sample variance and deviation, and population skewness of subtotals."""
    s = usable(F.col("subtotal").cast("double"))
    return _items(spark, tables_dir).agg(
        F.count(s).alias("n"),
        F.avg(s).alias("mean"),
        F.min(s).alias("min_subtotal"),
        F.max(s).alias("max_subtotal"),
        F.var_samp(s).alias("variance"),
        F.stddev_samp(s).alias("stddev"),
        F.skewness(s).alias("skewness"),
    )


SUBTOTAL_MOMENTS_SQL = """
WITH s AS (SELECT CAST(subtotal AS DOUBLE) AS v FROM order_items WHERE subtotal IS NOT NULL AND NOT isnan(subtotal))
SELECT count(v) AS n, avg(v) AS mean, min(v) AS min_subtotal, max(v) AS max_subtotal, var_samp(v) AS variance,
       stddev_samp(v) AS stddev,
       (avg(v * v * v) - 3 * avg(v) * avg(v * v) + 2 * avg(v) * avg(v) * avg(v)) / pow(var_pop(v), 1.5) AS skewness
FROM s
"""


def subtotal_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotals to the cent, then floor, ceiling, half-up, half-even and a grouped-digit text."""
    cents = F.col("subtotal").try_cast("decimal(18,2)")
    return _items(spark, tables_dir).select(
        "item_id",
        F.floor(cents).cast("bigint").alias("floor_v"),
        F.ceil(cents).cast("bigint").alias("ceil_v"),
        F.round(cents, 0).cast("bigint").alias("half_up"),
        F.bround(cents, 0).cast("bigint").alias("half_even"),
        F.format_number(F.bround(cents, 2), 2).alias("formatted"),
    )


SUBTOTAL_ROUNDING_SQL = """
WITH c AS (SELECT item_id, CASE WHEN NOT isnan(subtotal) THEN CAST(round(CAST(subtotal AS DOUBLE), 2) AS DECIMAL(18, 2)) END AS v
           FROM order_items)
SELECT item_id, CAST(floor(v) AS BIGINT) AS floor_v, CAST(ceil(v) AS BIGINT) AS ceil_v,
       CAST(round(v, 0) AS BIGINT) AS half_up, CAST(round_even(v, 0) AS BIGINT) AS half_even,
       format('{:,.2f}', v) AS formatted
FROM c
"""


def subtotal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed per-column summary of quantity, subtotal and unit price, with approximate quartiles."""
    return column_summary(_items(spark, tables_dir), ["quantity", "subtotal", "product_price"])


def top_item_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line with the largest usable subtotal in each order; ties go to the larger item id."""
    return arg_max_by_key(_items(spark, tables_dir), "order_id", "subtotal", "item_id")


TOP_ITEM_PER_ORDER_SQL = """
SELECT order_id, arg_max(item_id, (subtotal, item_id)) AS item_id, max(subtotal) AS subtotal
FROM order_items WHERE order_id IS NOT NULL AND subtotal IS NOT NULL AND NOT isnan(subtotal) GROUP BY order_id
"""


def order_subtotal_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, its line subtotals gathered in ascending order and folded back into a total.

    The fold runs over the gathered list with ``aggregate``; it equals the order's
    revenue. Lists hold one order's lines, so no list grows with the table.
    """
    lines = _items(spark, tables_dir).where(F.col("order_id").isNotNull())
    gathered = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.col("subtotal").cast("double"))).alias("subtotals")
    )
    return gathered.select(
        "order_id",
        "subtotals",
        F.when(
            F.size("subtotals") > 0, F.aggregate("subtotals", F.lit(0.0), lambda acc, x: acc + x)
        ).alias("folded_total"),
    )


ORDER_SUBTOTAL_LISTS_SQL = """
SELECT order_id, coalesce(list_sort(list(CAST(subtotal AS DOUBLE)) FILTER (WHERE subtotal IS NOT NULL)), []) AS subtotals,
       sum(CAST(subtotal AS DOUBLE)) AS folded_total
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""


def line_amount_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample and population variance and deviation of quantities and of usable subtotals."""
    q = F.col("quantity").cast("double")
    s = usable(F.col("subtotal").cast("double"))
    return _items(spark, tables_dir).agg(
        F.variance(q).alias("qty_variance"),
        F.var_pop(q).alias("qty_var_pop"),
        F.stddev(q).alias("qty_stddev"),
        F.stddev_pop(q).alias("qty_stddev_pop"),
        F.var_samp(s).alias("sub_var_samp"),
        F.var_pop(s).alias("sub_var_pop"),
        F.stddev_samp(s).alias("sub_stddev_samp"),
        F.stddev_pop(s).alias("sub_stddev_pop"),
    )


LINE_AMOUNT_DISPERSION_SQL = """
WITH l AS (SELECT CAST(quantity AS DOUBLE) AS q, CASE WHEN NOT isnan(subtotal) THEN CAST(subtotal AS DOUBLE) END AS s FROM order_items)
SELECT var_samp(q) AS qty_variance, var_pop(q) AS qty_var_pop, stddev_samp(q) AS qty_stddev, stddev_pop(q) AS qty_stddev_pop,
       var_samp(s) AS sub_var_samp, var_pop(s) AS sub_var_pop, stddev_samp(s) AS sub_stddev_samp, stddev_pop(s) AS sub_stddev_pop
FROM l
"""


def line_roots_and_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube roots and cubes of subtotals, and subtotals to one decimal rounded half-down."""
    cents = (F.col("subtotal").try_cast("decimal(18,2)") * 100).cast("bigint")
    # Half-down on whole cents: drop the last digit, rounding up only when it exceeds 5.
    tenths = F.floor(F.abs(cents) / 10) + F.when(F.abs(cents) % 10 > 5, 1).otherwise(0)
    half_down = (F.signum(cents) * tenths).cast("decimal(18,0)") / 10
    return _items(spark, tables_dir).select(
        "item_id",
        F.cbrt(F.col("subtotal").cast("double")).alias("cbrt_sub"),
        F.pow(F.col("subtotal").cast("double"), 3).alias("cube_sub"),
        half_down.cast("decimal(18,1)").alias("half_down_1"),
    )


LINE_ROOTS_AND_ROUNDING_SQL = """
WITH c AS (SELECT item_id, subtotal, CASE WHEN NOT isnan(subtotal) THEN CAST(round(CAST(subtotal AS DOUBLE), 2) AS DECIMAL(18, 2)) END AS v
           FROM order_items)
SELECT item_id, cbrt(CAST(subtotal AS DOUBLE)) AS cbrt_sub, pow(CAST(subtotal AS DOUBLE), 3) AS cube_sub,
       CAST(CASE WHEN abs(v * 100) % 10 = 5 THEN v - sign(v) * 0.05 ELSE round(v, 1) END AS DECIMAL(18, 1)) AS half_down_1
FROM c
"""


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of its category's line revenue, and the cumulative share of the
    category taken by it and all higher-revenue products (ties by product id).

    Products with a category and a non-null revenue take part. The category total is an
    aggregate copied back onto its products and the cumulative revenue a running total
    over a range-partitioned sort, so a category holding most products is spread over tasks.
    """
    revenue = (
        _items(spark, tables_dir)
        .groupBy("product_id")
        .agg(F.sum(usable(F.col("subtotal").cast("double"))).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    products = read_table(spark, tables_dir, "products").where(F.col("category_id").isNotNull()).select(
        "product_id", "category_id"
    )
    # Written once, so that the totals and the running sums don't each aggregate all lines.
    rows = materialize(revenue.join(products, "product_id"), "product-revenue")
    rows = group_stats_on_rows(rows, "category_id", {"_category_revenue": F.sum("revenue")})
    rows = running_total(
        rows, "category_id", [F.col("revenue").desc(), F.col("product_id").asc()], "revenue", "_cumulative"
    )
    total = F.col("_category_revenue")
    return rows.select(
        "category_id",
        "product_id",
        "revenue",
        F.when(total != 0, F.col("revenue") / total).alias("share"),
        F.when(total != 0, F.col("_cumulative") / total).alias("cumulative_share"),
    )


CATEGORY_REVENUE_SHARE_SQL = """
WITH r AS (SELECT product_id, sum(CASE WHEN NOT isnan(subtotal) THEN CAST(subtotal AS DOUBLE) END) AS revenue
           FROM order_items GROUP BY product_id),
j AS (SELECT p.category_id, r.product_id, r.revenue FROM r JOIN products p USING (product_id)
      WHERE p.category_id IS NOT NULL AND r.revenue IS NOT NULL),
w AS (SELECT category_id, product_id, revenue, sum(revenue) OVER (PARTITION BY category_id) AS total,
             sum(revenue) OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum
      FROM j)
SELECT category_id, product_id, revenue, CASE WHEN total <> 0 THEN revenue / total END AS share,
       CASE WHEN total <> 0 THEN cum / total END AS cumulative_share
FROM w
"""


def product_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how often and by how much the unit price charged differs from the list price.

    Lines with a usable unit price meet their product's list price through a size-checked
    copy of the product table. ``repriced_lines`` counts lines more than half a cent off
    the list price; ``avg_difference`` is the mean of charged minus list price.
    """
    products = (
        read_table(spark, tables_dir, "products")
        .where(F.col("product_price").isNotNull())
        .select("product_id", F.col("product_price").cast("double").alias("_list"))
    )
    lines = _items(spark, tables_dir).select(
        "product_id", usable(F.col("product_price").cast("double")).alias("_paid")
    ).where(F.col("_paid").isNotNull())
    joined = join_small_side(lines, products, "product_id", "inner")
    diff = F.col("_paid") - F.col("_list")
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.abs(diff) > 0.005).alias("repriced_lines"),
        F.avg(diff).alias("avg_difference"),
    )


PRODUCT_PRICE_DRIFT_SQL = """
WITH j AS (
  SELECT i.product_id, CAST(i.product_price AS DOUBLE) - CAST(p.product_price AS DOUBLE) AS d
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE i.product_price IS NOT NULL AND NOT isnan(i.product_price) AND p.product_price IS NOT NULL
)
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE abs(d) > 0.005) AS repriced_lines, avg(d) AS avg_difference
FROM j GROUP BY product_id
"""


def subtotal_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose subtotal is more than half a cent away from quantity times unit price.

    Only lines with all three values present (and no NaN) are checked; negative
    quantities (returns) are checked like any other.
    """
    q = F.col("quantity").cast("double")
    p = F.col("product_price").cast("double")
    s = F.col("subtotal").cast("double")
    lines = _items(spark, tables_dir).where(
        q.isNotNull() & usable(p).isNotNull() & usable(s).isNotNull()
    )
    expected = q * p
    return lines.where(F.abs(s - expected) > 0.005).select(
        "item_id",
        "order_id",
        "quantity",
        "product_price",
        "subtotal",
        expected.alias("expected_subtotal"),
        (s - expected).alias("difference"),
    )


SUBTOTAL_MISMATCHES_SQL = """
WITH l AS (
  SELECT item_id, order_id, quantity, product_price, subtotal,
         CAST(quantity AS DOUBLE) * CAST(product_price AS DOUBLE) AS expected_subtotal
  FROM order_items
  WHERE quantity IS NOT NULL AND product_price IS NOT NULL AND NOT isnan(product_price)
    AND subtotal IS NOT NULL AND NOT isnan(subtotal)
)
SELECT item_id, order_id, quantity, product_price, subtotal, expected_subtotal,
       CAST(subtotal AS DOUBLE) - expected_subtotal AS difference
FROM l WHERE abs(CAST(subtotal AS DOUBLE) - expected_subtotal) > 0.005
"""

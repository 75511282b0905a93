"""Reports over the order table (``retail_orders``).

Order rows arrive as loaded: some orders appear twice as exact copies, dates are text
in several layouts, statuses vary in case and padding. Each report states how it
treats those rows. Every report is a lazy DataFrame; nothing table-sized is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    epoch_seconds_utc,
    month_number,
    order_day,
    order_month,
    order_month_number,
    order_timestamp,
    order_year,
    status_key,
)
from tillroll.operators.aggregates import bag_counts
from tillroll.operators.joins import subtract_keeping_copies
from tillroll.operators.ranking import group_stats_on_rows, running_first_last, sorted_positions
from tillroll.operators.sampling import sample_exact, sample_exact_with_replacement
from tillroll.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "order_status"]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_orders")


def orders_per_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per cleaned status (null its own group), most frequent first with a 1-based position."""
    counts = _orders(spark, tables_dir).groupBy(status_key("order_status").alias("order_status")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    # One row per status: the ranking window runs over a handful of rows.
    order = Window.orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(order))


ORDERS_PER_STATUS_SQL = """
SELECT order_status, orders,
       CAST(row_number() OVER (ORDER BY orders DESC, order_status ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT upper(trim(order_status)) AS order_status, count(*) AS orders FROM retail_orders GROUP BY 1)
"""


def completed_orders_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders per year text; completed orders with an unusable date form a null year."""
    o = _orders(spark, tables_dir)
    return (
        o.where(status_key("order_status") == "COMPLETE")
        .groupBy(order_year("order_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


COMPLETED_ORDERS_PER_YEAR_SQL = r"""
SELECT CASE WHEN regexp_matches(trim(order_date), '^\d{4}-\d{2}') THEN substr(trim(order_date), 1, 4) END AS year,
       count(*) AS orders
FROM retail_orders WHERE upper(trim(order_status)) = 'COMPLETE' GROUP BY 1
"""


def closed_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with status CLOSED, and rows with status CLOSED or PENDING (cleaned statuses)."""
    s = status_key("order_status")
    return _orders(spark, tables_dir).agg(
        F.count_if(s == "CLOSED").alias("closed"),
        F.count_if(s.isin("CLOSED", "PENDING")).alias("closed_or_pending"),
    )


CLOSED_ORDER_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE upper(trim(order_status)) = 'CLOSED') AS closed,
       count(*) FILTER (WHERE upper(trim(order_status)) IN ('CLOSED', 'PENDING')) AS closed_or_pending
FROM retail_orders
"""


def customer_first_last_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order id with the status written on each, and the row count.

    ``min``/``max`` of a (order_id, status) struct pick the status together with the id in
    one aggregation, so the hot marketplace account is pre-combined in every task.
    """
    o = _orders(spark, tables_dir).where(F.col("customer_id").isNotNull())
    agg = o.groupBy("customer_id").agg(
        F.min(F.struct("order_id", "order_status")).alias("_first"),
        F.max(F.struct("order_id", "order_status")).alias("_last"),
        F.count(F.lit(1)).alias("orders"),
    )
    return agg.select(
        "customer_id",
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.order_status").alias("first_status"),
        F.col("_last.order_id").alias("last_order_id"),
        F.col("_last.order_status").alias("last_status"),
        "orders",
    )


CUSTOMER_FIRST_LAST_ORDER_SQL = """
SELECT customer_id, min(order_id) AS first_order_id, arg_min(struct_pack(s := order_status), order_id).s AS first_status,
       max(order_id) AS last_order_id, arg_max(struct_pack(s := order_status), order_id).s AS last_status, count(*) AS orders
FROM retail_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order id (copies of an order are identical, so any survivor is the order)."""
    return _orders(spark, tables_dir).dropDuplicates(["order_id"])


DEDUPE_ORDERS_SQL = "SELECT DISTINCT order_id, order_date, customer_id, order_status FROM retail_orders"


def _july_august(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _orders(spark, tables_dir)
    return o.select("customer_id", order_month_number("order_date").alias("month")).where(
        F.col("month").isin("07", "08") & F.col("customer_id").isNotNull()
    )


def july_august_customer_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, bag intersection min(m, n) and bag difference max(m - n, 0) of July and August orders."""
    counts = bag_counts(_july_august(spark, tables_dir), "customer_id", F.col("month") == "07", "_m", "_n")
    return counts.select(
        "customer_id",
        F.least("_m", "_n").alias("in_both"),
        F.greatest(F.col("_m") - F.col("_n"), F.lit(0)).alias("july_minus_august"),
    )


JULY_AUGUST_CUSTOMER_BAGS_SQL = r"""
WITH m AS (
  SELECT customer_id, substr(trim(order_date), 6, 2) AS month FROM retail_orders
  WHERE customer_id IS NOT NULL AND regexp_matches(trim(order_date), '^\d{4}-\d{2}')
), c AS (
  SELECT customer_id, count(*) FILTER (WHERE month = '07') AS j, count(*) FILTER (WHERE month = '08') AS a
  FROM m WHERE month IN ('07', '08') GROUP BY customer_id
)
SELECT customer_id, least(j, a) AS in_both, greatest(j - a, 0) AS july_minus_august FROM c
"""


def july_august_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers with a July or August order, with both, and with July but no August."""
    per_customer = _july_august(spark, tables_dir).groupBy("customer_id").agg(
        F.max((F.col("month") == "07").cast("int")).alias("_j"),
        F.max((F.col("month") == "08").cast("int")).alias("_a"),
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("either_month"),
        F.count_if((F.col("_j") == 1) & (F.col("_a") == 1)).alias("both_months"),
        F.count_if((F.col("_j") == 1) & (F.col("_a") == 0)).alias("july_only"),
    )


JULY_AUGUST_CUSTOMER_COUNTS_SQL = r"""
WITH m AS (
  SELECT customer_id, substr(trim(order_date), 6, 2) AS month FROM retail_orders
  WHERE customer_id IS NOT NULL AND regexp_matches(trim(order_date), '^\d{4}-\d{2}')
), c AS (
  SELECT customer_id, bool_or(month = '07') AS j, bool_or(month = '08') AS a
  FROM m WHERE month IN ('07', '08') GROUP BY customer_id
)
SELECT count(*) AS either_month, count(*) FILTER (WHERE j AND a) AS both_months,
       count(*) FILTER (WHERE j AND NOT a) AS july_only FROM c
"""


def monthly_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order, counted in each month they order again.

    The orders are reduced to distinct (customer, month) pairs first, so the busiest
    account contributes at most one row per month to every later step.
    """
    o = _orders(spark, tables_dir)
    active = (
        o.select("customer_id", order_month("order_date").alias("activity_month"))
        .where(F.col("customer_id").isNotNull() & F.col("activity_month").isNotNull())
        .distinct()
    )
    cohort = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    grid = (
        active.join(cohort, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    months_since = month_number("activity_month") - month_number("cohort_month")
    # One row per (cohort, month): the cohort window spans a few dozen rows.
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grid.select(
        "cohort_month",
        "activity_month",
        months_since.alias("months_since"),
        "customers",
        size.alias("cohort_size"),
    )


MONTHLY_CUSTOMER_COHORTS_SQL = r"""
WITH a AS (
  SELECT DISTINCT customer_id, substr(trim(order_date), 1, 7) AS activity_month FROM retail_orders
  WHERE customer_id IS NOT NULL AND regexp_matches(trim(order_date), '^\d{4}-\d{2}')
), c AS (SELECT customer_id, min(activity_month) AS cohort_month FROM a GROUP BY customer_id),
g AS (
  SELECT cohort_month, activity_month, count(*) AS customers FROM a JOIN c USING (customer_id)
  GROUP BY cohort_month, activity_month
)
SELECT cohort_month, activity_month,
       CAST((CAST(substr(activity_month, 1, 4) AS INT) - CAST(substr(cohort_month, 1, 4) AS INT)) * 12
            + CAST(substr(activity_month, 6, 2) AS INT) - CAST(substr(cohort_month, 6, 2) AS INT) AS INTEGER) AS months_since,
       customers,
       max(CASE WHEN activity_month = cohort_month THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_size
FROM g
"""


def order_column_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows and the non-null values of each column (empty text counts as present)."""
    return _orders(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("order_date").alias("order_dates"),
        F.count("customer_id").alias("customers"),
        F.count("order_status").alias("statuses"),
    )


ORDER_COLUMN_COUNTS_SQL = """
SELECT count(*) AS rows, count(order_date) AS order_dates, count(customer_id) AS customers,
       count(order_status) AS statuses FROM retail_orders
"""


def order_date_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: distance to 31 October of its year, ten days later, year start and a yyyy/MM label."""
    o = _orders(spark, tables_dir).select("order_id", order_day("order_date").alias("order_day"))
    halloween = F.make_date(F.year("order_day"), F.lit(10), F.lit(31))
    return o.select(
        "order_id",
        "order_day",
        halloween.alias("halloween"),
        F.date_diff(halloween, "order_day").alias("days_to_halloween"),
        F.months_between(halloween, "order_day", roundOff=True).alias("months_to_halloween"),
        F.date_add("order_day", 10).alias("plus_10_days"),
        F.trunc("order_day", "year").alias("year_start"),
        F.date_format("order_day", "yyyy/MM").alias("year_month"),
    )


def order_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields of each order's date: ISO week, Sunday-first weekday, next Thursday, month end."""
    o = _orders(spark, tables_dir).select("order_id", order_day("order_date").alias("order_day"))
    d = F.col("order_day")
    return o.select(
        "order_id",
        "order_day",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofweek(d).alias("day_of_week"),
        F.next_day(d, "Thu").alias("next_thursday"),
        F.last_day(d).alias("month_end"),
    )


_ORDER_DAY_SQL = r"""CASE WHEN regexp_matches(substr(trim(order_date), 1, 10), '^\d{4}-\d{2}-\d{2}$')
                 THEN try_strptime(substr(trim(order_date), 1, 10), '%Y-%m-%d')::DATE END"""

ORDER_DATE_PARTS_SQL = f"""
WITH d AS (SELECT order_id, {_ORDER_DAY_SQL} AS order_day FROM retail_orders)
SELECT order_id, order_day, CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       CAST(quarter(order_day) AS INTEGER) AS quarter, CAST(dayofyear(order_day) AS INTEGER) AS day_of_year,
       CAST(weekofyear(order_day) AS INTEGER) AS iso_week, CAST(dayofweek(order_day) + 1 AS INTEGER) AS day_of_week,
       CAST(order_day + INTERVAL (((4 - dayofweek(order_day) + 6) % 7) + 1) DAY AS DATE) AS next_thursday,
       last_day(order_day) AS month_end
FROM d
"""

ORDER_DATE_ARITHMETIC_SQL = f"""
WITH d AS (SELECT order_id, {_ORDER_DAY_SQL} AS order_day FROM retail_orders),
h AS (SELECT order_id, order_day, make_date(year(order_day), 10, 31) AS halloween FROM d)
SELECT order_id, order_day, halloween, CAST(halloween - order_day AS INTEGER) AS days_to_halloween,
       round(CASE WHEN day(halloween) = day(order_day) OR (halloween = last_day(halloween) AND order_day = last_day(order_day))
                  THEN datediff('month', order_day, halloween)
                  ELSE (year(halloween) - year(order_day)) * 12 + month(halloween) - month(order_day)
                       + (day(halloween) - day(order_day)) / 31.0 END, 8) AS months_to_halloween,
       CAST(order_day + INTERVAL 10 DAY AS DATE) AS plus_10_days, CAST(date_trunc('year', order_day) AS DATE) AS year_start,
       strftime(order_day, '%Y/%m') AS year_month
FROM h
"""


def order_id_spine(spark: SparkSession, tables_dir: str, first: int = 1, last: int = 1000) -> DataFrame:
    """Every id from ``first`` to ``last`` with its order row count, 0 for ids with no order (gaps)."""
    counts = (
        _orders(spark, tables_dir)
        .where(F.col("order_id").between(first, last))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    spine = spark.range(first, last + 1)
    return spine.join(counts, spine["id"] == counts["order_id"], "left").select(
        "id", F.coalesce(F.col("orders"), F.lit(0)).alias("orders")
    )


ORDER_ID_SPINE_SQL = """
SELECT s.id, count(o.order_id) AS orders FROM range(1, 1001) s(id)
LEFT JOIN retail_orders o ON o.order_id = s.id GROUP BY s.id
"""


def order_status_short_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status recoded to CL, CO or other (first matching rule wins), and lower-cased as written."""
    s = status_key("order_status")
    code = F.when(s == "CLOSED", "CL").when(s == "COMPLETE", "CO").otherwise("other")
    return _orders(spark, tables_dir).select(
        "order_id", "order_status", F.lower("order_status").alias("order_status_lower"), code.alias("short_code")
    )


ORDER_STATUS_SHORT_CODES_SQL = """
SELECT order_id, order_status, lower(order_status) AS order_status_lower,
       CASE WHEN upper(trim(order_status)) = 'CLOSED' THEN 'CL'
            WHEN upper(trim(order_status)) = 'COMPLETE' THEN 'CO' ELSE 'other' END AS short_code
FROM retail_orders
"""


def order_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates as wall-clock timestamps, with clock fields and epoch seconds read as UTC."""
    o = _orders(spark, tables_dir).select("order_id", order_timestamp("order_date").alias("order_ts"))
    return o.select(
        "order_id",
        "order_ts",
        F.hour("order_ts").alias("hour"),
        F.minute("order_ts").alias("minute"),
        F.second("order_ts").alias("second"),
        epoch_seconds_utc("order_ts").alias("epoch_seconds"),
    )


ORDER_TIME_PARSE_SQL = r"""
WITH t AS (
  SELECT order_id, CASE WHEN regexp_matches(trim(order_date), '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
                   THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_ts FROM retail_orders
)
SELECT order_id, order_ts, CAST(hour(order_ts) AS INTEGER) AS hour, CAST(minute(order_ts) AS INTEGER) AS minute,
       CAST(second(order_ts) AS INTEGER) AS second, CAST(epoch(order_ts) AS BIGINT) AS epoch_seconds
FROM t
"""


def orders_fixed_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``min(n, rows)`` order rows drawn without replacement with a fixed seed."""
    return sample_exact(_orders(spark, tables_dir), n, seed)


def orders_id_range(spark: SparkSession, tables_dir: str, low: int = 10, high: int = 20) -> DataFrame:
    """Order rows whose id lies in [low, high]; the range filter is pushed into the Parquet scan."""
    return _orders(spark, tables_dir).where(F.col("order_id").between(low, high))


ORDERS_ID_RANGE_SQL = "SELECT * FROM retail_orders WHERE order_id BETWEEN 10 AND 20"


def orders_sorted_by_customer(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` orders by customer (nulls first), status descending, id and date, with positions.

    ``orderBy(...).limit(n)`` runs as a per-task top-n, so only ``n`` rows per task are merged.
    """
    order = [
        F.col("customer_id").asc_nulls_first(),
        F.col("order_status").desc_nulls_last(),
        F.col("order_id").asc_nulls_first(),
        F.col("order_date").asc_nulls_first(),
    ]
    top = _orders(spark, tables_dir).orderBy(*order).limit(n)
    # The window sees only the n kept rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "order_id", "customer_id", "order_status"
    )


ORDERS_SORTED_BY_CUSTOMER_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, order_status DESC NULLS LAST,
                                 order_id ASC, order_date ASC NULLS FIRST) AS INTEGER) AS position,
         order_id, customer_id, order_status FROM retail_orders
) WHERE position <= 1000
"""


def status_year_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned status paired with every order year, with the order count (0 for empty cells).

    Counts are aggregated per (status, year) first; the grid is then completed by pivoting
    years into columns (a missing cell becomes 0) and unpivoting them back to rows.
    The year list is bounded: a year is four digits.
    """
    o = _orders(spark, tables_dir).select(
        status_key("order_status").alias("order_status"), order_year("order_date").alias("year")
    )
    years = sorted(
        r["year"] for r in o.where(F.col("year").isNotNull()).select("year").distinct().collect()
    )
    if not years:
        return spark.createDataFrame([], "order_status string, year string, orders bigint")
    wide = o.where(F.col("order_status").isNotNull()).groupBy("order_status").pivot("year", years).agg(F.count(F.lit(1)))
    wide = wide.select("order_status", *[F.coalesce(F.col(y), F.lit(0)).alias(y) for y in years])
    return wide.unpivot("order_status", years, "year", "orders")


STATUS_YEAR_GRID_SQL = r"""
WITH o AS (
  SELECT upper(trim(order_status)) AS order_status,
         CASE WHEN regexp_matches(trim(order_date), '^\d{4}-\d{2}') THEN substr(trim(order_date), 1, 4) END AS year
  FROM retail_orders
), s AS (SELECT DISTINCT order_status FROM o WHERE order_status IS NOT NULL),
y AS (SELECT DISTINCT year FROM o WHERE year IS NOT NULL)
SELECT s.order_status, y.year,
       (SELECT count(*) FROM o WHERE o.order_status = s.order_status AND o.year = y.year) AS orders
FROM s, y
"""


def order_clock_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order times truncated, shifted between time zones and calendars, and labelled.

    ``hour_start``: the order time cut to the hour (text); ``month_start``: first day of
    its month; ``epoch_text``: epoch seconds written back as text (session time zone,
    UTC in a UTC session); ``new_york_time``: the UTC wall clock moved to New York;
    ``next_month`` and ``previous_month``: the order day shifted by a calendar month
    (clamped to month end); ``label``: cleaned status and zero-padded order id;
    ``in_past``: the order day lies before the day the query runs.
    """
    o = _orders(spark, tables_dir).select(
        "order_id", "order_status", order_timestamp("order_date").alias("order_ts"), order_day("order_date").alias("order_day")
    )
    ts = F.col("order_ts")
    return o.select(
        "order_id",
        "order_ts",
        F.date_format(F.date_trunc("hour", ts), "yyyy-MM-dd HH:mm:ss").alias("hour_start"),
        F.trunc(F.to_date(ts), "month").alias("month_start"),
        F.from_unixtime(epoch_seconds_utc(ts), "yyyy-MM-dd HH:mm:ss").alias("epoch_text"),
        F.convert_timezone(F.lit("UTC"), F.lit("America/New_York"), ts).alias("new_york_time"),
        F.add_months("order_day", 1).alias("next_month"),
        F.add_months("order_day", -1).alias("previous_month"),
        F.format_string("%s-%06d", F.coalesce(status_key("order_status"), F.lit("NONE")), F.col("order_id")).alias("label"),
        (F.col("order_day") < F.current_date()).alias("in_past"),
    )


ORDER_CLOCK_CONVERSIONS_SQL = r"""
WITH t AS (
  SELECT order_id, order_status,
         CASE WHEN regexp_matches(trim(order_date), '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
              THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_ts,
         CASE WHEN regexp_matches(substr(trim(order_date), 1, 10), '^\d{4}-\d{2}-\d{2}$')
              THEN try_strptime(substr(trim(order_date), 1, 10), '%Y-%m-%d')::DATE END AS order_day
  FROM retail_orders
)
SELECT order_id, order_ts, strftime(date_trunc('hour', order_ts), '%Y-%m-%d %H:%M:%S') AS hour_start,
       CAST(date_trunc('month', order_ts) AS DATE) AS month_start,
       strftime(make_timestamp(CAST(epoch(order_ts) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS epoch_text,
       (order_ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS new_york_time,
       CAST(order_day + INTERVAL 1 MONTH AS DATE) AS next_month, CAST(order_day - INTERVAL 1 MONTH AS DATE) AS previous_month,
       printf('%s-%06d', coalesce(upper(trim(order_status)), 'NONE'), order_id) AS label,
       order_day < current_date AS in_past
FROM t
"""


def order_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order written as one JSON object (null fields kept) and fields read back from the text.

    ``id_text`` and ``status_text`` come out of the text as strings by name; ``customer_id``
    is parsed back with the declared order schema. Text that is not valid JSON would
    give nulls, never an error.
    """
    doc = F.to_json(F.struct(*ORDER_COLUMNS), {"ignoreNullFields": "false"})
    o = _orders(spark, tables_dir).select("order_id", doc.alias("json"))
    parsed = F.from_json("json", "order_id bigint, order_date string, customer_id bigint, order_status string")
    return o.select(
        "order_id",
        "json",
        F.json_tuple("json", "order_id", "order_status").alias("id_text", "status_text"),
        parsed["customer_id"].alias("customer_id"),
    )


# Status relabelling applied by order_status_relabel: old cleaned status, new label.
STATUS_RELABELS = {"CANCELED": "CANCELLED", "ON_HOLD": "HOLD", "BACKORDERED": "BACK_ORDER"}


def order_status_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned statuses with a few values replaced by new labels; other values, and nulls, unchanged."""
    o = _orders(spark, tables_dir).select("order_id", status_key("order_status").alias("order_status"))
    return o.na.replace(STATUS_RELABELS, subset=["order_status"])


ORDER_STATUS_RELABEL_SQL = """
SELECT order_id, CASE upper(trim(order_status)) WHEN 'CANCELED' THEN 'CANCELLED' WHEN 'ON_HOLD' THEN 'HOLD'
                      WHEN 'BACKORDERED' THEN 'BACK_ORDER' ELSE upper(trim(order_status)) END AS order_status
FROM retail_orders
"""


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's orders in id order with the previous order's cleaned status and whether it changed.

    Orders are deduplicated on id first. Positions within a customer come from a
    range-partitioned sort and the previous order is found by an equi-join on
    (customer, position - 1), so the marketplace account holding a large share of all
    orders is spread over many tasks. ``changed`` is null on a customer's first order.
    """
    o = (
        _orders(spark, tables_dir)
        .dropDuplicates(["order_id"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", status_key("order_status").alias("order_status"))
    )
    placed = sorted_positions(o, "customer_id", [F.col("order_id").asc()], name="_pos")
    prev = placed.select(
        F.col("customer_id").alias("_pc"),
        (F.col("_pos") + 1).alias("_next_pos"),
        F.col("order_status").alias("previous_status"),
        F.lit(True).alias("_has_prev"),
    )
    joined = placed.join(
        prev, (placed["customer_id"] == prev["_pc"]) & (placed["_pos"] == prev["_next_pos"]), "left"
    )
    return joined.select(
        "customer_id",
        "order_id",
        "order_status",
        "previous_status",
        F.when(F.col("_has_prev"), ~F.col("order_status").eqNullSafe(F.col("previous_status"))).alias("changed"),
    )


ORDER_STATUS_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id, upper(trim(order_status)) AS order_status FROM retail_orders
           WHERE customer_id IS NOT NULL),
l AS (SELECT customer_id, order_id, order_status,
             lag(order_status) OVER (PARTITION BY customer_id ORDER BY order_id) AS previous_status,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_id) AS rn FROM o)
SELECT customer_id, order_id, order_status, previous_status,
       CASE WHEN rn > 1 THEN order_status IS DISTINCT FROM previous_status END AS changed
FROM l
"""


def customer_known_status_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known customer, the cleaned status of the first and last order (by id) that has one.

    Orders without a status are skipped; a customer with no status at all keeps two nulls.
    Each task first combines its own orders of a customer.
    """
    status = status_key("order_status")
    placed = F.when(status.isNotNull(), F.col("order_id"))
    orders = _orders(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(
        F.min_by(status, placed).alias("first_status"), F.max_by(status, placed).alias("last_status")
    )


CUSTOMER_KNOWN_STATUS_BOUNDS_SQL = """
WITH o AS (SELECT customer_id, order_id, upper(trim(order_status)) AS s FROM retail_orders WHERE customer_id IS NOT NULL)
SELECT customer_id, arg_min(s, order_id) FILTER (WHERE s IS NOT NULL) AS first_status,
       arg_max(s, order_id) FILTER (WHERE s IS NOT NULL) AS last_status
FROM o GROUP BY customer_id
"""


def order_status_carried(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known customer's distinct orders in id order, with the first and latest known status so far.

    A missing status is skipped, so ``latest_status`` carries the last known one forward;
    both are null until a customer's first order with a status.
    """
    o = (
        _orders(spark, tables_dir)
        .dropDuplicates(["order_id"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", status_key("order_status").alias("order_status"))
    )
    order = [F.col("order_id").asc()]
    return running_first_last(o, "customer_id", order, "order_status", "first_status", "latest_status")


ORDER_STATUS_CARRIED_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id, upper(trim(order_status)) AS order_status FROM retail_orders
           WHERE customer_id IS NOT NULL)
SELECT customer_id, order_id, order_status,
       first_value(order_status IGNORE NULLS) OVER w AS first_status,
       last_value(order_status IGNORE NULLS) OVER w AS latest_status
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def customer_order_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order of a known customer with that customer's first and last order id and order count.

    The whole-history first and last values are per-customer aggregates copied back onto
    the order rows, not a window holding each customer's orders in one task.
    """
    o = (
        _orders(spark, tables_dir)
        .dropDuplicates(["order_id"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id")
    )
    out = group_stats_on_rows(
        o,
        "customer_id",
        {
            "first_order_id": F.min("order_id"),
            "last_order_id": F.max("order_id"),
            "customer_orders": F.count(F.lit(1)),
        },
    )
    return out.select("customer_id", "order_id", "first_order_id", "last_order_id", "customer_orders")


CUSTOMER_ORDER_BOUNDS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id FROM retail_orders WHERE customer_id IS NOT NULL)
SELECT customer_id, order_id, first_value(order_id) OVER w AS first_order_id, last_value(order_id) OVER w AS last_order_id,
       count(*) OVER (PARTITION BY customer_id) AS customer_orders
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


def orders_sample_with_replacement(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``n`` order rows drawn with replacement with a fixed seed."""
    return sample_exact_with_replacement(_orders(spark, tables_dir), n, seed)


def july_not_august_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """July orders (any year) of customers with no August order, every order row kept.

    Customers are compared null-safely through an anti join against the distinct
    August customers, so repeated July rows all survive.
    """
    o = _orders(spark, tables_dir).select("order_id", "customer_id", order_month_number("order_date").alias("_m"))
    july = o.where(F.col("_m") == "07").drop("_m")
    august = o.where(F.col("_m") == "08").select("customer_id")
    return subtract_keeping_copies(july, august, ["customer_id"])


JULY_NOT_AUGUST_ORDERS_SQL = r"""
WITH m AS (SELECT order_id, customer_id,
                  CASE WHEN regexp_matches(trim(order_date), '^\d{4}-\d{2}') THEN substr(trim(order_date), 6, 2) END AS month
           FROM retail_orders)
SELECT order_id, customer_id FROM m j
WHERE month = '07' AND NOT EXISTS (SELECT 1 FROM m a WHERE a.month = '08' AND a.customer_id IS NOT DISTINCT FROM j.customer_id)
"""


def late_orders(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Orders dated at least ``min_days`` days before the order with the next lower id.

    Order ids rise with time, so an order dated well before its predecessor arrived
    late; a one-day step back is ordinary for orders placed around midnight, hence the
    default of two days. Distinct orders with a usable date are numbered in id order by
    a range-partitioned sort over the whole table (no single task holds it all) and each
    is compared with the one numbered just before it by an equi-join on the position.
    """
    o = (
        _orders(spark, tables_dir)
        .dropDuplicates(["order_id"])
        .select("order_id", order_day("order_date").alias("order_day"))
        .where(F.col("order_day").isNotNull())
        .withColumn("_all", F.lit(0))
    )
    placed = sorted_positions(o, "_all", [F.col("order_id").asc()], name="_pos")
    prev = placed.select(
        (F.col("_pos") + 1).alias("_next"),
        F.col("order_id").alias("previous_order_id"),
        F.col("order_day").alias("previous_day"),
    )
    joined = placed.join(prev, placed["_pos"] == prev["_next"])
    return joined.where(F.date_diff("previous_day", "order_day") >= min_days).select(
        "order_id",
        "order_day",
        "previous_order_id",
        "previous_day",
        F.date_diff("previous_day", "order_day").alias("days_earlier"),
    )


LATE_ORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, {_ORDER_DAY_SQL} AS order_day FROM retail_orders),
v AS (SELECT order_id, order_day FROM d WHERE order_day IS NOT NULL),
l AS (SELECT order_id, order_day, lag(order_id) OVER (ORDER BY order_id) AS previous_order_id,
             lag(order_day) OVER (ORDER BY order_id) AS previous_day FROM v)
SELECT order_id, order_day, previous_order_id, previous_day, CAST(previous_day - order_day AS INTEGER) AS days_earlier
FROM l WHERE previous_day - order_day >= 2
"""

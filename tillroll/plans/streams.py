"""Streaming reports over the tables folder, each run until its input is drained.

Checkpoints and outputs live in a stable folder per tables folder under the shared
work folder, so running a report again resumes from its checkpoint instead of
reprocessing or duplicating input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import fresh_output_dir, read_table, shared_work_dir
from tillroll.streaming.jobs import (
    EXPORT_LINES_SCHEMA,
    ORDERS_SCHEMA,
    ensure_result_table,
    ingest_order_export,
    monthly_revenue,
    order_revenue,
    overwrite_each_batch,
    read_ingested_orders,
    read_table_stream,
    run_until_drained,
    status_counts,
)


# Part of every checkpoint folder name; raise it when a job's state layout changes so
# that old checkpoints are not resumed by incompatible code.
STATE_VERSION = 2


def _job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/tillroll/{job}-v{STATE_VERSION}/{digest}"


def orders_csv_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order export ingested as a stream into a status-partitioned orders table."""
    base = _job_dir(spark, "orders-export-stream", tables_dir)
    lines = read_table_stream(spark, tables_dir, "orders_csv", EXPORT_LINES_SCHEMA)
    for writer in ingest_order_export(lines, f"{base}/orders", f"{base}/quarantine", f"{base}/checkpoints"):
        run_until_drained(writer)
    return read_ingested_orders(spark, f"{base}/orders")


def order_status_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per cleaned status, counted by a stateful stream over the order table."""
    base = _job_dir(spark, "order-status-stream", tables_dir)
    orders = read_table_stream(spark, tables_dir, "retail_orders", ORDERS_SCHEMA)
    ensure_result_table(spark, f"{base}/result", "order_status string, orders bigint")
    writer = (
        status_counts(orders)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(overwrite_each_batch(f"{base}/result"))
    )
    run_until_drained(writer)
    return spark.read.parquet(f"{base}/result")


def monthly_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order month: a stream of orders joined to per-order line revenue.

    Line revenue per order is computed once in batch and written as a table, so each
    micro-batch joins against one row per order instead of rescanning every line.
    """
    base = _job_dir(spark, "monthly-revenue-stream", tables_dir)
    revenue_path = fresh_output_dir(spark, "order-revenue")
    order_revenue(read_table(spark, tables_dir, "order_items")).write.parquet(revenue_path)
    revenue_per_order = spark.read.parquet(revenue_path)
    orders = read_table_stream(spark, tables_dir, "retail_orders", ORDERS_SCHEMA)
    ensure_result_table(spark, f"{base}/result", "month string, revenue double")
    writer = (
        monthly_revenue(orders, revenue_per_order)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(overwrite_each_batch(f"{base}/result"))
    )
    run_until_drained(writer)
    return spark.read.parquet(f"{base}/result")


MONTHLY_REVENUE_STREAM_SQL = r"""
SELECT substr(trim(o.order_date), 1, 7) AS month, sum(CAST(i.subtotal AS DOUBLE)) AS revenue
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE regexp_matches(trim(o.order_date), '^\d{4}-\d{2}')
GROUP BY 1
"""

ORDER_STATUS_STREAM_COUNTS_SQL = """
SELECT upper(trim(order_status)) AS order_status, count(*) AS orders FROM retail_orders GROUP BY 1
"""

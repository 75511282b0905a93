"""Structured Streaming jobs over the order tables.

Each job reads a table folder as a file stream, keeps its progress in a checkpoint
folder, and can be stopped and started again: a restart resumes from the last
committed batch, so no input is lost or counted twice. ``run_until_drained`` runs a
query with the available-now trigger, which processes everything present (in several
batches when a per-batch cap is set) and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.dates import month_start, order_month, order_timestamp, status_key
from tillroll.sources.exports import ORDER_EXPORT_FIELDS, invalid_rows, parse_order_export, valid_rows
from tillroll.sources.tables import table_path

ORDERS_SCHEMA = "order_id bigint, order_date string, customer_id bigint, order_status string"
EXPORT_LINES_SCHEMA = "line string"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files under ``path`` (a folder or a glob) as a stream of rows, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table of a tables folder as a stream.

    A table is either one Parquet file or a folder of part files. Ending its path in a
    one-character class makes it a glob, which the file-stream source resolves to the
    table's files in both layouts, and never to the other tables beside it.
    """
    path = table_path(tables_dir, name)
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files_per_trigger)


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Starts the query with the available-now trigger and waits until the input is drained."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_order_export(
    lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Writers for the export-ingest stream: valid orders and quarantined lines.

    Valid lines are appended to Parquet partitioned by cleaned status; invalid lines,
    with the reason they failed, go to a quarantine folder. Both are file sinks, whose
    commit log makes every batch land exactly once even across restarts. Repeated lines
    stay repeated: the stream keeps every valid line as often as it arrives.
    """
    parsed = parse_order_export(lines, strict_customer=True)
    orders = (
        valid_rows(parsed, ORDER_EXPORT_FIELDS)
        .writeStream.format("parquet")
        .partitionBy("order_status")
        .option("path", table_path)
        .option("checkpointLocation", f"{checkpoint_dir}/orders")
        .outputMode("append")
    )
    quarantine = (
        invalid_rows(parsed)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
    )
    return orders, quarantine


def read_ingested_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested orders table (only committed files are read)."""
    return spark.read.schema(ORDERS_SCHEMA).parquet(table_path).select(*ORDER_EXPORT_FIELDS)


def status_counts(orders: DataFrame) -> DataFrame:
    """Running row count per cleaned status (null status one group)."""
    return orders.groupBy(status_key("order_status").alias("order_status")).agg(F.count(F.lit(1)).alias("orders"))


def overwrite_each_batch(result_path: str):
    """A foreachBatch function that replaces ``result_path`` with the batch.

    Used with complete output mode, where every batch is the whole (small) result, so
    replaying a batch after a failure writes the same table again. Call
    :func:`ensure_result_table` first so that a stream with no input still leaves an
    (empty) result behind.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return write


def ensure_result_table(spark: SparkSession, result_path: str, schema: str) -> None:
    """Creates an empty result table at ``result_path`` unless one is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(result_path)


def order_revenue(lines: DataFrame) -> DataFrame:
    """Line revenue per order id: sum of non-null subtotals (null when none), repeated lines counted."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.col("subtotal").cast("double")).alias("order_revenue"))
    )


def monthly_revenue(orders: DataFrame, revenue_per_order: DataFrame, lateness: str = "45 days") -> DataFrame:
    """Revenue per order month from a stream of orders joined to per-order line revenue.

    The watermark on the order time allows orders to arrive ``lateness`` after newer
    ones. The result is keyed by month only, so its state holds one row per month and
    no late order inside the allowance is dropped.
    """
    month = order_month("order_date")
    timed = orders.where(F.col("order_id").isNotNull() & month.isNotNull()).select(
        "order_id",
        month.alias("month"),
        F.coalesce(order_timestamp("order_date"), month_start(month).cast("timestamp_ntz"))
        .cast("timestamp")
        .alias("order_time"),
    )
    joined = timed.withWatermark("order_time", lateness).join(revenue_per_order, "order_id")
    return joined.groupBy("month").agg(F.sum("order_revenue").alias("revenue"))

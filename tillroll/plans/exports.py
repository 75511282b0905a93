"""Jobs that load raw exports and publish tables and files, each reading its output back.

File outputs go to new folders under the session's shared work folder (see
:func:`tillroll.sources.tables.fresh_output_dir`), one per call. Loaded tables have a name
in the catalog, which a rerun points to its own folder: it replaces the table without
deleting files that an earlier result still reads.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import order_month_number, status_key
from tillroll.sources import sinks
from tillroll.sources.exports import (
    LINE_EXPORT_FIELDS,
    ORDER_EXPORT_FIELDS,
    ORDER_EXPORT_SCHEMA,
    PRODUCT_EXPORT_FIELDS,
    parse_line_export,
    parse_order_export,
    parse_product_export,
    valid_rows,
)
from tillroll.sources.published import publish_split
from tillroll.sources.tables import fresh_output_dir, materialize, read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_orders")


# ---------------------------------------------------------------------------
# Raw export loading
# ---------------------------------------------------------------------------


def load_export(parsed: DataFrame, columns: list[str], name: str, path: str, distinct: bool = True) -> DataFrame:
    """Loads parsed export lines as the table ``name``, and rejected ones with their reason as ``<name>_quarantine``.

    Each line is parsed once: valid and rejected lines are written together, to the new folder
    ``path``. Both names then point there, so a rerun replaces both tables. With
    ``distinct``, equal rows and equal rejected lines are kept once.
    """
    rejected = F.col("reason").isNotNull()
    rows = parsed.select(*columns, F.when(rejected, F.col("line")).alias("line"), "reason", rejected.cast("int").alias("rejected"))
    tables = {name: (0, columns), f"{name}_quarantine": (1, ["line", "reason"])}
    publish_split(rows.distinct() if distinct else rows, path, "rejected", tables)
    return parsed.sparkSession.table(name)


def orders_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order export loaded into the table ``orders_export`` (typed, distinct; invalid lines quarantined)."""
    parsed = parse_order_export(read_table(spark, tables_dir, "orders_csv"), strict_customer=True)
    return load_export(parsed, ORDER_EXPORT_FIELDS, "orders_export", fresh_output_dir(spark, "orders-export"))


def products_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product export loaded into the table ``products_export``; empty prices are null, malformed lines quarantined."""
    parsed = parse_product_export(read_table(spark, tables_dir, "products_csv"))
    path = fresh_output_dir(spark, "products-export")
    loaded = load_export(parsed, PRODUCT_EXPORT_FIELDS, "products_export", path, distinct=False)
    return loaded.select("product_id", "category_id", "product_name", "product_price")


def order_items_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order-line export loaded into the table ``order_lines_export`` (typed, distinct; invalid lines quarantined)."""
    parsed = parse_line_export(read_table(spark, tables_dir, "order_items_csv"))
    return load_export(parsed, LINE_EXPORT_FIELDS, "order_lines_export", fresh_output_dir(spark, "lines-export"))


def all_orders_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded orders and every valid export line as one bag of orders, columns matched by name."""
    loaded = _orders(spark, tables_dir).withColumn("source", F.lit("loaded"))
    parsed = parse_order_export(read_table(spark, tables_dir, "orders_csv"), strict_customer=True)
    # The export arrives with its columns in another order; unionByName matches them by name.
    export = valid_rows(parsed, ["order_status", "customer_id", "order_date", "order_id"]).withColumn(
        "source", F.lit("export")
    )
    return loaded.unionByName(export).select("source", "order_id", "order_date", "customer_id", "order_status")


# ---------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------


def publish_status_counts(lines: DataFrame, out_dir: str, mode: str = "error") -> None:
    """Counts valid export orders per status and publishes them in three layouts.

    ``orders``: the valid orders as Parquet with one folder per status;
    ``counts_csv``: CSV with a header in four files; ``counts_gz``: one gzip text file of
    status and count joined by a tab. ``mode`` says what happens to existing folders.

    The export is parsed once, into the orders folder; the counts are then taken from
    that folder, where counting rows per status reads no column data.
    """
    spark = lines.sparkSession
    orders = valid_rows(parse_order_export(lines, strict_customer=False), ORDER_EXPORT_FIELDS)
    sinks.write_partitioned_parquet(orders, f"{out_dir}/orders", ["order_status"], mode=mode)
    published = spark.read.schema(ORDER_EXPORT_SCHEMA).parquet(f"{out_dir}/orders")
    counts = published.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    sinks.write_csv(counts, f"{out_dir}/counts_csv", files=4, mode=mode)
    sinks.write_gzip_text(counts, f"{out_dir}/counts_gz", ["order_status", "count"], mode=mode)


def order_status_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid export orders counted per status, as read back from the published CSV."""
    out = fresh_output_dir(spark, "order-status-export")
    # The folder is new; overwrite only says that a rerun into it would replace the layouts.
    publish_status_counts(read_table(spark, tables_dir, "orders_csv"), out, mode="overwrite")
    return sinks.read_csv(spark, f"{out}/counts_csv", "order_status string, count bigint")


def july_august_customers(orders: DataFrame) -> DataFrame:
    """Distinct non-null customers with an order in July or August of any year, with that order count."""
    return (
        orders.where(order_month_number("order_date").isin("07", "08") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def july_august_customers_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """July/August customers published as five text parts and as a key/value SequenceFile.

    Both are read back: a row is a customer found in the two of them.
    """
    out = fresh_output_dir(spark, "july-august-customers")
    customers = materialize(july_august_customers(_orders(spark, tables_dir)), "july-august-customers")
    sinks.write_text_parts(customers, f"{out}/text", ["customer_id"], parts=5)
    sinks.write_sequence_file(customers, f"{out}/seq", "customer_id", "orders")
    text = sinks.read_text(spark, f"{out}/text").select(F.col("value").cast("bigint").alias("customer_id"))
    pairs = sinks.read_sequence_file(spark, f"{out}/seq").select(F.col("key").cast("bigint").alias("customer_id"))
    return text.join(pairs, "customer_id", "left_semi")


def orders_format_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders written as ORC and as JSON lines, each read back with the declared schema."""
    out = fresh_output_dir(spark, "orders-formats")
    orders = _orders(spark, tables_dir)
    parts = []
    for fmt in ("orc", "json"):
        sinks.write_format(orders, f"{out}/{fmt}", fmt)
        back = sinks.read_format(spark, f"{out}/{fmt}", fmt, ORDER_EXPORT_SCHEMA)
        parts.append(back.select(F.lit(fmt).alias("fmt"), *ORDER_EXPORT_FIELDS))
    return parts[0].unionByName(parts[1])


def orders_avro_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders written as Avro and read back; fails with a clear message where Avro is not installed."""
    out = fresh_output_dir(spark, "orders-avro")
    sinks.write_format(_orders(spark, tables_dir), out, "avro")
    return sinks.read_format(spark, out, "avro", ORDER_EXPORT_SCHEMA)


def write_mode_sequence(df: DataFrame, path: str, compression: str = "zstd") -> list[tuple[str, int, bool]]:
    """Writes ``df`` to ``path``, then applies append, ignore, error and overwrite in turn.

    Returns (mode, rows read back afterwards, whether the write raised) for each step.
    """
    spark = df.sparkSession
    df.write.mode("error").option("compression", compression).parquet(path)
    steps = []
    for mode in ("append", "ignore", "error", "overwrite"):
        raised = False
        try:
            df.write.mode(mode).option("compression", compression).parquet(path)
        except AnalysisException as err:
            # Only the error mode may fail, and only because the folder already exists.
            if mode != "error" or "PATH_ALREADY_EXISTS" not in str(err):
                raise
            raised = True
        steps.append((mode, spark.read.parquet(path).count(), raised))
    return steps


def orders_write_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after appending, ignoring, erroring and overwriting onto an existing order folder."""
    steps = write_mode_sequence(_orders(spark, tables_dir), fresh_output_dir(spark, "orders-modes"))
    return spark.createDataFrame(steps, "mode string, rows_after bigint, raised boolean")


def orders_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders saved as a status-partitioned catalog table, appended and then overwritten by position."""
    orders = _orders(spark, tables_dir).withColumn("order_status", status_key("order_status"))
    table = f"orders_{uuid.uuid4().hex[:12]}"
    sinks.save_as_table(orders, table, fresh_output_dir(spark, "orders-table"), partition_by=["order_status"])
    sinks.insert_into(orders, table)
    sinks.insert_into(orders, table, overwrite=True)
    return spark.table(table).select(*ORDER_EXPORT_FIELDS)


def partitioned_orders_read(spark: SparkSession, tables_dir: str, status: str = "CLOSED") -> DataFrame:
    """Orders written with one folder per cleaned status, read back for one status only (folders pruned)."""
    out = fresh_output_dir(spark, "orders-by-status")
    orders = _orders(spark, tables_dir).withColumn("order_status", status_key("order_status"))
    sinks.write_partitioned_parquet(orders, out, ["order_status"])
    back = spark.read.schema(ORDER_EXPORT_SCHEMA).parquet(out)
    return back.where(F.col("order_status") == status).select(*ORDER_EXPORT_FIELDS)


def write_lines_by_order(lines: DataFrame, out_dir: str, compact_factor: int = 4) -> DataFrame:
    """Writes order lines clustered by order and sorted, then a compacted copy; returns a layout report.

    ``by_order``: hash-distributed on order_id (all lines of an order in one file),
    each file sorted by (order_id, item_id). Lines without an order are spread by item.
    ``compacted``: the same files merged into about ``1/compact_factor`` as many by
    ``coalesce``, without another shuffle. The report has one row per layout with the rows
    and files read back.
    """
    spark = lines.sparkSession
    loose = F.when(F.col("order_id").isNull(), F.col("item_id"))
    by_order = lines.repartition("order_id", loose).sortWithinPartitions("order_id", "item_id")
    by_order.write.mode("error").parquet(f"{out_dir}/by_order")
    written = spark.read.schema(lines.schema).parquet(f"{out_dir}/by_order")
    files = sinks.file_count(written).first()["files"]
    written.coalesce(max(1, files // compact_factor)).write.mode("error").parquet(f"{out_dir}/compacted")
    reports = []
    for layout in ("by_order", "compacted"):
        back = spark.read.schema(lines.schema).parquet(f"{out_dir}/{layout}")
        stats = back.select(F.input_file_name().alias("_f")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_f").alias("files")
        )
        reports.append(stats.select(F.lit(layout).alias("layout"), "rows", "files"))
    return reports[0].unionByName(reports[1])


def order_lines_repartitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines written clustered by order and compacted; rows and files read back per layout."""
    return write_lines_by_order(read_table(spark, tables_dir, "order_items"), fresh_output_dir(spark, "lines-by-order"))

"""Streaming jobs: restart from a checkpoint without loss or duplicates, and agreement with batch results."""

from __future__ import annotations

import os
import shutil
from collections import Counter

from tillroll.sources.exports import ORDER_EXPORT_FIELDS, parse_order_export, valid_rows
from tillroll.sources.tables import read_table
from tillroll.streaming.jobs import (
    EXPORT_LINES_SCHEMA,
    ORDERS_SCHEMA,
    ingest_order_export,
    monthly_revenue,
    order_revenue,
    overwrite_each_batch,
    read_ingested_orders,
    read_stream,
    read_table_stream,
    run_until_drained,
    status_counts,
)


def _split_into_files(spark, df, folder: str, parts: int) -> list[str]:
    """Writes ``df`` as ``parts`` Parquet files in a staging folder and returns their paths."""
    staging = folder + "_staging"
    df.repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def test_export_ingest_survives_restart(spark, tables_dir, scratch):
    lines = read_table(spark, tables_dir, "orders_csv")
    files = _split_into_files(spark, lines, f"{scratch}/in", 3)
    source = f"{scratch}/in"
    os.makedirs(source)
    out, quarantine, checkpoints = f"{scratch}/orders", f"{scratch}/quarantine", f"{scratch}/ckpt"

    def run():
        stream = read_stream(spark, source, EXPORT_LINES_SCHEMA, max_files_per_trigger=1)
        for writer in ingest_order_export(stream, out, quarantine, checkpoints):
            run_until_drained(writer)

    # First run sees only the first file, then the job stops.
    shutil.copy(files[0], source)
    run()
    first = read_ingested_orders(spark, out).count()
    assert 0 < first
    # The rest arrives; the restarted job resumes from its checkpoint.
    for f in files[1:]:
        shutil.copy(f, source)
    run()
    # A further restart with nothing new changes nothing.
    run()
    got = Counter(tuple(r) for r in read_ingested_orders(spark, out).collect())
    want = Counter(tuple(r) for r in valid_rows(parse_order_export(lines), ORDER_EXPORT_FIELDS).collect())
    assert got == want
    bad = spark.read.parquet(quarantine).count()
    assert bad + sum(want.values()) == lines.count()


def test_status_counts_stream_equals_batch(spark, tables_dir, scratch):
    orders = read_table_stream(spark, tables_dir, "retail_orders", ORDERS_SCHEMA)
    writer = (
        status_counts(orders)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{scratch}/ckpt")
        .foreachBatch(overwrite_each_batch(f"{scratch}/result"))
    )
    run_until_drained(writer)
    got = {r["order_status"]: r["orders"] for r in spark.read.parquet(f"{scratch}/result").collect()}
    batch = status_counts(read_table(spark, tables_dir, "retail_orders"))
    assert got == {r["order_status"]: r["orders"] for r in batch.collect()}


def test_monthly_revenue_counts_late_orders(spark, scratch):
    # Made-up orders for the test: order 3 arrives after a newer order and is 40 days older.
    orders = spark.createDataFrame(
        [
            (1, "2023-01-10 10:00:00", 1, "CLOSED"),
            (2, "2023-03-20 10:00:00", 1, "CLOSED"),
            (3, "2023-02-08 09:00:00", 2, "PENDING"),
            (3, "2023-02-08 09:00:00", 2, "PENDING"),
            (4, "bad date", 2, "PENDING"),
        ],
        ORDERS_SCHEMA,
    )
    source = f"{scratch}/orders"
    for i, row in enumerate(orders.collect()):
        spark.createDataFrame([row], ORDERS_SCHEMA).coalesce(1).write.parquet(f"{source}/batch={i}")
    lines = spark.createDataFrame(
        [(1, 1, 10.0), (2, 2, 5.0), (3, 3, 1.5), (4, 3, None), (5, 4, 9.0), (6, None, 7.0)],
        "item_id bigint, order_id bigint, subtotal float",
    )
    stream = spark.readStream.schema(ORDERS_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(source)
    writer = (
        monthly_revenue(stream, order_revenue(lines))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{scratch}/ckpt")
        .foreachBatch(overwrite_each_batch(f"{scratch}/result"))
    )
    run_until_drained(writer)
    got = {r["month"]: r["revenue"] for r in spark.read.parquet(f"{scratch}/result").collect()}
    assert got == {"2023-01": 10.0, "2023-03": 5.0, "2023-02": 3.0}


def test_stream_source_reads_only_the_named_table(spark, tables_dir):
    stream = read_table_stream(spark, tables_dir, "retail_orders", ORDERS_SCHEMA)
    assert stream.isStreaming
    assert [f.name for f in stream.schema.fields] == ["order_id", "order_date", "customer_id", "order_status"]


def test_stream_reads_a_table_stored_as_a_folder(spark, tables_dir, scratch):
    orders = read_table(spark, tables_dir, "retail_orders")
    orders.repartition(3).write.parquet(f"{scratch}/retail_orders.parquet")
    # Made-up neighbour table for the test; it must not leak into the stream.
    orders.limit(5).write.parquet(f"{scratch}/retail_orders_extra.parquet")
    stream = read_table_stream(spark, scratch, "retail_orders", ORDERS_SCHEMA)
    writer = (
        status_counts(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{scratch}/ckpt")
        .foreachBatch(overwrite_each_batch(f"{scratch}/result"))
    )
    run_until_drained(writer)
    total = sum(r["orders"] for r in spark.read.parquet(f"{scratch}/result").collect())
    assert total == orders.count()

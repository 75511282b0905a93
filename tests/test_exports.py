"""Raw export parsing against a plain-Python reading of the same lines, and sink round trips."""

from __future__ import annotations

import csv
import gzip
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.plans import exports
from tillroll.sources import sinks
from tillroll.sources.exports import (
    ORDER_EXPORT_FIELDS,
    invalid_rows,
    parse_order_export,
    parse_product_export,
    valid_rows,
)
from tillroll.sources.tables import read_table

INT = re.compile(r"[+-]?\d+")
DEC = re.compile(r"[+-]?\d+(\.\d+)?")


def _fields(line: str) -> list[str]:
    text = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([text])) if text else [""]


def expected_order(line: str, strict_customer: bool = True):
    f = _fields(line)
    if len(f) != 4 or not INT.fullmatch(f[0]):
        return None
    if f[2] and not INT.fullmatch(f[2]):
        if strict_customer:
            return None
        customer = None
    else:
        customer = int(f[2]) if f[2] else None
    status = f[3].strip(" ").upper() or None
    return (int(f[0]), f[1] or None, customer, status)


def expected_product(line: str):
    f = _fields(line)
    if len(f) != 6 or not INT.fullmatch(f[0]) or not INT.fullmatch(f[1]):
        return None
    if f[4] and not DEC.fullmatch(f[4]):
        return None
    return (int(f[0]), int(f[1]), f[2] or None, float(f[4]) if f[4] else None)


# Made-up export lines for the test: quoting, padding, blank and malformed lines.
ORDER_LINES = [
    "order_id,order_date,customer_id,order_status",
    "1,2021-01-01 00:00:00.0,5,CLOSED",
    "1,2021-01-01 00:00:00.0,5,CLOSED",
    '"2","2021-02-01 10:00:00.0","7","pending"',
    "3,2021-03-01 00:00:00.0,,  complete ",
    "4,,8,COMPLETE\r",
    "5x,2021-01-01 00:00:00.0,5,CLOSED",
    "6,2021-01-01 00:00:00.0,abc,CLOSED",
    "7,2021-01-01 00:00:00.0,5",
    "8,2021-01-01 00:00:00.0,5,CLOSED,EXTRA",
    "",
    '9,"2021-01-01, late",5,ON_HOLD',
    "10,2021-01-01 00:00:00.0,5,",
]


def test_order_lines_match_plain_python(spark):
    df = spark.createDataFrame([(x,) for x in ORDER_LINES], "line string")
    for strict in (True, False):
        got = Counter(tuple(r) for r in valid_rows(parse_order_export(df, strict_customer=strict), ORDER_EXPORT_FIELDS).collect())
        want = Counter(e for e in (expected_order(x, strict) for x in ORDER_LINES) if e is not None)
        assert got == want
    parsed = parse_order_export(df)
    assert parsed.count() == len(ORDER_LINES)
    reasons = {r["line"]: r["reason"] for r in invalid_rows(parsed).collect()}
    assert reasons["5x,2021-01-01 00:00:00.0,5,CLOSED"] == "order_id"
    assert reasons["6,2021-01-01 00:00:00.0,abc,CLOSED"] == "customer_id"
    assert reasons["7,2021-01-01 00:00:00.0,5"] == "field_count"
    assert reasons[""] == "field_count"


def test_export_edges(spark):
    """Made-up lines with the outcome written out by hand."""
    orders = {
        "9223372036854775807,d,1234567890123456789,x": (9223372036854775807, "d", 1234567890123456789, "X"),
        "9223372036854775808,d,1,x": "order_id",
        "1,d,-,x": "customer_id",
        '1,d,"",x': (1, "d", None, "X"),
        '1,5" d,2,x': (1, '5" d', 2, "X"),
        '1,"d" e,2,x': "field_count",
    }
    products = {
        "8,12345678901,Pan,d,1.5,u": "category_id",
        '8,3,5" Pan,d,1.5,u': (8, 3, '5" Pan', 1.5),
        '8,3,"Pan, 5"" wide",d,,u': (8, 3, 'Pan, 5" wide', None),
        '8,3,Pan,d,"1,5",u': "product_price",
    }
    columns = ["product_id", "category_id", "product_name", "product_price"]
    for lines, parse, names in ((orders, parse_order_export, ORDER_EXPORT_FIELDS), (products, parse_product_export, columns)):
        parsed = parse(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
        assert {r.line: r.reason or tuple(r[n] for n in names) for r in parsed} == lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_export_table_matches_plain_python(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "orders_csv")
    raw = [r["line"] for r in lines.collect()]
    got = Counter(tuple(r) for r in valid_rows(parse_order_export(lines), ORDER_EXPORT_FIELDS).collect())
    want = Counter(e for e in (expected_order(x) for x in raw) if e is not None)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_export_matches_plain_python(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "products_csv")
    raw = [r["line"] for r in lines.collect()]
    cols = ["product_id", "category_id", "product_name", "product_price"]
    got = Counter(tuple(r) for r in valid_rows(parse_product_export(lines), cols).collect())
    want = Counter(e for e in (expected_product(x) for x in raw) if e is not None)
    assert got == want
    assert parse_product_export(lines).count() == len(raw)


def test_orders_csv_load_is_distinct_and_rerunnable(spark, tables_dir):
    first = exports.orders_csv_load(spark, tables_dir)
    n = first.count()
    assert n == first.distinct().count()
    again = exports.orders_csv_load(spark, tables_dir)
    assert again.count() == n


def test_status_export_layouts(spark, tables_dir, scratch):
    lines = read_table(spark, tables_dir, "orders_csv")
    exports.publish_status_counts(lines, scratch)
    counts = sinks.read_csv(spark, f"{scratch}/counts_csv", "order_status string, count bigint")
    valid = valid_rows(parse_order_export(lines, strict_customer=False), ORDER_EXPORT_FIELDS)
    assert counts.agg(F.sum("count")).first()[0] == valid.count()
    csv_files = [f for f in os.listdir(f"{scratch}/counts_csv") if f.endswith(".csv")]
    assert len(csv_files) == 4
    gz = [f for f in os.listdir(f"{scratch}/counts_gz") if f.endswith(".gz")]
    assert len(gz) == 1
    with gzip.open(f"{scratch}/counts_gz/{gz[0]}", "rt") as fh:
        rows = [line.rstrip("\n").split("\t") for line in fh]
    assert sum(int(c) for _, c in rows) == valid.count()
    folders = {d for d in os.listdir(f"{scratch}/orders") if d.startswith("order_status=")}
    assert "order_status=CLOSED" in folders


def test_format_round_trips_keep_the_bag(spark, tables_dir):
    orders = read_table(spark, tables_dir, "retail_orders")
    back = exports.orders_format_roundtrip(spark, tables_dir)
    for fmt in ("orc", "json"):
        part = back.where(F.col("fmt") == fmt).drop("fmt")
        assert part.exceptAll(orders).count() == 0 and orders.exceptAll(part).count() == 0


def test_avro_fails_clearly_when_unavailable(spark, tables_dir):
    try:
        out = exports.orders_avro_roundtrip(spark, tables_dir)
    except sinks.FormatUnavailableError as err:
        assert "avro" in str(err)
    else:
        orders = read_table(spark, tables_dir, "retail_orders")
        assert out.exceptAll(orders).count() == 0


def test_write_modes_sequence(spark, tables_dir):
    rows = {r["mode"]: (r["rows_after"], r["raised"]) for r in exports.orders_write_modes(spark, tables_dir).collect()}
    n = read_table(spark, tables_dir, "retail_orders").count()
    assert rows == {"append": (2 * n, False), "ignore": (2 * n, False), "error": (2 * n, True), "overwrite": (n, False)}


def test_catalog_table_overwrite_leaves_one_copy(spark, tables_dir):
    out = exports.orders_catalog_table(spark, tables_dir)
    orders = read_table(spark, tables_dir, "retail_orders").withColumn("order_status", F.upper(F.trim("order_status")))
    assert out.exceptAll(orders).count() == 0 and orders.exceptAll(out).count() == 0


def test_partitioned_read_prunes_folders(spark, tables_dir):
    out = exports.partitioned_orders_read(spark, tables_dir)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "CLOSED" in plan
    orders = read_table(spark, tables_dir, "retail_orders").withColumn("order_status", F.upper(F.trim("order_status")))
    closed = orders.where(F.col("order_status") == "CLOSED")
    assert out.exceptAll(closed).count() == 0 and closed.exceptAll(out).count() == 0


def test_lines_by_order_layout(spark, tables_dir, scratch):
    lines = read_table(spark, tables_dir, "order_items")
    report = {r["layout"]: (r["rows"], r["files"]) for r in exports.write_lines_by_order(lines, scratch).collect()}
    assert report["by_order"][0] == report["compacted"][0] == lines.count()
    assert report["compacted"][1] <= report["by_order"][1]
    import pyarrow.parquet as pq

    for f in os.listdir(f"{scratch}/by_order"):
        if f.endswith(".parquet"):
            t = pq.read_table(f"{scratch}/by_order/{f}", columns=["order_id", "item_id"]).to_pylist()
            keys = [(r["order_id"] is not None, r["order_id"] or 0, r["item_id"]) for r in t]
            assert keys == sorted(keys)
    back = spark.read.parquet(f"{scratch}/by_order").withColumn("f", F.input_file_name())
    assert back.groupBy("order_id").agg(F.count_distinct("f").alias("n")).where("n > 1").count() == 0


def test_july_august_export_round_trips(spark, tables_dir, scratch):
    customers = exports.july_august_customers(read_table(spark, tables_dir, "retail_orders"))
    sinks.write_text_parts(customers, f"{scratch}/text", ["customer_id"], parts=5)
    sinks.write_sequence_file(customers, f"{scratch}/seq", "customer_id", "orders")
    text = sinks.read_text(spark, f"{scratch}/text").select(F.col("value").cast("bigint").alias("customer_id"))
    seq = sinks.read_sequence_file(spark, f"{scratch}/seq").select(F.col("key").cast("bigint").alias("customer_id"))
    ids = customers.select("customer_id")
    assert text.exceptAll(ids).count() == 0 and ids.exceptAll(text).count() == 0
    assert seq.exceptAll(ids).count() == 0 and ids.exceptAll(seq).count() == 0
    parts = [f for f in os.listdir(f"{scratch}/text") if f.startswith("part-")]
    assert len(parts) == 5


def test_all_orders_union_keeps_every_row(spark, tables_dir):
    out = exports.all_orders_union(spark, tables_dir)
    loaded = read_table(spark, tables_dir, "retail_orders").count()
    valid = valid_rows(parse_order_export(read_table(spark, tables_dir, "orders_csv")), ORDER_EXPORT_FIELDS).count()
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {"loaded": loaded, "export": valid}


def test_csv_options_pass_through(spark, scratch):
    # Made-up rows for the test: a padded name and a date to format.
    import datetime as dt

    df = spark.createDataFrame([("  padded", dt.date(2021, 3, 5))], "name string, day date")
    sinks.write_csv(df, f"{scratch}/csv", files=1, dateFormat="dd/MM/yyyy", ignoreLeadingWhiteSpace="false")
    text = "".join(open(os.path.join(f"{scratch}/csv", f)).read() for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv"))
    assert "05/03/2021" in text and "  padded" in text
    back = sinks.read_csv(spark, f"{scratch}/csv", "name string, day date", dateFormat="dd/MM/yyyy")
    assert back.first()["day"] == dt.date(2021, 3, 5)

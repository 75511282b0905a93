"""The command line lists every report and runs one into a new folder."""

from __future__ import annotations

from tillroll import cli


def test_lists_reports(capsys):
    cli.main(["list"])
    names = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"product_revenue", "salary_rank_by_dept", "orders_csv_stream_ingest"} <= names


def test_runs_a_report(spark, tables_dir, scratch):
    out = f"{scratch}/product_revenue"
    assert cli.main(["run", "product_revenue", tables_dir, out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["product_id", "revenue", "lines"]
    assert written.count() == spark.read.parquet(f"{tables_dir}/order_items.parquet").select("product_id").distinct().count()


def test_every_report_says_what_it_does():
    missing = [name for name, fn in cli.reports().items() if not (fn.__doc__ or "").strip()]
    assert missing == []

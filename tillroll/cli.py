"""Command line: list the reports, or run one over a tables folder and write its result.

    python -m tillroll list
    python -m tillroll run REPORT TABLES_DIR OUTPUT_PATH [--format parquet]

Run it with ``spark-submit`` on a cluster; the session takes its settings from there.
The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import exports, order_joins, order_lines, orders, products, profiles, sales, small_tables, staff, streams
from tillroll.sources.tables import release_work_tables

_MODULES = [orders, order_lines, order_joins, products, sales, staff, small_tables, profiles, exports, streams]


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report function, by name: the public functions of the plan modules taking (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parses ``argv`` and lists the reports or runs one; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tillroll", description="Retail and staff reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("report")
    run.add_argument("tables_dir")
    run.add_argument("output_path")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    table = reports()
    if args.command == "list":
        for name, fn in table.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name}\t{summary}")
        return 0
    if args.report not in table:
        parser.error(f"unknown report {args.report!r}; see 'tillroll list'")
    session = spark or SparkSession.builder.appName(f"tillroll-{args.report}").getOrCreate()
    with release_work_tables(session):
        table[args.report](session, args.tables_dir).write.mode("error").format(args.format).save(args.output_path)
    return 0

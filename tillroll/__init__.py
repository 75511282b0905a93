"""tillroll: retail and staff analytics on Spark DataFrames.

The package is organised by concern:

* ``sources``   – table loading, raw-export parsing and file sinks with read-back;
* ``functions`` – column expressions (date cleaning, text, nested values, JSON, UDFs);
* ``operators`` – reusable table-level building blocks (joins, ranks, top-k,
  bag algebra, sampling, layout, reporting chains);
* ``plans``     – the named reports, each a function ``(spark, tables_dir) -> DataFrame``;
* ``streaming`` – Structured Streaming jobs over the same tables;
* ``cli``       – ``python -m tillroll list`` / ``run REPORT TABLES_DIR OUTPUT_PATH``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

"""Operators that prepare text corpora for language-model training, and their reports.

Each module holds one operator with its report, a function ``(spark, tables_dir) ->
DataFrame``. The rest of the library does not depend on this subpackage.
"""

"""Text helpers, including the Arrow-batched Python UDFs that can be called from SQL.

Built-in string functions run inside whole-stage code generation and are always
preferred. Title-casing by letter runs is the one rule with no built-in equivalent
(``initcap`` only splits on spaces), so it is a pandas UDF: rows travel to Python in
Arrow batches, never one at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _make_title_case():
    # Built inside a factory so the function is pickled by value and Python workers
    # need not import this package.
    import re

    letters = re.compile(r"[^\W\d_]+")

    def cap(m: "re.Match[str]") -> str:
        w = m.group(0)
        return w[:1].upper() + w[1:].lower()

    @pandas_udf("string")
    def title_case(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else letters.sub(cap, v), na_action="ignore")

    return title_case


def _make_char_length():
    @pandas_udf("int")
    def char_length(s: pd.Series) -> pd.Series:
        return s.str.len().astype("Int32")

    return char_length


def title_case_udf():
    """A pandas UDF: each maximal run of letters gets an upper-case first letter, the rest lower-case."""
    return _make_title_case()


def char_length_udf():
    """A pandas UDF: number of Unicode characters."""
    return _make_char_length()


def register_text_udfs(spark: SparkSession) -> None:
    """Makes ``title_case`` and ``char_length_udf`` callable from SQL in this session."""
    spark.udf.register("title_case", title_case_udf())
    spark.udf.register("char_length_udf", char_length_udf())


def utf8_hex(c: str | Column) -> Column:
    """Upper-case hex of the UTF-8 bytes of a string."""
    return F.hex(F.encode(c, "UTF-8"))

"""Expressions over arrays, key/value entry lists and maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_entry_per_key(entries: str | Column) -> Column:
    """Keeps the first entry of each key in an array of (key, value) structs; null keys are dropped.

    Building a map from the result never meets a duplicate key, which Spark would reject.
    """
    e = _col(entries)
    keys = F.transform(e, lambda x: x["key"])
    return F.filter(e, lambda x, i: x["key"].isNotNull() & (F.array_position(keys, x["key"]) == i + 1))


def entries_to_map(entries: str | Column) -> Column:
    """A map from (key, value) entries, first entry winning; null stays null, empty gives an empty map."""
    return F.map_from_entries(first_entry_per_key(entries))


def entry_value(entries: str | Column, key: str) -> Column:
    """Value of the first entry whose key equals ``key``; null if there is none."""
    return F.get(F.filter(_col(entries), lambda x: x["key"] == F.lit(key)), 0)["value"]


def size_or_null(c: str | Column) -> Column:
    """Element count of an array or map; null (not -1) for a null collection."""
    col = _col(c)
    return F.when(col.isNotNull(), F.size(col))

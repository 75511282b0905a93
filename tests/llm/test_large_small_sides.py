"""Corpus operators give the same rows when the small sides of their joins are too large to copy."""

from __future__ import annotations

from functools import partial

import pytest

from tillroll.llm import benchmark_overlap, repeated_lines
from tillroll.operators.joins import join_small_side


@pytest.fixture()
def nothing_copied(monkeypatch):
    def apply():
        for module in (benchmark_overlap, repeated_lines):
            monkeypatch.setattr(module, "join_small_side", partial(join_small_side, max_bytes=1))

    return apply


def test_one_footer_on_every_document(spark, nothing_copied):
    """Made-up documents: one line is common to all, some are nearly equal, one passage is everywhere."""
    footer = "All rights reserved by the owners of this page and their partners"
    body = "document {} speaks of {} things that no other document mentions today"
    rows = [(i, body.format(i * 7919, i * 31) + "\n" + footer + ("." if i % 3 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    items = spark.createDataFrame([("a", footer), ("b", " ".join(["x"] * 20))], "item_id string, text string")

    def results():
        lines = repeated_lines.drop_repeated_lines(docs).collect()
        return sorted(map(tuple, lines)), sorted(map(str, benchmark_overlap.benchmark_hits(docs, items).collect()))

    copied = results()
    nothing_copied()
    assert results() == copied
    assert sum(n_kept == 2 for *_, n_kept in copied[0]) == 1

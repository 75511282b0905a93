"""Column expressions on made-up odd values: padded, partial, foreign and impossible dates and statuses."""

from __future__ import annotations

import datetime as dt

from tillroll.functions.dates import (
    epoch_seconds_utc,
    order_day,
    order_month,
    order_month_number,
    order_timestamp,
    order_year,
    status_key,
)
from tillroll.functions.nested import entries_to_map, entry_value, size_or_null

DATES = [
    "2021-03-05 10:20:30",
    "  2021-03-05 10:20:30  ",
    "2021-03-05",
    "2021/03/05 10:20:30",
    "03/05/2021",
    "",
    None,
    "2021-02-30 00:00:00",
    "2021-13-01",
    "2021-03-05T10:20:30",
]


def test_date_text_rules(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(DATES)], "i int, d string")
    rows = {
        r["i"]: r
        for r in df.select(
            "i",
            order_year("d").alias("y"),
            order_month_number("d").alias("m"),
            order_month("d").alias("ym"),
            order_day("d").alias("day"),
            order_timestamp("d").alias("ts"),
        ).collect()
    }
    assert (rows[0]["y"], rows[0]["m"], rows[0]["ym"]) == ("2021", "03", "2021-03")
    assert rows[1]["day"] == dt.date(2021, 3, 5) and rows[1]["ts"] == dt.datetime(2021, 3, 5, 10, 20, 30)
    assert rows[2]["ts"] == dt.datetime(2021, 3, 5)
    for i in (3, 4, 5, 6):
        assert rows[i]["y"] is None and rows[i]["day"] is None and rows[i]["ts"] is None
    # A usable year-month prefix with an impossible day still has a year and month.
    assert rows[7]["ym"] == "2021-02" and rows[7]["day"] is None and rows[7]["ts"] is None
    assert rows[8]["day"] is None
    assert rows[9]["day"] == dt.date(2021, 3, 5) and rows[9]["ts"] is None


def test_epoch_seconds_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("1970-01-02 00:00:01",)], "d string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(epoch_seconds_utc(order_timestamp("d"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 86401


def test_status_key(spark):
    df = spark.createDataFrame([(" closed ",), ("Pending",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(status_key("s")).collect()] == ["CLOSED", "PENDING", None, ""]


def test_entry_lists(spark):
    # Made-up entry lists: a repeated key, a null value, a null key, empty and null lists.
    rows = [
        (1, [("hair", "red"), ("hair", "blue"), ("eye", None)]),
        (2, [(None, "x"), ("k", "v")]),
        (3, []),
        (4, None),
    ]
    df = spark.createDataFrame(rows, "id int, e array<struct<key:string,value:string>>")
    got = {
        r["id"]: (r["m"], r["hair"], r["n"])
        for r in df.select("id", entries_to_map("e").alias("m"), entry_value("e", "hair").alias("hair"), size_or_null("e").alias("n")).collect()
    }
    assert got[1] == ({"hair": "red", "eye": None}, "red", 3)
    assert got[2] == ({"k": "v"}, None, 2)
    assert got[3] == ({}, None, 0)
    assert got[4] == (None, None, None)

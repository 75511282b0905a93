"""Profile reports (arrays, entry lists, maps, JSON) against plain-Python versions over the same rows."""

from __future__ import annotations

import json
import os
import re

import pytest

from tillroll.plans import products, profiles
from tillroll.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _rows(spark, tables: str):
    return {r["profile_id"]: r for r in read_table(spark, tables, "profiles").collect()}


def _first_wins(entries):
    if entries is None:
        return None
    out = {}
    for e in entries:
        if e["key"] is not None and e["key"] not in out:
            out[e["key"]] = e["value"]
    return out


def _distinct(xs):
    out = []
    for x in xs:
        if x not in out:
            out.append(x)
    return out


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_collection_access(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.profile_collection_access(spark, tables).collect():
        p = src[r["profile_id"]]
        langs, props = p["languages"], p["properties"]
        assert r["languages_size"] == (None if langs is None else len(langs))
        assert r["properties_size"] == (None if props is None else len(props))
        assert r["first_language"] == (langs[0] if langs else None)
        hair = [e["value"] for e in (props or []) if e["key"] == "hair"]
        assert r["hair"] == (hair[0] if hair else None)
        assert r["first_name_struct"]["first_name"] == p["first_name"]
        assert r["first_name_struct"]["last_name"] == "Harris"


def test_language_arrays(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.profile_language_arrays(spark, tables).collect():
        langs = src[r["profile_id"]]["languages"]
        if langs is None:
            assert all(r[c] is None for c in ("max_lang", "min_lang", "distinct_langs", "slice_2_4", "sorted_langs"))
            continue
        present = [x for x in langs if x is not None]
        assert r["max_lang"] == (max(present) if present else None)
        assert r["min_lang"] == (min(present) if present else None)
        assert r["distinct_langs"] == _distinct(langs)
        assert r["slice_2_4"] == langs[1:5]
        assert r["sorted_langs"] == sorted(present) + [None] * (len(langs) - len(present))


def _has_null(xs):
    return any(x is None for x in xs)


def test_score_set_ops(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.score_array_set_ops(spark, tables).collect():
        a, b = src[r["profile_id"]]["scores1"], src[r["profile_id"]]["scores2"]
        if a is None or b is None:
            assert r["union_s"] is None and r["except_s"] is None and r["intersect_s"] is None
            assert r["overlap"] is None and r["zip_len"] is None
        else:
            assert r["union_s"] == _distinct(a + b)
            assert r["except_s"] == [x for x in _distinct(a) if x not in b]
            assert r["intersect_s"] == [x for x in _distinct(a) if x in b]
            shared = any(x is not None and x in b for x in a)
            expect = True if shared else (None if a and b and (_has_null(a) or _has_null(b)) else False)
            assert r["overlap"] == expect
            assert r["zip_len"] == max(len(a), len(b))
        assert r["joined"] == (None if b is None else "|".join("*" if x is None else str(x) for x in b))


def test_property_maps(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.profile_property_maps(spark, tables).collect():
        m = _first_wins(src[r["profile_id"]]["properties"])
        assert r["props"] == m
        if m is None:
            assert r["prop_keys"] is None and r["prop_values"] is None
        else:
            assert r["prop_keys"] == sorted(m)
            assert r["prop_values"] == [m[k] for k in sorted(m)]


def test_explodes(spark, tables):
    src = _rows(spark, tables)
    want = []
    for pid, p in src.items():
        langs = p["languages"]
        if not langs:
            want.append((pid, None, None))
        else:
            want += [(pid, i, x) for i, x in enumerate(langs)]
    got = [tuple(r) for r in profiles.explode_languages(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    want = [(pid, e["key"], e["value"]) for pid, p in src.items() for e in (p["properties"] or [])]
    got = [tuple(r) for r in profiles.explode_properties(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_sequence_and_flatten(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.score_sequence_flatten(spark, tables).collect():
        p = src[r["profile_id"]]
        s = p["scores1"][0] if p["scores1"] else None
        e = p["scores2"][0] if p["scores2"] else None
        if s is None or e is None:
            assert r["seq"] is None
        else:
            step = 1 if e >= s else -1
            assert r["seq"] == list(range(s, e + step, step))
        g = p["score_groups"]
        if g is None or any(x is None for x in g):
            assert r["flat"] is None
        else:
            assert r["flat"] == [x for inner in g for x in inner]


def test_search_and_build(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.profile_array_search_build(spark, tables).collect():
        p = src[r["profile_id"]]
        langs = p["languages"]
        if langs is None:
            assert r["knows_spark"] is None and r["spark_pos"] is None
        else:
            has = "Spark" in langs
            assert r["knows_spark"] == (True if has else (None if _has_null(langs) else False))
            assert r["spark_pos"] == (langs.index("Spark") + 1 if has else 0)
        assert r["name_city"] == [p["first_name"], p["city"]]
        assert r["repeated_city"] == [p["city"]] * 3
        m = _first_wins(p["properties"])
        assert r["merged"] == (None if m is None else {**m, "city": p["city"]})


def test_json_round_trip(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.profiles_json_roundtrip(spark, tables).collect():
        p = src[r["profile_id"]]
        doc = json.loads(r["json"])
        assert doc["first_name"] == p["first_name"]
        assert r["parsed_first_name"] == p["first_name"]
        assert r["parsed_languages"] == p["languages"]
        props = None if p["properties"] is None else [{"key": e["key"], "value": e["value"]} for e in p["properties"]]
        assert doc["properties"] == props


def test_street_suffixes(spark, tables):
    for r in profiles.street_suffix_expand(spark, tables).collect():
        s = r["street"]
        want = None if s is None else re.sub(r" St$", " Street", re.sub(r" Rd$", " Road", s))
        assert r["new_street"] == want


def _title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), s)


def test_title_case_udf_from_sql(spark, tables):
    src = {r["product_id"]: r["product_name"] for r in read_table(spark, tables, "products").collect()}
    for r in products.product_name_title_case(spark, tables).collect():
        name = src[r["product_id"]]
        assert r["title_name"] == (None if name is None else _title(name))
        assert r["name_length"] == (None if name is None else len(name))


def test_title_case_rule(spark):
    # Made-up names for the test, with hyphens, digits and a null.
    df = spark.createDataFrame([(1, "HEAVY-DUTY kettle"), (2, "öko 12x pack"), (3, None)], "product_id bigint, product_name string")
    df.createOrReplaceTempView("title_case_probe")
    from tillroll.functions.text import register_text_udfs

    register_text_udfs(spark)
    got = {r[0]: r[1] for r in spark.sql("SELECT product_id, title_case(product_name) FROM title_case_probe").collect()}
    assert got == {1: "Heavy-Duty Kettle", 2: "Öko 12X Pack", 3: None}


def test_language_cleanup(spark, tables):
    src = _rows(spark, tables)
    for r in profiles.profile_language_cleanup(spark, tables).collect():
        langs = src[r["profile_id"]]["languages"]
        if langs is None:
            assert r["without_nulls"] is None and r["without_java"] is None
            continue
        assert r["without_nulls"] == [x for x in langs if x is not None]
        assert r["without_java"] == [x for x in langs if x != "Java"]
        assert r["shuffle_is_permutation"] is True


def test_order_json_fields(spark, tables):
    from tillroll.plans import orders

    src = {}
    for r in read_table(spark, tables, "retail_orders").collect():
        src[r["order_id"]] = r
    for r in orders.order_json_fields(spark, tables).collect():
        o = src[r["order_id"]]
        doc = json.loads(r["json"])
        assert doc == {k: o[k] for k in ("order_id", "order_date", "customer_id", "order_status")}
        assert r["id_text"] == str(o["order_id"])
        assert r["status_text"] == o["order_status"]
        assert r["customer_id"] == o["customer_id"]

"""Reports over the product table: price rankings, name clean-up, search and URL parsing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import register_text_udfs, utf8_hex
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.tables import read_table


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def top_priced_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` dearest priced products (ties to the smaller id), with positions 1..n.

    ``orderBy(...).limit(n)`` is a per-task top-n merge, not a full sort.
    """
    order = [F.col("product_price").desc(), F.col("product_id").asc()]
    top = (
        _products(spark, tables_dir)
        .where(F.col("product_price").isNotNull())
        .select("product_id", "product_name", "product_price")
        .orderBy(*order)
        .limit(n)
    )
    # The window sees only the n kept rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "product_id", "product_name", "product_price")


TOP_PRICED_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY product_price DESC, product_id ASC) AS INTEGER) AS position,
         product_id, product_name, product_price FROM products WHERE product_price IS NOT NULL
) WHERE position <= 5
"""


def top_priced_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` dearest products of each category as flat rows (ties to the smaller id)."""
    priced = _products(spark, tables_dir).where(
        F.col("product_price").isNotNull() & F.col("category_id").isNotNull()
    )
    top = top_n_per_group(
        priced, ["category_id"], [F.col("product_price").desc(), F.col("product_id").asc()], k
    )
    return top.select("category_id", "position", "product_id", "product_price")


TOP_PRICED_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT category_id,
         CAST(row_number() OVER (PARTITION BY category_id ORDER BY product_price DESC, product_id ASC) AS INTEGER) AS position,
         product_id, product_price
  FROM products WHERE product_price IS NOT NULL AND category_id IS NOT NULL
) WHERE position <= 3
"""


def product_name_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, case-mapped, padded or cut to 20, first word, first space position, reversed names."""
    t = F.trim("product_name")
    return _products(spark, tables_dir).select(
        "product_id",
        t.alias("trimmed"),
        F.lower(t).alias("lower"),
        F.upper(t).alias("upper"),
        F.rpad(t, 20, ".").alias("padded"),
        F.substring_index(t, " ", 1).alias("first_word"),
        F.instr(t, " ").alias("space_pos"),
        F.reverse(t).alias("reversed"),
    )


PRODUCT_NAME_CLEANUP_SQL = """
WITH t AS (SELECT product_id, trim(product_name) AS trimmed FROM products)
SELECT product_id, trimmed, lower(trimmed) AS lower, upper(trimmed) AS upper,
       CASE WHEN length(trimmed) >= 20 THEN substr(trimmed, 1, 20) ELSE rpad(trimmed, 20, '.') END AS padded,
       split_part(trimmed, ' ', 1) AS first_word, CAST(instr(trimmed, ' ') AS INTEGER) AS space_pos,
       reverse(trimmed) AS reversed
FROM t
"""


def product_name_title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names title-cased by letter runs and their character length, through SQL-registered UDFs."""
    register_text_udfs(spark)
    view = f"products_{uuid.uuid4().hex[:12]}"
    _products(spark, tables_dir).createOrReplaceTempView(view)
    try:
        # The view is resolved when the query is analysed, so it can be dropped afterwards.
        return spark.sql(
            f"SELECT product_id, title_case(product_name) AS title_name, "
            f"char_length_udf(product_name) AS name_length FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def product_text_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose name starts with 'Pro', contains '-Pack', is like '%Kettle%' or ends in three digits."""
    name = F.col("product_name")
    flags = _products(spark, tables_dir).select(
        "product_id",
        name.startswith("Pro").alias("starts_pro"),
        name.contains("-Pack").alias("has_pack"),
        name.like("%Kettle%").alias("like_kettle"),
        name.rlike(r"\d{3}$").alias("rx_digits"),
    )
    return flags.where(F.col("starts_pro") | F.col("has_pack") | F.col("like_kettle") | F.col("rx_digits"))


PRODUCT_TEXT_SEARCH_SQL = r"""
SELECT * FROM (
  SELECT product_id, starts_with(product_name, 'Pro') AS starts_pro, contains(product_name, '-Pack') AS has_pack,
         product_name LIKE '%Kettle%' AS like_kettle, regexp_matches(product_name, '\d{3}$') AS rx_digits
  FROM products
) WHERE starts_pro OR has_pack OR like_kettle OR rx_digits
"""


def product_image_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, file name and numeric id of each image URL; hex and dashed forms of the product name."""
    img = F.col("product_image")
    digits = F.regexp_extract(img, r"(\d+)\.jpg$", 1)
    return _products(spark, tables_dir).select(
        "product_id",
        F.regexp_extract(img, r"://([^/]*)", 1).alias("host"),
        F.substring_index(img, "/", -1).alias("file_name"),
        F.when(digits != "", digits.try_cast("bigint")).alias("image_id"),
        utf8_hex("product_name").alias("name_hex"),
        F.translate("product_name", ' "', "-").alias("name_dashed"),
    )


PRODUCT_IMAGE_PARTS_SQL = r"""
SELECT product_id, regexp_extract(product_image, '://([^/]*)', 1) AS host,
       CASE WHEN product_image IS NOT NULL THEN regexp_extract(product_image, '[^/]*$') END AS file_name,
       TRY_CAST(NULLIF(regexp_extract(product_image, '(\d+)\.jpg$', 1), '') AS BIGINT) AS image_id,
       upper(hex(encode(product_name))) AS name_hex,
       replace(replace(product_name, ' ', '-'), '"', '') AS name_dashed
FROM products
"""


def product_name_text_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further text forms of product names: capitalised words, one-sided trims, padding,
    slices by position and by word, a position search, an overlay, repetition and a
    formatted price."""
    name = F.col("product_name")
    return _products(spark, tables_dir).select(
        "product_id",
        F.initcap(name).alias("initcap_name"),
        F.ltrim(name).alias("left_trimmed"),
        F.rtrim(name).alias("right_trimmed"),
        F.lpad(name, 25, "*").alias("left_padded"),
        F.substring(name, 1, 3).alias("prefix_3"),
        F.substring_index(name, " ", -1).alias("last_word"),
        F.get(F.split(name, " "), 1).alias("second_word"),
        F.locate("e", name, 3).alias("e_from_3"),
        F.overlay(name, F.lit("###"), 1, 3).alias("overlaid"),
        F.repeat(F.substring_index(name, " ", 1), 2).alias("first_word_twice"),
        F.when(F.col("product_price").isNotNull(), F.format_string("%.2f", F.col("product_price"))).alias("price_text"),
    )


PRODUCT_NAME_TEXT_FORMS_SQL = """
SELECT product_id,
       array_to_string(list_transform(string_split(lower(product_name), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS initcap_name,
       ltrim(product_name, ' ') AS left_trimmed, rtrim(product_name, ' ') AS right_trimmed,
       lpad(product_name, 25, '*') AS left_padded, substr(product_name, 1, 3) AS prefix_3,
       string_split(product_name, ' ')[-1] AS last_word, string_split(product_name, ' ')[2] AS second_word,
       CAST(CASE WHEN instr(substr(product_name, 3), 'e') > 0 THEN instr(substr(product_name, 3), 'e') + 2 ELSE 0 END AS INTEGER) AS e_from_3,
       '###' || substr(product_name, 4) AS overlaid,
       repeat(string_split(product_name, ' ')[1], 2) AS first_word_twice,
       CASE WHEN product_price IS NOT NULL THEN printf('%.2f', product_price) END AS price_text
FROM products
"""

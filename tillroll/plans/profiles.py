"""Reports over people profiles with nested values: arrays, entry lists, maps and JSON.

Everything here is a per-row expression over Spark's higher-order functions, so it
runs inside generated code with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.nested import entries_to_map, entry_value, size_or_null
from tillroll.sources.tables import read_table

# One sample document of the profile JSON shape, used to infer its schema.
PROFILE_JSON_SAMPLE = '{"first_name": "Ann", "languages": ["Scala", null], "properties": [{"key": "hair", "value": "red"}]}'


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profiles")


def profile_collection_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of languages and properties, the first language, the 'hair' property and a name struct."""
    return _profiles(spark, tables_dir).select(
        "profile_id",
        size_or_null("languages").alias("languages_size"),
        size_or_null("properties").alias("properties_size"),
        F.try_element_at("languages", F.lit(1)).alias("first_language"),
        entry_value("properties", "hair").alias("hair"),
        F.struct(F.col("first_name").alias("first_name"), F.lit("Harris").alias("last_name")).alias("first_name_struct"),
    )


def profile_language_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest and smallest language, distinct languages in first-seen order, a slice and a sorted copy."""
    langs = F.col("languages")
    return _profiles(spark, tables_dir).select(
        "profile_id",
        F.array_max(langs).alias("max_lang"),
        F.array_min(langs).alias("min_lang"),
        F.array_distinct(langs).alias("distinct_langs"),
        F.slice(langs, 2, 4).alias("slice_2_4"),
        F.array_sort(langs).alias("sorted_langs"),
    )


def score_array_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union, difference and intersection of the two score arrays, a joined text, overlap and zip length."""
    s1, s2 = F.col("scores1"), F.col("scores2")
    return _profiles(spark, tables_dir).select(
        "profile_id",
        F.array_union(s1, s2).alias("union_s"),
        F.array_except(s1, s2).alias("except_s"),
        F.array_intersect(s1, s2).alias("intersect_s"),
        F.array_join(s2, "|", "*").alias("joined"),
        F.arrays_overlap(s1, s2).alias("overlap"),
        size_or_null(F.arrays_zip(s1, s2)).alias("zip_len"),
    )


def profile_property_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property entries as a map (first entry per key wins), its sorted keys and their values."""
    p = _profiles(spark, tables_dir).select("profile_id", entries_to_map("properties").alias("props"))
    keys = F.array_sort(F.map_keys("props"))
    return p.select(
        "profile_id",
        "props",
        keys.alias("prop_keys"),
        F.transform(keys, lambda k: F.col("props")[k]).alias("prop_values"),
    )


def explode_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per language with its 0-based position; profiles without languages keep one null row."""
    return _profiles(spark, tables_dir).select(
        "profile_id", F.posexplode_outer("languages").alias("pos", "language")
    )


def explode_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per property entry, in entry order; profiles without entries give no row."""
    return _profiles(spark, tables_dir).select("profile_id", F.inline("properties"))


def score_sequence_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers from the first of scores1 to the first of scores2, and score groups flattened one level."""
    start = F.try_element_at("scores1", F.lit(1))
    stop = F.try_element_at("scores2", F.lit(1))
    return _profiles(spark, tables_dir).select(
        "profile_id",
        F.when(start.isNotNull() & stop.isNotNull(), F.sequence(start, stop)).alias("seq"),
        F.flatten("score_groups").alias("flat"),
    )


def profile_array_search_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches languages for 'Spark', builds arrays from columns and merges properties with the city."""
    langs = F.col("languages")
    return _profiles(spark, tables_dir).select(
        "profile_id",
        F.array_contains(langs, "Spark").alias("knows_spark"),
        F.array_position(langs, "Spark").alias("spark_pos"),
        F.array("first_name", "city").alias("name_city"),
        F.array_repeat("city", 3).alias("repeated_city"),
        F.map_concat(entries_to_map("properties"), F.create_map(F.lit("city"), F.col("city"))).alias("merged"),
    )


def profiles_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested profile fields written as JSON text, then read back by path and by an inferred schema."""
    doc = F.to_json(F.struct("first_name", "languages", "properties"), {"ignoreNullFields": "false"})
    p = _profiles(spark, tables_dir).select("profile_id", doc.alias("json"))
    schema = F.schema_of_json(F.lit(PROFILE_JSON_SAMPLE))
    return p.select(
        "profile_id",
        "json",
        F.get_json_object("json", "$.first_name").alias("parsed_first_name"),
        F.from_json("json", schema)["languages"].alias("parsed_languages"),
    )


def street_suffix_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trailing ' Rd' becomes ' Road' and a trailing ' St' becomes ' Street'; nothing else changes."""
    street = F.col("street")
    expanded = F.regexp_replace(F.regexp_replace(street, r" Rd$", " Road"), r" St$", " Street")
    return _profiles(spark, tables_dir).select("profile_id", "street", expanded.alias("new_street"))


STREET_SUFFIX_EXPAND_SQL = """
SELECT profile_id, street, regexp_replace(regexp_replace(street, ' Rd$', ' Road'), ' St$', ' Street') AS new_street
FROM profiles
"""

EXPLODE_PROPERTIES_SQL = """
SELECT profile_id, e.key, e.value FROM (SELECT profile_id, unnest(properties) AS e FROM profiles)
"""


def profile_language_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct non-null language of a profile: its first 1-based position and its count.

    The per-profile map from language to first position is built from two arrays and
    then exploded into rows.
    """
    langs = F.col("languages")
    distinct = F.array_distinct(F.filter(langs, lambda x: x.isNotNull()))
    positions = F.map_from_arrays(distinct, F.transform(distinct, lambda x: F.array_position(langs, x)))
    p = _profiles(spark, tables_dir).select("profile_id", "languages", positions.alias("positions"))
    rows = p.select("profile_id", "languages", F.explode("positions").alias("language", "first_pos"))
    return rows.select(
        "profile_id",
        "language",
        "first_pos",
        F.size(F.filter("languages", lambda x: x == F.col("language"))).alias("occurrences"),
    )


PROFILE_LANGUAGE_POSITIONS_SQL = """
WITH e AS (SELECT profile_id, unnest(languages) AS language, generate_subscripts(languages, 1) AS pos FROM profiles)
SELECT profile_id, language, CAST(min(pos) AS BIGINT) AS first_pos, CAST(count(*) AS INTEGER) AS occurrences
FROM e WHERE language IS NOT NULL GROUP BY profile_id, language
"""


def profile_language_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages without null elements, without 'Java', and a check that a shuffled copy is a permutation."""
    langs = F.col("languages")
    return _profiles(spark, tables_dir).select(
        "profile_id",
        F.filter(langs, lambda x: x.isNotNull()).alias("without_nulls"),
        F.array_remove(langs, "Java").alias("without_java"),
        (F.array_sort(F.shuffle(langs)) == F.array_sort(langs)).alias("shuffle_is_permutation"),
    )

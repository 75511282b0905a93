"""Removal of repeated and nearly repeated lines across all documents, with DataFrame functions only.

A line is the set of its character shingles: the twelve characters from the start of every
word, from every sixth character on in longer words, and from every character in scripts
written without spaces. Its MinHash signature is the smallest few shingle hashes; each pair
of neighbours among them is a band. Lines that share a band are first compared in full with
the band's most frequent and its rarest line, which connects most copies without listing
their pairs. Those that are still apart then meet in blocks of bounded size, so that every
two lines of a band end up connected, or compared and found different. The first line of
each component, in document order, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.operators.joins import join_small_side
from tillroll.sources.tables import materialize, read_table

# Captures twelve characters, then passes the rest of the word if those held it, else six characters of it, or one
# character in scripts without spaces. So every character of a long word is in a shingle, as densely as in short words.
# Words below U+0E00 come first: for them a single range decides, and those of up to twelve characters are passed at once.
_UNSPACED = (
    r"\u0E00-\u109F\u1780-\u17FF\u1950-\u1AAF\u1B00-\u1B7F"  # Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese
    r"\u3040-\u312F\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"  # kana, bopomofo and Han characters
    r"\uA000-\uA4CF\uA980-\uA9FF\uAA60-\uAADF"  # Yi, Javanese, further Burmese and Tai
)
_LOW, _OTHER = r"[!-\u0DFF]", rf"[^\s{_UNSPACED}]"
_SHINGLE = (
    rf"(?=(\S.{{0,11}}))(?:{_LOW}{{1,12}}+(?!{_LOW})|{_LOW}{{6}}|{_OTHER}{{6}}(?={_OTHER}{{7}})|{_OTHER}++|[{_UNSPACED}])"
)
# Smallest hashes kept: two lines of similarity 0.8 share no neighbouring pair of them once in 500 cases.
_SIGNATURE = 9
# Lines that still have to meet are compared in blocks of at most about this many by as many.
_BLOCK_LINES = 512
# Numbers of 64 marks that tell most sets apart without comparing them in full.
_MARKS = 2

# White space around a line that does not tell it from another.
_SPACE = " \t\r\f\v\u00a0"


def _shingles(line: Column) -> Column:
    """Sorted distinct hashes of a line's character shingles."""
    found = F.regexp_extract_all(F.lower(line), F.lit(_SHINGLE), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(found, lambda s: F.xxhash64(s))))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, trimmed ``line`` and its 128-bit ``line_key`` for all lines that are not blank."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", F.trim(F.col("line"), F.lit(_SPACE)).alias("line")).where("line <> ''")
    return lines.withColumn("line_key", F.struct(F.xxhash64("line").alias("a"), F.xxhash64("line", F.lit(1)).alias("b")))


def _marked(shingles: str) -> Column:
    """A shingle set with its marks: 64-bit numbers, in one of which every shingle sets a bit."""

    def mark(shingle: Column) -> Column:
        place = F.pmod(F.shiftright(shingle, 8), F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)

    def marks(k: int) -> Column:
        own = F.filter(shingles, lambda s: F.pmod(s, F.lit(_MARKS)) == k)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda found, s: found.bitwiseOR(mark(s)))

    return F.struct(F.col(shingles).alias("shingles"), *[marks(k).alias(f"marks_{k}") for k in range(_MARKS)])


def _similar(one: str, other: str, percent: int) -> Column:
    """Whether the Jaccard similarity of two marked sets is at least ``percent`` in 100.

    A mark that only one set has stands for at least one shingle that the other lacks. Most
    pairs have too many of those, or sizes too far apart, and need no comparison in full.
    """

    def lacking(x: str, y: str) -> Column:
        only = [F.bit_count(F.col(f"{x}.marks_{k}").bitwiseAND(F.bitwise_not(f"{y}.marks_{k}"))) for k in range(_MARKS)]
        return sum(only[1:], only[0])

    def enough(common: Column) -> Column:
        return (100 + percent) * common >= percent * (a + b)

    a, b = F.size(f"{one}.shingles"), F.size(f"{other}.shingles")
    possible = enough(F.least(a - lacking(one, other), b - lacking(other, one)))
    return possible & enough(F.size(F.array_intersect(f"{one}.shingles", f"{other}.shingles")))


def _links_between_components(shared: DataFrame, components: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of components that hold similar lines of one band.

    The lines outside a band's largest component visit all lines of the band. A block
    pairs a share of the visitors with a share of all lines, so its size is bounded and
    every visitor meets every other line in some block.
    """
    placed = shared.select("band", "line").join(components.withColumnRenamed("node", "line"), "line", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "line")), "placed-lines")
    parts = placed.groupBy("band", "component").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line")).alias("members")
    )
    bands = parts.groupBy("band").agg(
        F.max(F.struct("lines", "component")).alias("host"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("parts"),
        F.bit_xor("members").alias("members"),
    )
    # Bands of the same lines count once.
    bands = bands.where("parts > 1").groupBy("members", "lines").agg(F.min(F.struct("band", "host")).alias("b"))
    bands = bands.select(
        "b.band",
        F.col("b.host.component").alias("host"),
        F.ceil((F.col("lines") - F.col("b.host.lines")) / _BLOCK_LINES).alias("shares"),
        F.ceil(F.col("lines") / _BLOCK_LINES).alias("all_shares"),
    )
    rows = placed.join(bands, "band").withColumn("visits", F.col("component") != F.col("host")).join(full, "line")
    rows = materialize(rows.drop("host"), "lines-apart")

    def share(of: str) -> Column:
        return F.pmod(F.xxhash64("line", "band"), F.col(of))

    def side(rows: DataFrame, row: Column, column: Column, name: str) -> DataFrame:
        end = F.struct("line", "component", "visits", "set").alias(name)
        return rows.select("band", end, row.alias("row"), column.alias("column"))

    every = F.explode(F.sequence(F.lit(0), F.col("all_shares") - 1))
    each = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    visitors = side(rows.where("visits"), share("shares"), every, "one")
    others = side(rows, each, share("all_shares"), "other")
    # Two visitors meet twice and are compared once.
    apart = (F.col("one.component") != F.col("other.component")) & (
        ~F.col("other.visits") | (F.col("one.line") < F.col("other.line"))
    )
    met = visitors.join(others, ["band", "row", "column"]).where(apart & _similar("one.set", "other.set", percent))
    return met.select(F.col("one.component").alias("a"), F.col("other.component").alias("b"))


def kept_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line_no`` of the lines that stay: the first one of every component.

    Lines are linked when equal but for surrounding white space, or when their shingle sets
    have a Jaccard similarity of at least ``percent`` in 100.
    """
    signature = F.slice(_shingles(F.col("line")), 1, _SIGNATURE)
    place = F.struct("doc_id", "line_no")
    lines = _lines(docs).select("line_key", place.alias("place"), signature.alias("signature"))
    lines = lines.groupBy("line_key").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")
    )
    # Numbers make small rows to shuffle. They ascend with the copies, so a band's last line is its most frequent one.
    number = F.shiftleft(F.length(F.bin("copies")).cast("bigint"), 57).bitwiseOR(F.monotonically_increasing_id())
    lines = materialize(lines.withColumn("line", number), "lines")

    neighbours = F.zip_with(
        F.slice("signature", F.lit(1), F.greatest(F.size("signature") - 1, F.lit(1))),
        F.slice("signature", 2, _SIGNATURE),
        lambda a, b: F.xxhash64(a, b),
    )
    banded = lines.select("line", F.explode(F.array_distinct(neighbours)).alias("band"))
    banded = banded.repartition("band")  # dealt once, read for the pivots and for the pairs
    pivots = banded.groupBy("band").agg(F.max("line").alias("most"), F.min("line").alias("least")).where("most <> least")
    shared = materialize(banded.join(pivots.hint("shuffle_hash"), "band"), "shared-line-bands")
    pairs = shared.select("line", F.explode(F.array("most", "least")).alias("other")).where("line <> other")
    pairs = pairs.select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b"))
    pairs = materialize(pairs.distinct(), "line-pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    wanted = materialize(lines.select("line", "line_key").join(wanted, "line"), "wanted-lines")
    full = join_small_side(_lines(docs).select("line_key", F.col("line").alias("text")), wanted, "line_key")
    full = full.groupBy("line").agg(F.first("text").alias("text")).select("line", _shingles(F.col("text")).alias("shingles"))
    full = materialize(full.select("line", _marked("shingles").alias("set")), "line-shingles")
    both = pairs.join(full.toDF("a", "a_set"), "a").join(full.toDF("b", "b_set"), "b")
    links = both.where(_similar("a_set", "b_set", percent)).select("a", "b")

    components = materialize(connected_components(links), "line-components")
    merged = connected_components(_links_between_components(shared, components, full, percent)).toDF("component", "merged")
    # A line without a link so far is a component of its own.
    nodes = components.unionByName(merged.select(F.col("component").alias("node"), "component")).distinct()
    linked = nodes.join(merged, "component", "left").select(
        F.col("node").alias("line"), F.coalesce("merged", "component").alias("component")
    )
    linked = materialize(linked.join(lines.select("line", "first"), "line"), "linked-lines")
    first = linked.groupBy("component").agg(F.min("first").alias("kept"))
    later = linked.join(first, "component").where("first <> kept").select("line")
    return lines.join(later, "line", "left_anti").select("first.doc_id", "first.line_no")


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one line of every component of repeated lines, and the counts ``n_lines`` and ``n_kept``.

    The counts are of lines that are not blank; columns of these names are replaced. A
    document that loses no line keeps its text to the last character; otherwise its
    remaining lines are joined and blank lines go, and one that loses every line keeps an
    empty text. Null texts and rows without an id pass unchanged. Rows that repeat an id
    are treated alike: a line stays in all of them when it stays in one.
    """
    kept = kept_lines(docs.select("doc_id", "text"), percent).groupBy("doc_id")
    kept = kept.agg(F.array_sort(F.collect_set("line_no")).alias("_kept"))  # as many as the document has lines
    # Split below the join, so that picking a line does not split the text again.
    split = docs.withColumn("_lines", F.split("text", "\n")).drop("text", "n_lines", "n_kept")
    joined = split.join(kept.hint("shuffle_hash"), "doc_id", "left")  # which need not sort the texts

    def filled(lines: Column) -> Column:
        return F.filter(lines, lambda line: F.trim(line, F.lit(_SPACE)) != "")

    chosen = filled(F.transform("_kept", lambda i: F.get("_lines", i)))
    counted = joined.withColumn("n_lines", F.coalesce(F.size(filled(F.col("_lines"))), F.lit(0)).cast("bigint"))
    counted = counted.withColumn("_chosen", F.when(F.col("doc_id").isNull(), filled(F.col("_lines"))).otherwise(chosen))
    counted = counted.withColumn("n_kept", F.coalesce(F.size("_chosen"), F.lit(0)).cast("bigint"))
    whole = F.col("_lines").isNull() | (F.col("n_kept") == F.col("n_lines"))
    text = F.when(whole, F.array_join("_lines", "\n")).otherwise(F.coalesce(F.array_join("_chosen", "\n"), F.lit("")))
    others = [c for c in docs.columns if c not in ("n_lines", "n_kept")]
    return counted.withColumn("text", text).select(*others, "n_lines", "n_kept")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its lines that repeat no earlier line of the corpus, and how many it had and kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)

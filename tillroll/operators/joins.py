"""Joins: size-checked broadcast, cogroup, presence flags and band (non-equality) joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillroll.sources.tables import materialize

# A side is copied to every task only when its values take at most this many bytes.
DEFAULT_BROADCAST_BYTES = 64 << 20
# Hot keys whose other side is too large to copy are dealt to so many tasks each.
_SHARES = 64
# Joins that may copy their right side, by every name Spark gives them.
_HOW = {
    **dict.fromkeys(["inner"], "inner"),
    **dict.fromkeys(["left", "leftouter", "left_outer"], "left"),
    **dict.fromkeys(["semi", "leftsemi", "left_semi"], "left_semi"),
    **dict.fromkeys(["anti", "leftanti", "left_anti"], "left_anti"),
}
# Up to so many bands are compared one by one.
_FEW_BANDS = 1000


def size_in_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take, text and nested values by their length.

    One aggregate: every task sends a single number, however many rows it reads.
    """
    row, lengths = 16, []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            lengths.append(F.coalesce(F.octet_length(value), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            lengths.append(F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0)))
        row += 8
    each = sum(lengths, F.lit(row)).cast("bigint")
    return df.agg(F.coalesce(F.sum(each), F.lit(0))).first()[0]


def join_small_side(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``big`` to ``small``, copying ``small`` to every task when its size is proven small.

    A broadcast join never shuffles ``big``, so a hot key on the big side cannot
    overload one task. When ``small`` is larger than ``max_bytes`` and the join is on named
    keys, hot keys are split off (:func:`join_splitting_hot_keys`); a join on a condition
    is left to the planner (sort-merge, with adaptive skew splitting). Only
    left-preserving and inner joins may copy the right side. With ``null_safe``, named keys
    match where both are null.
    """
    if isinstance(on, Column):
        if how in _HOW and size_in_bytes(small) <= max_bytes:
            small = F.broadcast(small)
        return big.join(small, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    if how not in _HOW:
        return join_on_keys(big, small, keys, how, null_safe)
    if size_in_bytes(small) <= max_bytes:
        return join_on_keys(big, small, keys, how, null_safe, copy=True)
    return join_splitting_hot_keys(big, small, keys, how, max_bytes=max_bytes, null_safe=null_safe)


def join_on_keys(
    big: DataFrame, small: DataFrame, keys: list[str], how: str, null_safe: bool = False, copy: bool = False
) -> DataFrame:
    """An equi-join on named columns, which the result holds once; ``copy`` sends ``small``, known to be small, to every task."""
    if not null_safe:
        return big.join(F.broadcast(small) if copy else small, keys, how)
    other = small.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return big.join(F.broadcast(other) if copy else other, same, how).drop(*[f"_right_{k}" for k in keys])


def join_splitting_hot_keys(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_share: float = 0.01,
    sample_fraction: float = 0.01,
    seed: int = 0,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join that spreads the rows of hot keys over all tasks; inner, left, semi and anti joins.

    A key is hot when it holds at least ``hot_share`` of a seeded sample of ``big``; there
    are at most ``1 / hot_share`` such keys. Their list is written once and joined to both
    sides, so keys may have any type, nested ones included. ``big`` rows with a hot key
    meet the matching ``small`` rows copied to every task. Where those take more than
    ``max_bytes``, they are repeated under a few numbers instead and each ``big`` row looks
    for one of the numbers, so that one key is shared out among as many tasks. All other
    rows take the planner's shuffled join.

    Rows with a null key match nothing and stay out of the join, unless ``null_safe`` makes
    null a key like any other.
    """
    keys, how = [on] if isinstance(on, str) else list(on), _HOW[how]
    parts = []
    if not null_safe:
        complete = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        if how in ("left", "left_anti"):
            parts.append(big.where(~complete))
        big = big.where(complete)
    if how in ("left_semi", "left_anti"):
        small = small.select(*keys).distinct()  # so a hot key matches a single row

    counts = big.select(*keys).sample(fraction=sample_fraction, seed=seed).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts, "sampled-keys")
    sampled = counts.agg(F.sum("_n")).first()[0] or 0
    hot = counts.where(F.col("_n") >= hot_share * sampled).select(*keys)
    hot_small = join_on_keys(small, hot, keys, "left_semi", null_safe, copy=True)
    hot_big = join_on_keys(big, hot, keys, "left_semi", null_safe, copy=True)
    if size_in_bytes(hot_small) <= max_bytes:
        parts.append(join_on_keys(hot_big, hot_small, keys, how, null_safe, copy=True))
    else:
        # The task's number, unlike a random one, is the same when a lost task runs again.
        hot_big = hot_big.withColumn("_share", F.spark_partition_id() % _SHARES)
        hot_small = hot_small.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
        parts.append(join_on_keys(hot_big, hot_small, [*keys, "_share"], how, null_safe).drop("_share"))

    cold_big, cold_small = (join_on_keys(df, hot, keys, "left_anti", null_safe, copy=True) for df in (big, small))
    cold = join_on_keys(cold_big, cold_small, keys, how, null_safe)
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts, cold)


def presence_flag(left: DataFrame, right: DataFrame, key: str, flag: str) -> DataFrame:
    """Every ``left`` row once, with ``flag`` true when ``right`` has a row with the same non-null key.

    The right side is reduced to its distinct keys first, so left rows are never
    multiplied. Rows with flag true form the semi join, false the anti join.
    """
    keys = materialize(right.where(F.col(key).isNotNull()).select(key).distinct(), "present-keys").withColumn(flag, F.lit(True))
    return join_small_side(left, keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
    keep_left_nulls: bool = True,
) -> DataFrame:
    """For every non-null key on either side, the sorted list of each side's values.

    Each side is aggregated on its own (partial aggregation before the shuffle), then the
    two per-key summaries are full-joined; a side missing a key contributes an empty list.
    Left nulls, when kept, lead the list (ascending with nulls first); right nulls are dropped.
    """
    left_type = left.schema[left_value].dataType
    right_type = right.schema[right_value].dataType
    lhs = left.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(left_value)).alias("_values"),
        F.count_if(F.col(left_value).isNull()).alias("_nulls"),
    )
    if keep_left_nulls:
        lhs = lhs.select(
            key,
            F.concat(F.array_repeat(F.lit(None).cast(left_type), F.col("_nulls").cast("int")), "_values").alias(
                left_name
            ),
        )
    else:
        lhs = lhs.select(key, F.col("_values").alias(left_name))
    rhs = right.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(right_value)).alias(right_name)
    )
    joined = lhs.join(rhs, key, "full")
    return joined.select(
        key,
        F.coalesce(F.col(left_name), F.array().cast(f"array<{left_type.simpleString()}>")).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(f"array<{right_type.simpleString()}>")).alias(right_name),
    )


def _halving_intervals(first: Column, last: Column, levels: int) -> Column:
    """The fewest (level, place) intervals that make up the slots ``first`` to ``last``.

    Level 0 has single slots, each further level intervals of twice the length. However long
    the range is, at most two intervals of a level are needed.
    """
    start = F.struct(
        first.cast("bigint").alias("first"),
        (last + 1).cast("bigint").alias("end"),
        F.array().cast("array<struct<level: int, place: bigint>>").alias("found"),
    )

    def step(state: Column, level: Column) -> Column:
        # An odd first place, or an odd end, belongs to no longer interval within the range.
        at_first = ((state["first"] < state["end"]) & (state["first"] % 2 == 1)).cast("bigint")
        rest = state["first"] + at_first
        at_end = ((rest < state["end"]) & (state["end"] % 2 == 1)).cast("bigint")
        taken = F.array(
            F.when(at_first == 1, F.struct(level.alias("level"), state["first"].alias("place"))),
            F.when(at_end == 1, F.struct(level.alias("level"), (state["end"] - 1).alias("place"))),
        )
        return F.struct(
            F.shiftright(rest, 1).alias("first"),
            F.shiftright(state["end"] - at_end, 1).alias("end"),
            F.concat(state["found"], F.array_compact(taken)).alias("found"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(levels)), start, step, lambda state: state["found"])


def band_join(
    df: DataFrame, value: str, bands: DataFrame, low: str = "low", high: str = "high", max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Attach the band ``low <= value < high`` to every row, by a non-equality join.

    Rows in no band are dropped. A few bands are copied to every task and compared one by
    one. For many, the value range is cut into about as many slots, and each band into a few
    intervals of slots, whose length doubles from level to level; a row looks for its own
    interval on every level. So n bands, however wide, take at most about 2 n log n rows.
    """
    cond = (F.col(value) >= F.col(low)) & (F.col(value) < F.col(high))
    real = bands.where(F.col(low) < F.col(high))
    ends = real.agg(F.count(F.lit(1)).alias("n"), F.min(low).alias("first"), F.max(low).alias("last")).first()
    if ends["n"] <= _FEW_BANDS:
        return df.join(F.broadcast(bands), cond, "inner")
    first, last = float(ends["first"]), float(ends["last"])
    levels = ends["n"].bit_length()
    width = (last - first) / 2**levels or 1.0

    def slot(c: Column) -> Column:
        # Values beyond the last band's start share its slot, so an open end is no problem.
        return F.floor((F.least(F.greatest(c.cast("double"), F.lit(first)), F.lit(last)) - first) / width)

    dealt = real.select("*", F.inline(_halving_intervals(slot(F.col(low)), slot(F.col(high)), levels + 1)).alias("_level", "_place"))
    dealt = materialize(dealt, "bands")
    # Few levels, and only those that some band uses.
    used = [r["_level"] for r in dealt.select("_level").distinct().collect()]
    rows = df.where(F.col(value).isNotNull()).withColumn("_level", F.explode(F.array(*map(F.lit, used))))
    rows = rows.withColumn("_place", F.floor(slot(F.col(value)) / F.pow(F.lit(2), "_level")))
    return join_small_side(rows, dealt, ["_level", "_place"], max_bytes=max_bytes).where(cond).drop("_level", "_place")


def subtract_keeping_copies(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ``left`` row whose ``columns`` match no ``right`` row, null equal to null; copies kept.

    Unlike EXCEPT (which also removes duplicates) and EXCEPT ALL (which cancels copies
    one for one), each left copy survives exactly when its value is absent on the right.
    The right side is reduced to its distinct values before the anti join.
    """
    keys = materialize(right.select(*columns).distinct(), "subtracted-keys")
    return join_small_side(left, keys, columns, "left_anti", null_safe=True)

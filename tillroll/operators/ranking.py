"""Ranks, positions, neighbours and value frames within groups.

Window functions partitioned by a low-cardinality key send each whole group to one
task; a department or category holding a third of all rows would then sit on a single
core. These operators instead reduce the rows to a per-(group, value) histogram with a
partial aggregation, run the ordered window only over the distinct values, and attach
the result back with an equi-join. Row positions come from a range-partitioned sort
with per-task run offsets, and neighbour lookups (lag, lead, row frames) become
equi-joins on (group, position), which spread evenly however skewed the groups are.

Group and value columns compare null-safely: a null group is one group and null
values tie with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import DEFAULT_BROADCAST_BYTES, join_on_keys, join_small_side, size_in_bytes
from tillroll.sources.tables import materialize


def _value_order(value: str, descending: bool, nulls_last: bool) -> Column:
    c = F.col(value)
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def _attach_value_stats(
    df: DataFrame,
    cells: DataFrame,
    group: str,
    value: str,
    in_windows: Callable[[DataFrame], DataFrame],
    spread: Callable[[DataFrame], DataFrame],
    max_bytes: int,
) -> DataFrame:
    """Joins statistics of each (group, value) back onto the rows, null-safely.

    ``cells`` has one row per (group, value); it and the statistics are written once. While
    it is small, ``in_windows`` computes these with one window per group and they are copied
    to the tasks. A near-unique value has as many cells as rows: ``spread`` then computes the
    same from sums over range-partitioned cells, so that a large group takes many tasks.
    """
    cells = materialize(cells, "group-values")
    small = size_in_bytes(cells) <= max_bytes
    stats = materialize(in_windows(cells) if small else spread(cells), "group-value-stats")
    if small:
        return join_on_keys(df, stats, [group, value], "left", null_safe=True, copy=True)
    return join_small_side(df, stats, [group, value], "left", max_bytes, null_safe=True)


def _range_spread(df: DataFrame, keys: list[Column], label: str) -> DataFrame:
    """``df`` range-partitioned and sorted on ``keys``, tagged with its task number and row id, and written once.

    Range bounds are drawn from a sample each time a plan runs, so the tagged rows are
    written to the shared work folder: every later step reads the same task numbers and
    row ids, however often it is recomputed or whichever executor recomputes it.
    """
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    )
    return materialize(tagged, label)


def sorted_positions(df: DataFrame, group: str, order: list[Column], name: str = "row_num") -> DataFrame:
    """Adds ``name``: the 1-based position of each row within ``group`` in ``order``.

    Rows are range-partitioned and sorted on (group, order), so a group holding a large
    share of the rows is spread over many tasks instead of one. Inside each task the
    rows of a group form one contiguous run; its length and first row id are counted
    per (task, group), a small table whose running sums over the task number give each
    run's offset. ``order`` must be total within a group (end it with a unique column)
    so that positions are repeatable.
    """
    spread = _range_spread(df, [F.col(group).asc_nulls_first(), *order], "positions")
    runs = spread.groupBy("_part", group).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_len"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(
        runs.select(
            F.col("_part").alias("_rpart"),
            F.col(group).alias("_rgroup"),
            "_first",
            F.coalesce(F.sum("_len").over(earlier), F.lit(0)).alias("_offset"),
        ),
        "position-runs",
    )
    on = (spread["_part"] == runs["_rpart"]) & spread[group].eqNullSafe(runs["_rgroup"])
    placed = join_small_side(spread, runs, on, "inner")
    position = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    return placed.withColumn(name, position).drop("_part", "_seq", "_rpart", "_rgroup", "_first", "_offset")


def running_total(df: DataFrame, group: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's rows up to and including this one in ``order``.

    As in SQL, nulls are skipped and the total is null until the first non-null value.
    ``order`` must be total within a group.
    """
    return running_totals(df, group, order, {name: value})


def running_totals(df: DataFrame, group: str, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Adds a running sum, as :func:`running_total` does, for every name and value column of ``totals``.

    Rows are range-partitioned on (group, order) so a hot group spans many tasks; each
    task's run of a group is summed locally, and the runs' totals, a small table, give
    each run the offset of all earlier runs of the same group.
    """
    spread = _range_spread(df, [F.col(group).asc_nulls_first(), *order], "running-total")
    local_frame = Window.partitionBy("_part", group).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    local = spread.withColumns({f"_local_{name}": F.sum(value).over(local_frame) for name, value in totals.items()})
    runs = spread.groupBy("_part", group).agg(*[F.sum(value).alias(f"_run_{name}") for name, value in totals.items()])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.sum(f"_run_{name}").over(earlier).alias(f"_offset_{name}") for name in totals]
    runs = materialize(runs.select(F.col("_part").alias("_rpart"), F.col(group).alias("_rgroup"), *offsets), "running-total-runs")
    on = (local["_part"] == runs["_rpart"]) & local[group].eqNullSafe(runs["_rgroup"])
    placed = join_small_side(local, runs, on, "inner")

    def total(name: str) -> Column:
        before, own = F.col(f"_offset_{name}"), F.col(f"_local_{name}")
        return F.when(before.isNotNull() | own.isNotNull(), F.coalesce(before, F.lit(0)) + F.coalesce(own, F.lit(0)))

    helpers = [f"_{kind}_{name}" for name in totals for kind in ("local", "offset")]
    return placed.withColumns({name: total(name) for name in totals}).drop("_part", "_seq", "_rpart", "_rgroup", *helpers)


def running_first_last(df: DataFrame, group: str, order: list[Column], value: str, first: str, last: str) -> DataFrame:
    """Adds ``first`` and ``last``: the group's earliest and latest non-null ``value`` up to and including each row.

    Both are null until the first non-null value. As in :func:`running_total`, a hot group
    spans many tasks, and each task's run of it takes over what the earlier runs have seen.
    ``order`` must be total within a group.
    """
    spread = _range_spread(df, [F.col(group).asc_nulls_first(), *order], "running-first-last")
    frame = Window.partitionBy("_part", group).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    local = spread.withColumns(
        {"_first": F.first(value, ignorenulls=True).over(frame), "_last": F.last(value, ignorenulls=True).over(frame)}
    )
    known_at = F.when(F.col(value).isNotNull(), F.col("_seq"))
    runs = spread.groupBy("_part", group).agg(
        F.min_by(value, known_at).alias("_run_first"), F.max_by(value, known_at).alias("_run_last")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(
        runs.select(
            F.col("_part").alias("_rpart"),
            F.col(group).alias("_rgroup"),
            F.first("_run_first", ignorenulls=True).over(earlier).alias("_seen_first"),
            F.last("_run_last", ignorenulls=True).over(earlier).alias("_seen_last"),
        ),
        "running-first-last-runs",
    )
    on = (local["_part"] == runs["_rpart"]) & local[group].eqNullSafe(runs["_rgroup"])
    placed = join_small_side(local, runs, on, "inner")
    placed = placed.withColumns({first: F.coalesce("_seen_first", "_first"), last: F.coalesce("_last", "_seen_last")})
    return placed.drop("_part", "_seq", "_first", "_last", "_rpart", "_rgroup", "_seen_first", "_seen_last")


def order_statistics(
    df: DataFrame,
    group: str,
    value: str,
    descending: bool = True,
    nulls_last: bool = True,
    tiebreak: str | None = None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Adds rank statistics by ``value`` within ``group``.

    Columns added: ``rank`` (1 + rows strictly before), ``dense_rank`` (1 + distinct
    values before), ``percent_rank`` ((rank - 1) / (n - 1), 0 for a single row),
    ``cume_dist`` (rows up to the last peer / n) and ``group_size`` (n), all from the
    counts of each (group, value). While these take at most ``max_bytes``, a window per
    group adds them up; beyond, a group is spread over many tasks. With a ``tiebreak`` column, also ``row_num``: the
    1-based position in (value, tiebreak) order, from :func:`sorted_positions`.
    """
    if tiebreak is not None:
        df = sorted_positions(
            df, group, [_value_order(value, descending, nulls_last), F.col(tiebreak).asc_nulls_first()]
        )
    order = _value_order(value, descending, nulls_last)

    def in_windows(cells: DataFrame) -> DataFrame:
        ordered = Window.partitionBy(group).orderBy(order)
        return cells.withColumns(
            {
                "_up_to": F.sum("_peers").over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
                "_n": F.sum("_peers").over(Window.partitionBy(group)),
                "_dense": F.dense_rank().over(ordered),
            }
        )

    def spread(cells: DataFrame) -> DataFrame:
        placed = running_totals(cells.withColumn("_one", F.lit(1)), group, [order], {"_up_to": "_peers", "_dense": "_one"})
        return group_stats_on_rows(placed.drop("_one"), group, {"_n": F.sum("_peers")})

    cells = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_peers"))
    out = _attach_value_stats(df, cells, group, value, in_windows, spread, max_bytes)
    out = out.withColumn("_before", F.col("_up_to") - F.col("_peers"))
    rank = F.col("_before") + 1
    cols = {
        "rank": rank.cast("int"),
        "dense_rank": F.col("_dense").cast("int"),
        "percent_rank": F.when(F.col("_n") > 1, (rank - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)),
        "cume_dist": (F.col("_before") + F.col("_peers")) / F.col("_n"),
        "group_size": F.col("_n"),
    }
    return out.withColumns(cols).drop("_peers", "_before", "_up_to", "_n", "_dense")


def ntile_from_position(position: str | Column, size: str | Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket of a 1-based position in a group of ``size`` rows.

    Buckets differ in size by at most one and larger buckets come first, as in SQL ``NTILE``.
    """
    r = F.col(position) if isinstance(position, str) else position
    n = F.col(size) if isinstance(size, str) else size
    q = F.floor(n / buckets)
    rem = n - q * buckets
    big_rows = rem * (q + 1)
    in_big = F.floor((r - 1) / (q + 1)) + 1
    in_small = rem + F.floor((r - big_rows - 1) / F.when(q > 0, q)) + 1
    return F.when(r <= big_rows, in_big).otherwise(in_small).cast("int")


def neighbour_value(
    df: DataFrame,
    group: str,
    position: str,
    value: str,
    offset: int,
    name: str,
    default=None,
) -> DataFrame:
    """Adds ``name``: ``value`` of the row ``offset`` places later (negative: earlier) in the group.

    An equi-join on (group, position) replaces an ordered window, so no group has to
    fit in one task. ``default`` when no such row exists; a null value of an existing
    row stays null.
    """
    other = df.select(
        F.col(group).alias("_ng"),
        (F.col(position) - offset).alias("_np"),
        F.col(value).alias("_nv"),
        F.lit(True).alias("_found"),
    )
    on = df[group].eqNullSafe(other["_ng"]) & (df[position] == other["_np"])
    out = df.join(other, on, "left")
    fallback = F.lit(default).cast(df.schema[value].dataType)
    return out.withColumn(name, F.when(F.col("_found"), F.col("_nv")).otherwise(fallback)).drop(
        "_ng", "_np", "_nv", "_found"
    )


def value_range_sum(
    df: DataFrame, group: str, value: str, width: int, name: str, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Adds ``name``: sum of ``value`` over rows of the group valued in [v, v + width], ties included.

    Rows are reduced to per-(group, value) sums first. While these take at most
    ``max_bytes``, a RANGE frame runs over them; beyond, the frame is the difference of two
    running sums, at its end and before its start. Rows with a null value get null.
    """

    def in_windows(cells: DataFrame) -> DataFrame:
        frame = Window.partitionBy(group).orderBy(F.col(value)).rangeBetween(0, width)
        return cells.select(group, value, F.sum("_vsum").over(frame).alias(name))

    def spread(cells: DataFrame) -> DataFrame:
        # Every value also asks for the running sum at the end of its frame, after all values up to there.
        points = cells.select(group, F.col(value).alias("_at"), F.lit(None).cast(df.schema[value].dataType).alias("_of"), "_vsum")
        ends = cells.select(group, (F.col(value) + width).alias("_at"), F.col(value).alias("_of"), F.lit(0).alias("_vsum"))
        summed = running_total(points.unionByName(ends), group, [F.asc("_at"), F.asc_nulls_first("_of")], "_vsum", "_up_to")
        before = F.max(F.when(F.col("_of").isNull(), F.col("_up_to") - F.col("_vsum")))
        end = F.max(F.when(F.col("_of").isNotNull(), F.col("_up_to")))
        return summed.groupBy(group, F.coalesce("_of", "_at").alias(value)).agg((end - before).alias(name))

    cells = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum(value).alias("_vsum"))
    return _attach_value_stats(df, cells, group, value, in_windows, spread, max_bytes)


def group_stats_on_rows(df: DataFrame, group: str, aggs: dict[str, Column]) -> DataFrame:
    """Copies per-group aggregates onto every row of the group (null group is one group).

    The aggregates are computed with a partial (map-side) aggregation, then joined back;
    the per-group table has one row per group and is copied to the tasks when small.
    """
    stats = materialize(df.groupBy(group).agg(*[c.alias(n) for n, c in aggs.items()]), "group-stats")
    return join_small_side(df, stats, group, "left", null_safe=True)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "position",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 1-based ``name``.

    Filtering directly on ``row_number`` lets Spark insert a per-partition group limit
    before the shuffle, so at most ``n`` rows per group and input partition travel.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)

"""Walking parent pointers (reporting chains) with distributed pointer jumping.

Each round joins the table with itself so every row's pointer jumps to its pointer's
pointer, doubling the distance covered; a chain of length d resolves in about log2(d)
rounds. The number of rounds, not the number of rows, drives the Python loop. Lineage
is cut after every round with ``checkpoint()`` so a lost executor recomputes one round,
not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import DEFAULT_BROADCAST_BYTES, join_small_side, presence_flag


def chain_to_top(df: DataFrame, node: str, parent: str, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per node: ``depth`` (steps to the top) and ``top_id`` (where the chain stops).

    A chain stops at a node whose parent is null or names no node (depth 0 for such a
    node). Nodes on or leading into a cycle never reach a top: their depth and top are null.
    The table of pointers is copied to every task while it takes at most ``max_bytes``.
    """
    nodes = df.select(F.col(node).alias("_id"), F.col(parent).alias("_p")).where(F.col("_id").isNotNull())
    # A parent that names no node ends the chain just like a null parent.
    linked = presence_flag(nodes, nodes.select(F.col("_id").alias("_p")), "_p", "_known")
    linked = linked.select("_id", F.when(F.col("_known"), F.col("_p")).alias("_p"))
    # State: ptr is the node reached so far, dist the steps taken, done when ptr is a top.
    state = linked.select(
        F.col("_id").alias("id"),
        F.coalesce(F.col("_p"), F.col("_id")).alias("ptr"),
        F.when(F.col("_p").isNull(), 0).otherwise(1).alias("dist"),
        F.col("_p").isNull().alias("done"),
    ).checkpoint()

    pending = state.where(~F.col("done")).count()
    stalled = 0
    while pending > 0 and stalled < 2:
        # Only unresolved rows move; resolved rows are carried over unchanged.
        hop = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("_hptr"),
            F.col("dist").alias("_hdist"),
            F.col("done").alias("_hdone"),
        )
        # Half of all nodes may point to one: such a pointer is spread over tasks.
        moved = join_small_side(state.where(~F.col("done")), hop, "ptr", max_bytes=max_bytes).select(
            "id",
            F.col("_hptr").alias("ptr"),
            (F.col("dist") + F.col("_hdist")).alias("dist"),
            F.col("_hdone").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(moved).checkpoint()
        now_pending = state.where(~F.col("done")).count()
        # Rows on or behind a cycle never resolve; two rounds without progress end the walk.
        stalled = stalled + 1 if now_pending == pending else 0
        pending = now_pending
    return state.select(
        F.col("id").alias(node),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
    )


def _cycle_members(links: DataFrame) -> DataFrame:
    """``id`` and ``cycle`` (its smallest id) of every node on a cycle of the links ``id`` to ``ptr``."""
    ahead, steps, before = links.withColumn("low", F.col("id")), 1, None
    left = ahead.count()
    # Nodes whose chain ends drop out. Once none does, all lead into cycles, and after as many
    # steps as there are nodes each pointer stands on a cycle and has seen all of it.
    while left and (left != before or steps < left):
        hop = ahead.toDF("ptr", "_ptr", "_low")
        ahead = join_small_side(ahead, hop, "ptr").select("id", F.col("_ptr").alias("ptr"), F.least("low", "_low").alias("low"))
        ahead = ahead.checkpoint()
        steps, before, left = 2 * steps, left, ahead.count()
    reached = ahead.select(F.col("ptr").alias("id")).distinct()
    return ahead.join(reached, "id", "left_semi").select("id", F.col("low").alias("cycle"))


def totals_below(df: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """Per node with anyone below it: ``members`` below and the ``total`` of their non-null values.

    A node is below another when following parents from it reaches the other. ``total`` is
    null when no member has a value. On a cycle every other node of it, and all that lead
    into it, are below; a node is never below itself. Sums travel up in strides that double
    each round, so a chain of length d takes about log2(d) rounds and each round moves at
    most one row per node, never a pair for every node and ancestor.
    """
    nodes = df.where(F.col(node).isNotNull()).select(
        F.col(node).alias("id"), F.col(parent).alias("ptr"), F.col(value).cast("bigint").alias("own")
    ).checkpoint()
    links = join_small_side(nodes.where("ptr is not null").select("id", "ptr"), nodes.select(F.col("id").alias("ptr")), "ptr", "inner")
    links = links.select("id", "ptr").checkpoint()
    cycles = _cycle_members(links).checkpoint()

    # Without the links that leave a cycle's nodes, what remains is a forest.
    up = join_small_side(links, cycles.select("id"), "id", "left_anti").checkpoint()
    paid = F.when(F.col("own").isNotNull(), 1).otherwise(0).cast("bigint")
    sums = nodes.select("id", F.lit(1).cast("bigint").alias("n"), F.coalesce("own", F.lit(0)).alias("total"), paid.alias("paid"))
    while not up.isEmpty():
        moved = up.join(sums, "id").groupBy("ptr").agg(*[F.sum(c).alias(f"_{c}") for c in ("n", "total", "paid")])
        added = sums.join(moved.withColumnRenamed("ptr", "id"), "id", "left")
        sums = added.select("id", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("n", "total", "paid")]).checkpoint()
        up = join_small_side(up, up.toDF("ptr", "_ptr"), "ptr").select("id", F.col("_ptr").alias("ptr")).checkpoint()

    ring = sums.join(cycles, "id").groupBy("cycle").agg(*[F.sum(c).alias(f"_{c}") for c in ("n", "total", "paid")])
    whole = join_small_side(cycles, ring, "cycle").drop("cycle")
    found = sums.join(whole, "id", "left").select("id", *[F.coalesce(f"_{c}", c).alias(c) for c in ("n", "total", "paid")])
    below = found.join(nodes.select("id", "own"), "id").where("n > 1")
    total = F.when(F.col("paid") > paid, F.col("total") - F.coalesce("own", F.lit(0)))
    return below.select(F.col("id").alias(node), (F.col("n") - 1).alias("members"), total.alias("total"))

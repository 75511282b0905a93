"""A Merkle manifest of a document table: one digest for the whole, and a proof for every document.

Every document is a leaf digest. The leaves of a source, in document order, are hashed in
runs of sixteen, level by level, up to the source's root; the sources' roots, in order of
their names, go up to the root of the table in the same way. A document's proof holds its
siblings on every level: with them anyone can compute the root from the document alone.

Proofs come from pointer jumping. Each node starts with the siblings on the way to its
parent. Joined to itself, the table of nodes doubles every node's reach: it takes over the
proof of the ancestor it points to, until all point to the root. Leaves, which are sixteen
times as many, only join their parent's finished proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_small_side
from tillroll.operators.ranking import sorted_positions
from tillroll.sources.tables import materialize, read_table

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_RUN = 16
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The tree over the sources. A source's own tree is named by its source behind "=", or "" for null,
# so that names sort like sources.
_TOP = "*"
_STEP = "struct<before: array<string>, after: array<string>>"


def leaf_digest(text: Column | str = "text") -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, or ``-`` for null."""

    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.concat(*[field(F.col(c)) for c in LEAF_COLUMNS[:-1]], field(text)), 256)


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs on every level above ``nodes``, and the root of each tree.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (nodes of the tree on this level),
    ``digest`` and ``node``, its name where it is looked up later.
    """
    runs, roots = [], [nodes.where("size = 1")]
    while not nodes.where("size > 1").isEmpty():
        level = len(runs) + 1
        above = nodes.where("size > 1").groupBy("tree", F.expr(f"place div {_RUN}").alias("place"))
        above = above.agg(
            F.expr(f"(max(size) + {_RUN - 1}) div {_RUN}").alias("size"),
            F.array_sort(F.collect_list(F.struct("place", "digest", "node"))).alias("children"),
        )
        above = above.select(
            "tree",
            "place",
            "size",
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            F.struct("tree", F.lit(level).alias("level"), "place").alias("node"),
            "children",
        )
        nodes = materialize(above, "manifest-level")
        runs.append(nodes)
        roots.append(nodes.where("size = 1").drop("children"))
    return runs, reduce(DataFrame.unionByName, roots).select("tree", "digest", "node")


def _siblings(children: Column, at: Column) -> Column:
    """The digests before and after the one at ``at`` (from 0), as one step of a proof."""
    digests = children.getField("digest")
    return F.struct(F.slice(digests, F.lit(1), at).alias("before"), F.slice(digests, at + 2, F.lit(_RUN)).alias("after"))


def _paths_to_root(runs: list[DataFrame], root: DataFrame) -> DataFrame:
    """``node`` and its ``path``, the steps up to the root, for every named node."""
    steps = [
        run.select("node", F.posexplode("children").alias("at", "child"), "children")
        .where("child.node is not null")
        .select(F.col("child.node").alias("node"), F.col("node").alias("ancestor"), F.array(_siblings(F.col("children"), F.col("at"))).alias("path"))
        for run in runs
    ]
    top = root.select("node", F.lit(None).cast(root.schema["node"].dataType).alias("ancestor"), F.array().cast(f"array<{_STEP}>").alias("path"))
    state, reach = materialize(reduce(DataFrame.unionByName, steps, top), "manifest-paths"), 1
    while not state.where("ancestor is not null").isEmpty():
        # Ancestors lie at least ``reach`` levels above the lowest nodes: ever fewer of them.
        ahead = state.where((F.col("node.level") >= reach) | (F.col("node.tree") == _TOP))
        ahead = ahead.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("path").alias("rest"))
        moved = join_small_side(state.where("ancestor is not null"), ahead, "ancestor")
        moved = moved.select("node", F.col("next").alias("ancestor"), F.concat("path", "rest").alias("path"))
        state, reach = materialize(state.where("ancestor is null").unionByName(moved), "manifest-paths"), 2 * reach
    return state.select("node", "path")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` (its source's root), ``root`` and ``path``, the steps from leaf to root.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` and any other columns, which stay;
    columns with the new names are replaced. A step holds the digests ``before`` and
    ``after`` the node in its run. Rows with the same id lie in order of their leaf, those
    without an id first. The only leaf of a source is its root; without rows there is none.
    """
    leaves = leaves.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = materialize(leaves.withColumn("_tree", tree), "manifest-leaves")
    sizes = materialize(leaves.groupBy("_tree").agg(F.count(F.lit(1)).alias("_size")), "source-sizes")
    placed = sorted_positions(leaves, "_tree", [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()], "_place")
    placed = join_small_side(placed.withColumn("_place", F.col("_place") - 1), sizes, "_tree")
    parent = F.struct(
        F.col("_tree").alias("tree"),
        F.when(F.col("_size") > 1, 1).otherwise(0).alias("level"),
        F.expr(f"_place div {_RUN}").alias("place"),
    )
    placed = materialize(placed.withColumn("_parent", parent), "placed-leaves")

    # A source's only leaf is a named node itself.
    named = F.when(F.col("_size") == 1, F.col("_parent")).alias("node")
    runs, subroots = _levels(
        placed.select(F.col("_tree").alias("tree"), F.col("_place").alias("place"), F.col("_size").alias("size"), F.col("leaf").alias("digest"), named)
    )
    subroots = materialize(subroots, "source-roots")
    sources = sorted_positions(subroots.withColumn("_all", F.lit(_TOP)), "_all", [F.col("tree").asc()], "place")
    upper, root = _levels(
        sources.select(F.lit(_TOP).alias("tree"), (F.col("place") - 1).alias("place"), F.lit(subroots.count()).alias("size"), "digest", "node")
    )
    found = root.first()
    paths = _paths_to_root(runs + upper, root)

    # What leaves look up: their run and its proof, once for up to sixteen of them.
    lowest = paths.where("node.level <= 1").where(F.col("node.tree") != _TOP)
    if runs:
        lowest = lowest.join(runs[0].select("node", "children"), "node", "left")
    else:
        lowest = lowest.withColumn("children", F.lit(None).cast("array<struct<place: bigint, digest: string>>"))
    lowest = lowest.select(F.col("node").alias("_parent"), F.col("node.tree").alias("tree"), F.col("path").alias("_above"), F.col("children").alias("_run"))
    lowest = join_small_side(lowest, subroots.select("tree", F.col("digest").alias("subroot")), "tree").drop("tree")

    own = F.array(_siblings(F.col("_run"), (F.col("_place") % _RUN).cast("int")))
    path = F.when(F.col("_run").isNull(), F.col("_above")).otherwise(F.concat(own, "_above"))
    proved = placed.join(lowest, "_parent").withColumn("root", F.lit(found["digest"] if found else None).cast("string"))
    columns = [c for c in leaves.columns if c != "_tree"]
    return proved.select(*columns, "subroot", "root", path.alias("path"))


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf digest leads to along the steps of a proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        path, start, lambda node, step: F.sha2(F.concat(F.array_join(step["before"], ""), node, F.array_join(step["after"], "")), 256)
    )


def proof_digest(path: Column | str = "path") -> Column:
    """One digest of all siblings of a proof, from the leaf's up, left to right."""
    siblings = F.flatten(F.transform(path, lambda step: F.concat(step["before"], step["after"])))
    return F.sha2(F.array_join(siblings, ""), 256)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its proof, checked on a table in which a fifth of the texts lost their capitals.

    The altered documents are told by a checksum of their id. ``verified`` is false where
    the table's root no longer follows from the document: its text held a capital A to Z.
    """
    docs = read_table(spark, tables_dir, "documents").select(*LEAF_COLUMNS)
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = leaf_digest(F.translate("text", _CAPITALS, _CAPITALS.lower()))
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), F.when(altered, lowered).alias("_found"))
    proofs = with_proofs(leaves)
    checked = proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), fold(F.coalesce("_found", "leaf")).alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

"""A Merkle manifest of a table: one digest for all rows, and for each row the
proof that it belongs to it.

The rows of a group (such as a source) are leaves in order of their id. Every
three neighbours are hashed to a parent until one node remains, the group's
subroot; subroots in order of their group give the root the same way.

No group passes through one task. Rows are numbered by a distributed sort and
cut into aligned blocks of 729. A block keeps each level of its tree as one
string of digests, so a parent is the hash of a substring of fixed width, and
a node's siblings are what stands beside it there. The blocks' own roots are
the leaves of the next, 729 times smaller, tree.

A null value has a digest of its own and is told apart from an empty text.
Rows without a group come first, then groups in byte order. Rows with the same
id are ordered by digest, so repeated rows don't change the root. Only the
named columns are covered; others may have any name. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playerlens.llm.common import stored

FANOUT, DIGEST = 3, 64
# Nodes under one node of each level of a block, and under the block's root.
SPANS = [FANOUT**level for level in range(6)]
BLOCK = FANOUT ** len(SPANS)
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value, or a dash for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests of a proof in one string, from the leaf's siblings up."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _numbered(nodes: DataFrame, name: str, *order: str) -> DataFrame:
    """``nodes`` with their place ``_at`` in their group and the group's size ``_of``."""
    placed = nodes.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    placed = stored(placed.withColumn("_row", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    # A row per group and sorted part that holds some of it.
    parts = placed.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    group = Window.partitionBy("_group")
    before = F.sum("_n").over(group.orderBy("_part")) - F.col("_n") - F.col("_first")
    parts = stored(parts.select("_group", "_part", before.alias("_shift"), F.sum("_n").over(group).alias("_of")), f"{name}_parts")
    return placed.join(parts, ["_group", "_part"]).withColumn("_at", F.col("_row") + F.col("_shift"))


def _blocks(nodes: DataFrame, name: str, *kept: str) -> DataFrame:
    """Aligned runs of up to 729 nodes, each with the levels of its tree."""
    held = F.array_sort(F.collect_list(F.struct("_at", "node", *kept)))
    blocks = nodes.groupBy("_group", F.floor(F.col("_at") / BLOCK).alias("_block")).agg(held.alias("held"), F.first("_of").alias("_of"))

    def parents(level: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(FANOUT * DIGEST))
        hashed = F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(FANOUT * DIGEST)), 256))
        return F.array_join(hashed, "").cast("binary")

    # A tree ends where one node remains, so the last step of a small group comes early.
    steps = F.filter(F.array(*map(F.lit, SPANS)), lambda span: span < F.col("_of"))
    leaves = F.array_join(F.transform("held", lambda leaf: leaf["node"]), "").cast("binary")
    grown = F.aggregate(steps, F.array(leaves), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))
    return stored(blocks.withColumn("levels", grown), name)


def _roots(blocks: DataFrame) -> DataFrame:
    """The blocks' roots, as nodes of the tree above."""
    above = F.ceil(F.col("_of") / BLOCK).alias("_of")
    return blocks.select("_group", F.col("_block").alias("_at"), F.element_at("levels", -1).cast("string").alias("node"), above)


def _with_paths(blocks: DataFrame, tops: DataFrame, *kept: str) -> DataFrame:
    """Every node of the blocks with its path, which goes on with that of the block's root."""

    def path(at: Column) -> Column:
        def beside(level: Column, i: Column) -> Column:
            own = F.floor(at % BLOCK / F.element_at(F.array(*map(F.lit, SPANS)), i + 1))
            first = own - own % FANOUT
            part = lambda start, end: F.substring(level, (start * DIGEST + 1).cast("int"), ((end - start) * DIGEST).cast("int")).cast("string")
            return F.struct(part(first, own).alias("left"), part(own + 1, first + FANOUT).alias("right"))

        return F.transform(F.slice("levels", 1, F.size("levels") - 1), beside)

    nodes = F.transform("held", lambda leaf: F.struct(leaf.alias("leaf"), path(leaf["_at"]).alias("path")))
    tops = tops.withColumnsRenamed({"_at": "_block", "path": "_above"}).drop("node")
    rows = blocks.withColumn("_nodes", nodes).join(tops, ["_group", "_block"])
    rows = rows.select("_group", F.explode("_nodes").alias("_one"), "_above", *[c for c in tops.columns if c not in ("_group", "_block", "_above")])
    return rows.select(
        "_group", "_one.leaf._at", "_one.leaf.node", *[f"_one.leaf.{c}" for c in kept],
        F.concat("_one.path", "_above").alias("path"), *rows.columns[3:])


def _climb(nodes: DataFrame, name: str) -> DataFrame:
    """Each node with its path to the ``top`` of its group's tree."""
    if (nodes.agg(F.max("_of")).first()[0] or 1) == 1:
        return nodes.select("_group", "_at", "node", F.array().cast(PATH).alias("path"), F.col("node").alias("top"))
    blocks = _blocks(nodes, name)
    return _with_paths(blocks, _climb(_roots(blocks), f"{name}_up"))


def manifest(rows: DataFrame, leaf: Column, id_col: str, group_col: str, kept: dict[str, Column] | None = None) -> DataFrame:
    """``leaf``, ``subroot``, ``root`` and ``path`` of every row, with its id and the ``kept`` values."""
    kept = {id_col: F.col(id_col)} | (kept or {})
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("_group"), leaf.alias("node"), F.col(id_col).alias("_id"), F.struct(*[c.alias(n) for n, c in kept.items()]).alias("kept"))
    leaves = stored(leaves, "digests")  # sorting looks at its input twice, and texts are hashed once
    blocks = _blocks(_numbered(leaves, "leaves", "_id", "node"), "blocks", "kept")
    tops = stored(_climb(_roots(blocks), "tops"), "subroots")
    groups = tops.where("_at = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("top").alias("node"))
    groups = _numbered(groups, "groups", "_name")
    over = _climb(groups, "groups_up").select("_at", F.col("path").alias("_over"), F.col("top").alias("root"))
    over = stored(groups.select("_at", F.col("_name").alias("_group")).join(over, "_at").drop("_at"), "roots")
    tops = tops.join(over, "_group").select(
        "_group", "_at", F.concat("path", "_over").alias("path"), F.col("top").alias("subroot"), "root")
    found = _with_paths(blocks, tops, "kept")
    return found.select("kept.*", F.col("node").alias("leaf"), "subroot", "root", "path")

"""Merkle trees over the documents of a dataset, one per language, under one root.

A language's leaves stand in the order of doc_id. Aligned blocks of 256 nodes
keep each of their levels as one string of digests side by side: fixed-width
pieces of it give the parents, and the pieces beside a node's own give its
proof. The top of every block is a leaf of the next, 256 times smaller tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbatlas.functions.ordering import number_within
from dbatlas.llm.common import stored

BLOCK_LEVELS = 8  # levels within one block, which so has up to 256 nodes
DIGEST = 64  # characters of a digest
PATH = "array<struct<left string, right string>>"


def leaf(*columns: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in a row."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def parents(level: Column) -> Column:
    """The level above: every two digests as one, an odd last one alone."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(2 * DIGEST))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(2 * DIGEST)), 256)), "")


def beside(levels: Column, place: Column) -> Column:
    """Path from the node at ``place`` to the top of its block."""

    def step(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", place, height)
        found = F.substring(level, at.bitwiseXOR(1) * DIGEST + 1, F.lit(DIGEST))
        odd = at.bitwiseAND(1) == 1
        return F.struct(F.when(odd, found).otherwise("").alias("left"), F.when(odd, "").otherwise(found).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all trees, tier by tier, until each tree has one top.

    ``nodes``: tree (never null), at (place in the tree, from 0), n (nodes of the
    tree), node (digest) and item (whatever belongs to it).
    """
    width = 1 << BLOCK_LEVELS
    tiers, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while not tiers or most > 1:
        block = F.floor(F.col("at") / width).cast("long").alias("block")
        member = F.struct(F.pmod("at", F.lit(width)).cast("int").alias("place"), "node", "item")
        blocks = nodes.groupBy("tree", "n", block).agg(F.array_sort(F.collect_list(member), lambda a, b: a["place"] - b["place"]).alias("members"))
        first = F.array_join(F.transform("members", lambda m: m["node"]), "")
        # A tree of n nodes has as many levels above them as n - 1 has binary digits.
        steps = F.when(F.col("n") > 1, F.least(F.length(F.bin(F.col("n") - 1)), F.lit(BLOCK_LEVELS))).otherwise(0)
        turns = F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), F.lit(1), steps)
        levels = F.aggregate(turns, F.array(first), lambda have, _: F.concat(have, F.array(parents(F.element_at(have, -1)))))
        tiers.append(stored(blocks.withColumn("levels", levels), "blocks"))
        top = F.element_at("levels", -1)
        nodes = tiers[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / width).alias("n"), top.alias("node"), F.lit(None).cast("int").alias("item"))
        most = -(-most // width)
    return tiers


def descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, at, node, item, path, up) of every node of the lowest tier. ``tops``:
    the path that goes on above each tree's top, and ``up``, which its nodes inherit."""
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), "path", "up")
    for blocks in reversed(tiers):
        found = F.transform("members", lambda m: F.struct(m.alias("member"), beside(F.col("levels"), m["place"]).alias("below")))
        rows = blocks.join(above, ["tree", "block"]).select("tree", "block", "path", "up", F.explode(found).alias("x"))
        at = F.col("block") * (1 << BLOCK_LEVELS) + F.col("x.member.place")
        rows = rows.select("tree", at.alias("at"), "x.member.node", "x.member.item", F.concat("x.below", "path").alias("path"), "up")
        above = rows.withColumnRenamed("at", "block")
    return rows


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (tree, node, item) with their place and number in each tree."""
    placed = number_within(leaves, ["tree"], order, name="at", kind="bigint").withColumn("at", F.col("at") - 1)
    return placed.join(leaves.groupBy("tree").agg(F.count("*").alias("n")), "tree")


def manifest(rows: DataFrame, by: str | Column, order: str | Column, node: Column, **kept: Column) -> DataFrame:
    """(by, order, leaf, subroot, root, path) of every row, and the columns ``kept``.

    ``node`` is the row's digest. Each value of ``by`` (null is one too) has a tree
    over its rows in ascending ``order``, nulls first; rows with equal ``order``
    stand by their digests, so copies are interchangeable. The trees' tops, in
    the order of ``by``, are the leaves of the tree that gives ``root``. A row's
    path leads from its digest through its tree to the root: see :func:`fold`.
    """
    group, place = (F.col(c) if isinstance(c, str) else c for c in (by, order))
    item = F.struct(group.alias("by"), place.alias("order"), *[c.alias(name) for name, c in kept.items()])
    # The mark before a value keeps null apart from every text, and before it.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), node.alias("node"), item.alias("item"), F.monotonically_increasing_id().alias("row"))
    leaves = stored(leaves, "leaves")
    trees = climb(numbered(leaves, ["item.order", "node", "row"]))
    tops = trees[-1].select("tree", F.element_at("levels", -1).alias("node"))
    roots = climb(numbered(tops.select(F.lit("").alias("tree"), "node", F.col("tree").alias("item")), ["item"]))
    root = roots[-1].select("tree", F.array().cast(PATH).alias("path"), F.element_at("levels", -1).alias("up"))
    above = descend(roots, root).select(F.col("item").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), F.col("up").alias("root")).alias("up"))
    return descend(trees, above).select("item.*", F.col("node").alias("leaf"), "up.subroot", "up.root", "path")

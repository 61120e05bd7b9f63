"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node
    reachable, itself included.

    Each step hands every node the smallest root among its neighbours, lowers
    the old roots accordingly, and then follows roots once more, so the depth of
    the trees halves and long chains end in few steps. Minima are combined
    before each shuffle, so a node with very many neighbours is no hot group.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.filter("a <> b").distinct(), "edges")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), F.least("a", "root").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("low"))
        seen = roots.join(near.withColumnRenamed("a", "node"), "node").select("node", "root", F.least("root", "low").alias("low"))
        # A root learns of the smallest root that any node of its tree has seen.
        hooked = seen.select(F.col("root").alias("node"), "low").unionByName(seen.select("node", "low"))
        lower = stored(hooked.groupBy("node").agg(F.min("low").alias("root")), "roots")
        jumped = lower.join(lower.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
        new = stored(jumped.select("node", F.coalesce("next", "root").alias("root")), "roots")
        if new.join(roots, ["node", "root"], "left_anti").isEmpty():
            return new
        roots = new

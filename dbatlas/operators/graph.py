"""Graph searches over dependencies and role memberships, as iterative Spark joins.

Each search advances all sources at once: one join of the current frontier
with the edge list per step, an anti-join against what is already known, and
a copy in the shared folder so lineage stays short and a lost
executor costs one step, not the whole search. The number of steps is the
length of the longest shortest path, not the number of nodes.

Build levels and cycles would need a step for each level of the longest chain.
No reference leaves its database, so databases of ordinary size are ordered side
by side instead, each in a group of its own; only huge ones are searched in steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbatlas.operators.lineage import code_edges
from dbatlas.session import stored
from dbatlas.sources.snapshot import Catalog

GROUP_EDGES = 500_000  # most references of a database that is ordered in one group


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the files, whose known
    size lets the next step broadcast small frontiers instead of shuffling."""
    return stored(df, "graph")


def dependency_edges(cat: Catalog) -> DataFrame:
    """Distinct (db_id, src -> dst) where src uses dst: code references between
    existing objects plus foreign keys from table to referenced table, without
    self edges."""
    fk = cat.fk_columns.select("db_id", F.col("object_id").alias("src"), F.col("referenced_id").alias("dst"))
    code = code_edges(cat).select("db_id", F.col("object_id").alias("src"), F.col("referenced_id").alias("dst"))
    return code.unionByName(fk).filter(F.col("src") != F.col("dst")).distinct()


def shortest_paths(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """All (db_id, start, node, depth): node reachable from start along edges
    (db_id, src -> dst) in ``depth`` steps at the fewest, start excluded."""
    edges = _cut(edges.select("db_id", "src", "dst").distinct())
    step = edges.select("db_id", F.col("src").alias("start"), F.col("dst").alias("node")).filter(F.col("start") != F.col("node"))
    frontier = _cut(step.withColumn("depth", F.lit(1)))
    found = frontier
    depth = 1
    while max_steps is None or depth < max_steps:
        depth += 1
        nxt = (
            frontier.join(edges.withColumnRenamed("src", "node"), ["db_id", "node"])
            .select("db_id", "start", F.col("dst").alias("node"))
            .filter(F.col("start") != F.col("node"))
            .distinct()
            .join(found, ["db_id", "start", "node"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        # Every piece is already checkpointed, so the union reads files only.
        found = found.unionByName(nxt)
        frontier = nxt
    return found.withColumn("depth", F.col("depth").cast("int"))


def transitive_dependents(cat: Catalog) -> DataFrame:
    """For each object, every object that uses it directly or through a chain,
    with the fewest steps (1 for a direct user)."""
    reversed_edges = dependency_edges(cat).select("db_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    paths = shortest_paths(reversed_edges)
    return paths.select("db_id", F.col("start").alias("object_id"), F.col("node").alias("other_id"), "depth")


def _peel(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Longest-path levels toward sinks, and the edges that stay.

    A node without outgoing edges has level 0; any other gets its level once all its
    targets have one. Edges to settled nodes are dropped at each step, so a step costs
    what is still unsettled, not the whole graph. The edges left at the end are those
    between the nodes on or above a cycle, which have no level.
    """
    settled = _cut(nodes.join(edges.select("db_id", F.col("src").alias("object_id")), ["db_id", "object_id"], "left_anti").withColumn("level", F.lit(0)))
    levels, level = settled, 0
    of_source = Window.partitionBy("db_id", "src")
    while True:
        level += 1
        done = settled.select("db_id", F.col("object_id").alias("dst"), F.lit(True).alias("_done"))
        # A source whose targets are all settled stays for one more step, as a single row without target.
        step = _cut(
            edges.join(done, ["db_id", "dst"], "left")
            .withColumns({"_open": F.max(F.col("_done").isNull()).over(of_source), "_first": F.min("dst").over(of_source)})
            .filter(F.col("_done").isNull() | (~F.col("_open") & (F.col("dst") == F.col("_first"))))
            .select("db_id", "src", F.when(F.col("_open"), F.col("dst")).alias("dst"))
        )
        edges = step.filter("dst is not null")
        settled = step.filter("dst is null").select("db_id", F.col("src").alias("object_id"), F.lit(level).alias("level"))
        found, left = step.agg(F.count_if(F.col("dst").isNull()), F.count("dst")).first()
        if found:
            levels = levels.unionByName(settled)
        if not found or not left:
            return levels, edges


def _in_order(targets: dict[int, list[int]]) -> Iterator[list[int]]:
    """The nodes of ``targets`` and all that they reach, in groups whose members reach
    each other. A group comes after all others that it uses (Tarjan's algorithm)."""
    place: dict[int, float] = {}  # order of discovery, infinite once a node's group is out
    low, waiting = {}, []
    for root in list(targets):
        path = [] if root in place else [(root, None)]
        while path:
            node, rest = path[-1]
            if rest is None:
                place[node] = low[node] = len(place)
                waiting.append(node)
                rest = iter(targets.get(node, ()))
                path[-1] = node, rest
            for other in rest:
                if other not in place:
                    path.append((other, None))
                    break
                low[node] = min(low[node], place[other])
            else:
                path.pop()
                if path:
                    low[path[-1][0]] = min(low[path[-1][0]], low[node])
                if low[node] == place[node]:
                    group = []
                    while not group or group[-1] != node:
                        group.append(waiting.pop())
                        place[group[-1]] = float("inf")
                    yield group


def _order_database(edges: pa.Table) -> pa.Table:
    """Level, smallest member and size of the cycle of every node of one database's edges.
    A node on or above a cycle has no level; one on no cycle is its own group of one."""
    targets = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist(), strict=True):
        targets[src].append(dst)
    levels, rows = {}, []
    for group in _in_order(targets):
        below = [levels[t] for t in targets.get(group[0], ())] if len(group) == 1 else [None]
        level, least = None if None in below else max(below, default=-1) + 1, min(group)
        for node in group:
            levels[node] = level
            rows.append((node, level, least, len(group)))
    columns = [[edges["db_id"][0].as_py()] * len(rows), *zip(*rows, strict=True)]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["db_id", "object_id", "level", "component_id", "component_size"])


def _ordered(cat: Catalog, most: int) -> tuple[DataFrame, DataFrame | None]:
    """The nodes of all databases with up to ``most`` references, as ``_order_database``
    gives them, and the edges of the larger ones, if there are any."""
    edges = dependency_edges(cat)
    listed = cat.dependencies.select("db_id").unionByName(cat.fk_columns.select("db_id"))
    large = [r.db_id for r in listed.groupBy("db_id").count().filter(F.col("count") > most).collect()]
    is_large = F.coalesce(F.col("db_id").isin(large), F.lit(False))
    small = edges.filter(~is_large).groupBy("db_id").applyInArrow(_order_database, "db_id long, object_id long, level int, component_id long, component_size long")
    return small, _cut(edges.filter(is_large)) if large else None


def dependency_build_levels(cat: Catalog, most: int = GROUP_EDGES) -> DataFrame:
    """Deployment level of every object: after everything it uses. Objects on a
    cycle, or that use one, have no level."""
    ordered, edges = _ordered(cat, most)
    levels = ordered.select("db_id", "object_id", "level")
    if edges is not None:
        found, above = _peel(edges, _ends(edges))
        levels = levels.unionByName(found).unionByName(_ends(above).withColumn("level", F.lit(None).cast("int")))
    nodes = cat.objects.select("db_id", "object_id").distinct()
    # Objects without edges use nothing.
    level = F.when(F.col("_edges"), F.col("level")).when(F.col("db_id").isNotNull() & F.col("object_id").isNotNull(), 0)
    return nodes.join(levels.withColumn("_edges", F.lit(True)), ["db_id", "object_id"], "left").select("db_id", "object_id", level.cast("int").alias("level"))


def _ends(edges: DataFrame) -> DataFrame:
    ends = edges.select("db_id", F.explode(F.array("src", "dst")).alias("object_id"))
    return ends.distinct()


def dependency_cycles(cat: Catalog, most: int = GROUP_EDGES) -> DataFrame:
    """Objects in groups of two or more that depend on each other in a cycle.

    In a huge database, only nodes that both reach a cycle and are reached from
    one can be on a cycle; peeling levels in both directions leaves that core,
    usually a small part of the graph.
    """
    ordered, edges = _ordered(cat, most)
    cycles = ordered.filter("component_size > 1").select("db_id", "object_id", "component_id", "component_size")
    if edges is None:
        return cycles
    _, above = _peel(edges, _ends(edges))
    # Every path from a cycle to a node that reaches a cycle stays inside that
    # set, so the second peel only needs the set's own edges.
    turned = above.select("db_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    _, core = _peel(turned, _ends(turned))
    comps = _cut(_components(core.select("db_id", F.col("dst").alias("src"), F.col("src").alias("dst"))))
    sizes = comps.groupBy("db_id", "component_id").agg(F.count(F.lit(1)).alias("component_size")).filter("component_size > 1")
    return cycles.unionByName(comps.join(sizes, ["db_id", "component_id"]).select("db_id", "object_id", "component_id", "component_size"))


def _components(edges: DataFrame) -> DataFrame:
    """(db_id, object_id, component_id) of every node: the smallest node that it reaches
    and that reaches it.

    Each round spreads to every node the smallest node upstream of it, itself
    included. Those whose smallest node is themselves found a component: the nodes
    of their territory that also reach them. These are done, and the rest goes into
    the next round. No pairs of nodes are ever formed.
    """
    done = None
    while not edges.isEmpty():
        nodes = edges.select("db_id", F.col("src").alias("node")).unionByName(edges.select("db_id", F.col("dst").alias("node"))).distinct()
        colours = _spread_least(edges, nodes.withColumn("colour", F.col("node")))
        of = lambda end: colours.select("db_id", F.col("node").alias(end), F.col("colour").alias(f"_{end}"))
        inner = _cut(edges.join(of("src"), ["db_id", "src"]).join(of("dst"), ["db_id", "dst"]).filter("_src = _dst").select("db_id", "src", "dst"))
        found = new = _cut(colours.filter("node = colour"))
        while not new.isEmpty():
            back = new.withColumnRenamed("node", "dst").join(inner, ["db_id", "dst"]).select("db_id", F.col("src").alias("node"), "colour").distinct()
            new = _cut(back.join(found, ["db_id", "node"], "left_anti"))
            found = found.unionByName(new)
        found = found.select("db_id", F.col("node").alias("object_id"), F.col("colour").alias("component_id"))
        done = found if done is None else done.unionByName(found)
        left = lambda end: found.select("db_id", F.col("object_id").alias(end))
        edges = _cut(inner.join(left("src"), ["db_id", "src"], "left_anti").join(left("dst"), ["db_id", "dst"], "left_anti"))
    empty = edges.select("db_id", F.col("src").alias("object_id"), F.col("dst").alias("component_id"))
    return done if done is not None else empty


def _spread_least(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """Lower each node's colour to the smallest among the nodes that reach it."""
    colours = _cut(colours)
    while True:
        passed = edges.join(colours.withColumnRenamed("node", "src"), ["db_id", "src"]).groupBy("db_id", F.col("dst").alias("node")).agg(F.min("colour").alias("_new"))
        lower = colours.join(passed, ["db_id", "node"], "left").select("db_id", "node", F.least("colour", "_new").alias("colour"), (F.col("_new") < F.col("colour")).alias("_changed"))
        lower = _cut(lower)
        colours = lower.drop("_changed")
        if lower.filter("_changed").isEmpty():
            return colours


def effective_role_membership(cat: Catalog) -> DataFrame:
    """Every role each principal holds directly or through other roles, with the
    fewest membership steps."""
    p = cat.principals
    roles = p.filter(F.col("kind") == "DATABASE_ROLE").select(
        "db_id", F.col("principal_id").alias("dst"), F.lower("name").alias("_lname")
    )
    held = p.select("db_id", F.col("principal_id").alias("src"), F.explode("member_of").alias("_role")).select(
        "db_id", "src", F.lower("_role").alias("_lname")
    )
    edges = held.join(roles, ["db_id", "_lname"]).select("db_id", "src", "dst")
    paths = shortest_paths(edges)
    names = p.select("db_id", F.col("principal_id").alias("node"), F.col("name").alias("role_name"))
    return paths.join(names, ["db_id", "node"]).select(
        "db_id", F.col("start").alias("principal_id"), "role_name", "depth"
    )

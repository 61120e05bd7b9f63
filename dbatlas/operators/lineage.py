"""Direct dependencies between objects, and searches of module source text.

Edges come from three places: recorded code references, parent links
(constraints and triggers belong to a table) and foreign keys. Everything is
keyed by (db_id, object id), so joins spread evenly even when one database is
much larger than the rest.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.functions.ordering import number_within
from dbatlas.functions.text import html_source
from dbatlas.operators.listings import CONSTRAINT_TYPES
from dbatlas.sources.snapshot import Catalog

CODE_TYPES = ["V", "P", "FN", "TF", "TR"]


def code_edges(cat: Catalog) -> DataFrame:
    """Distinct recorded references (db_id, object_id -> referenced_id) between existing objects."""
    ids = cat.objects.select("db_id", "object_id")
    deps = cat.dependencies.filter(F.col("referenced_id").isNotNull()).select("db_id", "object_id", "referenced_id").distinct()
    deps = deps.join(ids, ["db_id", "object_id"], "left_semi")
    return deps.join(ids.withColumnRenamed("object_id", "referenced_id"), ["db_id", "referenced_id"], "left_semi")


def fk_edges(cat: Catalog) -> DataFrame:
    """Distinct (db_id, table -> referenced table) pairs from foreign keys."""
    return cat.fk_columns.select("db_id", "object_id", "referenced_id").distinct()


def _describe(edges: DataFrame, cat: Catalog, side: str) -> DataFrame:
    other = cat.objects.select(
        "db_id", F.col("object_id").alias("other_id"), "schema_name", "name", F.col("type_desc").alias("kind")
    )
    out = edges.join(other, ["db_id", "other_id"])
    out = number_within(out, ["db_id", "object_id"], [F.lower("name"), "name", "other_id"])
    return out.select("db_id", "object_id", "seq", "other_id", "schema_name", "name", "kind", "via_fk")


def object_dependents(cat: Catalog) -> DataFrame:
    """Direct users of each object.

    For a table or view: code that references it (not itself, not
    constraints), its child objects that are not constraints, and tables
    whose foreign keys point at it (itself included). For a routine or
    trigger: code that references it other than itself, constraints included.
    """
    o = cat.objects.select("db_id", "object_id", "type", "parent_id")
    target_type = o.select("db_id", F.col("object_id").alias("_t"), F.col("type").alias("_ttype"))
    user_type = o.select("db_id", F.col("object_id").alias("other_id"), F.col("type").alias("_utype"))
    code = (
        code_edges(cat)
        .select("db_id", F.col("referenced_id").alias("_t"), F.col("object_id").alias("other_id"))
        .filter(F.col("_t") != F.col("other_id"))
        .join(target_type, ["db_id", "_t"])
        .join(user_type, ["db_id", "other_id"])
        .filter(
            (F.col("_ttype").isin("U", "V") & ~F.col("_utype").isin(*CONSTRAINT_TYPES))
            | F.col("_ttype").isin("P", "FN", "TF", "TR")
        )
        .select("db_id", "_t", "other_id", F.lit(False).alias("via_fk"))
    )
    children = (
        o.filter(~F.col("type").isin(*CONSTRAINT_TYPES) & (F.col("parent_id") != 0))
        .select("db_id", F.col("parent_id").alias("_t"), F.col("object_id").alias("other_id"))
        .join(target_type.filter(F.col("_ttype").isin("U", "V")), ["db_id", "_t"])
        .select("db_id", "_t", "other_id", F.lit(False).alias("via_fk"))
    )
    fks = (
        fk_edges(cat)
        .select("db_id", F.col("referenced_id").alias("_t"), F.col("object_id").alias("other_id"))
        .join(target_type.filter(F.col("_ttype").isin("U", "V")), ["db_id", "_t"])
        .select("db_id", "_t", "other_id", F.lit(True).alias("via_fk"))
    )
    edges = (
        code.unionByName(children)
        .unionByName(fks)
        .groupBy("db_id", F.col("_t").alias("object_id"), "other_id")
        .agg(F.bool_or("via_fk").alias("via_fk"))
    )
    return _describe(edges, cat, "dependent")


def object_dependencies(cat: Catalog) -> DataFrame:
    """What each object uses directly: its code references (self kept) and, for
    tables and views, the tables its foreign keys point at."""
    code = code_edges(cat).select("db_id", "object_id", F.col("referenced_id").alias("other_id"), F.lit(False).alias("via_fk"))
    tv = cat.objects.filter(F.col("type").isin("U", "V")).select("db_id", "object_id")
    fks = (
        fk_edges(cat)
        .join(tv, ["db_id", "object_id"], "left_semi")
        .select("db_id", "object_id", F.col("referenced_id").alias("other_id"), F.lit(True).alias("via_fk"))
    )
    edges = code.unionByName(fks).groupBy("db_id", "object_id", "other_id").agg(F.bool_or("via_fk").alias("via_fk"))
    return _describe(edges, cat, "used")


def render_source_text(cat: Catalog) -> DataFrame:
    """Source text of views, routines and triggers, made displayable in HTML."""
    code = cat.objects.filter(F.col("type").isin(*CODE_TYPES)).select("db_id", "object_id")
    m = cat.modules.filter(F.col("definition").isNotNull()).join(code, ["db_id", "object_id"], "left_semi")
    return m.select("db_id", "object_id", html_source("definition").alias("html"))


def module_text_search(cat: Catalog, term: str = "getdate") -> DataFrame:
    """Modules whose source mentions ``term`` (ignoring case), with hit counts.

    Hits are non-overlapping, counted left to right: removing every match
    shortens the lowered text by hits times the term's length. The scan is
    per row, with no shuffle.
    """
    needle = term.lower()
    if not needle:
        raise ValueError("term must not be empty")
    text = F.lower(F.col("definition"))
    m = cat.modules.filter(F.col("definition").isNotNull()).select("db_id", "object_id", text.alias("_t"))
    m = m.filter(F.col("_t").contains(needle))
    hits = (F.length("_t") - F.length(F.replace(F.col("_t"), F.lit(needle), F.lit("")))) / F.lit(len(needle))
    return m.select(
        "db_id", "object_id", hits.cast("bigint").alias("n_hits"), F.instr(F.col("_t"), needle).cast("int").alias("first_position")
    )


NAMES = 20_000  # function names that one automaton looks for
TEXT = 16 << 20  # characters of module text that a task holds at a time


def find_names(names: pa.Table, texts: pa.Table) -> pa.Table:
    """Which of the lower-case ``names`` occur in which ``texts``, by one pass over each text."""
    automaton, found = ahocorasick.Automaton(), set()
    by_name: dict[str, list[int]] = {}
    for name, function in zip(names["name"].to_pylist(), names["function_id"].to_pylist(), strict=True):
        by_name.setdefault(name, []).append(function)
    for name, functions in by_name.items():
        automaton.add_word(name, functions)
    if by_name and len(texts):
        automaton.make_automaton()
        for other, text in zip(texts["other_id"].to_pylist(), texts["text"].to_pylist(), strict=True):
            found.update((function, other) for _, functions in automaton.iter(text) for function in functions)
    db = (names["db_id"][0].as_py() if found else 0,)
    return pa.table({"db_id": pa.array(db * len(found), pa.int64()), **{c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("function_id", "other_id"))}})


def function_text_references(cat: Catalog) -> DataFrame:
    """For each scalar function, other code modules whose text mentions its name
    (a literal substring, ignoring case) but that hold no recorded reference to it.

    The names of a database form blocks and its texts slices, both of bounded
    size. Every slice meets every block once, and one automaton finds all names of
    the block in a single pass over each text, so the work grows with the length of
    the texts and not with the number of functions.
    """
    o = cat.objects
    code = o.filter(F.col("type").isin(*CODE_TYPES)).select("db_id", "object_id", "schema_name", "name", F.col("type_desc").alias("kind"))
    functions = o.filter((F.col("type") == "FN") & (F.length("name") > 0)).select("db_id", F.col("object_id").alias("function_id"), F.lower("name").alias("name"))
    texts = cat.modules.filter(F.col("definition").isNotNull()).join(code.select("db_id", "object_id"), ["db_id", "object_id"], "left_semi")
    texts = texts.select("db_id", F.col("object_id").alias("other_id"), F.lower("definition").alias("text"))

    share = lambda total, most: F.greatest(F.ceil(total / most), F.lit(1)).cast("long")
    blocks = functions.groupBy("db_id").agg(share(F.count(F.lit(1)), NAMES).alias("blocks"))
    slices = texts.groupBy("db_id").agg(share(F.sum(F.length("text")), TEXT).alias("slices"))
    grid = blocks.join(slices, "db_id")
    part = lambda c, n: F.pmod(F.xxhash64(c), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    names = functions.join(grid, "db_id").select("db_id", "function_id", "name", part("function_id", "blocks").alias("block"), each("slices").alias("slice"))
    pieces = texts.join(grid, "db_id").select("db_id", "other_id", "text", part("other_id", "slices").alias("slice"), each("blocks").alias("block"))
    place = ["db_id", "block", "slice"]
    hits = names.groupBy(*place).cogroup(pieces.groupBy(*place)).applyInArrow(find_names, "db_id long, function_id long, other_id long")

    known = cat.dependencies.filter(F.col("referenced_id").isNotNull()).select(
        "db_id", F.col("object_id").alias("other_id"), F.col("referenced_id").alias("function_id")
    )
    hits = hits.filter("function_id <> other_id").join(known, ["db_id", "other_id", "function_id"], "left_anti")
    described = code.withColumnRenamed("object_id", "other_id")
    return hits.join(described, ["db_id", "other_id"]).select("db_id", "function_id", "other_id", "schema_name", "name", "kind")


def function_text_search_report(cat: Catalog) -> DataFrame:
    """For every scalar function, how many modules mention it without a recorded reference."""
    counts = function_text_references(cat).groupBy("db_id", "function_id").agg(F.count(F.lit(1)).alias("n_modules"))
    functions = cat.objects.filter("type = 'FN'").select("db_id", F.col("object_id").alias("function_id"), "schema_name", "name")
    return functions.join(counts, ["db_id", "function_id"], "left").withColumn("n_modules", F.coalesce("n_modules", F.lit(0).cast("bigint")))


# Reference SQL (DuckDB dialect) stating what the dependency and text queries return.
_EDGES_CTE = """
WITH e AS (SELECT DISTINCT d.db_id, d.object_id, d.referenced_id FROM cat_dependencies d
           SEMI JOIN cat_objects a ON a.db_id = d.db_id AND a.object_id = d.object_id
           SEMI JOIN cat_objects b ON b.db_id = d.db_id AND b.object_id = d.referenced_id
           WHERE d.referenced_id IS NOT NULL),
fk AS (SELECT DISTINCT db_id, object_id, referenced_id FROM cat_fk_columns)
"""

OBJECT_DEPENDENTS_SQL = _EDGES_CTE + """
, x AS (
  SELECT e.db_id, e.referenced_id AS object_id, e.object_id AS other_id, false AS via_fk
  FROM e JOIN cat_objects t ON t.db_id = e.db_id AND t.object_id = e.referenced_id
         JOIN cat_objects u ON u.db_id = e.db_id AND u.object_id = e.object_id
  WHERE e.object_id <> e.referenced_id
    AND ((t.type IN ('U', 'V') AND u.type NOT IN ('PK', 'UQ', 'F', 'C', 'D')) OR t.type IN ('P', 'FN', 'TF', 'TR'))
  UNION ALL
  SELECT c.db_id, c.parent_id, c.object_id, false FROM cat_objects c
  JOIN cat_objects t ON t.db_id = c.db_id AND t.object_id = c.parent_id AND t.type IN ('U', 'V')
  WHERE c.type NOT IN ('PK', 'UQ', 'F', 'C', 'D') AND c.parent_id <> 0
  UNION ALL
  SELECT fk.db_id, fk.referenced_id, fk.object_id, true FROM fk
  JOIN cat_objects t ON t.db_id = fk.db_id AND t.object_id = fk.referenced_id AND t.type IN ('U', 'V')),
g AS (SELECT db_id, object_id, other_id, bool_or(via_fk) AS via_fk FROM x GROUP BY ALL)
SELECT g.db_id, g.object_id,
       CAST(row_number() OVER (PARTITION BY g.db_id, g.object_id ORDER BY lower(o.name), o.name, g.other_id) AS INT) AS seq,
       g.other_id, o.schema_name, o.name, o.type_desc AS kind, g.via_fk
FROM g JOIN cat_objects o ON o.db_id = g.db_id AND o.object_id = g.other_id
"""

OBJECT_DEPENDENCIES_SQL = _EDGES_CTE + """
, x AS (
  SELECT db_id, object_id, referenced_id AS other_id, false AS via_fk FROM e
  UNION ALL
  SELECT fk.db_id, fk.object_id, fk.referenced_id, true FROM fk
  JOIN cat_objects t ON t.db_id = fk.db_id AND t.object_id = fk.object_id AND t.type IN ('U', 'V')),
g AS (SELECT db_id, object_id, other_id, bool_or(via_fk) AS via_fk FROM x GROUP BY ALL)
SELECT g.db_id, g.object_id,
       CAST(row_number() OVER (PARTITION BY g.db_id, g.object_id ORDER BY lower(o.name), o.name, g.other_id) AS INT) AS seq,
       g.other_id, o.schema_name, o.name, o.type_desc AS kind, g.via_fk
FROM g JOIN cat_objects o ON o.db_id = g.db_id AND o.object_id = g.other_id
"""

RENDER_SOURCE_TEXT_SQL = """
SELECT m.db_id, m.object_id,
  replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(m.definition,
    '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'),
    chr(13) || chr(10), '<br>'), chr(10), '<br>'), chr(9), '&nbsp;&nbsp;&nbsp;&nbsp;'), ' ', '&nbsp;'), '', '') AS html
FROM cat_modules m SEMI JOIN cat_objects o ON o.db_id = m.db_id AND o.object_id = m.object_id
  AND o.type IN ('V', 'P', 'FN', 'TF', 'TR')
WHERE m.definition IS NOT NULL
"""

MODULE_TEXT_SEARCH_SQL = """
SELECT db_id, object_id,
       CAST((length(lower(definition)) - length(replace(lower(definition), 'getdate', ''))) // 7 AS BIGINT) AS n_hits,
       CAST(strpos(lower(definition), 'getdate') AS INT) AS first_position
FROM cat_modules WHERE definition IS NOT NULL AND contains(lower(definition), 'getdate')
"""

FUNCTION_TEXT_REFERENCES_SQL = """
SELECT f.db_id, f.object_id AS function_id, m.object_id AS other_id, o.schema_name, o.name, o.type_desc AS kind
FROM cat_objects f
JOIN cat_modules m ON m.db_id = f.db_id AND m.object_id <> f.object_id AND m.definition IS NOT NULL
JOIN cat_objects o ON o.db_id = m.db_id AND o.object_id = m.object_id AND o.type IN ('V', 'P', 'FN', 'TF', 'TR')
WHERE f.type = 'FN' AND contains(lower(m.definition), lower(f.name))
  AND NOT EXISTS (SELECT 1 FROM cat_dependencies d WHERE d.db_id = f.db_id AND d.object_id = m.object_id
                  AND d.referenced_id = f.object_id)
"""

FUNCTION_TEXT_SEARCH_REPORT_SQL = f"""
SELECT f.db_id, f.object_id AS function_id, f.schema_name, f.name, count(r.other_id) AS n_modules
FROM cat_objects f LEFT JOIN ({FUNCTION_TEXT_REFERENCES_SQL}) r ON r.db_id = f.db_id AND r.function_id = f.object_id
WHERE f.type = 'FN' GROUP BY ALL
"""

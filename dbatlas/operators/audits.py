"""Design audits: heaps, duplicate indexes, missing keys, broken references and more.

Each audit is a set-based plan over the whole fleet. The duplicate-index test
("every column of X is also held by some other index in the same leading
role") is a relational division; it becomes a per-(table, column, role) count
of distinct indexes followed by a per-index ``bool_and``, so no pairs of
indexes are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.functions.ordering import number_within
from dbatlas.functions.text import width_or_zero
from dbatlas.sources.snapshot import Catalog

MAIN_DESCRIPTION = "ms_description"


def _tables(cat: Catalog) -> DataFrame:
    return cat.objects.filter(F.col("type") == "U")


def heap_table_set(cat: Catalog) -> DataFrame:
    """User tables that have an index row with id 0, unnumbered."""
    heaps = cat.indexes.filter(F.col("index_id") == 0).select("db_id", "object_id")
    return _tables(cat).join(heaps, ["db_id", "object_id"], "left_semi")


def heap_tables(cat: Catalog) -> DataFrame:
    """User tables stored as heaps (they have an index row with id 0)."""
    t = heap_table_set(cat)
    t = number_within(t, ["db_id"], [F.lower("name"), "name", "schema_name", "object_id"])
    return t.select("db_id", "seq", "schema_name", "name", "object_id")


def duplicate_indexes(cat: Catalog) -> DataFrame:
    """Duplicate indexes with their table and index names, numbered per database."""
    out = duplicate_index_set(cat)
    out = number_within(out, ["db_id"], [F.lower("table_name"), "table_name", F.lower("index_name"), "index_id", "object_id"])
    return out.select("db_id", "seq", "schema_name", "table_name", "index_name", "object_id", "index_id")


def duplicate_index_set(cat: Catalog) -> DataFrame:
    """Indexes each of whose columns another index of the table holds in the same role.

    Role = (XML subtype, nulls equal; leading or not). For each (table,
    column, role) the number of distinct candidate indexes holding it is
    counted; an index is flagged when that number exceeds one for all of its
    columns.
    """
    tables = _tables(cat).filter(F.col("schema_name").isNull() | (F.col("schema_name") != "sys")).select(
        "db_id", "object_id"
    )
    cand = cat.indexes.filter(F.col("index_id") > 0).join(tables, ["db_id", "object_id"], "left_semi")
    cols = cat.index_columns.join(cand.select("db_id", "object_id", "index_id"), ["db_id", "object_id", "index_id"], "left_semi")
    cols = cols.join(cand.select("db_id", "object_id", "index_id", "xml_subtype"), ["db_id", "object_id", "index_id"])
    roles = cols.select(
        "db_id", "object_id", "index_id", "column_id",
        F.coalesce(F.col("xml_subtype"), F.lit("\u0000")).alias("_xml"),
        (F.col("key_ordinal") == 1).alias("_lead"),
    ).distinct()
    holders = roles.groupBy("db_id", "object_id", "column_id", "_xml", "_lead").agg(
        F.count(F.lit(1)).alias("_holders")
    )
    flagged = (
        roles.join(holders, ["db_id", "object_id", "column_id", "_xml", "_lead"])
        .groupBy("db_id", "object_id", "index_id")
        .agg(F.bool_and(F.col("_holders") > 1).alias("_dup"))
        .filter("_dup")
    )
    names = _tables(cat).select("db_id", "object_id", "schema_name", F.col("name").alias("table_name"))
    out = (
        flagged.join(cand.select("db_id", "object_id", "index_id", F.col("name").alias("index_name")), ["db_id", "object_id", "index_id"])
        .join(names, ["db_id", "object_id"])
    )
    return out


def alert_summary(cat: Catalog, heaps: DataFrame | None = None, duplicates: DataFrame | None = None) -> DataFrame:
    """Findings per audit rule per database; rules without findings give no row."""
    heaps = heaps if heaps is not None else heap_table_set(cat)
    duplicates = duplicates if duplicates is not None else duplicate_index_set(cat)
    a = heaps.select("db_id", F.lit("HEAP").alias("rule"))
    b = duplicates.select("db_id", F.lit("DUPLICATE_INDEX").alias("rule"))
    return a.unionByName(b).groupBy("db_id", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def tables_without_primary_key(cat: Catalog) -> DataFrame:
    """User tables with no primary key constraint, flagging heaps."""
    pks = cat.objects.filter(F.col("type") == "PK").select("db_id", F.col("parent_id").alias("object_id"))
    heaps = cat.indexes.filter(F.col("index_id") == 0).select("db_id", "object_id").distinct().withColumn("_heap", F.lit(True))
    t = _tables(cat).join(pks, ["db_id", "object_id"], "left_anti").join(heaps, ["db_id", "object_id"], "left")
    return t.select("db_id", "object_id", "schema_name", "name", F.coalesce("_heap", F.lit(False)).alias("is_heap"))


def foreign_keys_without_index(cat: Catalog) -> DataFrame:
    """Foreign keys whose referencing columns lead no usable index of their table.

    An index supports a key of n columns when its keys at ordinals 1..n are,
    as a set, the key's columns. Both sides are reduced to a sorted column
    list, so support is an equi-join on (table, n, column list).
    """
    fk = cat.fk_columns.select("db_id", "constraint_id", "object_id", "column_id", "position").distinct()
    fk_sets = fk.groupBy("db_id", "constraint_id", "object_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_set("column_id")).alias("_set"),
        F.array_sort(F.collect_list(F.struct("position", "column_id"))).alias("_ordered"),
    )
    usable = cat.indexes.filter(~F.col("is_disabled") & ~F.col("is_hypothetical")).select("db_id", "object_id", "index_id")
    keys = cat.index_columns.filter((F.col("key_ordinal") >= 1) & ~F.col("is_included")).join(
        usable, ["db_id", "object_id", "index_id"], "left_semi"
    )
    # For each usable index and each prefix length n that some key of the
    # table needs, the set of its first n key columns.
    lengths = fk_sets.select("db_id", "object_id", "_n").distinct()
    prefixes = (
        keys.join(lengths, ["db_id", "object_id"])
        .filter(F.col("key_ordinal") <= F.col("_n"))
        .groupBy("db_id", "object_id", "index_id", "_n")
        .agg(F.array_sort(F.collect_set("column_id")).alias("_set"), F.count(F.lit(1)).alias("_k"))
        .filter(F.col("_k") == F.col("_n"))
        .select("db_id", "object_id", "_n", "_set")
        .distinct()
    )
    missing = fk_sets.join(prefixes, ["db_id", "object_id", "_n", "_set"], "left_anti")
    colnames = cat.columns.select("db_id", "object_id", "column_id", F.col("name").alias("_cname"))
    named = (
        missing.select("db_id", "constraint_id", "object_id", F.explode("_ordered").alias("p"))
        .select("db_id", "constraint_id", "object_id", F.col("p.position").alias("position"), F.col("p.column_id").alias("column_id"))
        .join(colnames, ["db_id", "object_id", "column_id"], "left")
        .groupBy("db_id", "constraint_id", "object_id")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "_cname"))), lambda s: s["_cname"]), ", ").alias("columns"))
    )
    objs = cat.objects.select("db_id", "object_id", "name")
    return (
        named.join(objs.withColumnRenamed("object_id", "constraint_id"), ["db_id", "constraint_id"], "left")
        .join(objs.withColumnRenamed("name", "table_name"), ["db_id", "object_id"], "left")
        .select("db_id", "constraint_id", "name", "object_id", "table_name", "columns")
    )


def broken_references(cat: Catalog) -> DataFrame:
    """Recorded code references whose target is gone (null id or no such object)."""
    objs = cat.objects.select("db_id", F.col("object_id").alias("referenced_id"))
    deps = cat.dependencies.select("db_id", "object_id", "referenced_id", "referenced_name").distinct()
    broken = deps.join(objs, ["db_id", "referenced_id"], "left_anti")
    names = cat.objects.select("db_id", "object_id", F.col("name").alias("object_name"))
    return broken.join(names, ["db_id", "object_id"], "left").select(
        "db_id", "object_id", "object_name", "referenced_id", "referenced_name"
    )


def disabled_objects(cat: Catalog) -> DataFrame:
    """Disabled indexes and triggers with the table each belongs to."""
    names = cat.objects.select("db_id", "object_id", F.col("name").alias("table_name"))
    idx = cat.indexes.filter(F.col("is_disabled")).join(names, ["db_id", "object_id"], "left").select(
        "db_id", F.lit("INDEX").alias("kind"), "object_id", "index_id", "name", "table_name"
    )
    trig = cat.objects.filter((F.col("type") == "TR") & F.col("is_disabled"))
    parents = names.withColumnRenamed("object_id", "parent_id")
    trig = trig.join(parents, ["db_id", "parent_id"], "left").select(
        "db_id", F.lit("TRIGGER").alias("kind"), "object_id", F.lit(None).cast("bigint").alias("index_id"), "name",
        F.when(F.col("parent_class") != 0, F.col("table_name")).alias("table_name"),
    )
    return idx.unionByName(trig)


def column_type_conflicts(cat: Catalog) -> DataFrame:
    """Column names used by several tables of a database with differing types."""
    tables = _tables(cat).select("db_id", "object_id")
    cols = cat.columns.join(tables, ["db_id", "object_id"], "left_semi").select(
        "db_id", "object_id", F.lower("name").alias("column_name"),
        F.struct(F.upper("type_name").alias("t"), "max_length", "precision", "scale").alias("_sig"),
    )
    return (
        cols.groupBy("db_id", "column_name")
        .agg(F.count_distinct("object_id").cast("bigint").alias("n_tables"), F.count_distinct("_sig").cast("bigint").alias("n_signatures"))
        .filter((F.col("n_tables") >= 2) & (F.col("n_signatures") >= 2))
    )


def declared_row_bytes(cat: Catalog) -> DataFrame:
    """Per object: the sum of declared column lengths, unbounded counted as 0."""
    return cat.columns.groupBy("db_id", "object_id").agg(F.sum(width_or_zero("max_length")).cast("bigint").alias("declared_row_bytes"))


def oversized_row_tables(cat: Catalog, limit_bytes: int = 8060) -> DataFrame:
    """User tables whose declared row width exceeds the in-row limit."""
    t = _tables(cat).join(declared_row_bytes(cat), ["db_id", "object_id"])
    return t.filter(F.col("declared_row_bytes") > limit_bytes).select("db_id", "object_id", "schema_name", "name", "declared_row_bytes")


def orphan_properties(cat: Catalog) -> DataFrame:
    """Properties attached to objects, columns or indexes that no longer exist."""
    p = cat.properties
    objs = cat.objects.select("db_id", F.col("object_id").alias("major_id"))
    cols = cat.columns.select("db_id", F.col("object_id").alias("major_id"), F.col("column_id").alias("minor_id"))
    idx = cat.indexes.select("db_id", F.col("object_id").alias("major_id"), F.col("index_id").alias("minor_id"))
    on_objects = p.filter((F.col("class") == 1) & (F.col("minor_id") == 0)).join(objs, ["db_id", "major_id"], "left_anti")
    on_columns = p.filter((F.col("class") == 1) & (F.col("minor_id") > 0)).join(cols, ["db_id", "major_id", "minor_id"], "left_anti")
    on_indexes = p.filter(F.col("class") == 7).join(idx, ["db_id", "major_id", "minor_id"], "left_anti")
    return on_objects.unionByName(on_columns).unionByName(on_indexes).select("db_id", "class", "major_id", "minor_id", "name")


def _described(cat: Catalog) -> DataFrame:
    """Class-1 items with a non-blank main description."""
    return (
        cat.properties.filter(
            (F.col("class") == 1)
            & (F.lower("name") == MAIN_DESCRIPTION)
            & F.col("value").isNotNull()
            & (F.length(F.regexp_replace("value", r"^\s+|\s+$", "")) > 0)
        )
        .select("db_id", F.col("major_id").alias("object_id"), F.col("minor_id").alias("column_id"))
        .distinct()
    )


def description_coverage(cat: Catalog) -> DataFrame:
    """Per database: tables and table columns, and how many carry a description."""
    described = _described(cat).withColumn("_d", F.lit(1))
    tables = _tables(cat).select("db_id", "object_id")
    t = (
        tables.join(described.filter(F.col("column_id") == 0).drop("column_id"), ["db_id", "object_id"], "left")
        .groupBy("db_id")
        .agg(F.count(F.lit(1)).alias("n_tables"), F.count("_d").alias("n_tables_described"))
    )
    c = (
        cat.columns.join(tables, ["db_id", "object_id"], "left_semi")
        .select("db_id", "object_id", "column_id")
        .join(described, ["db_id", "object_id", "column_id"], "left")
        .groupBy("db_id")
        .agg(F.count(F.lit(1)).alias("n_columns"), F.count("_d").alias("n_columns_described"))
    )
    out = cat.databases.select("db_id").join(t, "db_id", "left").join(c, "db_id", "left")
    return out.select(
        "db_id",
        *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("n_tables", "n_tables_described", "n_columns", "n_columns_described")],
    )


def undocumented_tables(cat: Catalog) -> DataFrame:
    """User tables without a usable main description, with their column counts."""
    described = _described(cat).filter(F.col("column_id") == 0).drop("column_id")
    counts = cat.columns.groupBy("db_id", "object_id").agg(F.count(F.lit(1)).alias("_n"))
    t = _tables(cat).join(described, ["db_id", "object_id"], "left_anti").join(counts, ["db_id", "object_id"], "left")
    return t.select("db_id", "object_id", "schema_name", "name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_columns"))


def unreferenced_routines(cat: Catalog) -> DataFrame:
    """Views, procedures and functions that no other object references."""
    used = (
        cat.dependencies.filter(F.col("referenced_id").isNotNull() & (F.col("referenced_id") != F.col("object_id")))
        .select("db_id", F.col("referenced_id").alias("object_id"))
        .distinct()
    )
    r = cat.objects.filter(F.col("type").isin("V", "P", "FN", "TF")).join(used, ["db_id", "object_id"], "left_anti")
    return r.select("db_id", "object_id", "schema_name", "name", "type")


def recently_modified_objects(cat: Catalog, days: int = 30) -> DataFrame:
    """Objects created or altered within ``days`` before their snapshot was captured."""
    dbs = cat.databases.select("db_id", "captured_at", (F.col("captured_at") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("_from"))
    o = cat.objects.join(dbs, "db_id")
    recent = o.filter((F.col("modified_at") >= F.col("_from")) & (F.col("modified_at") <= F.col("captured_at")))
    return recent.select(
        "db_id", "object_id", "schema_name", "name", "type", "modified_at",
        ((F.col("created_at") >= F.col("_from")) & (F.col("created_at") <= F.col("captured_at"))).alias("is_new"),
    )


def compare_database_schemas(cat: Catalog, left_db: int, right_db: int) -> DataFrame:
    """Table columns present in only one of two databases, or declared differently.

    Columns match on lower-case schema, table and column name; the
    signature compared is type, length, precision, scale and nullability.
    """

    def side(db: int) -> DataFrame:
        t = _tables(cat).filter(F.col("db_id") == db).select("db_id", "object_id", "schema_name", F.col("name").alias("_t"))
        c = cat.columns.filter(F.col("db_id") == db).join(t, ["db_id", "object_id"])
        return c.select(
            F.lower("schema_name").alias("schema_name"),
            F.lower("_t").alias("table_name"),
            F.lower("name").alias("column_name"),
            F.struct(F.upper("type_name").alias("t"), "max_length", "precision", "scale", "is_nullable").alias("_sig"),
        )

    left = side(left_db).withColumnRenamed("_sig", "_l")
    right = side(right_db).withColumnRenamed("_sig", "_r")
    both = left.join(right, ["schema_name", "table_name", "column_name"], "full")
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_left"))
        .when(F.col("_l").isNull(), F.lit("only_right"))
        .when(~F.col("_l").eqNullSafe(F.col("_r")), F.lit("type_differs"))
    )
    return both.select("schema_name", "table_name", "column_name", status.alias("status")).filter(F.col("status").isNotNull())


# Reference SQL (DuckDB dialect) stating what each audit returns.
HEAP_TABLES_SQL = """
SELECT db_id, CAST(row_number() OVER (PARTITION BY db_id ORDER BY lower(name), name, schema_name, object_id) AS INT) AS seq,
       schema_name, name, object_id
FROM cat_objects o
WHERE type = 'U' AND EXISTS (SELECT 1 FROM cat_indexes i WHERE i.db_id = o.db_id AND i.object_id = o.object_id AND i.index_id = 0)
"""

DUPLICATE_INDEXES_SQL = """
WITH cand AS (
  SELECT i.db_id, i.object_id, i.index_id, i.name, i.xml_subtype FROM cat_indexes i
  JOIN cat_objects o ON o.db_id = i.db_id AND o.object_id = i.object_id AND o.type = 'U'
  WHERE i.index_id > 0 AND (o.schema_name IS NULL OR o.schema_name <> 'sys')),
r AS (
  SELECT DISTINCT c.db_id, c.object_id, c.index_id, x.column_id, c.xml_subtype AS xt, x.key_ordinal = 1 AS lead
  FROM cand c JOIN cat_index_columns x ON x.db_id = c.db_id AND x.object_id = c.object_id AND x.index_id = c.index_id),
flagged AS (
  SELECT a.db_id, a.object_id, a.index_id FROM r a
  GROUP BY a.db_id, a.object_id, a.index_id
  HAVING bool_and(EXISTS (SELECT 1 FROM r b WHERE b.db_id = a.db_id AND b.object_id = a.object_id
                          AND b.index_id <> a.index_id AND b.column_id = a.column_id
                          AND b.xt IS NOT DISTINCT FROM a.xt AND b.lead = a.lead)))
SELECT f.db_id,
       CAST(row_number() OVER (PARTITION BY f.db_id ORDER BY lower(o.name), o.name, lower(c.name) NULLS FIRST, f.index_id, f.object_id) AS INT) AS seq,
       o.schema_name, o.name AS table_name, c.name AS index_name, f.object_id, f.index_id
FROM flagged f
JOIN cand c ON c.db_id = f.db_id AND c.object_id = f.object_id AND c.index_id = f.index_id
JOIN cat_objects o ON o.db_id = f.db_id AND o.object_id = f.object_id
"""

TABLES_WITHOUT_PRIMARY_KEY_SQL = """
SELECT o.db_id, o.object_id, o.schema_name, o.name,
       EXISTS (SELECT 1 FROM cat_indexes i WHERE i.db_id = o.db_id AND i.object_id = o.object_id AND i.index_id = 0) AS is_heap
FROM cat_objects o
WHERE o.type = 'U'
  AND NOT EXISTS (SELECT 1 FROM cat_objects k WHERE k.db_id = o.db_id AND k.type = 'PK' AND k.parent_id = o.object_id)
"""

BROKEN_REFERENCES_SQL = """
SELECT DISTINCT d.db_id, d.object_id, o.name AS object_name, d.referenced_id, d.referenced_name
FROM cat_dependencies d
LEFT JOIN cat_objects o ON o.db_id = d.db_id AND o.object_id = d.object_id
WHERE d.referenced_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM cat_objects t WHERE t.db_id = d.db_id AND t.object_id = d.referenced_id)
"""

DISABLED_OBJECTS_SQL = """
SELECT i.db_id, 'INDEX' AS kind, i.object_id, i.index_id, i.name, o.name AS table_name
FROM cat_indexes i LEFT JOIN cat_objects o ON o.db_id = i.db_id AND o.object_id = i.object_id
WHERE i.is_disabled
UNION ALL
SELECT t.db_id, 'TRIGGER', t.object_id, CAST(NULL AS BIGINT), t.name, CASE WHEN t.parent_class <> 0 THEN p.name END
FROM cat_objects t LEFT JOIN cat_objects p ON p.db_id = t.db_id AND p.object_id = t.parent_id
WHERE t.type = 'TR' AND t.is_disabled
"""

COLUMN_TYPE_CONFLICTS_SQL = """
SELECT c.db_id, lower(c.name) AS column_name, CAST(count(DISTINCT c.object_id) AS BIGINT) AS n_tables,
       CAST(count(DISTINCT (upper(c.type_name), c.max_length, c.precision, c.scale)) AS BIGINT) AS n_signatures
FROM cat_columns c SEMI JOIN cat_objects o ON o.db_id = c.db_id AND o.object_id = c.object_id AND o.type = 'U'
GROUP BY c.db_id, lower(c.name)
HAVING count(DISTINCT c.object_id) >= 2 AND count(DISTINCT (upper(c.type_name), c.max_length, c.precision, c.scale)) >= 2
"""

OVERSIZED_ROW_TABLES_SQL = """
SELECT o.db_id, o.object_id, o.schema_name, o.name,
       CAST(sum(CASE WHEN c.max_length = -1 THEN 0 ELSE c.max_length END) AS BIGINT) AS declared_row_bytes
FROM cat_objects o JOIN cat_columns c ON c.db_id = o.db_id AND c.object_id = o.object_id
WHERE o.type = 'U' GROUP BY o.db_id, o.object_id, o.schema_name, o.name
HAVING sum(CASE WHEN c.max_length = -1 THEN 0 ELSE c.max_length END) > 8060
"""

ORPHAN_PROPERTIES_SQL = """
SELECT p.db_id, p.class, p.major_id, p.minor_id, p.name FROM cat_properties p
WHERE (p.class = 1 AND p.minor_id = 0
       AND NOT EXISTS (SELECT 1 FROM cat_objects o WHERE o.db_id = p.db_id AND o.object_id = p.major_id))
   OR (p.class = 1 AND p.minor_id > 0
       AND NOT EXISTS (SELECT 1 FROM cat_columns c WHERE c.db_id = p.db_id AND c.object_id = p.major_id AND c.column_id = p.minor_id))
   OR (p.class = 7
       AND NOT EXISTS (SELECT 1 FROM cat_indexes i WHERE i.db_id = p.db_id AND i.object_id = p.major_id AND i.index_id = p.minor_id))
"""

DESCRIBED_CTE = """
WITH dsc AS (SELECT DISTINCT db_id, major_id, minor_id FROM cat_properties
             WHERE class = 1 AND lower(name) = 'ms_description' AND value IS NOT NULL
               AND length(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) > 0)
"""

DESCRIPTION_COVERAGE_SQL = DESCRIBED_CTE + """
, t AS (SELECT db_id, object_id FROM cat_objects WHERE type = 'U'),
tc AS (SELECT t.db_id, count(*) AS n_tables, count(dsc.major_id) AS n_tables_described
       FROM t LEFT JOIN dsc ON dsc.db_id = t.db_id AND dsc.major_id = t.object_id AND dsc.minor_id = 0 GROUP BY t.db_id),
cc AS (SELECT c.db_id, count(*) AS n_columns, count(dsc.major_id) AS n_columns_described
       FROM cat_columns c SEMI JOIN t ON t.db_id = c.db_id AND t.object_id = c.object_id
       LEFT JOIN dsc ON dsc.db_id = c.db_id AND dsc.major_id = c.object_id AND dsc.minor_id = c.column_id GROUP BY c.db_id)
SELECT d.db_id, CAST(coalesce(tc.n_tables, 0) AS BIGINT) AS n_tables,
       CAST(coalesce(tc.n_tables_described, 0) AS BIGINT) AS n_tables_described,
       CAST(coalesce(cc.n_columns, 0) AS BIGINT) AS n_columns,
       CAST(coalesce(cc.n_columns_described, 0) AS BIGINT) AS n_columns_described
FROM cat_databases d LEFT JOIN tc USING (db_id) LEFT JOIN cc USING (db_id)
"""

UNDOCUMENTED_TABLES_SQL = DESCRIBED_CTE + """
SELECT o.db_id, o.object_id, o.schema_name, o.name,
       CAST((SELECT count(*) FROM cat_columns c WHERE c.db_id = o.db_id AND c.object_id = o.object_id) AS BIGINT) AS n_columns
FROM cat_objects o
WHERE o.type = 'U'
  AND NOT EXISTS (SELECT 1 FROM dsc WHERE dsc.db_id = o.db_id AND dsc.major_id = o.object_id AND dsc.minor_id = 0)
"""

UNREFERENCED_ROUTINES_SQL = """
SELECT o.db_id, o.object_id, o.schema_name, o.name, o.type FROM cat_objects o
WHERE o.type IN ('V', 'P', 'FN', 'TF')
  AND NOT EXISTS (SELECT 1 FROM cat_dependencies d WHERE d.db_id = o.db_id AND d.referenced_id = o.object_id
                  AND d.object_id <> o.object_id)
"""

RECENTLY_MODIFIED_OBJECTS_SQL = """
SELECT o.db_id, o.object_id, o.schema_name, o.name, o.type, o.modified_at,
       o.created_at BETWEEN d.captured_at - INTERVAL 30 DAY AND d.captured_at AS is_new
FROM cat_objects o JOIN cat_databases d ON d.db_id = o.db_id
WHERE o.modified_at BETWEEN d.captured_at - INTERVAL 30 DAY AND d.captured_at
"""

FOREIGN_KEYS_WITHOUT_INDEX_SQL = """
WITH fk AS (SELECT DISTINCT db_id, constraint_id, object_id, column_id, position FROM cat_fk_columns),
fs AS (SELECT db_id, constraint_id, object_id, count(*) AS n, list_sort(list(DISTINCT column_id)) AS cols FROM fk GROUP BY ALL),
ix AS (SELECT x.db_id, x.object_id, x.index_id, x.key_ordinal, x.column_id FROM cat_index_columns x
       JOIN cat_indexes i ON i.db_id = x.db_id AND i.object_id = x.object_id AND i.index_id = x.index_id
       WHERE NOT i.is_disabled AND NOT i.is_hypothetical AND x.key_ordinal >= 1 AND NOT x.is_included),
missing AS (
  SELECT fs.* FROM fs WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT index_id FROM ix WHERE ix.db_id = fs.db_id AND ix.object_id = fs.object_id) cand
    WHERE (SELECT list_sort(list(DISTINCT column_id)) FROM ix
           WHERE ix.db_id = fs.db_id AND ix.object_id = fs.object_id AND ix.index_id = cand.index_id AND ix.key_ordinal <= fs.n) = fs.cols
      AND (SELECT count(*) FROM ix
           WHERE ix.db_id = fs.db_id AND ix.object_id = fs.object_id AND ix.index_id = cand.index_id AND ix.key_ordinal <= fs.n) = fs.n))
SELECT m.db_id, m.constraint_id, k.name, m.object_id, t.name AS table_name,
       (SELECT string_agg(c.name, ', ' ORDER BY fk.position) FROM fk
        LEFT JOIN cat_columns c ON c.db_id = fk.db_id AND c.object_id = fk.object_id AND c.column_id = fk.column_id
        WHERE fk.db_id = m.db_id AND fk.constraint_id = m.constraint_id) AS columns
FROM missing m
LEFT JOIN cat_objects k ON k.db_id = m.db_id AND k.object_id = m.constraint_id
LEFT JOIN cat_objects t ON t.db_id = m.db_id AND t.object_id = m.object_id
"""

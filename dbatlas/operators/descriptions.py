"""Descriptions: all named properties of a catalog item merged into one text.

The main description (``MS_Description``) comes first as its bare value; every
other property follows as ``name: value``, in binary name order, one per line.
Diagram-layout properties (``MS_DiagramPane*``) describe a designer's canvas,
not the item, and are left out. Values are kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbatlas.sources.snapshot import Catalog

MAIN_DESCRIPTION = "ms_description"
DIAGRAM_PREFIX = "ms_diagrampane"

ITEM_KEY = ["db_id", "class", "major_id", "minor_id"]


def merged_descriptions(properties: DataFrame) -> DataFrame:
    """One row per catalog item with at least one usable property.

    Columns: db_id, class, major_id, minor_id, description. The number of
    properties of one item is small, so the merge is a plain grouped
    aggregation with map-side combining.
    """
    usable = properties.filter(
        F.col("value").isNotNull() & ~F.lower("name").startswith(DIAGRAM_PREFIX)
    ).select(
        *ITEM_KEY,
        F.struct(
            (F.lower("name") != MAIN_DESCRIPTION).alias("not_main"),
            F.col("name").alias("name"),
            F.when(F.lower("name") == MAIN_DESCRIPTION, F.col("value"))
            .otherwise(F.concat(F.col("name"), F.lit(": "), F.col("value")))
            .alias("part"),
        ).alias("p"),
    )
    return usable.groupBy(*ITEM_KEY).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda s: s["part"]), "\n").alias(
            "description"
        )
    )


def with_description(
    df: DataFrame,
    descriptions: DataFrame,
    item_class: int,
    major: str | Column,
    minor: str | Column | int = 0,
    name: str = "description",
) -> DataFrame:
    """Left-join the merged description of class ``item_class`` onto ``df``.

    ``major`` and ``minor`` name the columns of ``df`` that hold the item's
    major and minor ids (or a constant minor id).
    """
    major_c = F.col(major) if isinstance(major, str) else major
    minor_c = F.lit(minor) if isinstance(minor, int) else (F.col(minor) if isinstance(minor, str) else minor)
    keyed = df.withColumn("_d_major", major_c.cast("bigint")).withColumn("_d_minor", minor_c.cast("bigint"))
    d = descriptions.filter(F.col("class") == item_class).select(
        "db_id",
        F.col("major_id").alias("_d_major"),
        F.col("minor_id").alias("_d_minor"),
        F.col("description").alias(name),
    )
    return keyed.join(d, ["db_id", "_d_major", "_d_minor"], "left").drop("_d_major", "_d_minor")


def suggest_column_descriptions(cat: Catalog) -> DataFrame:
    """For each table column without a description, the one that most of its namesakes have.

    Namesakes are columns of any database with the same name and base type,
    ignoring case. Of equally common descriptions the first in code point order
    is taken. Namesakes are counted before they are shuffled, so a name that every
    table has ("id") is no hot group.
    """
    column = ["db_id", "object_id", "column_id"]
    tables = cat.objects.filter("type = 'U'").select("db_id", "object_id")
    columns = cat.columns.join(tables, ["db_id", "object_id"], "left_semi")
    columns = columns.select(*column, F.lower("name").alias("_name"), F.lower("base_type_name").alias("_type"))
    told = cat.properties.filter((F.col("class") == 1) & (F.lower("name") == MAIN_DESCRIPTION) & F.col("value").rlike(r"(?U)\S"))
    told = told.select("db_id", F.col("major_id").alias("object_id"), F.col("minor_id").alias("column_id"), "value").distinct()
    kind = ["_name", "_type"]
    carried = columns.join(told, column).groupBy(*kind, "value").agg(F.count(F.lit(1)).alias("n"))
    best = carried.groupBy(*kind).agg(F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("best"))
    described = columns.join(told, column, "left_semi").groupBy(*kind).agg(F.count(F.lit(1)).alias("n_described"))
    gaps = columns.join(told, column, "left_anti").join(best.join(described, kind), kind)
    return gaps.select(*column, F.col("best.value").alias("suggestion"), (-F.col("best.less")).alias("n_carrying"), "n_described")


SUGGEST_COLUMN_DESCRIPTIONS_SQL = """
WITH c AS (SELECT c.db_id, c.object_id, c.column_id, lower(c.name) AS n, lower(c.base_type_name) AS t
           FROM cat_columns c SEMI JOIN cat_objects o ON o.db_id = c.db_id AND o.object_id = c.object_id AND o.type = 'U'),
d AS (SELECT DISTINCT db_id, major_id AS object_id, minor_id AS column_id, value FROM cat_properties
      WHERE class = 1 AND lower(name) = 'ms_description' AND regexp_matches(value, '\\S')),
k AS (SELECT n, t, value, count(*) AS n_carrying FROM c JOIN d USING (db_id, object_id, column_id) GROUP BY ALL),
b AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY n, t ORDER BY n_carrying DESC, value) = 1),
a AS (SELECT n, t, count(*) AS n_described FROM c SEMI JOIN d USING (db_id, object_id, column_id) GROUP BY ALL)
SELECT c.db_id, c.object_id, c.column_id, b.value AS suggestion, b.n_carrying, a.n_described
FROM c ANTI JOIN d USING (db_id, object_id, column_id) JOIN b USING (n, t) JOIN a USING (n, t)
"""

MERGED_DESCRIPTIONS_SQL = """
SELECT db_id, class, major_id, minor_id,
       string_agg(CASE WHEN lower(name) = 'ms_description' THEN value ELSE name || ': ' || value END, chr(10)
                  ORDER BY lower(name) <> 'ms_description', name COLLATE "C") AS description
FROM cat_properties
WHERE value IS NOT NULL AND NOT starts_with(lower(name), 'ms_diagrampane')
GROUP BY db_id, class, major_id, minor_id
"""

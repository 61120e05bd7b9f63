"""Moving databases to Spark: each table's columns as a Spark table definition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbatlas.operators.descriptions import merged_descriptions, with_description
from dbatlas.plans.documents import write_documents
from dbatlas.plans.render import sort_text
from dbatlas.session import stored
from dbatlas.sources.snapshot import Catalog

# Spark types by base type; decimals take their sizes, and all others become STRING.
SPARK_TYPES = {
    "bigint": "BIGINT", "int": "INT", "smallint": "SMALLINT", "tinyint": "SMALLINT", "bit": "BOOLEAN", "float": "DOUBLE",
    "real": "FLOAT", "money": "DECIMAL(19,4)", "smallmoney": "DECIMAL(10,4)", "date": "DATE", "datetime": "TIMESTAMP_NTZ",
    "datetime2": "TIMESTAMP_NTZ", "smalldatetime": "TIMESTAMP_NTZ", "binary": "BINARY", "varbinary": "BINARY", "image": "BINARY",
    "timestamp": "BINARY",
}


def quoted_name(name: str) -> Column:
    return F.concat(F.lit("`"), F.replace(F.col(name), F.lit("`"), F.lit("``")), F.lit("`"))


def quoted_text(text: str) -> Column:
    """A string literal: backslashes and quotes are escaped, line ends written out."""
    found = F.col(text)
    for plain, escaped in (("\\", "\\\\"), ("'", "\\'"), ("\r", "\\r"), ("\n", "\\n")):
        found = F.replace(found, F.lit(plain), F.lit(escaped))
    return F.concat(F.lit("'"), found, F.lit("'"))


def spark_type() -> Column:
    base = F.lower("base_type_name")
    known = F.create_map(*[F.lit(x) for pair in SPARK_TYPES.items() for x in pair])
    sized = F.concat(F.lit("DECIMAL("), F.col("precision").cast("string"), F.lit(","), F.col("scale").cast("string"), F.lit(")"))
    return F.when(base.isin("decimal", "numeric"), sized).otherwise(F.coalesce(known[base], F.lit("STRING")))


def table_definitions(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """(db_id, object_id, schema_name, name, definition, commented) of every table:
    its column list, without and with the columns' descriptions as comments."""
    d = descriptions if descriptions is not None else merged_descriptions(cat.properties)
    columns = with_description(cat.columns, d, 1, "object_id", "column_id")
    text = F.concat(quoted_name("name"), F.lit(" "), spark_type(), F.when(F.col("is_nullable"), "").otherwise(" NOT NULL"))
    comment = F.coalesce(F.concat(F.lit(" COMMENT "), quoted_text("description")), F.lit(""))
    entry = F.struct("column_id", text.alias("text"), F.concat(text, comment).alias("commented"))
    lists = columns.groupBy("db_id", "object_id").agg(F.array_sort(F.collect_list(entry)).alias("_columns"))
    joined = lambda part: F.coalesce(F.array_join(F.transform("_columns", lambda c: c[part]), ", "), F.lit("")).alias({"text": "definition"}.get(part, part))
    tables = cat.objects.filter("type = 'U'").join(lists, ["db_id", "object_id"], "left")
    return tables.select("db_id", "object_id", "schema_name", "name", joined("text"), joined("commented"))


def spark_table_definitions(cat: Catalog, path: str) -> DataFrame:
    """Write ``<path>/db_id=<id>/tables.sql`` for every database, with statements that
    create its schemas and tables, and return each table's definition. Tables without
    a schema are created in the one in use."""
    d = stored(merged_descriptions(cat.properties), "descriptions")
    tables = stored(table_definitions(cat, d), "definitions")
    told = with_description(tables, d, 1, "object_id")
    about = F.coalesce(F.concat(F.lit(" COMMENT "), quoted_text("description")), F.lit(""))
    create = F.concat(F.lit("CREATE TABLE "), F.coalesce(F.concat(quoted_name("schema_name"), F.lit(".")), F.lit("")), quoted_name("name"), F.lit(" ("), F.col("commented"), F.lit(")"), about, F.lit(";"))
    schemas = tables.select("db_id", "schema_name").filter("schema_name is not null").distinct()
    schemas = schemas.select("db_id", F.lit(0).alias("section_no"), F.col("schema_name").alias("place"), F.concat(F.lit("CREATE SCHEMA IF NOT EXISTS "), quoted_name("schema_name"), F.lit(";")).alias("html"))
    rows = told.select("db_id", F.lit(1).alias("section_no"), sort_text(told, ["schema_name", "name", "object_id"]).alias("place"), create.alias("html"))
    write_documents(schemas.unionByName(rows), path, "tables.sql")
    return tables.drop("commented")


SPARK_TABLE_DEFINITIONS_SQL = """
SELECT o.db_id, o.object_id, o.schema_name, o.name, coalesce(string_agg(
  '`' || replace(c.name, '`', '``') || '` ' || CASE lower(c.base_type_name)
    WHEN 'bigint' THEN 'BIGINT' WHEN 'int' THEN 'INT' WHEN 'smallint' THEN 'SMALLINT' WHEN 'tinyint' THEN 'SMALLINT'
    WHEN 'bit' THEN 'BOOLEAN' WHEN 'float' THEN 'DOUBLE' WHEN 'real' THEN 'FLOAT' WHEN 'money' THEN 'DECIMAL(19,4)'
    WHEN 'smallmoney' THEN 'DECIMAL(10,4)' WHEN 'date' THEN 'DATE' WHEN 'datetime' THEN 'TIMESTAMP_NTZ'
    WHEN 'datetime2' THEN 'TIMESTAMP_NTZ' WHEN 'smalldatetime' THEN 'TIMESTAMP_NTZ' WHEN 'binary' THEN 'BINARY'
    WHEN 'varbinary' THEN 'BINARY' WHEN 'image' THEN 'BINARY' WHEN 'timestamp' THEN 'BINARY'
    WHEN 'decimal' THEN 'DECIMAL(' || c.precision || ',' || c.scale || ')'
    WHEN 'numeric' THEN 'DECIMAL(' || c.precision || ',' || c.scale || ')' ELSE 'STRING' END
  || CASE WHEN c.is_nullable THEN '' ELSE ' NOT NULL' END, ', ' ORDER BY c.column_id), '') AS definition
FROM cat_objects o LEFT JOIN cat_columns c ON c.db_id = o.db_id AND c.object_id = o.object_id
WHERE o.type = 'U' GROUP BY o.db_id, o.object_id, o.schema_name, o.name
"""

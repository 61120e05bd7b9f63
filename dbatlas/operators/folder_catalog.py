"""A catalog for Parquet tables that have none, in the form of a database's own.

Once written, every listing, audit and report runs on a folder of tables as it
does on a database.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbatlas.operators.measure import type_width
from dbatlas.session import side_by_side
from dbatlas.sources.folders import list_table_files
from dbatlas.sources.snapshot import RELATION_SCHEMAS, Catalog, read_catalog, write_snapshot

ROW_METADATA = "org.apache.spark.sql.parquet.row.metadata"
COLUMNS = "table_name string, column_id bigint, name string, type_name string, max_length int, precision int, scale int, is_nullable boolean, description string"
DATABASE = 0  # the id under which a folder is catalogued


def table_id(name: Column) -> Column:
    """An id that depends on nothing but the table's name."""
    return F.xxhash64(name).bitwiseAND((1 << 63) - 1)


def declarations(spark: SparkSession, path: str) -> dict[str, tuple[bool, str | None]]:
    """Per column of a Parquet file: whether it is required, and its comment.

    Only the footer is read, by Spark's own Parquet reader, so any path that Spark
    can open will do.
    """
    jvm = spark._jvm
    file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
    try:
        facts = reader.getFooter().getFileMetaData()
        kept, fields = dict(facts.getKeyValueMetaData()), list(facts.getSchema().getFields())
    finally:
        reader.close()
    comments = {}
    if "ARROW:schema" in kept:
        for f in pa.ipc.read_schema(pa.py_buffer(base64.b64decode(kept["ARROW:schema"]))):
            comments[f.name] = (f.metadata or {}).get(b"comment", b"").decode() or None
    for f in json.loads(kept.get(ROW_METADATA, '{"fields": []}'))["fields"]:
        comments[f["name"]] = f["metadata"].get("comment")
    return {f.getName(): (f.getRepetition().toString() == "REQUIRED", comments.get(f.getName())) for f in fields}


def declared_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every table as its first file declares it, with the type that Spark reads."""

    def rows(name: str) -> list[tuple]:
        files = tables[name].inputFiles()
        declared, out = declarations(spark, min(files)) if files else {}, []
        for i, f in enumerate(tables[name].schema.fields, start=1):
            required, comment = declared.get(f.name, (False, None))
            sizes = (f.dataType.precision, f.dataType.scale) if isinstance(f.dataType, T.DecimalType) else (0, 0)
            out.append((name, i, f.name, f.dataType.simpleString().lower(), type_width(f.dataType), *sizes, not required, comment))
        return out

    found = side_by_side(spark, [lambda name=name: rows(name) for name in tables])
    return spark.createDataFrame([r for table in found for r in table], COLUMNS)


def as_relation(df: DataFrame, relation: str) -> DataFrame:
    """``df`` with exactly the columns that ``relation`` declares; those it lacks are null."""
    schema = RELATION_SCHEMAS[relation]
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def catalog_of_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], identify: Callable[[Column], Column] = table_id) -> Catalog:
    """The catalog relations of the tables under ``root``: objects, columns, comments,
    and as storage the rows and bytes of each table. All others are empty.

    Ids come from names alone, so they stay the same whatever tables come or go.
    Raises ValueError if two tables get the same one.
    """
    db = F.lit(DATABASE).cast("bigint").alias("db_id")
    names = spark.createDataFrame([(n,) for n in tables], "table_name string").select("table_name", identify(F.col("table_name")).alias("object_id"))
    clash = names.groupBy("object_id").agg(F.array_sort(F.collect_list("table_name")).alias("names")).filter(F.size("names") > 1).first()
    if clash:
        raise ValueError(f"tables with the same id: {', '.join(clash['names'])}")
    files = list_table_files(spark, root).groupBy("table_name").agg(F.sum("file_bytes").alias("bytes"), F.min("modified_at").alias("created_at"), F.max("modified_at").alias("modified_at"))
    counts = None
    for name, df in tables.items():
        one = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        counts = one if counts is None else counts.unionByName(one)
    facts = names.join(files, "table_name", "left").join(counts, "table_name")
    columns = declared_columns(spark, tables).join(names, "table_name")
    flags = {c: F.lit(False) for c in ("is_user_type", "is_identity", "is_computed", "is_ms_shipped")}
    objects = facts.select(
        db, "object_id", F.lit(1).alias("schema_id"), F.lit("files").alias("schema_name"), F.col("table_name").alias("name"), F.lit("U").alias("type"),
        F.lit("USER_TABLE").alias("type_desc"), F.lit(0).alias("parent_id"), "created_at", "modified_at", flags["is_ms_shipped"].alias("is_ms_shipped"),
    )
    storage = facts.select(
        F.col("object_id").alias("partition_id"), db, "object_id", F.lit(0).alias("index_id"), F.lit(1).alias("partition_no"), "n_rows",
        *[F.coalesce("bytes", F.lit(0)).alias(c) for c in ("reserved_bytes", "used_bytes", "data_bytes")], F.lit("NONE").alias("compression"), F.lit("files").alias("storage_group"),
    )
    given = {
        "databases": spark.range(1).select(db, F.lit(root.rstrip("/").split("/")[-1]).alias("name"), F.lit("files").alias("host_name"), F.current_timestamp().cast("timestamp_ntz").alias("captured_at")),
        "objects": objects,
        "columns": columns.select(db, "*", F.col("type_name").alias("base_type_name"), F.lit(0).alias("default_id")).withColumns(flags),
        "properties": columns.filter("description is not null").select(
            db, F.lit(1).alias("class"), F.col("object_id").alias("major_id"), F.col("column_id").alias("minor_id"), F.lit("MS_Description").alias("name"), F.col("description").alias("value")),
        "partitions": storage,
    }
    return Catalog(**{a: as_relation(given.get(a, spark.range(0)), Catalog.relation_of(a)) for a in Catalog.ATTRIBUTES})


def write_folder_catalog(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], target: str) -> Catalog:
    """Write the catalog of the tables under ``root`` to ``target`` and return it as read from there."""
    write_snapshot(catalog_of_tables(spark, root, tables), target)
    return read_catalog(spark, target)

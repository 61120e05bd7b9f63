"""A word index of everything the catalogs say: names, columns, descriptions and source text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbatlas.operators.descriptions import MAIN_DESCRIPTION
from dbatlas.sources.snapshot import Catalog

TERM = r"[\p{L}\p{Nd}]+"
INDEX = "term string, db_id bigint, object_id bigint, part string, n_hits bigint"


def documentation_terms(cat: Catalog) -> DataFrame:
    """How often each term (a run of letters and digits, in lower case) occurs in each
    part of each object's documentation.

    Counts are combined within each task before they are shuffled, so a term that
    every module holds costs one row per object.
    """
    objects = cat.objects.select("db_id", "object_id")
    described = cat.properties.filter((F.col("class") == 1) & (F.lower("name") == MAIN_DESCRIPTION))
    texts = {
        "name": cat.objects.select("db_id", "object_id", F.col("name").alias("text")),
        "column": cat.columns.select("db_id", "object_id", F.col("name").alias("text")),
        "description": described.select("db_id", F.col("major_id").alias("object_id"), F.col("value").alias("text")),
        "source": cat.modules.select("db_id", "object_id", F.col("definition").alias("text")),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("part", F.lit(part)) for part, df in texts.items()])
    terms = rows.select("db_id", "object_id", "part", F.explode(F.regexp_extract_all("text", F.lit(TERM), 0)).alias("term"))
    counts = terms.groupBy(F.lower("term").alias("term"), "db_id", "object_id", "part").agg(F.count(F.lit(1)).alias("n_hits"))
    return counts.join(objects, ["db_id", "object_id"], "left_semi").select("term", "db_id", "object_id", "part", "n_hits")


def write_index(cat: Catalog, path: str) -> None:
    """Write the terms sorted over all files, so that each file and row group spans few of them."""
    order = ["term", "db_id", "object_id", "part"]
    documentation_terms(cat).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


def look_up(spark: SparkSession, path: str, *words: str) -> DataFrame:
    """Objects whose documentation mentions all ``words``, the most hits first. Spark
    skips the files and row groups whose range of terms holds none of them."""
    wanted = sorted({w.lower() for w in words})
    hits = read_index(spark, path).filter(F.col("term").isin(wanted))
    found = hits.groupBy("db_id", "object_id").agg(F.sum("n_hits").alias("n_hits"), F.count_distinct("term").alias("_terms"))
    return found.filter(F.col("_terms") == len(wanted)).drop("_terms").orderBy(F.desc("n_hits"), "db_id", "object_id")


DOCUMENTATION_SEARCH_INDEX_SQL = r"""
WITH x AS (
  SELECT db_id, object_id, 'name' AS part, name AS t FROM cat_objects
  UNION ALL SELECT db_id, object_id, 'column', name FROM cat_columns
  UNION ALL SELECT db_id, major_id, 'description', value FROM cat_properties WHERE class = 1 AND lower(name) = 'ms_description'
  UNION ALL SELECT db_id, object_id, 'source', definition FROM cat_modules)
SELECT lower(term) AS term, db_id, object_id, part, count(*) AS n_hits
FROM (SELECT db_id, object_id, part, unnest(regexp_extract_all(t, '[\p{L}\p{Nd}]+')) AS term FROM x)
SEMI JOIN cat_objects USING (db_id, object_id) GROUP BY ALL
"""

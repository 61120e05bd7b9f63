"""Who reads sensitive columns: classified columns followed through code.

Every code object that reads a column labels itself with it; labels then spread
to the code that references it. Each step passes on only the labels that are new,
so cycles end by themselves and a step's work is that of its own labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.operators.lineage import CODE_TYPES
from dbatlas.session import stored
from dbatlas.sources.snapshot import Catalog

LABEL = ["db_id", "object_id", "table_id", "column_id"]


def sensitive_columns(cat: Catalog, classification: str = "Sensitivity") -> DataFrame:
    """(db_id, table_id, column_id, sensitivity) of every existing column with that property."""
    marks = cat.properties.filter((F.col("class") == 1) & (F.col("name") == classification) & F.col("value").isNotNull())
    marks = marks.select("db_id", F.col("major_id").alias("table_id"), F.col("minor_id").alias("column_id"), F.col("value").alias("sensitivity"))
    existing = cat.columns.select("db_id", F.col("object_id").alias("table_id"), "column_id")
    return marks.distinct().join(existing, ["db_id", "table_id", "column_id"], "left_semi")


def sensitive_column_exposure(cat: Catalog, classification: str = "Sensitivity") -> DataFrame:
    """All code that reads a classified column, directly (depth 1) or through other code.

    ``depth`` counts the references on the shortest way to the column.
    """
    code = cat.objects.filter(F.col("type").isin(*CODE_TYPES)).select("db_id", "object_id")
    references = cat.dependencies.join(code, ["db_id", "object_id"], "left_semi")
    columns = stored(sensitive_columns(cat, classification), "sensitive")
    read = references.select("db_id", "object_id", F.col("referenced_id").alias("table_id"), "column_id").distinct()
    new = stored(read.join(columns.drop("sensitivity"), ["db_id", "table_id", "column_id"]).select(*LABEL, F.lit(1).alias("depth")), "labels")
    users = references.select("db_id", F.col("object_id").alias("user_id"), F.col("referenced_id").alias("object_id")).distinct()
    users = stored(users.join(code, ["db_id", "object_id"], "left_semi"), "users")
    found, depth = new, 1
    while not new.isEmpty():
        depth += 1
        spread = new.join(users, ["db_id", "object_id"]).select("db_id", F.col("user_id").alias("object_id"), "table_id", "column_id").distinct()
        new = stored(spread.join(found, LABEL, "left_anti").withColumn("depth", F.lit(depth)), "labels")
        found = found.unionByName(new)
    return found.join(columns, ["db_id", "table_id", "column_id"]).select(*LABEL, "sensitivity", "depth")

"""Folders of tables that change as a whole.

New data goes to a folder of its own, beside the old. One append to the list of
versions then puts it in force; Spark's commit makes that append all or nothing.
A write that stops at any point so leaves everything before it readable, and can
be run again. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIST = "versions"
ENTRY = "number bigint, part string, folder string"


def entries(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(ENTRY).parquet(f"{root}/{LIST}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that holds each part now; nothing if ``root`` has no versions."""
    listed = entries(spark, root.rstrip("/"))
    if listed is None:
        return {}
    newest = listed.groupBy("part").agg(F.max(F.struct("number", "folder"))["folder"].alias("folder"))
    return {r.part: f"{root.rstrip('/')}/{r.folder}" for r in newest.collect()}


def publish(spark: SparkSession, root: str, parts: Sequence[str], write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder under ``root``, then make it hold ``parts``."""
    root, folder = root.rstrip("/"), f"version-{uuid.uuid4().hex[:12]}"
    write(f"{root}/{folder}")
    listed = entries(spark, root)
    number = 1 + ((listed.agg(F.max("number")).first()[0] or 0) if listed is not None else 0)
    put_in_force(spark.createDataFrame([(number, part, folder) for part in parts], ENTRY), root)


def put_in_force(rows: DataFrame, root: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(f"{root}/{LIST}")

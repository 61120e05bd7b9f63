"""Latest finished backup per (host, database name, kind), kept current as history streams in.

The history arrives as Parquet files in a folder; Structured Streaming reads
them in arrival order with the relation's declared schema. Copies of a backup
set are dropped by a streaming de-duplication on ``backup_set_id``; the
aggregate state per key holds the latest finish, the set that finished then
and the number of distinct finished sets. No watermark is set, so late rows
update their key like any other.

Each micro-batch's changed keys are merged into a versioned Parquet table:
version ``n`` is version ``n-1`` with the batch's keys replaced. A batch that
is re-run after a failure writes the same version again, and the streaming
checkpoint makes a restarted query continue where it stopped, so no row is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbatlas.sources.snapshot import RELATION_SCHEMAS

KEY = ["host_name", "database_name", "kind"]
RESULT_COLUMNS = [*KEY, "last_finished_at", "backup_set_id", "n_sets"]


def latest_backups(history: DataFrame) -> DataFrame:
    """The per-key aggregate, for a batch or a streaming DataFrame of history rows."""
    finished = history.filter(F.col("finished_at").isNotNull()).dropDuplicates(["backup_set_id"])
    return finished.groupBy("host_name", F.lower("database_name").alias("database_name"), "kind").agg(
        F.max(F.struct("finished_at", "backup_set_id")).alias("_last"),
        F.count(F.lit(1)).alias("n_sets"),
    ).select(
        *KEY,
        F.col("_last.finished_at").alias("last_finished_at"),
        F.col("_last.backup_set_id").alias("backup_set_id"),
        F.col("n_sets").cast("bigint").alias("n_sets"),
    )


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the table (empty if none was written)."""
    versions = _versions(spark, table_path)
    schema = "host_name string, database_name string, kind string, last_finished_at timestamp_ntz, backup_set_id bigint, n_sets bigint"
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_path}/version={versions[-1]}")


def _merge_batch(table_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in _versions(spark, table_path) if v < batch_id]
        changed = batch.select(*RESULT_COLUMNS)
        if earlier:
            previous = spark.read.parquet(f"{table_path}/version={earlier[-1]}")
            kept = previous.join(changed.select(*KEY), KEY, "left_anti")
            changed = kept.unionByName(changed)
        changed.write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    return merge


def run_backup_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    batch_bytes: int = 128 << 20,
    glob: str = "*.parquet",
) -> DataFrame:
    """Process every history file now in ``source_dir`` and return the current table.

    Runs the streaming query with an available-now trigger, so it stops once
    the files present have been read; calling it again later with the same
    ``checkpoint`` and ``table_path`` picks up only the new files. A micro-batch
    takes files up to ``batch_bytes``, and one at least, so their number follows
    the size of the history and not how many small files it arrived in.
    """
    stream = (
        spark.readStream.schema(RELATION_SCHEMAS["cat_backups"])
        .option("maxBytesPerTrigger", batch_bytes)
        .option("pathGlobFilter", glob)
        .parquet(source_dir)
    )
    query = (
        latest_backups(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_merge_batch(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, table_path)

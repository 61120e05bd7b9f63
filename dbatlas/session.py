"""Session helpers: a sensible local session, and the shared work folder.

Jobs that cut lineage (iterative graph searches) or write results (reports,
merged history tables, streaming checkpoints) need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
library reads it from the session and only invents one for local sessions.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # written here, by what was read back from them
_cleaning: dict[str, int] = {}  # writes now running that drop their shuffle files
_before: dict[str, str] = {}
_lock = threading.Lock()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "dbatlas") -> SparkSession:
    """A local session tuned for small catalogs; clusters bring their own."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one. Only a local session without one gets a fresh private
    folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="dbatlas-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files when they end. The
    setting is the session's, so the last of several threads to leave restores it."""
    key = spark._jsparkSession.sessionUUID()
    with _lock:
        if not _cleaning.get(key):
            _before[key] = spark.conf.get(CLEANUP, "false")
            spark.conf.set(CLEANUP, "true")
        _cleaning[key] = _cleaning.get(key, 0) + 1
    try:
        yield
    finally:
        with _lock:
            _cleaning[key] -= 1
            if not _cleaning[key]:
                spark.conf.set(CLEANUP, _before.pop(key))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared one and read back, so that
    later steps start from the files and no step computes it twice. The shuffle
    files of the write are of no more use and go at once."""
    path = scratch_path(df.sparkSession, purpose)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[back] = path
    return back


def discard(*sets: DataFrame) -> None:
    """Deletes the files of results of ``stored`` that nothing reads any more."""
    for df in sets:
        jvm, context = df.sparkSession._jvm, df.sparkSession._jsc
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        path.getFileSystem(context.hadoopConfiguration()).delete(path, True)


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], Result]], most: int = 8) -> list[Result]:
    """Results of ``jobs``, up to ``most`` of them running at a time: small jobs
    then share the cluster instead of waiting for each other."""
    with ThreadPoolExecutor(most) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [r.result() for r in running]

"""Backup history merge and stream, and snapshot loading."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dbatlas import jobs
from dbatlas.sources import versions
from dbatlas.sources.snapshot import Catalog, UnknownDatabaseError, load_snapshot, read_catalog, write_snapshot
from dbatlas.streaming.backup_stream import run_backup_stream

from .conftest import assert_same_rows, duck

LATEST_SQL = """
SELECT host_name, lower(database_name) AS database_name, kind, max(finished_at) AS last_finished_at,
       arg_max(backup_set_id, (finished_at, backup_set_id)) AS backup_set_id,
       CAST(count(DISTINCT backup_set_id) AS BIGINT) AS n_sets
FROM cat_backups WHERE finished_at IS NOT NULL GROUP BY ALL
"""

HISTORY_SQL = """
SELECT DISTINCT backup_set_id, host_name, database_name, kind, started_at, finished_at, backup_bytes, is_copy_only, device
FROM cat_backups
"""


def stop(*_):
    raise InterruptedError("stopped for the test")


def test_a_stopped_load_leaves_the_old_snapshot(spark, sf001, tmp_path, monkeypatch):
    target = str(tmp_path)
    write_snapshot(load_snapshot(spark, sf001, ["CoreLedger"]), target)
    with monkeypatch.context() as m:
        m.setattr(versions, "put_in_force", stop)
        with pytest.raises(InterruptedError):
            write_snapshot(read_catalog(spark, sf001), target)
    assert [r.db_id for r in read_catalog(spark, target).databases.collect()] == [5]
    write_snapshot(read_catalog(spark, sf001), target)
    back, con = read_catalog(spark, target), duck(sf001)
    for attribute in Catalog.ATTRIBUTES + Catalog.OPTIONAL:  # all sixteen relations
        relation = Catalog.relation_of(attribute)
        assert getattr(back, attribute).count() == con.execute(f"SELECT count(*) FROM {relation}").fetchone()[0], relation


def test_stream_restart_continues_without_double_counting(spark, odd):
    # The history is cut into files that arrive in two rounds, with copies
    # and late rows spread over both.
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(work, "incoming")
    history = read_catalog(spark, odd).backups
    for k in range(4):
        history.filter(F.pmod("backup_set_id", F.lit(4)) == k).coalesce(1).write.parquet(os.path.join(incoming, f"part{k}"))
    table, ckpt = os.path.join(work, "latest"), os.path.join(work, "ckpt")
    src = os.path.join(work, "src")
    os.makedirs(src)
    for k in (0, 1):
        for f in os.listdir(os.path.join(incoming, f"part{k}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(incoming, f"part{k}", f), os.path.join(src, f"h{k}-{f}"))
    run_backup_stream(spark, src, table, ckpt)
    for k in (2, 3):
        for f in os.listdir(os.path.join(incoming, f"part{k}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(incoming, f"part{k}", f), os.path.join(src, f"h{k}-{f}"))
    out = run_backup_stream(spark, src, table, ckpt)
    assert_same_rows(out.select("host_name", "database_name", "kind", "last_finished_at", "backup_set_id", "n_sets"), duck(odd), LATEST_SQL)
    again = run_backup_stream(spark, src, table, ckpt)
    assert sorted(again.collect()) == sorted(out.collect())


def test_stream_job_on_snapshot_folder(spark, sf001):
    assert_same_rows(jobs.backup_history_stream_latest(spark, sf001), duck(sf001), LATEST_SQL)


def test_stream_job_on_a_table_of_several_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/cat_backups.parquet").repartition(3).write.parquet(str(tmp_path / "cat_backups.parquet"))
    assert_same_rows(jobs.backup_history_stream_latest(spark, str(tmp_path)), duck(sf001), LATEST_SQL)


def test_batches_follow_the_size_of_the_history_not_its_files(spark, sf001, tmp_path):
    source = str(tmp_path / "history")
    spark.read.parquet(f"{sf001}/cat_backups.parquet").repartition(5).write.parquet(source)
    for name, options, batches in (("together", {}, 1), ("apart", {"batch_bytes": 1}, 5)):
        table = str(tmp_path / name)
        out = run_backup_stream(spark, source, table, f"{table}-checkpoint", **options)
        assert_same_rows(out, duck(sf001), LATEST_SQL)
        assert len([v for v in os.listdir(table) if v.startswith("version=")]) == batches


LOADED_SQL = """
SELECT 'cat_databases' AS relation, db_id, count(*) AS n_rows FROM cat_databases GROUP BY db_id
UNION ALL SELECT 'cat_objects', db_id, count(*) FROM cat_objects GROUP BY db_id
UNION ALL SELECT 'cat_columns', db_id, count(*) FROM cat_columns GROUP BY db_id
UNION ALL SELECT 'cat_indexes', db_id, count(*) FROM cat_indexes GROUP BY db_id
UNION ALL SELECT 'cat_index_columns', db_id, count(*) FROM cat_index_columns GROUP BY db_id
UNION ALL SELECT 'cat_fk_columns', db_id, count(*) FROM cat_fk_columns GROUP BY db_id
UNION ALL SELECT 'cat_dependencies', db_id, count(*) FROM cat_dependencies GROUP BY db_id
UNION ALL SELECT 'cat_modules', db_id, count(*) FROM cat_modules GROUP BY db_id
UNION ALL SELECT 'cat_properties', db_id, count(*) FROM cat_properties GROUP BY db_id
UNION ALL SELECT 'cat_partitions', db_id, count(*) FROM cat_partitions GROUP BY db_id
UNION ALL SELECT 'cat_principals', db_id, count(*) FROM cat_principals GROUP BY db_id
UNION ALL SELECT 'cat_backups', d.db_id, count(*) FROM cat_backups b
  JOIN cat_databases d ON d.host_name = b.host_name AND lower(d.name) = lower(b.database_name) GROUP BY d.db_id
"""


def test_load_counts_rows_per_relation(spark, odd):
    assert_same_rows(jobs.load_catalog_snapshot(spark, odd), duck(odd), LOADED_SQL)


def test_loading_does_not_list_the_new_files(spark, sf001, tmp_path):
    out = str(tmp_path / "snapshot")
    loaded = jobs.load_catalog_snapshot(spark, sf001, out=out)
    assert not [f for f in loaded.inputFiles() if out in f]
    assert_same_rows(loaded, duck(sf001), LOADED_SQL)
    assert read_catalog(spark, out).objects.count() == read_catalog(spark, sf001).objects.count()


def test_unknown_database_is_an_error(spark, sf001):
    with pytest.raises(UnknownDatabaseError):
        jobs.load_catalog_snapshot(spark, sf001, databases=["coreledger", "no such db"])


def test_chosen_databases_and_written_snapshot(spark, sf001):
    picked = jobs.load_catalog_snapshot(spark, sf001, databases=["coreledger"]).collect()
    assert {r.db_id for r in picked} == {5}
    out = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshot")
    write_snapshot(load_snapshot(spark, sf001, ["CoreLedger"]), out)
    back = read_catalog(spark, out)
    assert back.objects.count() == duck(sf001).execute("SELECT count(*) FROM cat_objects WHERE db_id = 5").fetchone()[0]
    assert back.objects.select("db_id").distinct().collect()[0].db_id == 5


def test_missing_optional_column_reads_as_null(spark):
    folder = tempfile.mkdtemp(prefix="old-host-")
    spark.createDataFrame([(1, "x")], "db_id long, name string").write.parquet(os.path.join(folder, "cat_databases.parquet"))
    row = read_catalog(spark, folder).databases.collect()[0]
    assert row.name == "x" and row.containment is None and row.target_recovery_seconds is None


def test_snapshot_read_from_json(spark, odd):
    folder = tempfile.mkdtemp(prefix="json-snap-")
    parquet = read_catalog(spark, odd)
    parquet.objects.write.json(os.path.join(folder, "cat_objects"))
    back = read_catalog(spark, folder, fmt="json").objects
    assert back.schema == parquet.objects.schema
    assert sorted(back.collect()) == sorted(parquet.objects.collect())

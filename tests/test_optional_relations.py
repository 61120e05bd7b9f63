"""Jobs over files, parameters and schema collections, against SQL over the same relations."""

from __future__ import annotations

import pytest

from dbatlas import jobs
from dbatlas.operators import listings
from tests.conftest import assert_same_rows, duck
from tests.helpers import catalog

PARAMETERS = """
SELECT db_id, object_id, parameter_id, coalesce(nullif(name, ''), 'N/A'), type_name,
       CASE WHEN max_length = -1 THEN 'MAX' ELSE max_length::VARCHAR END, is_output
FROM cat_parameters
"""
FILES = "SELECT db_id, file_id, CASE WHEN NOT is_log THEN group_name END, name, path, is_log, description FROM cat_files"
COLLECTIONS = "SELECT db_id, schema_name, name, created_at, modified_at FROM cat_schema_collections WHERE name <> 'sys'"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_optional_relations(spark, folder, request):
    root = request.getfixturevalue(folder)
    con = duck(root)
    got = {
        PARAMETERS: jobs.parameter_list(spark, root),
        FILES: jobs.file_report(spark, root).select("db_id", "file_id", "group", "name", "path", "is_log", "description"),
        COLLECTIONS: jobs.schema_collection_list(spark, root).drop("seq"),
    }
    for sql, df in got.items():
        want = con.execute(sql).fetchall()
        assert want and sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, want))


STATISTICS = """
SELECT s.db_id, s.object_id, s.stats_id, s.name,
       (SELECT string_agg(c.name, ', ' ORDER BY list_position(s.column_ids, c.column_id)) FROM cat_columns c
        WHERE c.db_id = s.db_id AND c.object_id = s.object_id AND list_contains(s.column_ids, c.column_id)) AS columns,
       is_auto_created AS auto_created, NOT no_recompute AS auto_recompute, updated_at, filter
FROM cat_stats s
"""
# A file may lack a fact of its group that the others have, or the name that partitions give.
GROUPS = """
SELECT db_id, max(group_id) AS group_id, group_name AS name, CASE max(group_kind) WHEN 'FG' THEN 'Rows' WHEN 'FD' THEN 'File stream' WHEN 'FX' THEN 'In-memory' END AS kind, bool_or(group_is_default) AS is_default,
       bool_or(group_is_system) AS is_system, bool_or(group_is_read_only) AS is_read_only, count(*) AS n_files,
       max(group_description) AS description,
       (SELECT count(*) FROM cat_partitions p WHERE p.db_id = f.db_id AND p.storage_group = f.group_name) AS n_partitions
FROM cat_files f WHERE NOT is_log GROUP BY db_id, group_name
UNION ALL
SELECT db_id, NULL, storage_group, NULL, NULL, NULL, NULL, 0, NULL, count(*) FROM cat_partitions p
WHERE NOT EXISTS (FROM cat_files f WHERE NOT f.is_log AND f.db_id = p.db_id AND f.group_name = p.storage_group)
GROUP BY db_id, storage_group
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_statistics_are_those_recorded(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.statistics_list(spark, root), duck(root), STATISTICS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_storage_groups_with_their_facts(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = jobs.storage_group_summary(spark, root)
    columns = ["db_id", "group_id", "name", "kind", "is_default", "is_system", "is_read_only", "n_files", "description", "n_partitions"]
    assert_same_rows(got.select(columns), duck(root), GROUPS)


def test_statistics_of_indexes_when_none_are_recorded(spark):
    cat = catalog(
        spark,
        columns=[{"db_id": 1, "object_id": 5, "column_id": i, "name": n} for i, n in ((1, "a"), (2, "b"))],
        indexes=[{"db_id": 1, "object_id": 5, "index_id": 1, "name": "ix"}],
        index_columns=[{"db_id": 1, "object_id": 5, "index_id": 1, "column_id": c, "key_ordinal": 3 - c, "is_included": False} for c in (1, 2)],
    )
    (stats,) = listings.statistics_list(cat).collect()
    assert (stats.columns, stats.auto_created, stats.auto_recompute) == ("b, a", False, None)

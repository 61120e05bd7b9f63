"""Plan checks: no row-at-a-time Python, no Cartesian products except a fixed lookup list."""

from __future__ import annotations

import pytest

from dbatlas import jobs

CATALOG_QUERIES = [
    "object_inventory", "table_summary", "view_summary", "routine_list", "trigger_list", "synonym_list",
    "user_type_list", "schema_summary", "object_census", "column_dictionary", "type_usage", "index_detail",
    "constraint_detail", "statistics_list", "partition_boundaries", "partition_scheme_list", "partition_storage",
    "storage_group_summary", "largest_tables_top_k", "table_size_quantiles", "fleet_database_inventory",
    "fleet_object_census", "heap_tables", "duplicate_indexes", "alert_summary", "tables_without_primary_key",
    "foreign_keys_without_index", "broken_references", "disabled_objects", "column_type_conflicts",
    "oversized_row_tables", "orphan_properties", "description_coverage", "undocumented_tables",
    "unreferenced_routines", "recently_modified_objects", "compare_database_schemas", "database_option_report",
    "role_matrix", "last_backup_by_kind", "backup_gap_audit", "object_dependents", "object_dependencies",
    "render_source_text", "module_text_search", "function_text_references", "similar_table_schemas",
    "measure_range_partitions", "check_declared_constraints",
]

# Databases times the seven backup kinds is the one deliberate product.
FIXED_PRODUCTS = {"last_backup_by_kind"}


@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_plan_shape(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in FIXED_PRODUCTS:
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = jobs.table_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "cat_objects" in line]
    assert scans and all("base_object" not in s and "EqualTo(type,U)" in s for s in scans)

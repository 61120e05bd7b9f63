"""Ready-to-run jobs: each takes a session and a snapshot folder and returns a DataFrame.

A snapshot folder holds the catalog relations (``cat_*.parquet``) and may also
hold plain data tables (one Parquet table per name) that have no catalog of
their own. Every job reads what it needs from that folder and applies the
default parameters documented on the operator it calls; call the operators
directly to change them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbatlas.operators import (
    audits,
    backups,
    exposure,
    folder_catalog,
    graph,
    keys,
    lineage,
    listings,
    measure,
    migration,
    search,
    settings,
    similarity,
    storage,
)
from dbatlas.operators import descriptions as desc
from dbatlas.plans import details, render, report
from dbatlas.session import scratch_path, side_by_side
from dbatlas.sources import folders
from dbatlas.sources.snapshot import choose_databases, read_catalog, restrict, rows_per_relation, write_snapshot
from dbatlas.streaming.backup_stream import run_backup_stream


def _cat(spark: SparkSession, root: str):
    return read_catalog(spark, root)


def merged_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return desc.merged_descriptions(_cat(spark, root).properties)


def object_inventory(spark: SparkSession, root: str) -> DataFrame:
    return listings.object_inventory(_cat(spark, root))


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    return listings.table_summary(_cat(spark, root))


def file_report(spark: SparkSession, root: str) -> DataFrame:
    return storage.file_report(_cat(spark, root))


def parameter_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.parameter_list(_cat(spark, root))


def schema_collection_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.schema_collection_list(_cat(spark, root))


def view_summary(spark: SparkSession, root: str) -> DataFrame:
    return listings.view_summary(_cat(spark, root))


def routine_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.routine_list(_cat(spark, root))


def trigger_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.trigger_list(_cat(spark, root))


def synonym_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.synonym_list(_cat(spark, root))


def user_type_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.user_type_list(_cat(spark, root))


def schema_summary(spark: SparkSession, root: str) -> DataFrame:
    return listings.schema_summary(_cat(spark, root))


def object_census(spark: SparkSession, root: str) -> DataFrame:
    return listings.object_census(_cat(spark, root))


def column_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return listings.column_dictionary(_cat(spark, root))


def type_usage(spark: SparkSession, root: str) -> DataFrame:
    return listings.type_usage(_cat(spark, root))


# --- more listings -------------------------------------------------------------------------

def index_detail(spark: SparkSession, root: str) -> DataFrame:
    return listings.index_detail(_cat(spark, root))


def constraint_detail(spark: SparkSession, root: str) -> DataFrame:
    return listings.constraint_detail(_cat(spark, root))


def statistics_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.statistics_list(_cat(spark, root))


# --- storage -------------------------------------------------------------------------------

def partition_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return storage.partition_boundaries(_cat(spark, root))


def partition_scheme_list(spark: SparkSession, root: str) -> DataFrame:
    return storage.partition_scheme_list(_cat(spark, root))


def partition_storage(spark: SparkSession, root: str) -> DataFrame:
    return storage.partition_storage(_cat(spark, root))


def storage_group_summary(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_group_summary(_cat(spark, root))


def largest_tables_top_k(spark: SparkSession, root: str) -> DataFrame:
    return storage.largest_tables_top_k(_cat(spark, root), k=100)


def table_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return storage.table_size_quantiles(_cat(spark, root))


def fleet_database_inventory(spark: SparkSession, root: str) -> DataFrame:
    return storage.fleet_database_inventory(_cat(spark, root))


def fleet_object_census(spark: SparkSession, root: str) -> DataFrame:
    return storage.fleet_object_census(_cat(spark, root))


# --- audits --------------------------------------------------------------------------------

def heap_tables(spark: SparkSession, root: str) -> DataFrame:
    return audits.heap_tables(_cat(spark, root))


def duplicate_indexes(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_indexes(_cat(spark, root))


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.alert_summary(_cat(spark, root))


def tables_without_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return audits.tables_without_primary_key(_cat(spark, root))


def foreign_keys_without_index(spark: SparkSession, root: str) -> DataFrame:
    return audits.foreign_keys_without_index(_cat(spark, root))


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    return audits.broken_references(_cat(spark, root))


def disabled_objects(spark: SparkSession, root: str) -> DataFrame:
    return audits.disabled_objects(_cat(spark, root))


def column_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.column_type_conflicts(_cat(spark, root))


def oversized_row_tables(spark: SparkSession, root: str) -> DataFrame:
    return audits.oversized_row_tables(_cat(spark, root), limit_bytes=8060)


def orphan_properties(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_properties(_cat(spark, root))


def description_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audits.description_coverage(_cat(spark, root))


def undocumented_tables(spark: SparkSession, root: str) -> DataFrame:
    return audits.undocumented_tables(_cat(spark, root))


def unreferenced_routines(spark: SparkSession, root: str) -> DataFrame:
    return audits.unreferenced_routines(_cat(spark, root))


def recently_modified_objects(spark: SparkSession, root: str) -> DataFrame:
    return audits.recently_modified_objects(_cat(spark, root), days=30)


def compare_database_schemas(spark: SparkSession, root: str, left_db: int | None = None, right_db: int | None = None) -> DataFrame:
    """Schema drift between two databases; by default the two lowest database ids."""
    cat = _cat(spark, root)
    if left_db is None or right_db is None:
        ids = [r[0] for r in cat.databases.select("db_id").orderBy("db_id").limit(2).collect()]
        left_db, right_db = ids[0], ids[-1]
    return audits.compare_database_schemas(cat, left_db, right_db)


# --- settings and backups ------------------------------------------------------------------

def database_option_report(spark: SparkSession, root: str) -> DataFrame:
    return settings.database_option_report(_cat(spark, root))


def role_matrix(spark: SparkSession, root: str) -> DataFrame:
    return settings.role_matrix(_cat(spark, root))


def last_backup_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return backups.last_backup_by_kind(_cat(spark, root))


def backup_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    return backups.backup_gap_audit(_cat(spark, root), full_days=7, log_hours=24)


def database_restore_plan(spark: SparkSession, root: str) -> DataFrame:
    return backups.database_restore_plan(_cat(spark, root))


def backup_duration_forecast(spark: SparkSession, root: str) -> DataFrame:
    return backups.backup_duration_forecast(_cat(spark, root))


# --- dependencies and code -----------------------------------------------------------------

def object_dependents(spark: SparkSession, root: str) -> DataFrame:
    return lineage.object_dependents(_cat(spark, root))


def object_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return lineage.object_dependencies(_cat(spark, root))


def render_source_text(spark: SparkSession, root: str) -> DataFrame:
    return lineage.render_source_text(_cat(spark, root))


def module_text_search(spark: SparkSession, root: str, term: str = "getdate") -> DataFrame:
    return lineage.module_text_search(_cat(spark, root), term)


def function_text_references(spark: SparkSession, root: str) -> DataFrame:
    return lineage.function_text_references(_cat(spark, root))


def function_text_search_report(spark: SparkSession, root: str) -> DataFrame:
    return lineage.function_text_search_report(_cat(spark, root))


def sensitive_column_exposure(spark: SparkSession, root: str) -> DataFrame:
    return exposure.sensitive_column_exposure(_cat(spark, root))


def suggest_column_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return desc.suggest_column_descriptions(_cat(spark, root))


def transitive_dependents(spark: SparkSession, root: str) -> DataFrame:
    return graph.transitive_dependents(_cat(spark, root))


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    return graph.dependency_cycles(_cat(spark, root))


def dependency_build_levels(spark: SparkSession, root: str) -> DataFrame:
    return graph.dependency_build_levels(_cat(spark, root))


def effective_role_membership(spark: SparkSession, root: str) -> DataFrame:
    return graph.effective_role_membership(_cat(spark, root))


# --- folders of plain tables ---------------------------------------------------------------

def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The plain data tables under ``root`` (catalog relations excluded), by name."""
    names = sorted(r[0] for r in folders.list_table_files(spark, root).select("table_name").distinct().collect())
    return {n: spark.read.parquet(f"{root.rstrip('/')}/{n}.parquet") for n in names}


def harvest_table_catalog(spark: SparkSession, root: str) -> DataFrame:
    return folders.harvest_table_catalog(spark, root)


def measure_files(spark: SparkSession, root: str) -> DataFrame:
    return folders.measure_files(spark, root)


def measure_tables(spark: SparkSession, root: str) -> DataFrame:
    return measure.measure_tables(_tables(spark, root))


def measure_column_statistics(spark: SparkSession, root: str) -> DataFrame:
    return measure.measure_column_statistics(_tables(spark, root))


def approx_column_statistics(spark: SparkSession, root: str) -> DataFrame:
    return measure.approx_column_statistics(_tables(spark, root), lg_k=14)


def suggest_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the plain tables that look like foreign keys, and the keys they fit."""
    return keys.suggest_foreign_keys(_tables(spark, root))


def catalog_from_table_folders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a catalog of the plain tables, run the table list, the data dictionary and
    the census on it (to ``<out>/listings``), and return the columns it holds."""
    target = out or scratch_path(spark, "catalog")
    cat = folder_catalog.write_folder_catalog(spark, root, _tables(spark, root), target)
    listed = {"table_summary": listings.table_summary, "column_dictionary": listings.column_dictionary, "object_census": listings.object_census}
    side_by_side(spark, [lambda name=name, make=make: make(cat).write.mode("overwrite").parquet(f"{target}/listings/{name}") for name, make in listed.items()])
    columns = desc.with_description(cat.columns, desc.merged_descriptions(cat.properties), 1, "object_id", "column_id")
    tables = cat.objects.select("db_id", "object_id", F.col("name").alias("table_name"))
    return columns.join(tables, ["db_id", "object_id"]).select("table_name", "object_id", "column_id", "name", "type_name", "max_length", "is_nullable", "description")


# Order dates split at the first instant of 1996 through 2001.
ORDER_DATE_BOUNDS = [datetime.datetime(y, 1, 1) for y in range(1996, 2002)]


def measure_range_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of ``orders`` per yearly range of ``o_orderdate``, for both range sides."""
    orders = spark.read.parquet(f"{root.rstrip('/')}/orders.parquet")
    return measure.measure_range_partitions(orders, "o_orderdate", ORDER_DATE_BOUNDS)


# Keys, foreign keys and checks declared for the order-warehouse tables.
WAREHOUSE_CONSTRAINTS = [
    measure.Constraint("pk_region", "PK", "region", ("r_regionkey",)),
    measure.Constraint("pk_nation", "PK", "nation", ("n_nationkey",)),
    measure.Constraint("pk_customer", "PK", "customer", ("c_custkey",)),
    measure.Constraint("pk_supplier", "PK", "supplier", ("s_suppkey",)),
    measure.Constraint("pk_part", "PK", "part", ("p_partkey",)),
    measure.Constraint("pk_orders", "PK", "orders", ("o_orderkey",)),
    measure.Constraint("pk_lineitem", "PK", "lineitem", ("l_orderkey", "l_linenumber")),
    measure.Constraint("pk_documents", "PK", "documents", ("doc_id",)),
    measure.Constraint("fk_nation_region", "FK", "nation", ("n_regionkey",), "region", ("r_regionkey",)),
    measure.Constraint("fk_customer_nation", "FK", "customer", ("c_nationkey",), "nation", ("n_nationkey",)),
    measure.Constraint("fk_supplier_nation", "FK", "supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    measure.Constraint("fk_orders_customer", "FK", "orders", ("o_custkey",), "customer", ("c_custkey",)),
    measure.Constraint("fk_lineitem_orders", "FK", "lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    measure.Constraint("fk_lineitem_part", "FK", "lineitem", ("l_partkey",), "part", ("p_partkey",)),
    measure.Constraint("fk_lineitem_supplier", "FK", "lineitem", ("l_suppkey",), "supplier", ("s_suppkey",)),
    measure.Constraint("fk_labels_documents", "FK", "labels", ("doc_id",), "documents", ("doc_id",)),
    measure.Constraint("ck_lineitem_discount", "CHECK", "lineitem", condition="l_discount BETWEEN 0 AND 1"),
    measure.Constraint("ck_lineitem_quantity", "CHECK", "lineitem", condition="l_quantity > 0"),
]


def check_declared_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each key, foreign key and check declared for the warehouse tables."""
    names = sorted({c.table for c in WAREHOUSE_CONSTRAINTS} | {c.parent for c in WAREHOUSE_CONSTRAINTS if c.parent})
    tables = {n: spark.read.parquet(f"{root.rstrip('/')}/{n}.parquet") for n in names}
    return measure.check_declared_constraints(WAREHOUSE_CONSTRAINTS, tables).select(
        "table_name", "name", "kind", "n_checked", "n_violations"
    )


# --- snapshot loading ----------------------------------------------------------------------

def load_catalog_snapshot(
    spark: SparkSession, root: str, databases: list[str] | None = None, out: str | None = None
) -> DataFrame:
    """Load the chosen databases (all by default) with their declared schemas, write
    them as a snapshot partitioned by ``db_id``, and report the rows loaded per
    relation and database. An unknown database name fails before anything is written.

    Rows are counted where they come from: the snapshot has a file for each relation
    and database, which would take longer to list and open again than to write."""
    cat = read_catalog(spark, root)
    chosen = choose_databases(cat.databases, databases)
    selected = restrict(cat, chosen) if databases is not None else cat
    write_snapshot(selected, out or scratch_path(spark, "snapshot"))
    return rows_per_relation(selected, chosen)


# --- documentation runs --------------------------------------------------------------------

def full_documentation_run(spark: SparkSession, root: str, databases: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Every section of every chosen database, written as one HTML file per database."""
    return report.documentation_run(spark, root, databases, out)


def names_only_documentation_run(spark: SparkSession, root: str, databases: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Summaries, lists and audits only, for very large databases."""
    return report.documentation_run(spark, root, databases, out, names_only=True)


def documentation_with_function_search(spark: SparkSession, root: str, databases: list[str] | None = None, out: str | None = None) -> DataFrame:
    """The full run plus the search of module text for uses of each scalar function."""
    return report.documentation_run(spark, root, databases, out, function_search=True)


def assemble_report(spark: SparkSession, root: str) -> DataFrame:
    """The ordered report rows of every database, before writing."""
    return report.assemble_report(_cat(spark, root))


def write_report_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Assemble every database's report and write it as one HTML file each."""
    return report.write_report_files(report.assemble_report(_cat(spark, root)), out or scratch_path(spark, "reports"))


def render_section(spark: SparkSession, root: str) -> DataFrame:
    """The table summary rendered as report rows."""
    spec = render.SectionSpec(
        "tables", "Tables",
        ["seq", "schema_name", "name", "n_columns", "declared_row_bytes", "has_lob", "n_rows", "size_mb", "compression", "created_at", "description"],
        ["seq"], {"name": "object_id"},
    )
    cat = _cat(spark, root)
    return render.render_section(listings.table_summary(cat), spec, 10, details.object_sections(cat))


def object_cards(spark: SparkSession, root: str) -> DataFrame:
    return report.object_cards(_cat(spark, root))


def object_documentation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Everything known about each table, view, routine, trigger and alias type, in one section each."""
    return report.object_documentation(_cat(spark, root), out or scratch_path(spark, "object-documentation"))


def spark_table_definitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each table as a Spark table definition, and a script per database that creates them."""
    return migration.spark_table_definitions(_cat(spark, root), out or scratch_path(spark, "scripts"))


def documentation_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the word index of the whole fleet's documentation and return it; see ``search.look_up``."""
    path = out or scratch_path(spark, "index")
    search.write_index(_cat(spark, root), path)
    return search.read_index(spark, path)


def document_table_folders(
    spark: SparkSession, root: str, out: str | None = None, constraints: list[measure.Constraint] | None = None
) -> DataFrame:
    """Harvest, measure and check the plain tables of a folder; write one document.

    Without ``constraints``, those of the warehouse tables that the folder has are checked.
    """
    tables = _tables(spark, root)
    if constraints is None:
        constraints = [c for c in WAREHOUSE_CONSTRAINTS if c.table in tables and (c.parent or c.table) in tables]
    return report.document_folder(spark, root, tables, constraints, out)


# --- backup history tables -----------------------------------------------------------------

def backup_history_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the snapshot's backup history into a keyed, de-duplicated history table."""
    return backups.merge_backup_history(_cat(spark, root).backups, target or scratch_path(spark, "backup-history"))


def backup_history_stream_latest(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the backup history files and return the latest finished set per key."""
    base = scratch_path(spark, "backup-stream")
    # A pattern, since a stream takes a single file only by one; it fits a folder of part files too.
    source = f"{root.rstrip('/')}/cat_backups*.parquet"
    return run_backup_stream(spark, source, table or f"{base}/latest", checkpoint or f"{base}/checkpoint")


def similar_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of user tables whose column-name sets have Jaccard index at least 0.9."""
    return similarity.similar_table_schemas(_cat(spark, root), threshold=0.9)


def measure_key_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics objects computed from the data for every declared key and foreign key
    of the warehouse tables: rows, nulls of the leading column, distinct key values,
    and the leading column's range."""
    keyed = [c for c in WAREHOUSE_CONSTRAINTS if c.kind in ("PK", "FK")]
    frames = []
    for table in sorted({c.table for c in keyed}):
        df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
        specs = [measure.StatisticsSpec(f"st_{c.name}", c.columns) for c in keyed if c.table == table]
        frames.append(measure.measure_statistics(df, specs).withColumn("table_name", F.lit(table)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "name", "columns", "n_rows", "n_null", "n_distinct", "min_value", "max_value")

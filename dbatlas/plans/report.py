"""Whole documentation runs: build every section, assemble one ordered document per
database and write it as an HTML file.

The summaries and lists are ordinary operator results rendered by
:mod:`dbatlas.plans.render`; the detail part comes from :mod:`dbatlas.plans.details`.
Each section is computed once, into files of its own. A section that fails, when
it is planned or when it runs, is listed at the top of every document and the
other sections still appear.
"""

from __future__ import annotations

import html
from collections.abc import Callable, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbatlas.functions.literals import literal_rows
from dbatlas.functions.text import html_escape, html_source
from dbatlas.operators import audits, backups, listings, measure, settings, storage
from dbatlas.operators.descriptions import merged_descriptions
from dbatlas.plans import details
from dbatlas.plans.details import object_cards as object_cards
from dbatlas.plans.documents import write_documents as write_report_files
from dbatlas.plans.render import LAST, REPORT_COLUMNS, REPORT_SCHEMA, SectionSpec, framed, render_records
from dbatlas.session import scratch_path, side_by_side, stored
from dbatlas.sources import folders
from dbatlas.sources.snapshot import Catalog, choose_databases, read_catalog, restrict

FIRST_LIST, DETAILS, END = 10, 900, 999  # section numbers
STYLE = "<style>.warning{background:#fdd}table{border-collapse:collapse}td,th{border:1px solid #ccc;padding:2px 6px;text-align:left}</style>"


def summaries(cat: Catalog, d: DataFrame) -> list[tuple[SectionSpec, Callable[[], DataFrame]]]:
    """The sections about a whole database, in the order of the document."""
    link = {"name": "object_id"}
    out: list[tuple[SectionSpec, Callable[[], DataFrame]]] = [
        (SectionSpec("options", "Database options", ["option", "value", "status"], ["option"], warning="status"), lambda: settings.database_option_report(cat)),
        (SectionSpec("backups", "Last backup by kind", ["kind", "label", "last_finished_at"], ["label", "kind"]), lambda: backups.last_backup_by_kind(cat)),
        (SectionSpec("groups", "Storage groups", ["name", "kind", "n_files", "n_tables", "n_indexes", "n_partitions", "reserved_mb", "description"], ["name"]), lambda: storage.storage_group_summary(cat)),
        (SectionSpec("census", "Object census", ["type", "label", "n"], ["seq"]), lambda: listings.object_census(cat)),
        (SectionSpec("alerts", "Alerts", ["rule", "n"], ["rule"], warning="rule"), lambda: audits.alert_summary(cat)),
        (SectionSpec("partitions", "Partition boundaries", ["scheme", "function", "side", "boundary_id", "value", "storage_group"], ["scheme", "boundary_id"]), lambda: storage.partition_boundaries(cat)),
        (SectionSpec("partition_storage", "Partition storage", ["scheme", "schema_name", "object_name", "index_name", "partition_no", "compression", "n_rows", "total_mb"], ["scheme", "object_id", "index_id", "partition_no"], {"object_name": "object_id"}, folded=True), lambda: storage.partition_storage(cat)),
        (SectionSpec("schemas", "Schemas", ["name", "n_objects", "description"], ["name", "schema_id"]), lambda: listings.schema_summary(cat, d)),
        (SectionSpec("principals", "Users and roles", ["name", "kind", "default_schema", "has_access", "db_owner", "db_datareader", "db_datawriter"], ["name", "principal_id"]), lambda: settings.role_matrix(cat)),
        (SectionSpec("tables", "Tables", ["seq", "schema_name", "name", "n_columns", "declared_row_bytes", "n_rows", "size_mb", "compression", "description"], ["seq"], link), lambda: listings.table_summary(cat, d)),
        (SectionSpec("views", "Views", ["seq", "schema_name", "name", "n_columns", "has_lob", "description"], ["seq"], link), lambda: listings.view_summary(cat, d)),
        (SectionSpec("routines", "Procedures and functions", ["family", "seq", "schema_name", "name", "kind", "description"], ["family", "seq"], link), lambda: listings.routine_list(cat, d)),
        (SectionSpec("triggers", "Triggers", ["seq", "schema_name", "name", "scope", "parent", "on_insert", "on_update", "on_delete", "is_disabled"], ["seq"], link), lambda: listings.trigger_list(cat, d)),
        (SectionSpec("synonyms", "Synonyms", ["seq", "schema_name", "name", "base_object"], ["seq"]), lambda: listings.synonym_list(cat)),
        (SectionSpec("types", "Alias types", ["seq", "name", "base_type", "length", "precision", "scale", "n_columns"], ["seq"]), lambda: listings.user_type_list(cat)),
        (SectionSpec("heaps", "Tables without a clustered index", ["seq", "schema_name", "name"], ["seq"], link, folded=True), lambda: audits.heap_tables(cat)),
        (SectionSpec("duplicates", "Duplicate indexes", ["seq", "schema_name", "table_name", "index_name"], ["seq"], {"table_name": "object_id"}, folded=True), lambda: audits.duplicate_indexes(cat)),
    ]
    if cat.optional("files") is not None:
        files = SectionSpec("files", "Files", ["name", "group", "path", "is_log", "size_mb", "used_mb", "growth", "max_gb", "description"], ["file_id"])
        out.insert(2, (files, lambda: storage.file_report(cat)))
    if cat.optional("schema_collections") is not None:
        collections = SectionSpec("schema_collections", "XML schema collections", ["seq", "schema_name", "name", "created_at", "modified_at"], ["seq"])
        out.append((collections, lambda: listings.schema_collection_list(cat)))
    return out


def assemble_report(cat: Catalog, names_only: bool = False, function_search: bool = False) -> DataFrame:
    """Every database's whole document as one ordered set of report rows.

    It opens with the database's name, id and description and the sections that
    could not be built; then come the summaries and lists and, unless
    ``names_only``, a section per object and alias type. ``function_search`` adds
    to each scalar function the modules whose text mentions it. Links lead only
    to sections that the document has.
    """
    spark = cat.databases.sparkSession
    d = stored(merged_descriptions(cat.properties), "descriptions")
    targets = None if names_only else stored(details.object_sections(cat).select("db_id", "object_id", "anchor"), "targets")
    base, sections = scratch_path(spark, "report"), dict(enumerate(summaries(cat, d), start=FIRST_LIST))

    def write(no: int) -> str | None:
        spec, build = sections[no]
        return failure(lambda: render_records(build(), spec, no, targets).write.parquet(f"{base}/{no}"))

    errors = dict(zip(sections, side_by_side(spark, [partial(write, no) for no in sections]), strict=True))
    failed = [(sections[no][0].title, error) for no, error in errors.items() if error]
    built, parts = {no: sections[no][0] for no, error in errors.items() if not error}, []
    if built:
        parts.append(framed(spark.read.schema(REPORT_SCHEMA).parquet(*[f"{base}/{no}" for no in built]), built))
    if not names_only:
        lists = [spec.key for spec in built.values()]
        error = failure(lambda: parts.append(details.render_details(details.items(cat, d, mentions=function_search), DETAILS, lists)))
        failed += [("Objects", error)] if error else []
    return document(with_titles(cat, d), failed, parts)


def failure(step: Callable[[], object]) -> str | None:
    """Run one step of a report; the first line of its error, if Spark raises one."""
    try:
        step()
    except (PySparkException, Py4JJavaError) as error:
        return str(error).splitlines()[0]
    return None


def with_titles(cat: Catalog, d: DataFrame) -> DataFrame:
    """(db_id, title, opening) of every database: its name, and name, id and description as HTML."""
    about = d.filter("class = 0").select("db_id", F.col("description").alias("_about"))
    name = html_escape("name")
    opening = F.concat(F.lit("<h1>"), name, F.lit(" (id "), F.col("db_id").cast("string"), F.lit(")</h1><p>"), F.coalesce(html_source("_about"), F.lit("")), F.lit("</p>"))
    return cat.databases.join(about, "db_id", "left").select("db_id", name.alias("title"), opening.alias("opening"))


def document(titles: DataFrame, failed: Sequence[tuple[str, str]], parts: Sequence[DataFrame]) -> DataFrame:
    """Report rows of whole documents: opening, failed sections, ``parts`` and end."""
    errors = "".join(f'<p class="error">Section not built: {html_text(title)}: {html_text(message)}</p>' for title, message in failed)
    start = F.concat(F.lit('<html><head><meta charset="utf-8">' + STYLE + "<title>"), F.col("title"), F.lit("</title></head><body>"), F.col("opening"))
    row = lambda no, place, text: F.struct(F.lit(no).alias("section_no"), F.lit(place).alias("place"), text.alias("html"))
    rows = [row(0, "", start), row(END, LAST, F.lit("</body></html>"))] + ([row(1, "", F.lit(errors))] if errors else [])
    out = titles.select("db_id", F.inline(F.array(*rows))).select(*REPORT_COLUMNS)
    # A fleet has few databases, so their ids go to the rows, and not all markup to the ids.
    known = F.broadcast(titles.select("db_id"))
    for part in parts:
        out = out.unionByName(part.join(known, "db_id", "left_semi").select(*REPORT_COLUMNS))
    return out


def documentation_run(
    spark: SparkSession,
    root: str,
    databases: list[str] | None = None,
    out: str | None = None,
    names_only: bool = False,
    function_search: bool = False,
) -> DataFrame:
    """Load the chosen databases' snapshot, build the document and write one file per database."""
    cat = read_catalog(spark, root)
    if databases is not None:
        cat = restrict(cat, choose_databases(cat.databases, databases))
    report = assemble_report(cat, names_only=names_only, function_search=function_search)
    return write_report_files(report, out or scratch_path(spark, "reports"))


def object_documentation(cat: Catalog, path: str) -> DataFrame:
    """Write the detail part of every database, function search included, as one
    document each, and return its items (the columns of ``details.ITEM_COLUMNS``)."""
    d = stored(merged_descriptions(cat.properties), "descriptions")
    found = details.items(cat, d)
    write_report_files(document(with_titles(cat, d), [], [details.render_details(found, DETAILS)]), path)
    return details.numbered(found)


def document_folder(spark: SparkSession, root: str, tables: dict[str, DataFrame], constraints, out: str | None = None) -> DataFrame:
    """One document for a folder of Parquet tables that has no catalog.

    Harvests the declared columns, measures tables and files from their
    footers and data, and counts the rows breaking each declared constraint.
    The folder is reported as database 0.
    """
    sections = [
        (SectionSpec("columns", "Columns", ["table_name", "column_id", "column_name", "data_type"], ["table_name", "column_id"]), folders.harvest_table_catalog(spark, root)),
        (SectionSpec("tables", "Tables", ["table_name", "n_rows", "n_columns", "declared_row_bytes", "has_lob", "max_row_bytes", "data_bytes"], ["table_name"]), measure.measure_tables(tables)),
        (SectionSpec("files", "Files", ["table_name", "file_name", "file_bytes", "n_rows", "n_row_groups", "compressed_bytes", "uncompressed_bytes", "codec"], ["table_name", "file_name"]), folders.measure_files(spark, root)),
    ]
    if constraints:
        checks = SectionSpec("constraints", "Declared constraints", ["table_name", "name", "kind", "text", "n_checked", "n_violations"], ["name"])
        sections.append((checks, measure.check_declared_constraints(constraints, tables)))
    records = [render_records(df.withColumn("db_id", F.lit(0)), spec, no) for no, (spec, df) in enumerate(sections, start=FIRST_LIST)]
    together = stored(reduce(DataFrame.unionByName, records), "folder")
    heading = f"Tables of {html_text(root)}"
    titles = literal_rows(spark, [(0, heading, f"<h1>{heading}</h1>")], "db_id bigint, title string, opening string")
    return write_report_files(document(titles, [], [framed(together, {no: spec for no, (spec, _) in enumerate(sections, start=FIRST_LIST)})]), out or scratch_path(spark, "folder-report"))


def html_text(text: str) -> str:
    """Escape a driver-side string for HTML."""
    return html.escape(text, quote=True)

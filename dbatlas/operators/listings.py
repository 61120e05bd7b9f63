"""Object listings of each database: the inventory and the per-kind lists.

Each listing returns typed columns keyed by ``db_id`` plus the object's own
id, with a ``seq`` ordinal that fixes the report's order. Names sort case-
insensitively with a binary tie-break and a unique id last, so the order is
total and does not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbatlas.functions.ordering import number_within
from dbatlas.functions.text import display_length, to_mb, width_or_zero
from dbatlas.operators.descriptions import merged_descriptions, with_description
from dbatlas.sources.snapshot import Catalog

# Report order of object types: tables, procedures, views, functions, triggers,
# synonyms, then constraints; unknown types sort last.
TYPE_RANK = {"U": 0, "P": 10, "V": 15, "FN": 20, "TF": 30, "TR": 40, "SN": 45, "D": 50, "C": 60, "UQ": 70, "PK": 80, "F": 90}
UNKNOWN_RANK = 200
CONSTRAINT_TYPES = ["PK", "UQ", "F", "C", "D"]


def type_rank(col: str = "type"):
    expr = F.lit(UNKNOWN_RANK)
    for code, rank in reversed(list(TYPE_RANK.items())):
        expr = F.when(F.col(col) == code, F.lit(rank)).otherwise(expr)
    return expr


def _descriptions(cat: Catalog, descriptions: DataFrame | None) -> DataFrame:
    return descriptions if descriptions is not None else merged_descriptions(cat.properties)


def object_inventory(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Every schema object and database trigger, numbered in report order."""
    objs = with_description(cat.objects, _descriptions(cat, descriptions), 1, "object_id")
    objs = objs.withColumn("_rank", type_rank())
    objs = number_within(
        objs,
        ["db_id"],
        ["_rank", F.lower("name"), "name", "schema_name", "object_id"],
    )
    return objs.select(
        "db_id", "seq", "schema_name", "name", "object_id", "parent_id", "type", "type_desc",
        "created_at", "modified_at", "description",
    )


def _column_shape(columns: DataFrame) -> DataFrame:
    """Per object: column count, declared width (-1 as 0), smallest length."""
    return columns.groupBy("db_id", "object_id").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.sum(width_or_zero("max_length")).alias("declared_row_bytes"),
        F.min("max_length").alias("_min_length"),
    )


def table_summary(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Each user table with its width, rows, reserved and used size and compression.

    Columns and partitions are aggregated separately before the join, so a
    table's partitions never multiply its columns.
    """
    tables = cat.objects.filter(F.col("type") == "U")
    shape = _column_shape(cat.columns)
    storage = cat.partitions.groupBy("db_id", "object_id").agg(
        F.sum(F.when(F.col("index_id").isin(0, 1), F.col("n_rows"))).alias("n_rows"),
        F.sum("reserved_bytes").alias("_reserved"),
        F.sum("used_bytes").alias("_used"),
        F.array_join(
            F.array_sort(F.collect_set(F.when(F.col("index_id").isin(0, 1), F.col("compression")))), ", "
        ).alias("compression"),
        F.max(F.col("index_id").isin(0, 1).cast("int")).alias("_has_base"),
    )
    out = (
        tables.join(shape, ["db_id", "object_id"], "left")
        .join(storage, ["db_id", "object_id"], "left")
        .select(
            "db_id", "schema_name", "name", "object_id", "created_at", "modified_at",
            F.coalesce("n_columns", F.lit(0)).cast("bigint").alias("n_columns"),
            F.coalesce("declared_row_bytes", F.lit(0)).cast("bigint").alias("declared_row_bytes"),
            F.coalesce(F.col("_min_length") == -1, F.lit(False)).alias("has_lob"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            to_mb(F.coalesce("_reserved", F.lit(0))).alias("size_mb"),
            to_mb(F.coalesce("_used", F.lit(0))).alias("used_mb"),
            F.when(F.col("_has_base") == 1, F.col("compression")).alias("compression"),
        )
    )
    out = with_description(out, _descriptions(cat, descriptions), 1, "object_id")
    out = number_within(out, ["db_id"], [F.lower("name"), "name", "object_id"])
    return out.select(
        "db_id", "seq", "schema_name", "name", "object_id", "created_at", "modified_at", "n_columns",
        "declared_row_bytes", "has_lob", "n_rows", "size_mb", "used_mb", "compression", "description",
    )


def view_summary(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Each view with its column count, declared width and large-object flag."""
    views = cat.objects.filter(F.col("type") == "V")
    out = views.join(_column_shape(cat.columns), ["db_id", "object_id"], "left").select(
        "db_id", "schema_name", "name", "object_id", "created_at", "modified_at",
        F.coalesce("n_columns", F.lit(0)).cast("bigint").alias("n_columns"),
        F.coalesce("declared_row_bytes", F.lit(0)).cast("bigint").alias("declared_row_bytes"),
        F.coalesce(F.col("_min_length") == -1, F.lit(False)).alias("has_lob"),
    )
    out = with_description(out, _descriptions(cat, descriptions), 1, "object_id")
    out = number_within(out, ["db_id"], [F.lower("name"), "name", "object_id"])
    return out.select(
        "db_id", "seq", "schema_name", "name", "object_id", "created_at", "modified_at", "n_columns",
        "declared_row_bytes", "has_lob", "description",
    )


def routine_list(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Procedures and functions, numbered separately per family."""
    routines = cat.objects.filter(F.col("type").isin("P", "FN", "TF")).withColumn(
        "family", F.when(F.col("type") == "P", F.lit("procedure")).otherwise(F.lit("function"))
    )
    out = with_description(routines, _descriptions(cat, descriptions), 1, "object_id")
    # Procedures all share one type, so ordering by type first is harmless for them.
    out = number_within(out, ["db_id", "family"], ["type", F.lower("name"), "name", "object_id"])
    return out.select(
        "db_id", "family", "seq", "schema_name", "name", F.col("type_desc").alias("kind"), "object_id",
        "created_at", "modified_at", "description",
    )


def _has_event(event: str):
    items = F.split(F.coalesce(F.col("trigger_events"), F.lit("")), ",")
    return F.array_contains(items, event)


def trigger_list(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Table and database triggers with events, timing, state, scope and parent."""
    o = cat.objects
    trig = o.filter(F.col("type") == "TR").alias("t")
    parent = o.select(
        "db_id",
        F.col("object_id").alias("parent_id"),
        F.col("name").alias("parent"),
        F.col("type_desc").alias("parent_kind"),
        F.col("schema_name").alias("parent_schema"),
    )
    out = trig.join(parent, ["db_id", "parent_id"], "left").select(
        "db_id",
        F.col("parent_schema").alias("schema_name"),
        "name", "object_id", "created_at", "modified_at",
        _has_event("UPDATE").alias("on_update"),
        _has_event("DELETE").alias("on_delete"),
        _has_event("INSERT").alias("on_insert"),
        (~F.col("is_instead_of")).alias("is_after"),
        "is_disabled", "is_instead_of",
        F.when(F.col("parent_class") == 0, F.lit("DATABASE")).otherwise(F.lit("OBJECT")).alias("scope"),
        "parent", "parent_kind",
    )
    out = with_description(out, _descriptions(cat, descriptions), 1, "object_id")
    out = number_within(
        out, ["db_id"], [(F.col("scope") != "DATABASE"), F.lower("name"), "name", "object_id"]
    )
    return out.select(
        "db_id", "seq", "schema_name", "name", "object_id", "created_at", "modified_at", "on_update",
        "on_delete", "on_insert", "is_after", "is_disabled", "is_instead_of", "scope", "parent",
        "parent_kind", "description",
    )


def synonym_list(cat: Catalog) -> DataFrame:
    """Synonyms with the stored, unresolved name of their target."""
    syn = cat.objects.filter(F.col("type") == "SN")
    syn = number_within(syn, ["db_id"], [F.lower("name"), "name", "schema_name", "object_id"])
    return syn.select("db_id", "seq", "schema_name", "name", "object_id", "created_at", "modified_at", "base_object")


def user_type_list(cat: Catalog) -> DataFrame:
    """Alias types in use, resolved to their base type with display length.

    Alias types are known through the columns declared with them. Columns of
    one type agree on base type, length, precision and scale, so any one of
    them describes the type.
    """
    types = (
        cat.columns.filter(F.col("is_user_type"))
        .groupBy("db_id", F.col("type_name").alias("name"))
        .agg(
            F.min("base_type_name").alias("base_type"),
            F.min("max_length").alias("_max_length"),
            F.min("precision").alias("precision"),
            F.min("scale").alias("scale"),
            F.count(F.lit(1)).alias("n_columns"),
        )
        .withColumn("length", display_length("_max_length", "base_type"))
    )
    types = number_within(types, ["db_id"], ["base_type", F.lower("name"), "name"])
    return types.select(
        "db_id", "seq", "name", "base_type", F.col("length").cast("int"), "precision", "scale",
        F.col("n_columns").cast("bigint"),
    )


def schema_summary(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Each visible schema with its number of objects and description."""
    schemas = (
        cat.objects.filter(F.col("schema_id").isNotNull() & (F.col("schema_id") < 16384))
        .groupBy("db_id", "schema_id", F.col("schema_name").alias("name"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_objects"))
    )
    out = with_description(schemas, _descriptions(cat, descriptions), 3, "schema_id")
    return out.select("db_id", "schema_id", "name", "n_objects", "description")


# Census kinds besides object types, in report order, with readable labels.
OBJECT_LABELS = {
    "U": "Tables", "P": "Stored procedures", "V": "Views", "FN": "Scalar functions",
    "TF": "Table-valued functions", "TR": "Triggers", "SN": "Synonyms", "D": "Default constraints",
    "C": "Check constraints", "UQ": "Unique constraints", "PK": "Primary keys", "F": "Foreign keys",
}


def object_census(cat: Catalog) -> DataFrame:
    """Counts of each kind of catalog item per database, in report order."""
    o = cat.objects
    schemas = (
        o.filter(F.col("schema_id").isNotNull() & (F.col("schema_id") < 16384))
        .groupBy("db_id")
        .agg(F.count_distinct("schema_id").alias("n"))
        .select("db_id", F.lit("SC").alias("type"), F.lit(-10).alias("_rank"), F.lit("Schemas").alias("label"), "n")
    )
    label = F.lit(None).cast("string")
    for code, text in OBJECT_LABELS.items():
        label = F.when(F.col("type") == code, F.lit(text)).otherwise(label)
    by_type = (
        o.groupBy("db_id", "type")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("db_id", "type", type_rank().alias("_rank"), F.coalesce(label, F.col("type")).alias("label"), "n")
    )
    parts = cat.partitions
    functions = (
        parts.filter(F.col("function_name").isNotNull())
        .groupBy("db_id")
        .agg(F.count_distinct("function_name").alias("n"))
        .select("db_id", F.lit("PF").alias("type"), F.lit(300).alias("_rank"), F.lit("Partition functions").alias("label"), "n")
    )
    schemes = (
        parts.filter(F.col("scheme_name").isNotNull())
        .groupBy("db_id")
        .agg(F.count_distinct("scheme_name").alias("n"))
        .select("db_id", F.lit("PS").alias("type"), F.lit(310).alias("_rank"), F.lit("Partition schemes").alias("label"), "n")
    )
    tables = o.filter(F.col("type") == "U").select("db_id", "object_id")
    idx = (
        cat.indexes.filter(F.col("kind").isin("CLUSTERED", "NONCLUSTERED"))
        .join(tables, ["db_id", "object_id"], "left_semi")
        .groupBy("db_id", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "db_id",
            F.concat(F.lit("IX_"), F.col("kind")).alias("type"),
            F.when(F.col("kind") == "CLUSTERED", F.lit(320)).otherwise(F.lit(330)).alias("_rank"),
            F.when(F.col("kind") == "CLUSTERED", F.lit("Clustered indexes"))
            .otherwise(F.lit("Nonclustered indexes"))
            .alias("label"),
            "n",
        )
    )
    allk = schemas.unionByName(by_type).unionByName(functions).unionByName(schemes).unionByName(idx)
    allk = allk.filter(F.col("n") > 0)
    # At most a few dozen kinds per database: a per-database window is bounded.
    w = Window.partitionBy("db_id").orderBy("_rank", "type")
    return allk.select("db_id", F.row_number().over(w).cast("int").alias("seq"), "type", "label", F.col("n").cast("bigint"))


def column_dictionary(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Every column of tables, views and table functions, with display length."""
    owners = cat.objects.filter(F.col("type").isin("U", "V", "TF")).select("db_id", "object_id")
    cols = cat.columns.join(owners, ["db_id", "object_id"], "left_semi")
    out = cols.select(
        "db_id", "object_id", "column_id", "name",
        F.upper("type_name").alias("type"),
        "is_user_type",
        display_length("max_length", "base_type_name").cast("int").alias("length"),
        "is_identity", "is_nullable", "collation", "is_computed", "expression", "is_persisted",
    )
    return with_description(out, _descriptions(cat, descriptions), 1, "object_id", "column_id")


def type_usage(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """For each alias type, every column declared with it and its owner."""
    cols = cat.columns.filter(F.col("is_user_type"))
    owners = cat.objects.select(
        "db_id", "object_id", "schema_name", F.col("name").alias("object_name"), F.col("type_desc").alias("object_kind")
    )
    out = cols.join(owners, ["db_id", "object_id"], "left").select(
        "db_id", "type_name", "object_id", "column_id", "schema_name", "object_name", "object_kind",
        F.col("name").alias("column_name"), "is_nullable",
    )
    return with_description(out, _descriptions(cat, descriptions), 1, "object_id", "column_id")


def _len_text(ml):
    return F.when(ml == -1, F.lit("MAX")).otherwise(ml.cast("string"))


def index_detail(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Each named index with its flags, width, key and included counts and column list.

    The list reads ``b(8), a(4), c(I-20)``: key columns in key order, then
    included columns (marked ``I-``) by column id. Columns of one index are
    few, so the list is an ordered aggregate per index.
    """
    cols = cat.columns.select("db_id", "object_id", "column_id", F.col("name").alias("_cname"), "max_length")
    parts = cat.index_columns.join(cols, ["db_id", "object_id", "column_id"], "left").select(
        "db_id", "object_id", "index_id", "max_length",
        F.struct(
            F.col("is_included").alias("inc"),
            F.when(F.col("is_included"), F.col("column_id").cast("bigint"))
            .otherwise(F.col("key_ordinal").cast("bigint"))
            .alias("pos"),
            F.col("column_id").alias("cid"),
            F.concat(
                F.col("_cname"), F.lit("("),
                F.when(F.col("is_included"), F.lit("I-")).otherwise(F.lit("")),
                _len_text(F.col("max_length")), F.lit(")"),
            ).alias("text"),
        ).alias("p"),
        F.col("is_included"),
    )
    shape = parts.groupBy("db_id", "object_id", "index_id").agg(
        F.sum(width_or_zero("max_length")).cast("bigint").alias("width_bytes"),
        F.count(F.when(~F.col("is_included"), F.lit(1))).cast("bigint").alias("n_key"),
        F.count(F.when(F.col("is_included"), F.lit(1))).cast("bigint").alias("n_included"),
        F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda s: s["text"]), ", ").alias("columns"),
    )
    idx = cat.indexes.filter(F.col("name").isNotNull()).join(shape, ["db_id", "object_id", "index_id"])
    idx = with_description(idx, _descriptions(cat, descriptions), 7, "object_id", "index_id")
    return idx.select(
        "db_id", "object_id", "index_id", "name", "kind", "is_unique", "is_primary_key", "is_unique_constraint",
        "is_disabled", "is_hypothetical", "is_padded", "ignore_dup_key", "allow_row_locks", "allow_page_locks",
        "fill_factor", "filter", "width_bytes", "n_key", "n_included", "columns", "description",
    )


def constraint_detail(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Readable definition of every key, foreign key, default and check constraint.

    Keys list the key columns of the parent's index of the same name; foreign
    keys read ``a,b -> schema.table(x,y)`` in declared column order; defaults
    read ``expression -> "column"``; checks show their expression. A missing
    part leaves the text null.
    """
    o = cat.objects
    cons = o.filter(F.col("type").isin(*CONSTRAINT_TYPES)).select(
        "db_id", "object_id", "parent_id", "name", "type", F.col("type_desc").alias("kind")
    )
    colnames = cat.columns.select("db_id", "object_id", "column_id", F.col("name").alias("_cname"))

    # Primary and unique keys: the parent table's index named like the constraint.
    keyed = (
        cat.indexes.select("db_id", "object_id", "index_id", F.col("name").alias("_iname"))
        .join(cat.index_columns.filter(~F.col("is_included")), ["db_id", "object_id", "index_id"])
        .join(colnames, ["db_id", "object_id", "column_id"], "left")
        .groupBy("db_id", "object_id", "_iname", "index_id")
        .agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("key_ordinal", "column_id", "_cname"))), lambda s: s["_cname"]
                ),
                ",",
            ).alias("_keytext"),
            F.max(F.col("_cname").isNull().cast("int")).alias("_missing"),
        )
        # Two indexes cannot share a name on one table; keep the lowest id if they do.
        .groupBy("db_id", "object_id", "_iname")
        .agg(F.min_by(F.when(F.col("_missing") == 0, F.col("_keytext")), F.col("index_id")).alias("_keytext"))
        .select("db_id", F.col("object_id").alias("parent_id"), F.col("_iname").alias("name"), "_keytext")
    )

    # Foreign keys: both column lists in declared position order.
    ref_names = colnames.select(
        "db_id",
        F.col("object_id").alias("referenced_id"),
        F.col("column_id").alias("referenced_column_id"),
        F.col("_cname").alias("_rname"),
    )
    fk = (
        cat.fk_columns.join(colnames, ["db_id", "object_id", "column_id"], "left")
        .join(ref_names, ["db_id", "referenced_id", "referenced_column_id"], "left")
        .groupBy("db_id", F.col("constraint_id").alias("object_id"))
        .agg(
            F.array_sort(F.collect_list(F.struct("position", "_cname", "_rname"))).alias("_pairs"),
            F.min("referenced_id").alias("referenced_id"),
            F.max(F.col("_cname").isNull().cast("int") + F.col("_rname").isNull().cast("int")).alias("_missing"),
        )
    )
    targets = o.select(
        "db_id",
        F.col("object_id").alias("referenced_id"),
        F.concat_ws(".", F.col("schema_name"), F.col("name")).alias("referenced_name"),
        F.col("name").alias("_tname"),
    )
    fk = fk.join(targets, ["db_id", "referenced_id"], "left").select(
        "db_id", "object_id", "referenced_id",
        F.when(F.col("_tname").isNotNull(), F.col("referenced_name")).alias("referenced_name"),
        F.when(
            (F.col("_missing") == 0) & F.col("_tname").isNotNull(),
            F.concat(
                F.array_join(F.transform("_pairs", lambda s: s["_cname"]), ","),
                F.lit(" -> "), F.col("referenced_name"), F.lit("("),
                F.array_join(F.transform("_pairs", lambda s: s["_rname"]), ","), F.lit(")"),
            ),
        ).alias("_fktext"),
    )

    modules = cat.modules.select("db_id", "object_id", F.col("definition").alias("_def"))
    default_cols = cat.columns.filter(F.col("default_id") != 0).select(
        "db_id", F.col("default_id").alias("object_id"), F.col("name").alias("_dcol")
    )
    default_cols = default_cols.groupBy("db_id", "object_id").agg(F.min("_dcol").alias("_dcol"))

    out = (
        cons.join(keyed, ["db_id", "parent_id", "name"], "left")
        .join(fk, ["db_id", "object_id"], "left")
        .join(modules, ["db_id", "object_id"], "left")
        .join(default_cols, ["db_id", "object_id"], "left")
    )
    text = (
        F.when(F.col("type").isin("PK", "UQ"), F.col("_keytext"))
        .when(F.col("type") == "F", F.col("_fktext"))
        .when(F.col("type") == "D", F.concat(F.col("_def"), F.lit(' -> "'), F.col("_dcol"), F.lit('"')))
        .when(F.col("type") == "C", F.col("_def"))
    )
    is_fk = F.col("type") == "F"
    out = out.select(
        "db_id", "object_id", "parent_id", "name", "kind", text.alias("text"),
        F.when(is_fk, F.col("referenced_id")).alias("referenced_id"),
        F.when(is_fk, F.col("referenced_name")).alias("referenced_name"),
    )
    return with_description(out, _descriptions(cat, descriptions), 1, "object_id")


def statistics_list(cat: Catalog) -> DataFrame:
    """Statistics objects with their columns in declared order.

    Without the optional ``cat_stats`` relation only the statistics that every
    named index carries are known: they are never auto-created and cover its key
    columns; whether they recompute and when they were updated stays null.
    """
    stats = cat.optional("stats")
    if stats is None:
        keys = cat.index_columns.filter(~F.col("is_included")).groupBy("db_id", "object_id", "index_id")
        ordered = F.array_sort(F.collect_list(F.struct("key_ordinal", "column_id")))
        stats = (
            cat.indexes.filter(F.col("name").isNotNull() & (F.col("index_id") > 0))
            .join(keys.agg(F.transform(ordered, lambda s: s["column_id"]).alias("column_ids")), ["db_id", "object_id", "index_id"])
            .withColumnRenamed("index_id", "stats_id")
            .withColumns({
                "is_auto_created": F.lit(False), "no_recompute": F.lit(None).cast("boolean"),
                "updated_at": F.lit(None).cast("timestamp_ntz"),
            })
        )
    key = ["db_id", "object_id", "stats_id"]
    colnames = cat.columns.select("db_id", "object_id", "column_id", F.col("name").alias("_cname"))
    cols = (
        stats.select(*key, F.posexplode("column_ids").alias("_pos", "column_id"))
        .join(colnames, ["db_id", "object_id", "column_id"], "left")
        .groupBy(*key)
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_cname"))), lambda s: s["_cname"]), ", ").alias("columns"))
    )
    return stats.join(cols, key, "left").select(
        *key, "name", "columns",
        F.col("is_auto_created").alias("auto_created"), (~F.col("no_recompute")).alias("auto_recompute"),
        "updated_at", "filter",
    )


# Reference SQL (DuckDB dialect, relations as views named like the tables),
# stating what each listing returns; tests compare the Spark plans with them.
DESCRIPTIONS_CTE = """
WITH d AS (
  SELECT db_id, class, major_id, minor_id,
         string_agg(CASE WHEN lower(name) = 'ms_description' THEN value ELSE name || ': ' || value END, chr(10)
                    ORDER BY lower(name) <> 'ms_description', name) AS description
  FROM cat_properties
  WHERE value IS NOT NULL AND NOT starts_with(lower(name), 'ms_diagrampane')
  GROUP BY ALL)
"""

OBJECT_INVENTORY_SQL = DESCRIPTIONS_CTE + """
SELECT o.db_id,
       CAST(row_number() OVER (PARTITION BY o.db_id ORDER BY
         CASE o.type WHEN 'U' THEN 0 WHEN 'P' THEN 10 WHEN 'V' THEN 15 WHEN 'FN' THEN 20 WHEN 'TF' THEN 30
           WHEN 'TR' THEN 40 WHEN 'SN' THEN 45 WHEN 'D' THEN 50 WHEN 'C' THEN 60 WHEN 'UQ' THEN 70
           WHEN 'PK' THEN 80 WHEN 'F' THEN 90 ELSE 200 END,
         lower(o.name), o.name, o.schema_name NULLS FIRST, o.object_id) AS INT) AS seq,
       o.schema_name, o.name, o.object_id, o.parent_id, o.type, o.type_desc, o.created_at, o.modified_at,
       d.description
FROM cat_objects o LEFT JOIN d ON d.db_id = o.db_id AND d.class = 1 AND d.major_id = o.object_id AND d.minor_id = 0
"""

TABLE_SUMMARY_SQL = DESCRIPTIONS_CTE + """
, c AS (SELECT db_id, object_id, count(*) AS n, sum(CASE WHEN max_length = -1 THEN 0 ELSE max_length END) AS w,
               min(max_length) AS m FROM cat_columns GROUP BY ALL)
, p AS (SELECT db_id, object_id,
               sum(n_rows) FILTER (WHERE index_id IN (0, 1)) AS n_rows,
               sum(reserved_bytes) AS r, sum(used_bytes) AS u,
               string_agg(DISTINCT compression, ', ' ORDER BY compression) FILTER (WHERE index_id IN (0, 1)) AS compression
        FROM cat_partitions GROUP BY ALL)
SELECT o.db_id,
       CAST(row_number() OVER (PARTITION BY o.db_id ORDER BY lower(o.name), o.name, o.object_id) AS INT) AS seq,
       o.schema_name, o.name, o.object_id, o.created_at, o.modified_at,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_columns, CAST(coalesce(c.w, 0) AS BIGINT) AS declared_row_bytes,
       coalesce(c.m = -1, false) AS has_lob, CAST(p.n_rows AS BIGINT) AS n_rows,
       CAST(round(CAST(coalesce(p.r, 0) AS DECIMAL(38, 6)) / 1048576, 3) AS DECIMAL(18, 3)) AS size_mb,
       CAST(round(CAST(coalesce(p.u, 0) AS DECIMAL(38, 6)) / 1048576, 3) AS DECIMAL(18, 3)) AS used_mb,
       p.compression, d.description
FROM cat_objects o
LEFT JOIN c ON c.db_id = o.db_id AND c.object_id = o.object_id
LEFT JOIN p ON p.db_id = o.db_id AND p.object_id = o.object_id
LEFT JOIN d ON d.db_id = o.db_id AND d.class = 1 AND d.major_id = o.object_id AND d.minor_id = 0
WHERE o.type = 'U'
"""

VIEW_SUMMARY_SQL = DESCRIPTIONS_CTE + """
, c AS (SELECT db_id, object_id, count(*) AS n, sum(CASE WHEN max_length = -1 THEN 0 ELSE max_length END) AS w,
               min(max_length) AS m FROM cat_columns GROUP BY ALL)
SELECT o.db_id,
       CAST(row_number() OVER (PARTITION BY o.db_id ORDER BY lower(o.name), o.name, o.object_id) AS INT) AS seq,
       o.schema_name, o.name, o.object_id, o.created_at, o.modified_at,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_columns, CAST(coalesce(c.w, 0) AS BIGINT) AS declared_row_bytes,
       coalesce(c.m = -1, false) AS has_lob, d.description
FROM cat_objects o
LEFT JOIN c ON c.db_id = o.db_id AND c.object_id = o.object_id
LEFT JOIN d ON d.db_id = o.db_id AND d.class = 1 AND d.major_id = o.object_id AND d.minor_id = 0
WHERE o.type = 'V'
"""

ROUTINE_LIST_SQL = DESCRIPTIONS_CTE + """
, r AS (SELECT *, CASE WHEN type = 'P' THEN 'procedure' ELSE 'function' END AS family
        FROM cat_objects WHERE type IN ('P', 'FN', 'TF'))
SELECT r.db_id, r.family,
       CAST(row_number() OVER (PARTITION BY r.db_id, r.family ORDER BY r.type, lower(r.name), r.name, r.object_id) AS INT) AS seq,
       r.schema_name, r.name, r.type_desc AS kind, r.object_id, r.created_at, r.modified_at, d.description
FROM r LEFT JOIN d ON d.db_id = r.db_id AND d.class = 1 AND d.major_id = r.object_id AND d.minor_id = 0
"""

TRIGGER_LIST_SQL = DESCRIPTIONS_CTE + """
SELECT t.db_id,
       CAST(row_number() OVER (PARTITION BY t.db_id ORDER BY CASE WHEN t.parent_class = 0 THEN 0 ELSE 1 END,
            lower(t.name), t.name, t.object_id) AS INT) AS seq,
       p.schema_name, t.name, t.object_id, t.created_at, t.modified_at,
       list_contains(string_split(coalesce(t.trigger_events, ''), ','), 'UPDATE') AS on_update,
       list_contains(string_split(coalesce(t.trigger_events, ''), ','), 'DELETE') AS on_delete,
       list_contains(string_split(coalesce(t.trigger_events, ''), ','), 'INSERT') AS on_insert,
       NOT t.is_instead_of AS is_after, t.is_disabled, t.is_instead_of,
       CASE WHEN t.parent_class = 0 THEN 'DATABASE' ELSE 'OBJECT' END AS scope,
       p.name AS parent, p.type_desc AS parent_kind, d.description
FROM cat_objects t
LEFT JOIN cat_objects p ON p.db_id = t.db_id AND p.object_id = t.parent_id
LEFT JOIN d ON d.db_id = t.db_id AND d.class = 1 AND d.major_id = t.object_id AND d.minor_id = 0
WHERE t.type = 'TR'
"""

SYNONYM_LIST_SQL = """
SELECT db_id,
       CAST(row_number() OVER (PARTITION BY db_id ORDER BY lower(name), name, schema_name, object_id) AS INT) AS seq,
       schema_name, name, object_id, created_at, modified_at, base_object
FROM cat_objects WHERE type = 'SN'
"""

USER_TYPE_LIST_SQL = """
WITH t AS (SELECT db_id, type_name AS name, min(base_type_name) AS base_type, min(max_length) AS ml,
                  min(precision) AS precision, min(scale) AS scale, count(*) AS n_columns
           FROM cat_columns WHERE is_user_type GROUP BY db_id, type_name)
SELECT db_id, CAST(row_number() OVER (PARTITION BY db_id ORDER BY base_type, lower(name), name) AS INT) AS seq,
       name, base_type,
       CAST(CASE WHEN lower(base_type) IN ('nchar', 'nvarchar') AND ml <> -1 THEN ml // 2 ELSE ml END AS INT) AS length,
       precision, scale, CAST(n_columns AS BIGINT) AS n_columns
FROM t
"""

SCHEMA_SUMMARY_SQL = DESCRIPTIONS_CTE + """
, s AS (SELECT db_id, schema_id, schema_name AS name, count(*) AS n_objects FROM cat_objects
        WHERE schema_id IS NOT NULL AND schema_id < 16384 GROUP BY ALL)
SELECT s.db_id, s.schema_id, s.name, CAST(s.n_objects AS BIGINT) AS n_objects, d.description
FROM s LEFT JOIN d ON d.db_id = s.db_id AND d.class = 3 AND d.major_id = s.schema_id AND d.minor_id = 0
"""

OBJECT_CENSUS_SQL = """
WITH k AS (
  SELECT db_id, 'SC' AS type, -10 AS r, count(DISTINCT schema_id) AS n FROM cat_objects
    WHERE schema_id IS NOT NULL AND schema_id < 16384 GROUP BY db_id
  UNION ALL
  SELECT db_id, type, CASE type WHEN 'U' THEN 0 WHEN 'P' THEN 10 WHEN 'V' THEN 15 WHEN 'FN' THEN 20 WHEN 'TF' THEN 30
           WHEN 'TR' THEN 40 WHEN 'SN' THEN 45 WHEN 'D' THEN 50 WHEN 'C' THEN 60 WHEN 'UQ' THEN 70
           WHEN 'PK' THEN 80 WHEN 'F' THEN 90 ELSE 200 END, count(*) FROM cat_objects GROUP BY db_id, type
  UNION ALL
  SELECT db_id, 'PF', 300, count(DISTINCT function_name) FROM cat_partitions WHERE function_name IS NOT NULL GROUP BY db_id
  UNION ALL
  SELECT db_id, 'PS', 310, count(DISTINCT scheme_name) FROM cat_partitions WHERE scheme_name IS NOT NULL GROUP BY db_id
  UNION ALL
  SELECT i.db_id, 'IX_' || i.kind, CASE WHEN i.kind = 'CLUSTERED' THEN 320 ELSE 330 END, count(*)
  FROM cat_indexes i SEMI JOIN cat_objects o ON o.db_id = i.db_id AND o.object_id = i.object_id AND o.type = 'U'
  WHERE i.kind IN ('CLUSTERED', 'NONCLUSTERED') GROUP BY i.db_id, i.kind)
SELECT db_id, CAST(row_number() OVER (PARTITION BY db_id ORDER BY r, type) AS INT) AS seq, type, CAST(n AS BIGINT) AS n
FROM k WHERE n > 0
"""

COLUMN_DICTIONARY_SQL = DESCRIPTIONS_CTE + """
SELECT c.db_id, c.object_id, c.column_id, c.name, upper(c.type_name) AS type, c.is_user_type,
       CAST(CASE WHEN lower(c.base_type_name) IN ('nchar', 'nvarchar') AND c.max_length <> -1 THEN c.max_length // 2
            ELSE c.max_length END AS INT) AS length,
       c.is_identity, c.is_nullable, c.collation, c.is_computed, c.expression, c.is_persisted, d.description
FROM cat_columns c
SEMI JOIN cat_objects o ON o.db_id = c.db_id AND o.object_id = c.object_id AND o.type IN ('U', 'V', 'TF')
LEFT JOIN d ON d.db_id = c.db_id AND d.class = 1 AND d.major_id = c.object_id AND d.minor_id = c.column_id
"""

TYPE_USAGE_SQL = DESCRIPTIONS_CTE + """
SELECT c.db_id, c.type_name, c.object_id, c.column_id, o.schema_name, o.name AS object_name, o.type_desc AS object_kind,
       c.name AS column_name, c.is_nullable, d.description
FROM cat_columns c
LEFT JOIN cat_objects o ON o.db_id = c.db_id AND o.object_id = c.object_id
LEFT JOIN d ON d.db_id = c.db_id AND d.class = 1 AND d.major_id = c.object_id AND d.minor_id = c.column_id
WHERE c.is_user_type
"""

INDEX_DETAIL_SQL = DESCRIPTIONS_CTE + """
, ic AS (
  SELECT x.db_id, x.object_id, x.index_id, x.is_included, c.max_length,
         c.name || '(' || CASE WHEN x.is_included THEN 'I-' ELSE '' END
           || CASE WHEN c.max_length = -1 THEN 'MAX' ELSE CAST(c.max_length AS VARCHAR) END || ')' AS txt,
         CASE WHEN x.is_included THEN 1 ELSE 0 END AS g,
         CASE WHEN x.is_included THEN x.column_id ELSE x.key_ordinal END AS pos, x.column_id
  FROM cat_index_columns x
  LEFT JOIN cat_columns c ON c.db_id = x.db_id AND c.object_id = x.object_id AND c.column_id = x.column_id)
, agg AS (
  SELECT db_id, object_id, index_id,
         CAST(sum(CASE WHEN max_length = -1 THEN 0 ELSE max_length END) AS BIGINT) AS width_bytes,
         CAST(count(*) FILTER (WHERE NOT is_included) AS BIGINT) AS n_key,
         CAST(count(*) FILTER (WHERE is_included) AS BIGINT) AS n_included,
         string_agg(txt, ', ' ORDER BY g, pos, column_id) AS columns
  FROM ic GROUP BY ALL)
SELECT i.db_id, i.object_id, i.index_id, i.name, i.kind, i.is_unique, i.is_primary_key, i.is_unique_constraint,
       i.is_disabled, i.is_hypothetical, i.is_padded, i.ignore_dup_key, i.allow_row_locks, i.allow_page_locks,
       i.fill_factor, i.filter, a.width_bytes, a.n_key, a.n_included, a.columns, d.description
FROM cat_indexes i
JOIN agg a ON a.db_id = i.db_id AND a.object_id = i.object_id AND a.index_id = i.index_id
LEFT JOIN d ON d.db_id = i.db_id AND d.class = 7 AND d.major_id = i.object_id AND d.minor_id = i.index_id
WHERE i.name IS NOT NULL
"""


def schema_collection_list(cat: Catalog) -> DataFrame:
    """XML schema collections other than the built-in ``sys`` one, by schema and name.

    Needs the optional ``cat_schema_collections`` relation.
    """
    c = cat.schema_collections.filter(F.col("name") != "sys")
    c = number_within(c, ["db_id"], [F.lower("schema_name"), "schema_name", F.lower("name"), "name", "schema_id"])
    return c.select("db_id", "seq", "schema_name", "name", "created_at", "modified_at")


def parameter_list(cat: Catalog) -> DataFrame:
    """Routine parameters with type, byte length (MAX when unbounded) and output flag.

    The unnamed parameter of a function is its return value, shown as N/A.
    Lengths are bytes as stored, not halved. Needs the optional
    ``cat_parameters`` relation.
    """
    p = cat.parameters
    return p.select(
        "db_id", "object_id", "parameter_id",
        F.coalesce(F.nullif(F.col("name"), F.lit("")), F.lit("N/A")).alias("name"),
        F.col("type_name").alias("type"),
        _len_text(F.col("max_length")).alias("max_bytes"),
        "is_output",
    )

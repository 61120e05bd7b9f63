"""Catalog snapshots: the declared relations, how to read them, how to write them.

A snapshot is a folder holding one Parquet table per catalog relation
(``cat_objects``, ``cat_columns`` ...), each a single file or a folder
partitioned by ``db_id``. Every relation is read with its declared schema, so a
snapshot taken from an older host that lacks an optional column still loads: the
missing column reads as a typed null.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dbatlas.session import side_by_side
from dbatlas.sources import versions

SNAPSHOT = "snapshot"  # the one part of a snapshot's versions


def _schema(spec: str) -> StructType:
    kinds = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "boolean": BooleanType(),
        "timestamp": TimestampNTZType(),
        "array<string>": ArrayType(StringType()),
        "array<bigint>": ArrayType(LongType()),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(StructField(name, kinds[kind], True))
    return StructType(out)


# Declared columns of each catalog relation, in stored order.
RELATION_SCHEMAS: dict[str, StructType] = {
    "cat_databases": _schema(
        "db_id bigint, name string, host_name string, created_at timestamp, host_level int,"
        " compat_level int, collation string, page_verify string, recovery_model string, state string,"
        " is_read_only boolean, is_auto_close_on boolean, is_auto_shrink_on boolean,"
        " is_auto_create_stats_on boolean, is_auto_update_stats_on boolean,"
        " is_auto_update_stats_async_on boolean, snapshot_isolation string,"
        " is_read_committed_snapshot_on boolean, is_trustworthy_on boolean, is_encrypted boolean,"
        " is_broker_enabled boolean, containment string, target_recovery_seconds int,"
        " log_reuse_wait string, captured_at timestamp"
    ),
    "cat_backups": _schema(
        "backup_set_id bigint, host_name string, database_name string, kind string,"
        " started_at timestamp, finished_at timestamp, backup_bytes bigint, is_copy_only boolean,"
        " device string"
    ),
    "cat_objects": _schema(
        "db_id bigint, object_id bigint, schema_id bigint, schema_name string, name string,"
        " type string, type_desc string, parent_id bigint, created_at timestamp,"
        " modified_at timestamp, base_object string, is_ms_shipped boolean, parent_class int,"
        " trigger_events string, is_disabled boolean, is_instead_of boolean"
    ),
    "cat_columns": _schema(
        "db_id bigint, object_id bigint, column_id bigint, name string, type_name string,"
        " base_type_name string, is_user_type boolean, max_length int, precision int, scale int,"
        " collation string, is_nullable boolean, is_identity boolean, is_computed boolean,"
        " expression string, is_persisted boolean, default_id bigint"
    ),
    "cat_indexes": _schema(
        "db_id bigint, object_id bigint, index_id bigint, name string, kind string,"
        " xml_subtype string, is_unique boolean, is_primary_key boolean,"
        " is_unique_constraint boolean, is_disabled boolean, is_hypothetical boolean,"
        " fill_factor int, filter string, is_padded boolean, ignore_dup_key boolean,"
        " allow_row_locks boolean, allow_page_locks boolean"
    ),
    "cat_index_columns": _schema(
        "db_id bigint, object_id bigint, index_id bigint, column_id bigint, key_ordinal int,"
        " is_included boolean, is_descending boolean"
    ),
    "cat_fk_columns": _schema(
        "db_id bigint, constraint_id bigint, position int, object_id bigint, column_id bigint,"
        " referenced_id bigint, referenced_column_id bigint"
    ),
    "cat_dependencies": _schema(
        "db_id bigint, object_id bigint, referenced_id bigint, column_id bigint,"
        " referenced_name string"
    ),
    "cat_modules": _schema(
        "db_id bigint, object_id bigint, definition string, uses_ansi_nulls boolean,"
        " is_schema_bound boolean"
    ),
    "cat_properties": _schema(
        "db_id bigint, class int, major_id bigint, minor_id bigint, name string, value string"
    ),
    "cat_partitions": _schema(
        "partition_id bigint, db_id bigint, object_id bigint, index_id bigint, partition_no int,"
        " n_rows bigint, reserved_bytes bigint, used_bytes bigint, data_bytes bigint,"
        " compression string, scheme_name string, function_name string, boundary_value string,"
        " is_right boolean, storage_group string"
    ),
    "cat_principals": _schema(
        "db_id bigint, principal_id bigint, name string, kind string, default_schema string,"
        " is_fixed_role boolean, has_access boolean, created_at timestamp, modified_at timestamp,"
        " member_of array<string>"
    ),
}

RELATIONS = tuple(RELATION_SCHEMAS)

# Relations some snapshots carry and others do not; read only when present.
OPTIONAL_RELATION_SCHEMAS: dict[str, StructType] = {
    "cat_files": _schema(
        "db_id bigint, file_id bigint, group_name string, name string, path string, is_log boolean,"
        " size_bytes bigint, used_bytes bigint, max_bytes bigint, growth bigint, is_percent_growth boolean,"
        " group_id bigint, group_kind string, group_is_default boolean, group_is_system boolean,"
        " group_is_read_only boolean, group_description string, description string"
    ),
    "cat_schema_collections": _schema(
        "db_id bigint, schema_id bigint, schema_name string, name string, created_at timestamp, modified_at timestamp"
    ),
    "cat_parameters": _schema(
        "db_id bigint, object_id bigint, parameter_id bigint, name string, type_name string, max_length int,"
        " is_output boolean"
    ),
    "cat_stats": _schema(
        "db_id bigint, object_id bigint, stats_id bigint, name string, is_auto_created boolean, no_recompute boolean,"
        " updated_at timestamp, filter string, column_ids array<bigint>"
    ),
}


class UnknownDatabaseError(ValueError):
    """A requested database name matches no database of the snapshot."""


class Catalog:
    """The catalog relations of one snapshot, each a DataFrame read on first use.

    Build it from DataFrames (``Catalog(objects=..., columns=...)``) or from a
    folder with :func:`read_catalog`; a relation that is neither given nor
    readable is loaded lazily, so a job pays only for the relations it uses.
    """

    ATTRIBUTES = (
        "databases", "backups", "objects", "columns", "indexes", "index_columns", "fk_columns",
        "dependencies", "modules", "properties", "partitions", "principals",
    )
    OPTIONAL = ("files", "schema_collections", "parameters", "stats")

    def __init__(self, loader=None, **frames: DataFrame):
        unknown = set(frames) - set(self.ATTRIBUTES) - set(self.OPTIONAL)
        if unknown:
            raise TypeError(f"unknown relations: {sorted(unknown)}")
        self._frames = dict(frames)
        self._loader = loader

    def __getattr__(self, attribute: str) -> DataFrame:
        if attribute.startswith("_") or attribute not in self.ATTRIBUTES + self.OPTIONAL:
            raise AttributeError(attribute)
        if attribute not in self._frames:
            if self._loader is None:
                raise AttributeError(f"relation {attribute} was not given")
            self._frames[attribute] = self._loader(self.relation_of(attribute))
        return self._frames[attribute]

    def optional(self, attribute: str) -> DataFrame | None:
        """An optional relation, or None when the snapshot does not carry it."""
        if attribute not in self._frames and self._loader is None:
            return None
        try:
            return getattr(self, attribute)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @staticmethod
    def relation_of(attribute: str) -> str:
        return f"cat_{attribute}"

    def replace(self, **frames: DataFrame) -> "Catalog":
        merged = {**self._frames, **frames}
        return Catalog(self._loader, **merged)

    def relations(self) -> dict[str, DataFrame]:
        return {self.relation_of(a): getattr(self, a) for a in self.ATTRIBUTES}


def read_relation(spark: SparkSession, root: str, relation: str, fmt: str = "parquet") -> DataFrame:
    """Read one relation with its declared schema; absent columns become typed nulls."""
    schema = RELATION_SCHEMAS.get(relation) or OPTIONAL_RELATION_SCHEMAS[relation]
    path = f"{root.rstrip('/')}/{relation}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{relation}"
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*[f.name for f in schema.fields])


def read_catalog(spark: SparkSession, root: str, fmt: str = "parquet") -> Catalog:
    """All relations of the snapshot under ``root``, unfiltered and lazy; the newest
    version if :func:`write_snapshot` wrote it."""
    root = versions.current(spark, root).get(SNAPSHOT, root)
    return Catalog(lambda relation: read_relation(spark, root, relation, fmt))


def choose_databases(databases: DataFrame, names: list[str] | None) -> DataFrame:
    """The ``cat_databases`` rows chosen by name, compared ignoring case.

    Every listed name must select at least one database (a name may sit on
    several hosts); otherwise :class:`UnknownDatabaseError` is raised. Blanks
    are significant. The check collects only the matched names, which are
    bounded by the length of the list.
    """
    if names is None:
        return databases
    wanted = sorted({n.lower() for n in names})
    chosen = databases.filter(F.lower("name").isin(wanted))
    found = {r[0] for r in chosen.select(F.lower("name")).distinct().collect()}
    missing = [n for n in names if n.lower() not in found]
    if missing:
        raise UnknownDatabaseError(f"unknown database name(s): {missing}")
    return chosen


def restrict(cat: Catalog, chosen: DataFrame) -> Catalog:
    """Keep only the rows of the chosen databases in every relation.

    Relations keyed by ``db_id`` are semi-joined to the chosen ids; backup
    history, which is keyed by host and name, is matched on both, ignoring case.
    """
    ids = chosen.select("db_id").distinct()
    keyed = {}
    for attribute in Catalog.ATTRIBUTES:
        frame = getattr(cat, attribute)
        if attribute == "backups":
            names = chosen.select("host_name", F.lower("name").alias("_lname")).distinct()
            frame = frame.join(
                names,
                (frame["host_name"] == names["host_name"]) & (F.lower(frame["database_name"]) == names["_lname"]),
                "left_semi",
            )
        else:
            frame = frame.join(ids, "db_id", "left_semi")
        keyed[attribute] = frame
    for attribute in Catalog.OPTIONAL:
        frame = cat.optional(attribute)
        if frame is not None:
            keyed[attribute] = frame.join(ids, "db_id", "left_semi")
    return Catalog(**keyed)


def load_snapshot(spark: SparkSession, root: str, databases: list[str] | None = None, fmt: str = "parquet") -> Catalog:
    """Read the snapshot and keep the chosen databases (all when ``None``)."""
    cat = read_catalog(spark, root, fmt)
    if databases is None:
        return cat
    return restrict(cat, choose_databases(cat.databases, databases))


def rows_per_relation(cat: Catalog, chosen: DataFrame) -> DataFrame:
    """Rows stored per relation and chosen database, repeated rows counted.

    Relations keyed by ``db_id`` are counted per id; backup history is matched
    to a database by host and name ignoring case and reported under its id.
    Pairs with no rows give no row.
    """
    ids = chosen.select("db_id").distinct()
    parts = []
    for relation, frame in cat.relations().items():
        if relation == "cat_backups":
            names = chosen.select("db_id", "host_name", F.lower("name").alias("_lname"))
            counted = (
                frame.groupBy("host_name", F.lower("database_name").alias("_lname"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .join(names, ["host_name", "_lname"])
                .groupBy("db_id")
                .agg(F.sum("n_rows").alias("n_rows"))
            )
        else:
            counted = frame.groupBy("db_id").agg(F.count(F.lit(1)).alias("n_rows")).join(ids, "db_id", "left_semi")
        parts.append(counted.select(F.lit(relation).alias("relation"), "db_id", F.col("n_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_snapshot(cat: Catalog, path: str) -> None:
    """Write every relation, optional ones included, as the new version of the snapshot under ``path``.

    Relations are partitioned by ``db_id`` where they have one, so runs that choose
    a few databases skip the others' folders. Rows are brought together by
    database first, huge ones in several parts, so there are few small files. The
    version before stays in force until all relations are written.
    """
    frames = cat.relations() | {cat.relation_of(a): f for a in cat.OPTIONAL if (f := cat.optional(a)) is not None}
    spark = cat.databases.sparkSession

    def write(folder: str) -> None:
        def one(relation: str, frame: DataFrame) -> None:
            if "db_id" in frame.columns:
                frame.hint("rebalance", "db_id").write.partitionBy("db_id").parquet(f"{folder}/{relation}.parquet")
            else:
                frame.write.parquet(f"{folder}/{relation}.parquet")

        side_by_side(spark, [partial(one, *item) for item in frames.items()])

    versions.publish(spark, path, [SNAPSHOT], write)

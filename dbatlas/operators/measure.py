"""Measuring tables that have no catalog: widths, statistics, ranges, declared constraints.

A folder of Parquet files records no row counts, statistics or constraints.
These operators compute them from the data, each table in one scan with all of
its measures in one aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbatlas.functions.literals import literal_rows


def type_width(dt: T.DataType) -> int:
    """Declared byte width of a Spark type; -1 for variable-length types."""
    if isinstance(dt, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dt, T.ShortType):
        return 2
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dt, T.DecimalType):
        return 8 if dt.precision <= 18 else 16
    return -1


def value_width(name: str, dt: T.DataType) -> Column:
    """Observed byte width of one value; nulls count 0."""
    c = F.col(f"`{name}`")
    fixed = type_width(dt)
    if fixed > 0:
        w = F.lit(fixed)
    elif isinstance(dt, (T.StringType, T.BinaryType)):
        w = F.octet_length(c)
    elif isinstance(dt, T.ArrayType) and type_width(dt.elementType) > 0:
        w = F.size(c) * F.lit(type_width(dt.elementType))
    else:
        w = F.octet_length(F.to_json(c))
    return F.when(c.isNull(), F.lit(0)).otherwise(w).cast("bigint")


def measure_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, declared width, large-object flag, widest row and data bytes."""
    widths = [type_width(f.dataType) for f in df.schema.fields]
    row = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        row = row + value_width(f.name, f.dataType)
    agg = df.select(row.alias("_w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("_w").alias("_max"), F.sum("_w").alias("_sum")
    )
    return agg.select(
        F.lit(name).alias("table_name"),
        F.col("n_rows").cast("bigint"),
        F.lit(len(widths)).cast("bigint").alias("n_columns"),
        F.lit(sum(w for w in widths if w > 0)).cast("bigint").alias("declared_row_bytes"),
        F.lit(any(w < 0 for w in widths)).alias("has_lob"),
        F.coalesce("_max", F.lit(0)).cast("bigint").alias("max_row_bytes"),
        F.coalesce("_sum", F.lit(0)).cast("bigint").alias("data_bytes"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def measure_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`measure_table` for every named table, one row each."""
    return _union([measure_table(n, df) for n, df in tables.items()])


def _range_ends(f: T.StructField) -> list[Column]:
    """Minimum and maximum of a column as text; arrays and other nested types have none."""
    if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return [F.lit(None).cast("string").alias("min_value"), F.lit(None).cast("string").alias("max_value")]
    c = F.col(f"`{f.name}`")
    return [F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value")]


def column_statistics(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values, minimum and maximum of every column.

    Each column is read alone and reduced to its distinct values in every task
    before these are shuffled, so no row is copied for each of its columns.
    Minimum and maximum are in the type's own order, written as Spark's cast to
    string.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        values = df.select(c).groupBy(c).agg(F.count(F.lit(1)).alias("_rows_"))
        n = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")
        parts.append(values.agg(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), n(F.col("_rows_")).alias("n_rows"),
            n(F.when(c.isNull(), F.col("_rows_"))).alias("n_null"), F.count(c).alias("n_distinct"), *_range_ends(f),
        ))
    return _union(parts)


def approx_column_statistics_of(name: str, df: DataFrame, lg_k: int = 14) -> DataFrame:
    """As :func:`column_statistics`, with approximate distinct counts from one scan.

    One HyperLogLog sketch (2**lg_k buckets, about 0.8% standard error at 14)
    per column and task is merged over 64-bit hashes of the values, so no values
    are shuffled and every column type is accepted.
    """
    per_column = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        sketch = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k)
        n = F.count(F.lit(1))
        per_column.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), n.alias("n_rows"), (n - F.count(c)).alias("n_null"),
            F.hll_sketch_estimate(sketch).cast("bigint").alias("n_distinct_approx"), *_range_ends(f),
        ))
    return df.agg(F.array(*per_column).alias("columns")).select(F.inline("columns"))


def measure_column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([column_statistics(n, df) for n, df in tables.items()])


def approx_column_statistics(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    return _union([approx_column_statistics_of(n, df, lg_k) for n, df in tables.items()])


def measure_range_partitions(df: DataFrame, column: str, bounds: Sequence, sides: Sequence[str] = ("LEFT", "RIGHT")) -> DataFrame:
    """Rows per range when ``column`` is split at ``bounds``, for each range side.

    n bounds give n+1 ranges. Under LEFT a value equal to a bound falls in the
    range below it, under RIGHT in the range above; nulls fall in range 1.
    Both sides come from one scan; empty ranges are kept with 0 rows.
    """
    spark = df.sparkSession
    col_type = df.schema[column].dataType
    lits = [F.lit(b).cast(col_type) for b in bounds]
    arr = F.array(*lits)
    v = F.col(column)
    nos = {
        "LEFT": 1 + F.size(F.filter(arr, lambda b: b < v)),
        "RIGHT": 1 + F.size(F.filter(arr, lambda b: b <= v)),
    }
    picked = F.array(*[F.struct(F.lit(s).alias("side"), nos[s].alias("partition_no")) for s in sides])
    counts = (
        df.select(F.explode(picked).alias("p"))
        .groupBy(F.col("p.side").alias("side"), F.col("p.partition_no").alias("partition_no"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    n = len(bounds)
    grid_rows = [
        (s, i + 1, bounds[i - 1] if i > 0 else None, bounds[i] if i < n else None) for s in sides for i in range(n + 1)
    ]
    type_name = col_type.simpleString()
    grid = literal_rows(spark, grid_rows, f"side string, partition_no int, lower {type_name}, upper {type_name}")
    return F.broadcast(grid).join(counts, ["side", "partition_no"], "left").select(
        "side", "partition_no", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


@dataclass(frozen=True)
class Constraint:
    """A declared constraint on a table that stores data without enforcing it.

    ``kind`` is PK, UNIQUE, FK or CHECK. Keys name their columns; a foreign key
    also names its parent table and columns; a check gives a SQL condition.
    """

    name: str
    kind: str
    table: str
    columns: tuple[str, ...] = ()
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()
    condition: str | None = None

    @property
    def text(self) -> str:
        if self.kind == "FK":
            return f"({', '.join(self.columns)}) -> {self.parent}({', '.join(self.parent_columns)})"
        if self.kind == "CHECK":
            return str(self.condition)
        return f"({', '.join(self.columns)})"


def constraint_violations(c: Constraint, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows checked and rows breaking one declared constraint.

    Keys: a row breaks a primary key when a key part is null or its key occurs
    on more than one row (every such row counts); for a unique key nulls are
    values like any other, equal to each other. Foreign key: a row with no null part and no parent row.
    Check: a row where the condition is false; null passes. Rows are first
    counted per key value, so a hot key travels the shuffle as one row.
    """
    df = tables[c.table]
    if c.kind in ("PK", "UNIQUE"):
        keys = [F.col(k) for k in c.columns]
        any_null = F.greatest(*[k.isNull() for k in keys]) if len(keys) > 1 else keys[0].isNull()
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
        bad = F.col("_n") > 1
        bad = (bad | F.col("_null")) if c.kind == "PK" else bad
        out = per_key.agg(F.sum("_n").alias("n_checked"), F.sum(F.when(bad, F.col("_n")).otherwise(F.lit(0))).alias("n_violations"))
    elif c.kind == "FK":
        names = [f"_k{i}" for i in range(len(c.columns))]
        child = df.select(*[F.col(a).alias(n) for a, n in zip(c.columns, names, strict=True)])
        per_key = child.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
        parent = (
            tables[c.parent].select(*[F.col(b).alias(n) for b, n in zip(c.parent_columns, names, strict=True)])
            .dropna()
            .distinct()
            .withColumn("_parent", F.lit(True))
        )
        complete = F.lit(True)
        for n in names:
            complete = complete & F.col(n).isNotNull()
        joined = per_key.join(parent, names, "left")
        orphan = complete & F.col("_parent").isNull()
        out = joined.agg(F.sum("_n").alias("n_checked"), F.sum(F.when(orphan, F.col("_n")).otherwise(F.lit(0))).alias("n_violations"))
    elif c.kind == "CHECK":
        out = df.agg(F.count(F.lit(1)).alias("n_checked"), F.count_if(~F.expr(c.condition)).alias("n_violations"))
    else:
        raise ValueError(f"unknown constraint kind {c.kind}")
    return out.select(
        F.lit(c.table).alias("table_name"), F.lit(c.name).alias("name"), F.lit(c.kind).alias("kind"),
        F.lit(c.text).alias("text"),
        F.coalesce("n_checked", F.lit(0)).cast("bigint").alias("n_checked"),
        F.coalesce("n_violations", F.lit(0)).cast("bigint").alias("n_violations"),
    )


def check_declared_constraints(constraints: Sequence[Constraint], tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`constraint_violations` for every declared constraint, one row each."""
    return _union([constraint_violations(c, tables) for c in constraints])


@dataclass(frozen=True)
class StatisticsSpec:
    """A statistics object to compute: a name, an ordered column list and an optional filter."""

    name: str
    columns: tuple[str, ...]
    filter: str | None = None


def measure_statistics(df: DataFrame, specs: Sequence[StatisticsSpec]) -> DataFrame:
    """Compute statistics objects from the data, one row each.

    For the rows passing the spec's filter: their number, the nulls and the
    minimum and maximum of the first column, and the number of distinct
    combinations of the whole column list (combinations holding a null are
    not counted, as in SQL).
    """
    parts = []
    for spec in specs:
        rows = df.filter(F.expr(spec.filter)) if spec.filter else df
        lead = F.col(spec.columns[0])
        agg = rows.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(lead.isNull()).alias("n_null"),
            F.count_distinct(*[F.col(c) for c in spec.columns]).alias("n_distinct"),
            F.min(lead).cast("string").alias("min_value"),
            F.max(lead).cast("string").alias("max_value"),
        )
        parts.append(
            agg.select(
                F.lit(spec.name).alias("name"),
                F.lit(", ".join(spec.columns)).alias("columns"),
                F.lit(spec.filter).cast("string").alias("filter"),
                F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"), F.col("n_distinct").cast("bigint"),
                "min_value", "max_value",
            )
        )
    return _union(parts)

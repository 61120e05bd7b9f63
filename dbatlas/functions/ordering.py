"""Ordinals within a group that stay parallel when one group is huge.

Every listing numbers its rows 1, 2, 3 ... within a database. A plain
``row_number()`` window partitioned by database would send all rows of a
database to one task, and one database may hold a third of the fleet's
objects. :func:`number_within` cuts the sort-key space into ranges at split
points drawn from a bounded random sample, numbers rows locally within
(group, range), and adds to each the number of rows of the same group in
earlier ranges. A row's range is a pure function of its key and the split
points, so every use of it agrees even when tasks are re-run. The table of
per-range counts has at most (groups + ranges) non-empty entries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _range_of(key: Column, splits: list[Column]) -> Column:
    """Index of the range holding ``key``: how many split points are below it.

    ``splits`` is sorted ascending; a balanced CASE tree keeps it to
    log2(len(splits)) comparisons per row.
    """

    def build(lo: int, hi: int) -> Column:
        # Result is in [lo, hi]; splits[lo:hi] decide it.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > splits[mid], build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(splits))


def number_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str = "seq",
    ranges: int | None = None,
    seed: int = 17,
    kind: str = "int",
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``by``, sorted by ``order``.

    ``order`` is ascending with nulls first and must end with a unique key,
    so the numbering is total and deterministic. ``by`` may be empty for one
    global ordinal.

    The split points come from a sample of at most ``ranges`` keys, collected
    to the driver, whatever the size of ``df``. ``kind`` is the ordinal's type;
    groups of over two billion rows need ``bigint``. ``running`` adds columns
    that sum another one over the row and those before it.
    """
    running = running or {}
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    by = list(by)
    key = F.struct(*[_col(c).alias(f"k{i}") for i, c in enumerate([*by, *order])])
    keyed = df.withColumn("_key", key)
    sample = keyed.select("_key").orderBy(F.rand(seed)).limit(max(n - 1, 0)).orderBy("_key").collect()
    key_type = keyed.schema["_key"].dataType
    splits = []
    for row in sample:
        fields = [
            F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row["_key"], key_type.fields, strict=True)
        ]
        splits.append(F.struct(*fields))
    ranged = keyed.withColumn("_range", _range_of(F.col("_key"), splits) if splits else F.lit(0))
    counts = ranged.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_sum_{c}") for c in running.values()])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    offsets = counts.select(*by, "_range", earlier("_n").alias("_offset"), *[earlier(f"_sum_{c}").alias(f"_before_{c}") for c in running.values()])
    local = Window.partitionBy(*by, "_range").orderBy("_key")
    # The offsets have at most one row per (group, range) that holds rows;
    # Spark broadcasts them when that is small and shuffles otherwise, and
    # since the join key includes the range, a hot group stays split.
    joined = ranged.join(offsets, [*by, "_range"])
    so_far = local.rowsBetween(Window.unboundedPreceding, 0)
    for total, c in running.items():
        joined = joined.withColumn(total, F.col(f"_before_{c}") + F.coalesce(F.sum(c).over(so_far), F.lit(0))).drop(f"_before_{c}")
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast(kind)).drop(
        "_range", "_offset", "_key"
    )


def lower_name_order(name: str = "name") -> list[Column]:
    """Case-insensitive name order with a binary tie-break, as listings use."""
    return [F.lower(F.col(name)), F.col(name)]

"""Finding keys that nobody declared: which columns hold only values of which key.

Comparing all pairs of columns value by value would read every column once per
other column. Instead each value is traced to the set of columns that hold it;
few different sets remain, and counting them tells for every pair at once how
many values it shares.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbatlas.functions.literals import literal_rows
from dbatlas.session import stored

RESULT = "table_name string, column_name string, key_table string, key_column string, n_values bigint, n_keys bigint"


def suggest_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Integer columns whose every value occurs in a key column, with that key.

    A key has no nulls and no value twice. Of the keys that a column fits, those
    of the smallest table are kept, ties included.
    """
    columns = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]
    if not columns:
        return next(iter(tables.values())).sparkSession.createDataFrame([], RESULT)
    each = [tables[t].select(F.lit(i).alias("c"), F.col(f"`{name}`").cast("bigint").alias("value")) for i, (t, name) in enumerate(columns)]
    # Counted within each task first, so a value that fills a table travels as one row.
    values = stored(reduce(DataFrame.unionByName, each).groupBy("c", "value").agg(F.count(F.lit(1)).alias("n")), "values")
    facts = values.groupBy("c").agg(F.count("value").alias("n_values"), F.sum("n").alias("n_rows"))
    facts = stored(facts.withColumn("is_key", F.col("n_values") == F.col("n_rows")), "facts")
    # A value is held by at most as many columns as there are.
    holders = values.filter("value is not null").groupBy("value").agg(F.array_sort(F.collect_set("c")).alias("holders"))
    sets = holders.groupBy("holders").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select(F.explode("holders").alias("c"), "holders", "n").select("c", F.explode("holders").alias("k"), "n")
    shared = pairs.filter("c <> k").groupBy("c", "k").agg(F.sum("n").alias("shared"))
    keys = facts.filter("is_key").select(F.col("c").alias("k"), F.col("n_values").alias("n_keys"))
    fits = shared.join(facts, "c").filter("shared = n_values").join(keys, "k")
    least = fits.groupBy("c").agg(F.min("n_keys").alias("n_keys"))
    names = literal_rows(values.sparkSession, [(i, t, name) for i, (t, name) in enumerate(columns)], "c int, table_name string, column_name string")
    of_keys = names.select(F.col("c").alias("k"), F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"))
    out = fits.join(least, ["c", "n_keys"]).join(names, "c").join(of_keys, "k")
    return out.select("table_name", "column_name", "key_table", "key_column", "n_values", "n_keys")

"""Ordinals within groups: the range-split plan equals a plain window, hot group included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dbatlas.functions.ordering import number_within


def test_range_split_numbering_matches_window(spark):
    # One group holds most rows; names repeat so the id breaks ties.
    rows = [(1 if i % 3 else i % 7, f"n{(i * 7919) % 50}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, name string, id long").repartition(5)
    order = [F.lower("name"), "name", "id"]
    split = number_within(df, ["g"], order, ranges=8)
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    assert sorted(split.collect()) == sorted(plain.collect())


def test_global_numbering_with_nulls(spark):
    df = spark.createDataFrame([(None, 1), ("b", 2), ("a", 3), (None, 4), ("a", 5)], "k string, id long")
    got = {r.id: r.seq for r in number_within(df, [], ["k", "id"], ranges=3).collect()}
    assert got == {1: 1, 4: 2, 3: 3, 5: 4, 2: 5}


def test_whole_queries_are_numbered_like_their_sql(spark, sf001):
    from dbatlas import jobs
    from dbatlas.operators import lineage, listings

    from .conftest import assert_same_rows, duck

    con = duck(sf001)
    assert_same_rows(jobs.object_inventory(spark, sf001), con, listings.OBJECT_INVENTORY_SQL)
    assert_same_rows(jobs.trigger_list(spark, sf001), con, listings.TRIGGER_LIST_SQL)
    assert_same_rows(jobs.object_dependents(spark, sf001), con, lineage.OBJECT_DEPENDENTS_SQL)

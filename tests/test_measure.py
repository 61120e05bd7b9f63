"""Measuring plain tables: widths, statistics, ranges, files, schemas and declared constraints."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest

from dbatlas import jobs

from .conftest import data_root, duck

SHARED = ["benchmark", "conversations", "customer", "documents", "embeddings", "events", "labels", "lineitem",
          "nation", "orders", "pages", "part", "region", "supplier"]


@pytest.fixture(scope="module")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_measure_tables_lineitem_shape(spark, sf0001):
    rows = {r.table_name: r for r in jobs.measure_tables(spark, sf0001).collect()}
    assert sorted(rows) == SHARED
    li = rows["lineitem"]
    assert (li.n_rows, li.n_columns, li.declared_row_bytes, li.has_lob) == (6000, 11, 68, True)


def test_measure_tables_widths_match_row_by_row(spark, sf0001):
    con = duck(sf0001)
    want_orders = con.execute(
        "SELECT max(w), sum(w) FROM (SELECT 8 + (o_custkey IS NOT NULL)::INT * 8"
        " + coalesce(strlen(o_orderstatus), 0) + (o_totalprice IS NOT NULL)::INT * 8"
        " + (o_orderdate IS NOT NULL)::INT * 8 + coalesce(strlen(o_orderpriority), 0) AS w FROM orders)"
    ).fetchone()
    want_emb = con.execute("SELECT max(w), sum(w) FROM (SELECT 8 + coalesce(len(embedding), 0) * 4 + (label IS NOT NULL)::INT * 4 AS w FROM embeddings)").fetchone()
    rows = {r.table_name: (r.max_row_bytes, r.data_bytes) for r in jobs.measure_tables(spark, sf0001).collect()}
    assert rows["orders"] == tuple(want_orders)
    assert rows["embeddings"] == tuple(want_emb)


def test_range_partitions_of_order_dates(spark, sf001):
    rows = {(r.side, r.partition_no): r for r in jobs.measure_range_partitions(spark, sf001).collect()}
    assert [rows[("LEFT", i)].n_rows for i in range(1, 8)] == [2287, 2243, 2276, 2223, 2311, 2361, 1299]
    assert [rows[("RIGHT", i)].n_rows for i in range(1, 8)] == [2286, 2235, 2279, 2220, 2306, 2366, 1308]
    assert rows[("LEFT", 1)].lower is None and rows[("LEFT", 7)].upper is None
    assert rows[("RIGHT", 2)].lower == datetime.datetime(1996, 1, 1)


def test_range_partitions_keep_nulls_in_first_range(spark, odd):
    con = duck(odd)
    total, nulls = con.execute("SELECT count(*), count(*) FILTER (WHERE o_orderdate IS NULL) FROM orders").fetchone()
    rows = {(r.side, r.partition_no): r.n_rows for r in jobs.measure_range_partitions(spark, odd).collect()}
    for side in ("LEFT", "RIGHT"):
        assert sum(rows[(side, i)] for i in range(1, 8)) == total
        assert rows[(side, 1)] >= nulls


def test_declared_constraints(spark, sf001):
    got = {r.name: (r.n_checked, r.n_violations) for r in jobs.check_declared_constraints(spark, sf001).collect()}
    assert got["pk_lineitem"] == (60000, 25953)
    assert got["pk_orders"][1] == 0
    assert got["fk_lineitem_orders"][1] == 0 and got["fk_orders_customer"][1] == 0
    con = duck(sf001)
    want = con.execute(
        "SELECT count(*) FROM labels l WHERE NOT EXISTS (SELECT 1 FROM documents d WHERE d.doc_id = l.doc_id)"
    ).fetchone()[0]
    assert got["fk_labels_documents"][1] == want
    assert got["ck_lineitem_discount"][1] == con.execute("SELECT count(*) FROM lineitem WHERE NOT (l_discount BETWEEN 0 AND 1)").fetchone()[0]


def test_declared_constraints_on_odd_rows(spark, odd):
    con = duck(odd)
    got = {r.name: r.n_violations for r in jobs.check_declared_constraints(spark, odd).collect()}
    want_pk = con.execute(
        "SELECT count(*) FROM lineitem l WHERE l_orderkey IS NULL OR l_linenumber IS NULL OR (l_orderkey, l_linenumber) IN"
        " (SELECT (l_orderkey, l_linenumber) FROM lineitem GROUP BY ALL HAVING count(*) > 1)"
    ).fetchone()[0]
    assert got["pk_lineitem"] == want_pk
    want_fk = con.execute(
        "SELECT count(*) FROM lineitem l WHERE l_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM part p WHERE p.p_partkey = l.l_partkey)"
    ).fetchone()[0]
    assert got["fk_lineitem_part"] == want_fk


def test_column_statistics_counts(spark, odd):
    con = duck(odd)
    got = {(r.table_name, r.column_name): r for r in jobs.measure_column_statistics(spark, odd).collect()}
    approx = {(r.table_name, r.column_name): r for r in jobs.approx_column_statistics(spark, odd).collect()}
    assert len(got) == 63 and set(got) == set(approx)
    for (table, column), r in got.items():
        n, nn, nd = con.execute(f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM {table}').fetchone()
        assert (r.n_rows, r.n_null, r.n_distinct) == (n, n - nn, nd), (table, column)
        a = approx[(table, column)]
        assert (a.n_rows, a.n_null, a.min_value, a.max_value) == (r.n_rows, r.n_null, r.min_value, r.max_value)
        assert abs(a.n_distinct_approx - nd) <= 0.05 * nd
    assert got[("orders", "o_orderkey")].min_value == str(con.execute("SELECT min(o_orderkey) FROM orders").fetchone()[0])
    assert got[("embeddings", "embedding")].min_value is None


def test_harvest_reads_declared_schemas(spark, sf001):
    rows = {(r.table_name, r.column_id): (r.column_name, r.data_type) for r in jobs.harvest_table_catalog(spark, sf001).collect()}
    assert len(rows) == 63
    assert rows[("orders", 5)] == ("o_orderdate", "timestamp_ntz")
    assert rows[("embeddings", 2)] == ("embedding", "array<float>")
    assert rows[("lineitem", 4)] == ("l_linenumber", "int")
    for table in SHARED:
        schema = pq.read_schema(os.path.join(sf001, f"{table}.parquet"))
        assert [rows[(table, i + 1)][0] for i in range(len(schema))] == schema.names


def test_harvest_keeps_columns_of_later_files(spark, tmp_path):
    spark.range(1).selectExpr("id a").coalesce(1).write.parquet(str(tmp_path / "x.parquet" / "1"))
    spark.range(1).selectExpr("id b", "id a").coalesce(1).write.parquet(str(tmp_path / "x.parquet" / "2"))
    rows = sorted(tuple(r) for r in jobs.harvest_table_catalog(spark, str(tmp_path)).collect())
    assert rows == [("x", 1, "a", "bigint"), ("x", 2, "b", "bigint")]


def test_measure_files_match_footers(spark, sf001):
    rows = {r.file_name: r for r in jobs.measure_files(spark, sf001).collect()}
    assert sorted(rows) == sorted(f"{t}.parquet" for t in SHARED)
    for name, r in rows.items():
        path = os.path.join(sf001, name)
        meta = pq.ParquetFile(path).metadata
        comp = sum(meta.row_group(g).column(c).total_compressed_size for g in range(meta.num_row_groups) for c in range(meta.num_columns))
        assert (r.file_bytes, r.n_rows, r.n_row_groups, r.compressed_bytes) == (os.path.getsize(path), meta.num_rows, meta.num_row_groups, comp)
        assert r.table_name == name[: -len(".parquet")]


def test_statistics_objects_match_sql(spark, odd):
    from dbatlas.operators.measure import StatisticsSpec, measure_statistics

    orders = spark.read.parquet(os.path.join(odd, "orders.parquet"))
    specs = [
        StatisticsSpec("st_cust_date", ("o_custkey", "o_orderdate")),
        StatisticsSpec("st_open", ("o_orderpriority",), "o_orderstatus = 'O'"),
    ]
    got = {r.name: (r.n_rows, r.n_null, r.n_distinct) for r in measure_statistics(orders, specs).collect()}
    con = duck(odd)
    assert got["st_cust_date"] == con.execute(
        "SELECT count(*), count(*) FILTER (WHERE o_custkey IS NULL),"
        " (SELECT count(*) FROM (SELECT DISTINCT o_custkey, o_orderdate FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL))"
        " FROM orders"
    ).fetchone()
    assert got["st_open"] == con.execute(
        "SELECT count(*), count(*) FILTER (WHERE o_orderpriority IS NULL), count(DISTINCT o_orderpriority) FROM orders WHERE o_orderstatus = 'O'"
    ).fetchone()

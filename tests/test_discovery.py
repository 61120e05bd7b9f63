"""Keys, catalogs and suggestions worked out from data, against brute force and SQL."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dbatlas import jobs
from dbatlas.operators import descriptions, exposure, folder_catalog, keys, lineage, listings, migration, search
from dbatlas.sources.snapshot import read_catalog

from .conftest import assert_same_rows, duck
from .helpers import catalog

SQL = {
    "suggest_column_descriptions": descriptions.SUGGEST_COLUMN_DESCRIPTIONS_SQL,
    "function_text_search_report": lineage.FUNCTION_TEXT_SEARCH_REPORT_SQL,
    "spark_table_definitions": migration.SPARK_TABLE_DEFINITIONS_SQL,
    "documentation_search_index": search.DOCUMENTATION_SEARCH_INDEX_SQL,
}
INTEGERS = ("TINYINT", "SMALLINT", "INTEGER", "BIGINT")


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), SQL[name])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_foreign_keys_equal_all_pairs_of_columns(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    tables = [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet") and not f.startswith("cat_")]
    columns = {}
    for t in tables:
        for name, kind in con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {t})").fetchall():
            if kind in INTEGERS:
                columns[t, name] = [v for (v,) in con.execute(f'SELECT "{name}" FROM {t}').fetchall()]
    values = {c: {v for v in vs if v is not None} for c, vs in columns.items()}
    candidates = [c for c, vs in columns.items() if vs and len(values[c]) == len(vs)]
    want = []
    for c, own in values.items():
        fits = [k for k in candidates if k != c and own and own <= values[k]]
        want += [(*c, *k, len(own), len(values[k])) for k in fits if len(values[k]) == min(len(values[f]) for f in fits)]
    assert sorted(map(tuple, jobs.suggest_foreign_keys(spark, folder).collect())) == sorted(want) != []


def test_foreign_keys_of_empty_and_unfit_tables(spark):
    one = spark.createDataFrame([(1, None), (2, None), (3, 3)], "id short, up long")
    assert [tuple(r) for r in keys.suggest_foreign_keys({"a": one, "b": one.limit(0)}).collect()] == [("a", "up", "a", "id", 1, 3)]
    assert keys.suggest_foreign_keys({"c": one.select(F.lit("x").alias("text"))}).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exposure_equals_a_search(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    code = set(con.execute("SELECT db_id, object_id FROM cat_objects WHERE type IN ('V', 'P', 'FN', 'TF', 'TR')").fetchall())
    edges = [e for e in con.execute("SELECT DISTINCT db_id, object_id, referenced_id, column_id FROM cat_dependencies").fetchall() if e[:2] in code]
    users: dict = {}
    for db, user, used, _ in edges:
        users.setdefault((db, used), set()).add(user)
    sensitive = con.execute("SELECT DISTINCT p.db_id, major_id, minor_id, value FROM cat_properties p JOIN cat_columns c ON c.db_id = p.db_id"
                            " AND object_id = major_id AND column_id = minor_id WHERE class = 1 AND p.name = 'Sensitivity' AND value IS NOT NULL").fetchall()
    want = []
    for db, table, column, value in sensitive:
        level, depth, seen = {u for d, u, t, c in edges if (d, t, c) == (db, table, column)}, 1, {}
        while level:
            seen.update(dict.fromkeys(level, depth))
            level, depth = {u for o in level if (db, o) in code for u in users.get((db, o), ())} - set(seen), depth + 1
        want += [(db, o, table, column, value, n) for o, n in seen.items()]
    assert sorted(map(tuple, jobs.sensitive_column_exposure(spark, folder).collect())) == sorted(want)


def test_exposure_through_cycles(spark):
    # Made-up code: 2 reads the column, 3 and 4 use each other and 3 uses 2; 5 reads another column.
    deps = [(2, 1, 7), (3, 2, 0), (4, 3, 0), (3, 4, 0), (5, 1, 8), (2, 1, 7)]
    cat = catalog(
        spark,
        objects=[{"db_id": 1, "object_id": i, "type": "U" if i == 1 else "V"} for i in range(1, 6)],
        columns=[{"db_id": 1, "object_id": 1, "column_id": i} for i in (7, 8)],
        properties=[{"db_id": 1, "class": 1, "major_id": 1, "minor_id": 7, "name": "Sensitivity", "value": "high"}],
        dependencies=[{"db_id": 1, "object_id": a, "referenced_id": b, "column_id": c} for a, b, c in deps],
    )
    assert sorted((r.object_id, r.depth) for r in exposure.sensitive_column_exposure(cat).collect()) == [(2, 1), (3, 2), (4, 3)]


def test_folders_get_a_catalog_that_listings_run_on(spark, sf001, tmp_path):
    out = str(tmp_path)
    rows = jobs.catalog_from_table_folders(spark, sf001, out=out).collect()
    harvested = {(r.table_name, r.column_id): (r.column_name, r.data_type) for r in jobs.harvest_table_catalog(spark, sf001).collect()}
    assert {(r.table_name, r.column_id): (r.name, r.type_name) for r in rows} == harvested
    assert len({(r.table_name, r.object_id) for r in rows}) == len({r.object_id for r in rows}) == 14
    written = read_catalog(spark, out)
    tables = {r.name: r for r in listings.table_summary(written).collect()}
    measured = {r.table_name: r for r in jobs.measure_tables(spark, sf001).collect()}
    for name, r in measured.items():
        assert (tables[name].n_rows, tables[name].n_columns, tables[name].declared_row_bytes, tables[name].has_lob) == (r.n_rows, r.n_columns, r.declared_row_bytes, r.has_lob)
    assert spark.read.parquet(f"{out}/listings/column_dictionary").count() == len(harvested)
    assert {(r.type, r.n) for r in spark.read.parquet(f"{out}/listings/object_census").collect()} == {("SC", 1), ("U", 14)}


def test_folder_catalog_keeps_declarations(spark, tmp_path):
    root = str(tmp_path)
    fields = [pa.field("a", pa.int32(), nullable=False), pa.field("b", pa.string(), metadata={"comment": "from Arrow"})]
    pq.write_table(pa.table([[1], ["x"]], schema=pa.schema(fields)), f"{root}/one.parquet")
    spark.range(0).select(F.col("id").alias("k", metadata={"comment": "from Spark"})).coalesce(1).write.parquet(f"{root}/two.parquet")
    got = {(r.table_name, r.name): (r.is_nullable, r.description, r.max_length) for r in jobs.catalog_from_table_folders(spark, root).collect()}
    assert got == {("one", "a"): (False, None, 4), ("one", "b"): (True, "from Arrow", -1), ("two", "k"): (False, "from Spark", 8)}
    tables = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("one", "two")}
    with pytest.raises(ValueError, match="same id: one, two"):
        folder_catalog.catalog_of_tables(spark, root, tables, identify=lambda name: F.length(name))


def test_scripts_are_valid_and_keep_comments(spark, tmp_path):
    # Made-up names and descriptions full of quotes and line ends.
    text = "it's a \\ \"test\";\n`end`"
    cat = catalog(
        spark,
        objects=[{"db_id": 1, "object_id": 1, "type": "U", "schema_name": "my schema", "name": "odd ` table"}, {"db_id": 1, "object_id": 2, "type": "U", "schema_name": "s", "name": "none"}],
        columns=[{"db_id": 1, "object_id": 1, "column_id": i, "name": n, "base_type_name": t, "precision": 9, "scale": 2, "is_nullable": i > 1} for i, n, t in ((2, "b`", "Numeric"), (1, "a b", "xml"))],
        properties=[{"db_id": 1, "class": 1, "major_id": 1, "minor_id": m, "name": "MS_Description", "value": text} for m in (0, 2)],
    )
    got = {r.name: r.definition for r in migration.spark_table_definitions(cat, str(tmp_path)).collect()}
    assert got == {"odd ` table": "`a b` STRING NOT NULL, `b``` DECIMAL(9,2)", "none": ""}
    lines = (tmp_path / "db_id=1" / "tables.sql").read_text().splitlines()
    assert [line.split("`")[0] for line in lines] == ["CREATE SCHEMA IF NOT EXISTS "] * 2 + ["CREATE TABLE "] * 2
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan = parser.parsePlan(lines[2].removesuffix(";"))
    assert plan.tableSpec().comment().get() == text


def test_words_are_looked_up_in_the_written_index(spark, sf001, tmp_path):
    path = str(tmp_path / "index")
    rows = jobs.documentation_search_index(spark, sf001, out=path).collect()
    terms = sorted({r.term for r in rows})
    word, other = terms[len(terms) // 2], next(r.term for r in rows if r.part == "source")
    for words in ([word.upper()], [other, word], [other]):
        want: dict = {}
        for r in rows:
            if r.term in {w.lower() for w in words}:
                want.setdefault((r.db_id, r.object_id), []).append((r.term, r.n_hits))
        want = {k: sum(n for _, n in v) for k, v in want.items() if len({t for t, _ in v}) == len(set(words))}
        assert {(r.db_id, r.object_id): r.n_hits for r in search.look_up(spark, path, *words).collect()} == want
    plan = search.look_up(spark, path, word)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(term" in plan or "EqualTo(term" in plan

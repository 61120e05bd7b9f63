"""Hand-worked cases with small catalogs built here, odd rows included."""

from __future__ import annotations

import datetime

from dbatlas.operators import audits, lineage, listings, measure
from dbatlas.operators.descriptions import merged_descriptions

from .helpers import catalog, frame

T0 = datetime.datetime(2026, 1, 1)


def test_descriptions_main_first_and_diagram_dropped(spark):
    cat = catalog(
        spark,
        properties=[
            {"db_id": 1, "class": 1, "major_id": 7, "minor_id": 0, "name": "Owner", "value": "ops"},
            {"db_id": 1, "class": 1, "major_id": 7, "minor_id": 0, "name": "MS_Description", "value": "Orders"},
            {"db_id": 1, "class": 1, "major_id": 7, "minor_id": 0, "name": "MS_DiagramPane1", "value": "xx"},
            {"db_id": 1, "class": 1, "major_id": 8, "minor_id": 0, "name": "MS_DiagramPane1", "value": "only"},
            {"db_id": 1, "class": 1, "major_id": 9, "minor_id": 0, "name": "MS_Description", "value": None},
            {"db_id": 2, "class": 1, "major_id": 7, "minor_id": 0, "name": "MS_Description", "value": "  padded \n"},
        ],
    )
    got = {(r.db_id, r.major_id): r.description for r in merged_descriptions(cat.properties).collect()}
    assert got == {(1, 7): "Orders\nOwner: ops", (2, 7): "  padded \n"}


def _index(obj, idx, name, kind="NONCLUSTERED", xml=None):
    return {
        "db_id": 1, "object_id": obj, "index_id": idx, "name": name, "kind": kind, "xml_subtype": xml,
        "is_unique": False, "is_primary_key": False, "is_unique_constraint": False, "is_disabled": False,
        "is_hypothetical": False, "fill_factor": 0, "is_padded": False, "ignore_dup_key": False,
        "allow_row_locks": True, "allow_page_locks": True,
    }


def _ic(obj, idx, col, ordinal, included=False):
    return {"db_id": 1, "object_id": obj, "index_id": idx, "column_id": col, "key_ordinal": ordinal,
            "is_included": included, "is_descending": False}


def _table(obj, name, schema="dbo"):
    return {"db_id": 1, "object_id": obj, "schema_id": 1, "schema_name": schema, "name": name, "type": "U",
            "type_desc": "USER_TABLE", "parent_id": 0, "created_at": T0, "modified_at": T0, "is_ms_shipped": False}


def test_duplicate_index_cases(spark):
    # Each table holds one case; a=1, b=2, c=3, d=4.
    idx, cols = [], []

    def case(obj, *indexes):
        for i, spec in enumerate(indexes, start=2):
            idx.append(_index(obj, i, f"ix{obj}_{i}", xml=spec.get("xml")))
            for pos, c in enumerate(spec["keys"], start=1):
                cols.append(_ic(obj, i, c, pos))
            for c in spec.get("inc", []):
                cols.append(_ic(obj, i, c, 0, True))

    case(10, {"keys": [1, 2]}, {"keys": [1, 2]})            # both
    case(11, {"keys": [1]}, {"keys": [1, 2]})               # only (a)
    case(12, {"keys": [1, 2]}, {"keys": [2, 1]})            # neither
    case(13, {"keys": [1, 2, 3]}, {"keys": [1, 3, 2]})      # both
    case(14, {"keys": [1, 2]}, {"keys": [1, 3]}, {"keys": [4, 2]})  # only (a,b)
    case(15, {"keys": [1, 2]}, {"keys": [1], "inc": [2]})   # both
    case(16, {"keys": [1], "xml": "PATH"}, {"keys": [1], "xml": "VALUE"})  # neither
    objects = [_table(o, f"t{o}") for o in range(10, 17)]
    cat = catalog(spark, objects=objects, indexes=idx, index_columns=cols)
    got = sorted((r.object_id, r.index_id) for r in audits.duplicate_indexes(cat).collect())
    assert got == [(10, 2), (10, 3), (11, 2), (13, 2), (13, 3), (14, 2), (15, 2), (15, 3)]


def test_range_partitions_sides_and_nulls(spark):
    df = spark.createDataFrame([(None,), (10,), (15,), (20,)], "v int")
    got = {(r.side, r.partition_no): r.n_rows for r in measure.measure_range_partitions(df, "v", [10, 20]).collect()}
    assert [got[("LEFT", i)] for i in (1, 2, 3)] == [2, 2, 0]
    assert [got[("RIGHT", i)] for i in (1, 2, 3)] == [1, 2, 1]


def test_primary_key_violations_count_every_row(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    c = measure.Constraint("pk", "PK", "t", ("k",))
    row = measure.constraint_violations(c, {"t": df}).collect()[0]
    assert (row.n_checked, row.n_violations) == (4, 3)


def test_foreign_key_and_check(spark):
    child = spark.createDataFrame([(1, 0.5), (2, 1.5), (None, None), (3, -0.1)], "p int, d double")
    parent = spark.createDataFrame([(1,), (3,)], "id int")
    fk = measure.Constraint("fk", "FK", "c", ("p",), "p", ("id",))
    ck = measure.Constraint("ck", "CHECK", "c", condition="d BETWEEN 0 AND 1")
    out = {r.name: r.n_violations for r in measure.check_declared_constraints([fk, ck], {"c": child, "p": parent}).collect()}
    assert out == {"fk": 1, "ck": 2}


def test_function_name_search_is_literal(spark):
    objs = [
        {"db_id": 1, "object_id": 1, "schema_name": "dbo", "name": "fn_1", "type": "FN", "type_desc": "SQL_SCALAR_FUNCTION", "parent_id": 0, "created_at": T0, "modified_at": T0},
        {"db_id": 1, "object_id": 2, "schema_name": "dbo", "name": "p2", "type": "P", "type_desc": "SQL_STORED_PROCEDURE", "parent_id": 0, "created_at": T0, "modified_at": T0},
        {"db_id": 1, "object_id": 3, "schema_name": "dbo", "name": "p3", "type": "P", "type_desc": "SQL_STORED_PROCEDURE", "parent_id": 0, "created_at": T0, "modified_at": T0},
        {"db_id": 1, "object_id": 4, "schema_name": "dbo", "name": "p4", "type": "P", "type_desc": "SQL_STORED_PROCEDURE", "parent_id": 0, "created_at": T0, "modified_at": T0},
        {"db_id": 1, "object_id": 5, "schema_name": "dbo", "name": "fn x", "type": "FN", "type_desc": "SQL_SCALAR_FUNCTION", "parent_id": 0, "created_at": T0, "modified_at": T0},
        {"db_id": 1, "object_id": 6, "schema_name": "dbo", "name": "p6", "type": "P", "type_desc": "SQL_STORED_PROCEDURE", "parent_id": 0, "created_at": T0, "modified_at": T0},
        {"db_id": 1, "object_id": 7, "schema_name": "dbo", "name": "<>", "type": "FN", "type_desc": "SQL_SCALAR_FUNCTION", "parent_id": 0, "created_at": T0, "modified_at": T0},
        {"db_id": 2, "object_id": 2, "schema_name": "dbo", "name": "p2", "type": "P", "type_desc": "SQL_STORED_PROCEDURE", "parent_id": 0, "created_at": T0, "modified_at": T0},
    ]
    mods = [
        {"db_id": 1, "object_id": 2, "definition": "select FN_1(3)"},
        {"db_id": 1, "object_id": 3, "definition": "-- fn_12 in a comment where x <> y"},
        {"db_id": 1, "object_id": 4, "definition": "select fnx1"},
        {"db_id": 1, "object_id": 6, "definition": "exec [FN X] and fn_1"},
        {"db_id": 1, "object_id": 1, "definition": "fn_1 calls itself"},
        {"db_id": 2, "object_id": 2, "definition": "select fn_1, fn x, a <> b"},
    ]
    deps = [{"db_id": 1, "object_id": 6, "referenced_id": 1, "column_id": 0, "referenced_name": "fn_1"}]
    cat = catalog(spark, objects=objs, modules=mods, dependencies=deps)
    got = sorted((r.function_id, r.other_id) for r in lineage.function_text_references(cat).collect())
    # Another database's module mentions the same names but is never matched.
    assert got == [(1, 2), (1, 3), (5, 6), (7, 3)]


def test_module_search_counts_non_overlapping(spark):
    mods = [
        {"db_id": 1, "object_id": 1, "definition": "GETDATE() + getdate()"},
        {"db_id": 1, "object_id": 2, "definition": "aaaa"},
        {"db_id": 1, "object_id": 3, "definition": None},
    ]
    cat = catalog(spark, modules=mods)
    got = {r.object_id: (r.n_hits, r.first_position) for r in lineage.module_text_search(cat, "getdate").collect()}
    assert got == {1: (2, 1)}
    got = {r.object_id: r.n_hits for r in lineage.module_text_search(cat, "aa").collect()}
    assert got == {2: 2}


def test_source_text_escaping(spark):
    objs = [{"db_id": 1, "object_id": 1, "name": "v", "type": "V", "type_desc": "VIEW", "parent_id": 0, "created_at": T0, "modified_at": T0}]
    mods = [{"db_id": 1, "object_id": 1, "definition": "a<b&c\r\n\tx 'y' \"z\"\n"}]
    cat = catalog(spark, objects=objs, modules=mods)
    html = lineage.render_source_text(cat).collect()[0].html
    assert html == "a&lt;b&amp;c<br>&nbsp;&nbsp;&nbsp;&nbsp;x&nbsp;&#39;y&#39;&nbsp;&quot;z&quot;<br>"


def test_index_column_list(spark):
    cols = [
        {"db_id": 1, "object_id": 1, "column_id": 1, "name": "a", "max_length": 4},
        {"db_id": 1, "object_id": 1, "column_id": 2, "name": "b", "max_length": 8},
        {"db_id": 1, "object_id": 1, "column_id": 3, "name": "c", "max_length": 20},
    ]
    idx = [_index(1, 2, "ix")]
    ic = [_ic(1, 2, 2, 1), _ic(1, 2, 1, 2), _ic(1, 2, 3, 0, True)]
    cat = catalog(spark, objects=[_table(1, "t")], columns=cols, indexes=idx, index_columns=ic)
    r = listings.index_detail(cat).collect()[0]
    assert (r.columns, r.width_bytes, r.n_key, r.n_included) == ("b(8), a(4), c(I-20)", 32, 2, 1)


def test_foreign_keys_to_one_table_each_read_their_own_columns(spark):
    objs = [_table(1, "orders", "s"), _table(2, "addr", "s")] + [
        {"db_id": 1, "object_id": o, "schema_name": "s", "name": n, "type": "F", "type_desc": "FOREIGN_KEY_CONSTRAINT",
         "parent_id": 1, "created_at": T0, "modified_at": T0}
        for o, n in ((3, "fk_bill"), (4, "fk_ship"))
    ]
    cols = [
        {"db_id": 1, "object_id": 1, "column_id": 1, "name": "bill", "max_length": 4},
        {"db_id": 1, "object_id": 1, "column_id": 2, "name": "ship", "max_length": 4},
        {"db_id": 1, "object_id": 2, "column_id": 1, "name": "id", "max_length": 4},
    ]
    fk = [
        {"db_id": 1, "constraint_id": 3, "position": 1, "object_id": 1, "column_id": 1, "referenced_id": 2, "referenced_column_id": 1},
        {"db_id": 1, "constraint_id": 4, "position": 1, "object_id": 1, "column_id": 2, "referenced_id": 2, "referenced_column_id": 1},
    ]
    cat = catalog(spark, objects=objs, columns=cols, fk_columns=fk)
    got = {r.name: r.text for r in listings.constraint_detail(cat).collect()}
    assert got == {"fk_bill": "bill -> s.addr(id)", "fk_ship": "ship -> s.addr(id)"}


def test_parameters_and_schema_collections(spark):
    params = [
        {"db_id": 1, "object_id": 5, "parameter_id": 0, "name": "", "type_name": "int", "max_length": 4, "is_output": True},
        {"db_id": 1, "object_id": 5, "parameter_id": 1, "name": "@x", "type_name": "nvarchar", "max_length": -1, "is_output": False},
    ]
    colls = [
        {"db_id": 1, "schema_id": 4, "schema_name": "sys", "name": "sys", "created_at": T0, "modified_at": T0},
        {"db_id": 1, "schema_id": 1, "schema_name": "dbo", "name": "B", "created_at": T0, "modified_at": T0},
        {"db_id": 1, "schema_id": 1, "schema_name": "dbo", "name": "a", "created_at": T0, "modified_at": T0},
    ]
    cat = catalog(spark).replace(parameters=frame(spark, "cat_parameters", params),
                                 schema_collections=frame(spark, "cat_schema_collections", colls))
    got = sorted((r.parameter_id, r.name, r.max_bytes) for r in listings.parameter_list(cat).collect())
    assert got == [(0, "N/A", "4"), (1, "@x", "MAX")]
    assert [(r.seq, r.name) for r in listings.schema_collection_list(cat).orderBy("seq").collect()] == [(1, "a"), (2, "B")]

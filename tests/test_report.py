"""Report documents: escaping, links and anchors, order, failed sections, files."""

from __future__ import annotations

import datetime
import os
import re
import tempfile
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from dbatlas import jobs
from dbatlas.plans import details, report
from dbatlas.session import checkpoint_root
from dbatlas.sources.snapshot import Catalog

from .conftest import assert_same_rows, duck
from .helpers import catalog

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def _objects():
    # Made-up objects; names carry markup and quotes on purpose.
    rows = []
    for db in (1, 2):
        rows += [
            {"db_id": db, "object_id": 10, "schema_id": 1, "schema_name": "dbo", "name": "<script>&t'1\"", "type": "U",
             "type_desc": "USER_TABLE", "parent_id": 0, "created_at": T0, "modified_at": T0},
            {"db_id": db, "object_id": 11, "schema_id": 1, "schema_name": "dbo", "name": "trg", "type": "TR",
             "type_desc": "SQL_TRIGGER", "parent_id": 10, "created_at": T0, "modified_at": T0, "parent_class": 1,
             "trigger_events": "INSERT", "is_disabled": False, "is_instead_of": False},
            {"db_id": db, "object_id": 12, "schema_id": 1, "schema_name": "dbo", "name": "v", "type": "V",
             "type_desc": "VIEW", "parent_id": 0, "created_at": T0, "modified_at": T0},
        ]
    return rows


def _catalog(spark):
    return catalog(
        spark,
        databases=[{"db_id": 1, "name": "A&B", "host_name": "h", "state": "ONLINE", "recovery_model": "FULL", "captured_at": T0,
                    "compat_level": 150, "host_level": 150, "page_verify": "CHECKSUM"},
                   {"db_id": 2, "name": "two", "host_name": "h", "state": "ONLINE", "recovery_model": "SIMPLE", "captured_at": T0,
                    "compat_level": 110, "host_level": 150, "page_verify": "NONE"}],
        objects=_objects(),
        columns=[{"db_id": d, "object_id": 10, "column_id": 1, "name": "c<1>", "type_name": "int", "base_type_name": "int",
                  "is_user_type": False, "max_length": 4, "precision": 10, "scale": 0, "is_nullable": True,
                  "is_identity": False, "is_computed": False, "default_id": 0} for d in (1, 2)],
        modules=[{"db_id": d, "object_id": 12, "definition": "select 1 < 2 & 3\r\n\tfrom x"} for d in (1, 2)],
        properties=[{"db_id": 1, "class": 0, "major_id": 0, "minor_id": 0, "name": "MS_Description", "value": "<b>db</b>"}],
    )


class _Collector(HTMLParser):
    """Anchors, links, and what the objects' sections hold."""

    CLOSED = ("table", "tr", "td", "th", "div", "p", "h1", "h2", "h4", "a", "details", "summary", "body", "html")

    def __init__(self):
        super().__init__()
        self.ids, self.hrefs, self.stack, self.errors = [], [], [], []
        self.section, self.parts = None, {}

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if "id" in a:
            self.ids.append(a["id"])
        if a.get("class") == "object":
            self.section = a["id"]
            assert self.section not in self.parts, "a section in two places"
            self.parts[self.section] = []
        if tag == "a":
            self.hrefs.append(a.get("href", ""))
        if tag in self.CLOSED:
            self.stack.append(tag)

    def handle_data(self, data):
        if self.section and self.stack[-1:] in (["h4"], ["summary"]):
            self.parts[self.section].append(data)

    def handle_endtag(self, tag):
        if tag in self.CLOSED:
            if not self.stack or self.stack[-1] != tag:
                self.errors.append(tag)
            else:
                self.stack.pop()


def _read(file: str) -> str:
    return open(file.removeprefix("file:"), encoding="utf-8").read()


def _parsed(text: str) -> _Collector:
    p = _Collector()
    p.feed(text)
    assert not p.errors and not p.stack
    assert len(p.ids) == len(set(p.ids))
    assert {h[1:] for h in p.hrefs} <= set(p.ids), "a link without a target"
    return p


def test_documents_are_escaped_linked_and_ordered(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "docs")
    files = {r.db_id: r for r in report.write_report_files(report.assemble_report(_catalog(spark)), out).collect()}
    assert sorted(files) == [1, 2]
    for r in files.values():
        text = _read(r.file)
        assert text.count("\n") == r.n_lines
        assert "<script>" not in text and "&lt;script&gt;&amp;t&#39;1&quot;" in text
        p = _parsed(text)
        assert "#oid10" in p.hrefs and "#tables" in p.hrefs
        # Each object's details stand in its own section, tables first.
        assert list(p.parts) == ["oid10", "oid12", "oid11"]
        assert p.parts["oid10"] == ["Columns", "Dependent objects"] and p.parts["oid12"] == ["Source text"]
        headings = re.findall(r'<h2 id="([a-z_]+)">', text)
        assert headings.index("options") < headings.index("tables") < headings.index("views")
        assert text.startswith("<html>") and text.rstrip().endswith("</html>")
    one = _read(files[1].file)
    assert "<h1>A&amp;B (id 1)</h1>" in one and "&lt;b&gt;db&lt;/b&gt;" in one
    assert '<tr class="warning"><td>page_verify' in _read(files[2].file) and '<tr class="warning"><td>page_verify' not in one


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_object_documentation_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.object_documentation(spark, folder), duck(folder), details.OBJECT_DOCUMENTATION_SQL)


def test_markup_is_kept_once_beside_the_documents(spark, tmp_path):
    shared = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    report.object_documentation(_catalog(spark), str(tmp_path))
    left = sorted(name.rsplit("-", 1)[0] for name in set(os.listdir(shared)) - before)
    assert left == ["descriptions", "items", "written"]


def test_runs_write_only_their_databases_without_dead_links(spark, sf001, tmp_path):
    names = [r.name for r in spark.read.parquet(f"{sf001}/cat_databases.parquet").orderBy("db_id").limit(6).collect()]
    first, rest, out = names[:1], names[1:], str(tmp_path)
    before = {r.db_id for r in jobs.full_documentation_run(spark, sf001, databases=first, out=out).collect()}
    runs = [
        jobs.documentation_with_function_search(spark, sf001, databases=rest, out=out).collect(),
        jobs.names_only_documentation_run(spark, sf001, databases=rest, out=out).collect(),
    ]
    for n, rows in enumerate(runs):
        assert rows and not before & {r.db_id for r in rows}
        if n:  # the files on disk are those of the last run
            for r in rows:
                assert not _parsed(_read(r.file)).parts
    searched = jobs.documentation_with_function_search(spark, sf001, databases=names, out=out).collect()
    parts = [p for r in searched for p in _parsed(_read(r.file)).parts.values()]
    assert any("Modules that mention it" in p for p in parts)
    assert not [f for r in searched for f in os.listdir(os.path.dirname(r.file.removeprefix("file:"))) if f.startswith(".report")]


def test_one_huge_database_is_sorted_by_many_tasks(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("case when id % 50 = 0 then id % 7 else 9 end db_id", "5 section_no", "lpad(id, 9, '0') place", "concat('line ', id) html")
    files = report.write_report_files(rows.repartition(8), str(tmp_path)).collect()
    assert sum(r.n_lines for r in files) == 200_000
    lines = [int(x.split()[1]) for x in _read(next(r.file for r in files if r.db_id == 9)).splitlines()]
    assert len(lines) > 190_000 and lines == sorted(lines)


def test_failed_section_is_listed_and_others_remain(spark):
    full = _catalog(spark)
    broken = full.replace(backups=full.backups.drop("finished_at"))
    rows = report.assemble_report(broken, names_only=True).collect()
    errors = [r.html for r in rows if r.section_no == 1]
    assert len(errors) == 2 and all("Last backup by kind" in e for e in errors)
    assert any('<h2 id="tables">' in r.html for r in rows)


def test_names_only_leaves_out_detail(spark):
    rows = report.assemble_report(_catalog(spark), names_only=True).collect()
    text = "\n".join(r.html for r in rows)
    assert '<h2 id="tables">' in text and '<h2 id="columns">' not in text and 'class="card"' not in text


def test_cards_link_triggers_to_parent(spark):
    cards = report.object_cards(_catalog(spark)).collect()
    parent = [c for c in cards if c.field == "parent"]
    assert {(c.db_id, c.object_id, c.value, c.link) for c in parent} == {
        (1, 11, "<script>&t'1\"", "oid10"), (2, 11, "<script>&t'1\"", "oid10")
    }


def test_catalog_relations_are_replaceable():
    assert "backups" in Catalog.ATTRIBUTES

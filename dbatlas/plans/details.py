"""The detail part of a database's document: one section per table, view, routine,
trigger and alias type, with everything known about it in one place.

Eleven kinds of detail, each the result of an operator of its own, become items
with the same columns. An item belongs to a section (``anchor``) and a part of
it, so one sort brings together what the operators found apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbatlas.functions.ordering import number_within
from dbatlas.functions.text import html_escape
from dbatlas.operators import lineage, listings
from dbatlas.operators.descriptions import merged_descriptions, with_description
from dbatlas.plans.render import LAST, NULL_MARK, link_column, linked, record, sort_text
from dbatlas.session import discard, side_by_side, stored
from dbatlas.sources.snapshot import Catalog

CARD_TYPES = ["U", "V", "P", "FN", "TF", "TR"]
TYPE_ANCHOR = "UDDT"
ITEM_COLUMNS = ["db_id", "anchor", "part_no", "part", "item_no", "item"]
ITEM_ORDER = ["_a", "_b"]
# The list that each kind of object is on, to go back to.
LISTS = {"U": "tables", "V": "views", "P": "routines", "FN": "routines", "TF": "routines", "TR": "triggers"}


def anchor_of(id_column: str) -> Column:
    return F.concat(F.lit("oid"), F.col(id_column).cast("string"))


def type_anchor(name: str) -> Column:
    return F.concat(F.lit(TYPE_ANCHOR), F.col(name))


def object_sections(cat: Catalog) -> DataFrame:
    """(db_id, object_id, anchor, name, place, list) of every object that has a section."""
    objects = cat.objects.filter(F.col("type").isin(*CARD_TYPES))
    objects = objects.withColumns({"_rank": listings.type_rank(), "_lower": F.lower("name")})
    kind = F.create_map(*[F.lit(x) for pair in LISTS.items() for x in pair])[F.col("type")]
    place = sort_text(objects, ["_rank", "_lower", "name", "object_id"])
    return objects.select("db_id", "object_id", anchor_of("object_id").alias("anchor"), "name", place.alias("place"), kind.alias("list"))


def card_facts(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """(db_id, object_id, name, facts) of each table, view, routine and trigger."""
    d = descriptions if descriptions is not None else merged_descriptions(cat.properties)
    o = with_description(cat.objects.filter(F.col("type").isin(*CARD_TYPES)), d, 1, "object_id")
    parents = cat.objects.select("db_id", F.col("object_id").alias("parent_id"), F.col("name").alias("_parent"), F.col("type").isin(*CARD_TYPES).alias("_linked"))
    o = o.join(parents, ["db_id", "parent_id"], "left")
    parent = F.when(F.col("type") == "TR", F.col("_parent"))
    facts = {
        "id": F.col("object_id"), "type": F.col("type_desc"), "schema": F.col("schema_name"), "name": F.col("name"),
        "created": F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"), "modified": F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss"),
        "description": F.col("description"), "parent": parent,
    }
    structs = [
        F.struct(
            F.lit(i).alias("field_no"), F.lit(name).alias("field"), value.cast("string").alias("value"),
            (F.when(parent.isNotNull() & F.col("_linked"), anchor_of("parent_id")) if name == "parent" else F.lit(None).cast("string")).alias("link"),
        )
        for i, (name, value) in enumerate(facts.items(), start=1)
    ]
    shown = F.filter(F.array(*structs), lambda f: (f["field"] != "parent") | f["value"].isNotNull())
    return o.select("db_id", "object_id", "name", shown.alias("facts"))


def object_cards(cat: Catalog, descriptions: DataFrame | None = None) -> DataFrame:
    """Heading facts of each table, view, routine and trigger, one row per fact.

    Columns: db_id, anchor, object_id, field_no, field, value, link. Triggers
    carry a ``parent`` fact linking to their table's anchor.
    """
    return card_facts(cat, descriptions).select("db_id", anchor_of("object_id").alias("anchor"), "object_id", F.inline("facts"))


def facts_html(facts: Column) -> Column:
    """Facts as table rows, one each."""

    def row(f: Column) -> Column:
        value = F.coalesce(html_escape(f["value"]), F.lit(NULL_MARK))
        value = F.when(f["link"].isNotNull(), F.concat(F.lit('<a href="#'), f["link"], F.lit('">'), value, F.lit("</a>"))).otherwise(value)
        return F.concat(F.lit("<tr><th>"), f["field"], F.lit("</th><td>"), value, F.lit("</td></tr>"))

    return F.array_join(F.transform(facts, row), "")


@dataclass(frozen=True)
class Part:
    """One kind of detail: ``rows`` gives its items, owned by the object ``owner``
    (or by the alias type of that name), sorted by ``order`` and named by ``item``."""

    no: int
    name: str
    rows: Callable[[Catalog, DataFrame], DataFrame]
    owner: str
    order: Sequence[str]
    item: str
    columns: Sequence[str]
    links: Sequence[tuple[str, str]] = ()


def typed_columns(cat: Catalog, d: DataFrame) -> DataFrame:
    """The data dictionary, each alias type leading to its section."""
    alias = cat.columns.filter("is_user_type").select("db_id", "object_id", "column_id", type_anchor("type_name").alias(link_column("type")))
    return listings.column_dictionary(cat, d).join(alias, ["db_id", "object_id", "column_id"], "left")


PARTS = [
    Part(2, "parameters", lambda cat, d: listings.parameter_list(cat), "object_id", ["parameter_id"], "name", ["parameter_id", "name", "type", "max_bytes", "is_output"]),
    Part(3, "columns", typed_columns, "object_id", ["column_id"], "name",
         ["column_id", "name", "type", "length", "is_nullable", "is_identity", "collation", "is_computed", "expression", "is_persisted", "description"]),
    Part(4, "statistics", lambda cat, d: listings.statistics_list(cat), "object_id", ["stats_id"], "name", ["stats_id", "name", "columns", "auto_created", "auto_recompute", "updated_at", "filter"]),
    Part(5, "indexes", listings.index_detail, "object_id", ["index_id"], "name",
         ["index_id", "name", "kind", "is_unique", "is_primary_key", "is_disabled", "fill_factor", "filter", "width_bytes", "columns", "description"]),
    Part(6, "constraints", listings.constraint_detail, "parent_id", ["object_id"], "name", ["name", "kind", "text", "referenced_name", "description"], [("referenced_name", "referenced_id")]),
    Part(7, "dependents", lambda cat, d: lineage.object_dependents(cat), "object_id", ["seq"], "name", ["seq", "schema_name", "name", "kind", "via_fk"], [("name", "other_id")]),
    Part(8, "mentions", lambda cat, d: lineage.function_text_references(cat), "function_id", ["other_id"], "name", ["schema_name", "name", "kind"], [("name", "other_id")]),
    Part(9, "dependencies", lambda cat, d: lineage.object_dependencies(cat), "object_id", ["seq"], "name", ["seq", "schema_name", "name", "kind", "via_fk"], [("name", "other_id")]),
    Part(11, "usage", listings.type_usage, "type_name", ["object_id", "column_id"], "column_name", ["schema_name", "object_name", "object_kind", "column_name", "is_nullable", "description"], [("object_name", "object_id")]),
]
TITLES = {
    2: "Parameters", 3: "Columns", 4: "Statistics", 5: "Indexes", 6: "Constraints", 7: "Dependent objects",
    8: "Modules that mention it", 9: "Objects it depends on", 10: "Source text", 11: "Columns of this type",
}


def items(cat: Catalog, descriptions: DataFrame | None = None, mentions: bool = True) -> DataFrame:
    """Every item of every section, stored: db_id, anchor, part_no, part, item and its
    ``html``, the section's ``place`` and ``list``, and the item's order in its part
    (the columns of ``ITEM_ORDER``).

    Snapshots without the optional relation of parameters have none of these.
    """
    d = descriptions if descriptions is not None else merged_descriptions(cat.properties)
    spark = cat.objects.sparkSession
    sections = stored(object_sections(cat), "sections")

    def keyed(df: DataFrame, no: int, name: str, anchor: Column, order: Sequence[str], item: str, html: Column) -> DataFrame:
        keys = [F.col(c).cast("bigint") for c in order] + [F.lit(0).cast("bigint")]
        return df.select("db_id", anchor.alias("anchor"), F.lit(no).alias("part_no"), F.lit(name).alias("part"), keys[0].alias("_a"), keys[1].alias("_b"), F.col(item).alias("item"), html.alias("html"))

    def cards() -> DataFrame:
        return keyed(card_facts(cat, d), 1, "card", anchor_of("object_id"), ["object_id"], "name", facts_html(F.col("facts")))

    def sources() -> DataFrame:
        texts = lineage.render_source_text(cat).join(sections.select("db_id", "object_id", "name"), ["db_id", "object_id"])
        return keyed(texts, 10, "source", anchor_of("object_id"), ["object_id"], "name", F.concat(F.lit('<div class="source">'), F.col("html"), F.lit("</div>")))

    def rows_of(part: Part) -> DataFrame:
        rows = linked(part.rows(cat, d), dict(part.links), sections)
        anchor = type_anchor(part.owner) if part.owner == "type_name" else anchor_of(part.owner)
        return keyed(rows, part.no, part.name, anchor, part.order, part.item, record(rows, part.columns))

    left_out = [*(["parameters"] if cat.optional("parameters") is None else []), *([] if mentions else ["mentions"])]
    builds = [cards, sources, *[partial(rows_of, part) for part in PARTS if part.name not in left_out]]
    # Every kind is computed once, into files of its own, while others are too.
    built = side_by_side(spark, [lambda build=build: stored(build(), "part") for build in builds])
    types = listings.user_type_list(cat)
    fact = lambda c: F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"), F.lit(None).cast("string").alias("link"))
    type_html = facts_html(F.array(*[fact(c) for c in ("name", "base_type", "length", "precision", "scale")]))
    found = [*built, keyed(types, 1, "card", type_anchor("name"), ["seq"], "name", type_html)]

    of_types = types.select("db_id", type_anchor("name").alias("anchor"), F.concat(F.lit(LAST), F.lpad(F.col("seq").cast("string"), 10, "0")).alias("place"), F.lit("types").alias("list"))
    homes = sections.select("db_id", "anchor", "place", "list").unionByName(of_types)
    together = stored(reduce(DataFrame.unionByName, found).join(homes, ["db_id", "anchor"]), "items")
    discard(*built, sections)
    return together


def numbered(found: DataFrame) -> DataFrame:
    """The columns of ``ITEM_COLUMNS``: the stored ``found`` items, numbered within their part."""
    keys = found.select("db_id", "anchor", "part_no", "part", "item", *ITEM_ORDER)
    return number_within(keys, ["db_id", "anchor", "part_no"], [*ITEM_ORDER, "item"], name="item_no").select(*ITEM_COLUMNS)


def render_details(found: DataFrame, section_no: int, lists: Sequence[str] = ()) -> DataFrame:
    """Report rows of the stored ``found`` items: sections by kind and name, each with
    its parts in order. ``lists`` are the lists in the document that a section can lead back to."""
    number = lambda c, digits: F.lpad(F.col(c).cast("string"), digits, "0")
    rows = found.select("db_id", F.concat_ws("\0", "place", number("part_no", 2), sort_text(found, [*ITEM_ORDER, "item"])).alias("place"), "html")
    opened = F.concat(F.lit('<div class="object" id="'), html_escape("anchor"), F.lit('">'))
    back = F.when(F.col("list").isin(*lists), F.concat(F.lit('<a href="#'), F.col("list"), F.lit('">Back to the list</a>'))).otherwise("")
    heads = F.lit(None).cast("string")
    for part in PARTS:
        head = f"<h4>{TITLES[part.no]}</h4><table><tr>" + "".join(f"<th>{c}</th>" for c in part.columns) + "</tr>"
        heads = F.when(F.col("part_no") == part.no, F.lit(head)).otherwise(heads)
    heads = F.when(F.col("part_no") == 1, F.concat(opened, back, F.lit('<table class="card">'))).when(F.col("part_no") == 10, F.lit(f"<details><summary>{TITLES[10]}</summary>")).otherwise(heads)
    feet = F.when(F.col("part_no") == 10, F.lit("</details>")).otherwise("</table>")
    parts = found.select("db_id", "anchor", "place", "list", "part_no").distinct()
    at = lambda end: F.concat_ws("\0", "place", number("part_no", 2), F.lit(end))
    close = F.when(F.col("part_no") == 1, F.struct(F.concat_ws("\0", "place", F.lit(LAST)).alias("place"), F.lit("</div>").alias("html")))
    tags = F.array_compact(F.array(F.struct(at("").alias("place"), heads.alias("html")), F.struct(at(LAST).alias("place"), feet.alias("html")), close))
    return rows.unionByName(parts.select("db_id", F.inline(tags))).select("db_id", F.lit(section_no).alias("section_no"), "place", "html")


# Reference SQL (DuckDB dialect) stating the items of all sections.
OBJECT_DOCUMENTATION_SQL = f"""
WITH o AS (SELECT * FROM cat_objects WHERE type IN ('U', 'V', 'P', 'FN', 'TF', 'TR')),
t AS ({listings.USER_TYPE_LIST_SQL}),
x AS (
  SELECT db_id, 'oid' || object_id AS anchor, 1 AS part_no, 'card' AS part, 0 AS a, 0 AS b, name AS item FROM o
  UNION ALL SELECT db_id, 'UDDT' || name, 1, 'card', 0, 0, name FROM t
  UNION ALL SELECT db_id, 'oid' || object_id, 2, 'parameters', parameter_id, 0, CASE name WHEN '' THEN 'N/A' ELSE name END FROM cat_parameters
  UNION ALL SELECT db_id, 'oid' || object_id, 3, 'columns', column_id, 0, name FROM ({listings.COLUMN_DICTIONARY_SQL})
  UNION ALL SELECT db_id, 'oid' || object_id, 4, 'statistics', stats_id, 0, name FROM cat_stats
  UNION ALL SELECT db_id, 'oid' || object_id, 5, 'indexes', index_id, 0, name FROM ({listings.INDEX_DETAIL_SQL})
  UNION ALL SELECT db_id, 'oid' || parent_id, 6, 'constraints', object_id, 0, name FROM cat_objects WHERE type IN ('PK', 'UQ', 'F', 'C', 'D')
  UNION ALL SELECT db_id, 'oid' || object_id, 7, 'dependents', seq, 0, name FROM ({lineage.OBJECT_DEPENDENTS_SQL})
  UNION ALL SELECT db_id, 'oid' || function_id, 8, 'mentions', other_id, 0, name FROM ({lineage.FUNCTION_TEXT_REFERENCES_SQL})
  UNION ALL SELECT db_id, 'oid' || object_id, 9, 'dependencies', seq, 0, name FROM ({lineage.OBJECT_DEPENDENCIES_SQL})
  UNION ALL SELECT db_id, 'oid' || object_id, 10, 'source', 0, 0, name FROM o SEMI JOIN ({lineage.RENDER_SOURCE_TEXT_SQL}) s USING (db_id, object_id)
  UNION ALL SELECT db_id, 'UDDT' || type_name, 11, 'usage', object_id, column_id, column_name FROM ({listings.TYPE_USAGE_SQL}))
SELECT db_id, anchor, part_no, part, CAST(row_number() OVER (PARTITION BY db_id, anchor, part_no ORDER BY a, b) AS INT) AS item_no, item
FROM x SEMI JOIN (SELECT db_id, 'oid' || object_id AS anchor FROM o UNION ALL SELECT db_id, 'UDDT' || name FROM t) USING (db_id, anchor)
"""

"""Small hand-built catalogs for tests."""

from __future__ import annotations

from dbatlas.sources.snapshot import OPTIONAL_RELATION_SCHEMAS, RELATION_SCHEMAS, Catalog


def frame(spark, relation: str, rows: list[dict]):
    """A relation from dicts; fields not given are null."""
    schema = RELATION_SCHEMAS.get(relation) or OPTIONAL_RELATION_SCHEMAS[relation]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def catalog(spark, **relations: list[dict]) -> Catalog:
    """A catalog whose every relation is given (empty when not listed)."""
    frames = {}
    for attribute in Catalog.ATTRIBUTES:
        frames[attribute] = frame(spark, Catalog.relation_of(attribute), relations.get(attribute, []))
    return Catalog(**frames)

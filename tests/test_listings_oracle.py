"""Listings and dictionary queries against their reference SQL, on two data sets."""

from __future__ import annotations

import pytest

from dbatlas import jobs
from dbatlas.operators import listings
from dbatlas.operators.descriptions import MERGED_DESCRIPTIONS_SQL

from .conftest import assert_same_rows, duck

CASES = {
    "merged_descriptions": MERGED_DESCRIPTIONS_SQL,
    "object_inventory": listings.OBJECT_INVENTORY_SQL,
    "table_summary": listings.TABLE_SUMMARY_SQL,
    "view_summary": listings.VIEW_SUMMARY_SQL,
    "routine_list": listings.ROUTINE_LIST_SQL,
    "trigger_list": listings.TRIGGER_LIST_SQL,
    "synonym_list": listings.SYNONYM_LIST_SQL,
    "user_type_list": listings.USER_TYPE_LIST_SQL,
    "schema_summary": listings.SCHEMA_SUMMARY_SQL,
    "column_dictionary": listings.COLUMN_DICTIONARY_SQL,
    "type_usage": listings.TYPE_USAGE_SQL,
    "index_detail": listings.INDEX_DETAIL_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_listing_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), CASES[name])


def test_object_census_matches_sql(spark, sf001):
    df = jobs.object_census(spark, sf001).drop("label")
    assert_same_rows(df, duck(sf001), listings.OBJECT_CENSUS_SQL)

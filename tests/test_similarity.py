"""Schema similarity against a brute-force comparison of every pair of tables."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

from dbatlas import jobs
from dbatlas.operators.similarity import SIMILAR_TABLE_SCHEMAS_SQL, candidate_pairs

from .conftest import assert_same_rows, duck


def test_similar_tables_match_all_pairs(spark, sf001):
    assert_same_rows(jobs.similar_table_schemas(spark, sf001), duck(sf001), SIMILAR_TABLE_SCHEMAS_SQL)


def test_similar_tables_odd(spark, odd):
    assert_same_rows(jobs.similar_table_schemas(spark, odd), duck(odd), SIMILAR_TABLE_SCHEMAS_SQL)


def test_only_nearly_equal_sets_are_compared(spark):
    # Made-up column names: all tables draw on the same 40, so each name is common.
    deal = random.Random(5)
    sets = {frozenset(deal.sample(range(40), deal.randint(9, 36))) for _ in range(300)}
    sets |= {frozenset(sorted(s)[1:]) for s in list(sets)[:50] if len(s) > 9}
    sets = dict(enumerate(sets))
    rows = [(str(i), [f"c{x:02}" for x in sorted(s)], len(s)) for i, s in sets.items()]
    found = {
        frozenset((int(r.set_a), int(r.set_b)))
        for r in candidate_pairs(spark.createDataFrame(rows, "set_id string, names array<string>, n int"), Fraction(9, 10)).collect()
    }
    pairs = list(combinations(sets, 2))
    wanted = {frozenset(p) for p in pairs if 10 * len(sets[p[0]] & sets[p[1]]) >= 9 * len(sets[p[0]] | sets[p[1]])}
    assert len(wanted) >= 40 and wanted <= found
    assert len(found) < len(pairs) / 20

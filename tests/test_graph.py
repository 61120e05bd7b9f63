"""Graph searches against plain breadth-first search and Tarjan's algorithm in Python."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from dbatlas import jobs
from dbatlas.operators import graph

from .conftest import duck
from .helpers import catalog

EDGES_SQL = """
SELECT DISTINCT db_id, src, dst FROM (
  SELECT d.db_id, d.object_id AS src, d.referenced_id AS dst FROM cat_dependencies d
  SEMI JOIN cat_objects a ON a.db_id = d.db_id AND a.object_id = d.object_id
  SEMI JOIN cat_objects b ON b.db_id = d.db_id AND b.object_id = d.referenced_id
  UNION ALL SELECT db_id, object_id, referenced_id FROM cat_fk_columns)
WHERE src <> dst
"""


def _adjacency(edges):
    adj = defaultdict(set)
    for db, s, d in edges:
        adj[(db, s)].add((db, d))
    return adj


def _bfs_all(adj, nodes):
    out = {}
    for start in nodes:
        seen = {start: 0}
        q = deque([start])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for v, dist in seen.items():
            if v != start:
                out[(start[0], start[1], v[1])] = dist
    return out


def _sccs(adj, nodes):
    index, low, on, stack, comps, counter = {}, {}, set(), [], [], [0]

    def visit(v):
        work = [(v, iter(adj.get(v, ())))]
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        while work:
            u, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(adj.get(w, ()))))
                    advanced = True
                    break
                if w in on:
                    low[u] = min(low[u], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[u])
            if low[u] == index[u]:
                comp = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    comp.append(w)
                    if w == u:
                        break
                comps.append(comp)

    for v in nodes:
        if v not in index:
            visit(v)
    return comps


@pytest.fixture(scope="module")
def sf001_graph(sf001):
    con = duck(sf001)
    edges = con.execute(EDGES_SQL).fetchall()
    objects = [tuple(r) for r in con.execute("SELECT db_id, object_id FROM cat_objects").fetchall()]
    return edges, objects


def test_transitive_dependents(spark, sf001, sf001_graph):
    edges, objects = sf001_graph
    reverse = _adjacency([(db, d, s) for db, s, d in edges])
    want = _bfs_all(reverse, {(db, d) for db, _, d in edges})
    got = {(r.db_id, r.object_id, r.other_id): r.depth for r in jobs.transitive_dependents(spark, sf001).collect()}
    assert got == want


def test_cycles_and_levels(spark, sf001, sf001_graph):
    edges, objects = sf001_graph
    adj = _adjacency(edges)
    nodes = sorted(set(objects) | {(db, s) for db, s, _ in edges} | {(db, d) for db, _, d in edges})
    comps = [c for c in _sccs(adj, nodes) if len(c) > 1]
    want = {v: (min(x[1] for x in c), len(c)) for c in comps for v in c}
    got = {(r.db_id, r.object_id): (r.component_id, r.component_size) for r in jobs.dependency_cycles(spark, sf001).collect()}
    assert got == want

    on_cycle = set(want)
    level = {}

    def lvl(v, path=()):
        if v in level:
            return level[v]
        if v in on_cycle:
            level[v] = None
            return None
        best = 0
        for w in adj.get(v, ()):
            x = lvl(w)
            if x is None:
                level[v] = None
                return None
            best = max(best, x + 1)
        level[v] = best
        return best

    import sys

    sys.setrecursionlimit(100000)
    want_levels = {v: lvl(v) for v in objects}
    got_levels = {(r.db_id, r.object_id): r.level for r in jobs.dependency_build_levels(spark, sf001).collect()}
    assert got_levels == want_levels


def test_role_nesting_with_cycle_and_unknown_names(spark):
    p = [
        {"db_id": 1, "principal_id": 1, "name": "u", "kind": "SQL_USER", "is_fixed_role": False, "member_of": ["A", "nosuch"]},
        {"db_id": 1, "principal_id": 2, "name": "a", "kind": "DATABASE_ROLE", "is_fixed_role": False, "member_of": ["b"]},
        {"db_id": 1, "principal_id": 3, "name": "b", "kind": "DATABASE_ROLE", "is_fixed_role": False, "member_of": ["a", "a"]},
        {"db_id": 2, "principal_id": 1, "name": "u", "kind": "SQL_USER", "is_fixed_role": False, "member_of": ["b"]},
    ]
    cat = catalog(spark, principals=p)
    got = sorted((r.db_id, r.principal_id, r.role_name, r.depth) for r in graph.effective_role_membership(cat).collect())
    assert got == [(1, 1, "a", 1), (1, 1, "b", 2), (1, 2, "b", 1), (1, 3, "a", 1)]


def test_levels_leave_only_the_edges_on_or_above_a_cycle(spark):
    # Made-up objects: 1 to 4 are a chain, 5 and 6 a cycle that 7 uses; 7 also uses the chain.
    rows = [(1, 2, 1), (1, 3, 2), (1, 3, 1), (1, 4, 3), (1, 5, 6), (1, 6, 5), (1, 7, 5), (1, 7, 4)]
    edges = spark.createDataFrame(rows, "db_id long, src long, dst long")
    nodes = spark.createDataFrame([(1, n) for n in range(1, 9)], "db_id long, object_id long")
    levels, left = graph._peel(edges, nodes)
    assert {r.object_id: r.level for r in levels.collect()} == {1: 0, 8: 0, 2: 1, 3: 2, 4: 3}
    assert {(r.src, r.dst) for r in left.collect()} == {(5, 6), (6, 5), (7, 5)}


def test_levels_and_cycles_take_no_step_for_each_level(spark, monkeypatch):
    # Made-up tables: either database is a chain of 300, which ends in a cycle of three in database 2.
    chain = [(db, n, n + 1) for db in (1, 2) for n in range(1, 300)] + [(2, 300, 298)]
    cat = catalog(
        spark,
        objects=[{"db_id": db, "object_id": n} for db in (1, 2) for n in range(1, 302)],
        fk_columns=[{"db_id": db, "object_id": s, "referenced_id": d} for db, s, d in chain],
    )
    written = []
    monkeypatch.setattr(graph, "_cut", lambda df: written.append(df) or df)
    levels = {(r.db_id, r.object_id): r.level for r in graph.dependency_build_levels(cat).collect()}
    assert levels == {(1, n): 300 - n for n in range(1, 301)} | {(2, n): None for n in range(1, 301)} | {(1, 301): 0, (2, 301): 0}
    cycles = {tuple(r) for r in graph.dependency_cycles(cat).collect()}
    assert cycles == {(2, n, 298, 3) for n in (298, 299, 300)}
    assert not written


def test_huge_databases_are_ordered_like_small_ones(spark):
    # Made-up objects: both databases hold a chain, a cycle of two below another of three, and a lone object.
    edges = [(1, 2), (2, 3), (4, 5), (5, 4), (6, 7), (7, 8), (8, 6), (8, 4), (9, 6), (9, 1)]
    cat = catalog(
        spark,
        objects=[{"db_id": db, "object_id": n} for db in (1, 2) for n in range(1, 11)],
        fk_columns=[{"db_id": db, "object_id": s, "referenced_id": d} for db in (1, 2) for s, d in edges + [(1, 3)] * (db == 2)],
    )
    want_levels = {1: 2, 2: 1, 3: 0, 10: 0} | dict.fromkeys(range(4, 10))
    want_cycles = {(4, 4, 2), (5, 4, 2), (6, 6, 3), (7, 6, 3), (8, 6, 3)}
    for most in (0, 10, 100):
        levels = {(r.db_id, r.object_id): r.level for r in graph.dependency_build_levels(cat, most).collect()}
        assert levels == {(db, n): level for db in (1, 2) for n, level in want_levels.items()}
        assert {tuple(r) for r in graph.dependency_cycles(cat, most).collect()} == {(db, *row) for db in (1, 2) for row in want_cycles}

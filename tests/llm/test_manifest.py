"""Merkle manifests against a plain recursive computation, odd rows included."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from dbatlas.llm import jobs, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more: int = 0) -> str:
    chars = None if row.n_chars is None else row.n_chars + more
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, chars, row.text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and, per leaf, the (left, right) siblings up to it."""
    paths, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for leaf_no, at in enumerate(places):
            other = level[at ^ 1] if at ^ 1 < len(level) else ""
            paths[leaf_no].append((other, "") if at % 2 else ("", other))
        places = [at // 2 for at in places]
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows) -> list[tuple]:
    out, tops, groups = [], [], {}
    for r in rows:
        groups.setdefault(r.lang, []).append(r)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    for lang in langs:
        groups[lang].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        tops.append(proofs([leaf(r) for r in groups[lang]]))
    root, upper = proofs([top for top, _ in tops])
    for (subroot, paths), above, lang in zip(tops, upper, langs, strict=True):
        for r, path in zip(groups[lang], paths, strict=True):
            tampered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0
            folded = start = leaf(r, int(tampered))
            for left, right in path + above:
                folded = digest(left, folded, right)
            assert (folded == root) == (start == leaf(r))
            proof = digest(*[a + b for a, b in path + above])
            out.append((r.doc_id, leaf(r), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_manifest_equals_recursion(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = jobs.merkle_manifest(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = sorted([tuple(r) for r in got.collect()], key=str)
    assert found == expected(rows)
    assert 0 < sum(not r[-1] for r in found) < len(found) / 4


def test_small_and_empty_trees(spark, tmp_path):
    # Made-up rows: one language alone, copies of a row, and columns named like the operator's own.
    rows = [(1, "a", "en", None, 1, "x"), (2, None, "zz", "s", None, None), (2, None, "zz", "s", None, None), (None, "", None, "", 0, "y")]
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    assert sorted([tuple(r) for r in jobs.merkle_manifest(spark, str(tmp_path / "some")).collect()], key=str) == expected(frame.collect())
    frame.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert jobs.merkle_manifest(spark, str(tmp_path / "none")).collect() == []


def test_every_size_up_to_several_tiers(spark):
    """Trees of 1 to 600 leaves, so blocks end at every place."""
    sizes = [1, 2, 3, 255, 256, 257, 511, 513, 600]
    frame = spark.createDataFrame([(n, i) for n in sizes for i in range(n)], "tree int, at int")
    node = manifest.leaf("tree", "at")
    got = manifest.manifest(frame, "tree", "at", node)
    roots = {n: proofs([digest(f"{len(str(n))}:{n}{len(str(i))}:{i}") for i in range(n)])[0] for n in sizes}
    rows = got.withColumn("folded", manifest.fold(got["leaf"], got["path"])).collect()
    assert len(rows) == sum(sizes)
    assert all(r.subroot == roots[r.by] and r.folded == r.root for r in rows)
    assert os.path.commonprefix([r.root for r in rows]) == rows[0].root

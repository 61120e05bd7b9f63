"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in halves, each with its own codebook; the pairs of codes form
a grid of cells. A vector is compared with the cells around its own, nearest
first, until all but a small share of links at the least cosine are reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.llm.common import stored
from dbatlas.llm.components import components

SAMPLE = 20_000  # vectors that the codebooks are fitted on
RECALL = 0.995  # share of links at the least cosine that the visited cells hold
BLOCK = 1024  # vectors compared at a time


def codebook(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """k-means centres of the rows of ``x``."""
    rng = np.random.default_rng(7)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(steps):
        near = squares(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0)


def borders(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Own centre of each row, and the squared distance to the border of each centre's region."""
    d = squares(x, centres)
    own = d.argmin(1)
    apart = np.sqrt(squares(centres, centres))[own]
    gap = (d - d.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
    gap[np.arange(len(x)), own] = 0
    return own, gap**2


def reach(x: np.ndarray, books: list[np.ndarray], cosine: float, recall: float) -> float:
    """How far to go through the grid: the quantile ``recall`` of the distance at
    which partners with just the least cosine, in random directions, are met."""
    rng = np.random.default_rng(11)
    x = np.repeat(x[:2000], 5, axis=0)
    noise = rng.normal(size=x.shape)
    noise -= (noise * x).sum(1)[:, None] * x
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    y = cosine * x + math.sqrt(1 - cosine**2) * noise
    h, far = x.shape[1] // 2, 0
    for a, b, book in ((x[:, :h], y[:, :h], books[0]), (x[:, h:], y[:, h:], books[1])):
        far = far + borders(a, book)[1][np.arange(len(a)), squares(b, book).argmin(1)]
    return float(np.quantile(far, recall)) + 1e-9


def unit(v: np.ndarray, length: int) -> np.ndarray:
    """Rows of length 1 in double precision, padded to an even number of columns."""
    v = v.astype(np.float64).reshape(-1, length)
    v = np.pad(v / np.abs(v).max(1)[:, None], ((0, 0), (0, length % 2)))
    return v / np.linalg.norm(v, axis=1)[:, None]


def forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what ``linked`` connects, no more than there are rows and columns."""
    edges, rows, columns = [], np.ones(len(left), bool), np.ones(len(right), bool)
    for first in np.flatnonzero(linked.any(1)).tolist():
        todo = [first] if rows[first] else []
        rows[first] = False
        while todo:
            i = todo.pop()
            for j in np.flatnonzero(linked[i] & columns).tolist():
                columns[j] = False
                edges.append((int(left[i]), int(right[j])))
                more = np.flatnonzero(linked[:, j] & rows)
                rows[more] = False
                edges += [(int(left[m]), int(right[j])) for m in more.tolist()]
                todo += more.tolist()
    return edges


def near_vectors(embeddings: DataFrame, cosine: float = 0.9, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors with a cosine of at least ``cosine``, in double precision, are
    linked; component_id is the smallest vec_id reachable, itself included.
    Null, empty and zero vectors, and those with null or non-finite components,
    link with nothing; vectors of different length never link. Equal vectors are
    compared once and counted together.
    """
    # Whole numbers and decimals become doubles; floats stay as they are until they are compared.
    kind = embeddings.schema["embedding"].dataType.elementType.simpleString()
    value = F.col("embedding").cast("array<float>" if kind == "float" else "array<double>")
    fit = F.coalesce(F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(embeddings.select("vec_id", F.when(fit, value).alias("v")), "vectors")
    same = stored(rows.filter("v is not null").groupBy("v").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")), "distinct")
    lengths = [r[0] for r in same.select(F.size("v")).distinct().collect()]
    found = [links_of_length(same.filter(F.size("v") == n), n, cosine, recall) for n in lengths]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = stored(links, "links")
    counts = links.filter("n > 0").groupBy("a").agg(F.sum("n").alias("others"))
    roots = components(links.filter("n = 0").select("a", "b"))
    groups = same.join(counts.withColumnRenamed("a", "first"), "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select("v", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "first").alias("component_id"))
    out = rows.join(groups, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def links_of_length(same: DataFrame, length: int, cosine: float, recall: float) -> DataFrame:
    """(a, b, n): with n > 0, vector a has n links in one block; with n = 0, an edge that connects a and b."""
    total = same.count()
    sample = same.select("v").orderBy(F.xxhash64("v")).limit(SAMPLE).toPandas()["v"]
    x = unit(np.array(sample.tolist(), np.float64), length)
    half = x.shape[1] // 2
    k = min(1024, max(1, round(math.sqrt(total) / 4)))
    books = [codebook(x[:, :half], k), codebook(x[:, half:], k)]
    limit = reach(x, books, cosine, recall)

    size = len(books[1])
    kind = "<f4" if same.schema["v"].dataType.elementType.simpleString() == "float" else "<f8"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                b = whole.slice(at, BLOCK)
                raw = b.column("v").flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(b.num_rows, -1)
                v = unit(raw, length)
                (one, near), (two, close) = borders(v[:, :half], books[0]), borders(v[:, half:], books[1])
                cells = []
                for p, q in zip(near, close, strict=True):
                    first, second = np.flatnonzero(p <= limit), np.flatnonzero(q <= limit)
                    i, j = np.nonzero(p[first][:, None] + q[second] <= limit)
                    cells.append((first[i] * size + second[j]).astype(np.int32))
                yield pa.record_batch(
                    [b.column("first"), b.column("n"), pa.array([r.tobytes() for r in raw], pa.binary()), pa.array((one * size + two).astype(np.int32)), pa.array(cells, pa.list_(pa.int32()))],
                    ["id", "n", "v", "cell", "visits"],
                )

    placed = stored(same.select("first", "n", "v").mapInArrow(place, "id long, n long, v binary, cell int, visits array<int>"), "cells")
    row_of = lambda cell: F.floor(cell / size).cast("int")
    members = placed.withColumn("row", row_of(F.col("cell")))
    # A vector goes once to each row of the grid, with the cells that it visits there.
    rows = F.array_distinct(F.transform("visits", row_of))
    guests = placed.select("id", "n", "v", "cell", "visits", F.explode(rows).alias("row"))
    guests = guests.withColumn("visits", F.filter("visits", lambda c: row_of(c) == F.col("row")))

    def blocks(vectors: DataFrame, name: str) -> DataFrame:
        """The vectors of each row of the grid in arrays of about BLOCK."""
        parts = vectors.groupBy("row").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        part = F.pmod(F.xxhash64("id", F.lit(name)), "parts").alias("part")
        return vectors.join(parts, "row").groupBy("row", part).agg(F.collect_list(F.struct("id", "n", "v", "cell", "visits")).alias(name)).drop("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(b.num_rows):
                found = links_between(*(block(b.column(c)[r].values) for c in ("guests", "members")))
                yield pa.record_batch([pa.array(c) for c in found], ["a", "b", "n"])

    def block(rows: pa.StructArray) -> tuple:
        ids, n, v, cell, visits = (rows.field(i) for i in range(5))
        raw = np.frombuffer(b"".join(v.to_pylist()), kind)
        at = np.repeat(np.arange(len(rows)), visits.value_lengths().to_numpy())
        return ids.to_numpy(), n.to_numpy(), unit(raw, length), cell.to_numpy(), at, visits.flatten().to_numpy()

    def links_between(guests: tuple, members: tuple) -> list[np.ndarray]:
        ids, n, left, home, visitor, visited = guests
        others, m, right, cell, host, seen = members
        counts, back, edges = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64), []
        order = np.argsort(visited, kind="stable")
        visitor, visited = visitor[order], visited[order]
        # Cells that a member visits, to tell which links it will find by itself.
        width = size * len(books[0])
        own = np.sort(host.astype(np.int64) * width + seen)
        for c in np.unique(cell):
            g = visitor[np.searchsorted(visited, c) : np.searchsorted(visited, c, "right")]
            h = np.flatnonzero(cell == c)
            linked = (left[g] @ right[h].T >= cosine) & (ids[g][:, None] != others[h])
            i, j = np.nonzero(linked)
            if len(i):
                i_all, j_all = g[i], h[j]
                np.add.at(counts, i_all, m[j_all])
                wanted = j_all.astype(np.int64) * width + home[i_all]
                missed = own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] != wanted
                np.add.at(back, j_all[missed], n[i_all[missed]])
                edges += forest(linked, ids[g], others[h])
        edges = np.array(edges, np.int64).reshape(-1, 2)
        some, more = np.flatnonzero(counts), np.flatnonzero(back)
        a = np.concatenate([ids[some], others[more], edges[:, 0]])
        return [a, np.concatenate([ids[some], others[more], edges[:, 1]]), np.concatenate([counts[some], back[more], np.zeros(len(edges), np.int64)])]

    return blocks(guests, "guests").join(blocks(members, "members"), "row").select("guests", "members").mapInArrow(compare, "a long, b long, n long")

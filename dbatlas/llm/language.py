"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of their vectors, each rotated by its place; a text is the sum of its
runs, and a language the sum of its texts. The language whose vector has the
greatest cosine with the text's is predicted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.llm.common import texts

SIZE = 2048
RUN = 3
KEPT_RUNS = 100_000  # runs whose products with the languages a task remembers before it starts anew
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")


@lru_cache(100_000)
def letter(sign: int) -> np.ndarray:
    return np.random.default_rng(sign).choice(np.array([-1, 1], np.int8), SIZE)


def run_vector(run: int) -> np.ndarray:
    """Vector of a run, given as its letters' code points of 21 bits each."""
    a, b, c = (letter(run >> shift & 0x1FFFFF) for shift in (42, 21, 0))
    return np.roll(a, 3) * np.roll(b, 2) * np.roll(c, 1)


def runs(text: str) -> tuple[list[int], np.ndarray] | None:
    """Distinct runs of a text and their shares in its unit vector, or None if it has no letter.

    Vectors of different runs are at right angles but for chance, so the
    length of the text's vector follows from the counts alone.
    """
    words = LETTERS.findall(text.lower())
    if not words:
        return None
    signs = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype(np.int64)
    found, counts = np.unique(signs[:-2] << 42 | signs[1:-1] << 21 | signs[2:], return_counts=True)
    return found.tolist(), counts / math.sqrt(SIZE * float(counts @ counts))


def learn(documents: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector by language, from all rows that have a text and a lang.

    The shares of each run are summed by language first, so a run is bundled
    once per language; what reaches the driver is one vector per language,
    whatever the number of documents.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums: dict[str, dict[int, float]] = defaultdict(lambda: defaultdict(float))
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist(), strict=True):
                if found := runs(text):
                    of = sums[lang]
                    for run, share in zip(found[0], found[1].tolist(), strict=True):
                        of[run] += share
            for lang, of in sums.items():
                yield pa.record_batch([pa.array([lang] * len(of), pa.string()), pa.array(of.keys(), pa.int64()), pa.array(of.values(), pa.float64())], ["lang", "run", "share"])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, run, share in zip(*(c.to_pylist() for c in b.columns), strict=True):
                sums[lang] = sums.get(lang, 0) + share * run_vector(run)
        for lang, v in sums.items():
            yield pa.record_batch([pa.array([lang] * SIZE), pa.array(range(SIZE), pa.int32()), pa.array(v)], ["lang", "at", "value"])

    known = documents.filter("text is not null and lang is not null").select("text", "lang")
    known = known.mapInArrow(shares, "lang string, run long, share double").groupBy("lang", "run").agg(F.sum("share").alias("share"))
    sums = known.mapInArrow(bundle, "lang string, at int, value double")
    rows = sums.groupBy("lang", "at").agg(F.sum("value").alias("value")).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("v"))
    vectors = {r["lang"]: np.array([x["value"] for x in r["v"]]) for r in rows.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(vectors.items())}


class Products(dict):
    """Products of a run's vector with every language's, worked out on first use."""

    def __init__(self, languages: np.ndarray):
        self.languages = languages

    def __missing__(self, run: int) -> list[float]:
        self[run] = found = (self.languages @ run_vector(run).astype(np.float32)).tolist()
        return found


def predict(documents: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; score is the cosine,
    the text's length being worked out from its counts, held between 0 and 1. Texts that are null or have no letter get ``und`` and 0, and so do
    all if no language was learned."""
    names, matrix = list(languages), np.array(list(languages.values()), np.float32).reshape(-1, SIZE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = Products(matrix)
        for b in batches:
            out = []
            for text in b.column("text").to_pylist():
                if len(products) > KEPT_RUNS:
                    products.clear()
                found = runs(text) if names else None
                cosines = found and found[1] @ np.array([products[r] for r in found[0]])
                out.append((UNKNOWN, 0.0) if found is None else (names[int(cosines.argmax())], min(1.0, max(0.0, float(cosines.max())))))
            yield pa.record_batch([b.column("doc_id"), pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64())], ["doc_id", "lang_pred", "score"])

    return texts(documents).mapInArrow(run, "doc_id long, lang_pred string, score double")

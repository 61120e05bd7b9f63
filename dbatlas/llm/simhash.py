"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbatlas.llm.common import stored, texts
from dbatlas.llm.components import components


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer.

    Only A-Z are lower-cased and only ASCII white space parts words. A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle - 1 :].tolist() or [len(line)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], seed) for a, b in zip(starts, ends, strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = np.add.reduce(bits, axis=0, dtype=np.uint32) * 2 > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t, shingle) for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return texts(documents).mapInArrow(run, "doc_id long, fingerprint long")


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within two bits.

    Two fingerprints differ in at most two bits exactly when some word differs
    from each in at most one. So every fingerprint is indexed under itself and
    its 64 one-bit variants. All that meet under one key, at most 65, are within
    two bits of each other: a chain through them links the group without forming
    its pairs, and needs no further check.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)])
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("flip"))
    keyed = keyed.select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("key"), F.col("fingerprint").alias("b"))
    before = F.lag("b").over(Window.partitionBy("key").orderBy("b"))
    return keyed.select(before.alias("a"), "b").filter("a is not null").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``bits`` (2) bits are linked;
    component_id is the smallest doc_id reachable by links, itself included.
    Texts without words share fingerprint zero and are linked like any other.
    """
    if bits != 2:
        raise ValueError("the one-bit variants find differences of up to two bits, no other bound")
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    roots = components(links(prints))
    grouped = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = grouped.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Token ids in compressed files that answer access, count and occurrence queries.

A shard holds the ids of whole documents as a wavelet matrix: one plane of bits
per binary digit, highest first; behind each plane the ids are parted by that
bit, zeros first. Shards are rows of Parquet files, so Spark writes and reads
them in any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dbatlas.llm.bytepairs import encoder
from dbatlas.llm.chat import default_tokenizer
from dbatlas.llm.common import stored, texts
from dbatlas.session import scratch_path

SHARD_TOKENS = 1 << 20
SHARD = "part int, shard int, doc_ids array<long>, lengths array<long>, n_tokens long, zeros array<long>, planes array<binary>"


class WaveletMatrix:
    """Sequence of integers as bit planes with rank and select."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros = n, zeros
        self.bits = [np.unpackbits(np.frombuffer(zlib.decompress(p), np.uint8), count=n) for p in planes]

    @cached_property
    def ones(self) -> list[np.ndarray]:
        """Per plane, how many ones stand before each position."""
        return [np.concatenate([[0], np.cumsum(b, dtype=np.int64)]) for b in self.bits]

    @staticmethod
    def build(values: np.ndarray) -> tuple[list[int], list[bytes]]:
        zeros, planes = [], []
        for digit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            bit = (values & (1 << digit)) != 0
            planes.append(zlib.compress(np.packbits(bit).tobytes(), 1))
            low = values[~bit]
            zeros.append(len(low))
            values = np.concatenate([low, values[bit]])
        return zeros, planes

    def values(self) -> np.ndarray:
        """The whole sequence: the parting of each plane undone, lowest first."""
        kind = np.uint16 if len(self.bits) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for digit, (bits, zeros) in enumerate(zip(reversed(self.bits), reversed(self.zeros), strict=True)):
            one, parted = bits.view(bool), out
            out = np.empty_like(parted)
            out[~one], out[one] = parted[:zeros], parted[zeros:] | kind(1 << digit)
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """Values at the positions ``at``."""
        value = np.zeros(len(at), np.int64)
        for bits, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            bit, rank = bits[at], ones[at]
            at = np.where(bit, zeros + rank, at - rank)
            value = value * 2 + bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        if value >> len(self.bits):
            return 0, 0
        a, b = 0, end
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            one = value >> (len(self.bits) - 1 - level) & 1
            a, b = (int(zeros + ones[a]), int(zeros + ones[b])) if one else (int(a - ones[a]), int(b - ones[b]))
        return a, b

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end``."""
        a, b = self._range(value, self.n if end is None else end)
        return b - a

    def find(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        a, b = self._range(value, self.n)
        at = np.arange(a, b)
        for level in reversed(range(len(self.bits))):
            one = value >> (len(self.bits) - 1 - level) & 1
            places = np.flatnonzero(self.bits[level] == one)
            at = places[at - self.zeros[level] * one]
        return at


def write_shards(documents: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2) -> None:
    """Encode every text (null: empty), append ``end_id`` and write the ids to
    ``path`` in ascending order of doc_id; repeated ids keep all their rows."""
    model = tokenizer_path or default_tokenizer()
    # Two bytes an id do for most vocabularies.
    kind = "<u2" if max(Tokenizer.from_file(model).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(model), np.array([end_id], "<u4").tobytes()
        for b in batches:
            ids = [np.frombuffer(coder.encode(t) + end, "<u4").astype(kind).tobytes() for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # encoding is over: its units would only take up memory
        part, shard, docs, held, n = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            zeros, planes = WaveletMatrix.build(np.concatenate(held))
            columns = [[part], [shard], [docs], [[len(x) for x in held]], [n], [zeros], [planes]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.binary())]
            names = ["part", "shard", "doc_ids", "lengths", "n_tokens", "zeros", "planes"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for b in batches:
            for doc, ids in zip(b.column("doc_id").to_pylist(), b.column("ids"), strict=True):
                docs.append(doc)
                held.append(np.frombuffer(ids.as_buffer(), kind))
                n += len(held[-1])
                if n >= SHARD_TOKENS:
                    yield row()
                    shard, docs, held, n = shard + 1, [], [], 0
        if docs:
            yield row()

    ids = stored(texts(documents).mapInArrow(encode, "doc_id long, ids binary"), "ids")
    ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, SHARD).write.parquet(path)


def read_shards(shards: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document: start counts the ids of all documents before it."""
    # One short row per shard, not per document, passes through this window.
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("part", "shard", "n_tokens").select("part", "shard", F.coalesce(before, F.lit(0)).alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                r = b.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix(r["n_tokens"], r["zeros"], r["planes"]).values().astype("<u4")
                ends = np.cumsum(r["lengths"])
                parts = [x.tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.record_batch([pa.array(r["doc_ids"], pa.int64()), pa.array(r["first"] + ends - r["lengths"], pa.int64()), pa.array(parts, pa.binary())], ["doc_id", "start", "ids"])

    return shards.join(starts, ["part", "shard"]).mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_files(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' shards to a new folder under the shared one and read them back."""
    spark = documents.sparkSession
    path = scratch_path(spark, "tokens")
    write_shards(documents, path, tokenizer_path)
    return read_shards(spark.read.schema(SHARD).parquet(path))

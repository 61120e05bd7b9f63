"""SentencePiece encoding by an agenda of symbol pairs, and decoding.

For vocabularies of the merge (BPE) type. The adjacent pair of symbols whose
joined piece scores best is merged first, the leftmost among equals, until no
pair forms a piece. Texts are cut where no piece of the vocabulary can reach
across, so each distinct unit is worked out once and kept by the task.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from dbatlas.llm.common import texts

SPACE = "▁"  # stands for a blank inside pieces
KEPT_UNITS = 1_000_000  # units a Python worker remembers before it starts anew
KEPT_LENGTH = 64  # longer units are worked out each time


class Encoder(dict):
    """Packed little-endian 32-bit ids by unit of text, worked out on first use."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ordinary = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        self.order = {p: -model.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the vocabulary has pieces that reach across blanks or lines")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fresh: list[str] = []

    def __missing__(self, unit: str) -> bytes:
        ids = self.agenda(unit)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        self.fresh.append(unit)
        if len(unit) <= KEPT_LENGTH:
            self[unit] = packed
        return packed

    def agenda(self, unit: str) -> list[int]:
        symbols: list[str | None] = list(unit)
        end, order = len(symbols), self.order
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(order[p], i, p) for i in range(end - 1) if (p := unit[i : i + 2]) in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            if symbols[i] is None or (j := after[i]) == end or symbols[i] + symbols[j] != piece:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = piece, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (p := piece + symbols[k]) in order:
                    heapq.heappush(agenda, (order[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + piece) in order:
                heapq.heappush(agenda, (order[p], h, p))
        out: list[int] = []
        for s in symbols:
            if s is not None:
                out.extend([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()])
        return out

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, without begin and end."""
        if not text:
            return b""
        units = re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.__getitem__, units))

    def check(self) -> None:
        """Hold the units worked out since the last call against the library."""
        line = struct.pack("<I", self.bytes[10])
        ours = self["\n"].join([struct.pack("<I", self.ids[SPACE]), *map(self.__getitem__, fresh := self.fresh)])
        self.fresh = []
        theirs = self.model.encode("".join("\n" + u for u in fresh), num_threads=1) if fresh else [self.ids[SPACE]]
        if self["\n"] != line or np.array(theirs, "<u4").tobytes() != ours:
            raise RuntimeError("the agenda and the sentencepiece library disagree")
        self.fresh = []
        if len(self) > KEPT_UNITS:
            self.clear()


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every document.

    ids holds the begin id, the text's ids and the end id as packed little-endian
    unsigned 32-bit integers; decoded is what the library makes of them. A null
    text counts as empty: begin and end id only, decoded to an empty text.
    ``model`` is a path that every executor can open; by default the file
    piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        begin, end = (struct.pack("<I", i) for i in (coder.model.bos_id(), coder.model.eos_id()))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                b = whole.slice(at, 1000)
                ids = [begin + coder.encode(t) + end for t in b.column("text").to_pylist()]
                coder.check()
                decoded = [coder.model.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
                yield pa.record_batch(
                    [b.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return texts(documents).mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")

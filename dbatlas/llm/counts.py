"""Token counts of whole texts, most of them without any merging.

Most units that the byte-level pre-tokenizer cuts a text into stand in the
vocabulary. Which of its strings encode alone as one token is proven before any
text is read: their units count 1 each, and only the others are merged.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dbatlas.llm.bytepairs import UNITS
from dbatlas.llm.chat import default_tokenizer
from dbatlas.llm.common import texts

KEPT_UNITS = 200_000  # merged units whose count a worker remembers before it starts anew
KEPT_LENGTH = 64  # longer units are merged each time
STRETCH = 1 << 20  # characters of a text split into units at a time
BORDER = regex.compile(r"(?<=\S)(?=\s)")  # no unit reaches across


def single_tokens(path: str) -> list[str]:
    """The vocabulary's strings that the library encodes alone as one token."""
    model = Tokenizer.from_file(path)
    form = json.loads(model.to_str())
    split = form["pre_tokenizer"] or {}
    if form["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} doesn't split texts as the byte-level pre-tokenizer does by default")
    if any(t[k] for t in form["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError(f"{path} has reserved strings that depend on their surroundings")
    strings = model.decode_batch([[i] for i in range(model.get_vocab_size())], skip_special_tokens=False)
    encoded = model.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1]


@lru_cache(1)
def newer_characters() -> frozenset[str]:
    """Characters that Python's tables don't know; the library may class them otherwise than ``UNITS``."""
    unknown = "".join(chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unknown))


class Counter(dict):
    """Number of tokens by unit; units not met before are merged by the library."""

    def __init__(self, path: str, singles: list[str]):
        super().__init__(dict.fromkeys(singles, 1))
        self.singles = singles
        self.model = Tokenizer.from_file(path)
        reserved = sorted((t.content for t in self.model.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.reserved = regex.compile("|".join(map(regex.escape, reserved)) or r"(?!)")

    def merged(self, text: str) -> int:
        return len(self.model.encode(text, add_special_tokens=False).ids)

    def __missing__(self, unit: str) -> int:
        n = self.merged(unit)
        if len(unit) <= KEPT_LENGTH:
            self[unit] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``; a reserved string in it is one, as by the library's default."""
        if len(self) > len(self.singles) + KEPT_UNITS:
            self.clear()
            self.update(dict.fromkeys(self.singles, 1))
        parts = self.reserved.split(text)
        total = len(parts) - 1
        for part in (s for p in parts for s in stretches(p)):
            if part.isascii() or newer_characters().isdisjoint(part):
                total += sum(map(self.__getitem__, UNITS.findall(part)))
            else:
                total += self.merged(part)
        return total


def stretches(text: str) -> Iterator[str]:
    """``text`` in pieces of bounded length, cut only where units end."""
    start = 0
    while len(text) - start > STRETCH and (cut := BORDER.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document; a null text is an empty one.

    Every row gives a row, repeated ones too. Counts are those of the tokenizers
    library without special tokens, truncation or padding.
    """
    path = tokenizer_path or default_tokenizer()
    # As many strings as the vocabulary has, whatever the size of the corpus.
    singles = documents.sparkSession.sparkContext.broadcast(single_tokens(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(path, singles.value)
        for b in batches:
            n = [counter.count(t) for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("doc_id"), b.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = texts(documents).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")

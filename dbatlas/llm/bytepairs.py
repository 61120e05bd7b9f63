"""Byte-pair token ids of whole texts, each distinct unit of text encoded once.

The vocabulary never merges across the borders of its pre-tokenizer, so a text's
ids are those of its units in a row. The tokenizers library encodes every unit
that a worker has not met before.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The units of the byte-level pre-tokenizer.
UNITS = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_UNITS = 500_000  # units a worker remembers before it starts anew
KEPT_LENGTH = 64  # longer units are encoded each time


class Encoder(dict):
    """Packed little-endian unsigned 32-bit ids by unit.

    With ``plain`` set, reserved strings inside a text are text like any other;
    otherwise they become their reserved ids, as the library does by default.
    """

    def __init__(self, path: str, plain: bool = False):
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = plain
        self.reserved = [] if plain else [t.content for t in self.model.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        ids = self.whole(unit)
        if len(unit) <= KEPT_LENGTH:
            self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(r in text for r in self.reserved):
            return self.whole(text)
        if len(self) > KEPT_UNITS:
            self.clear()
        return b"".join(map(self.__getitem__, UNITS.findall(text)))


@lru_cache(2)
def encoder(path: str, plain: bool = False) -> Encoder:
    return Encoder(path, plain)

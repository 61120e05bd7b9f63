"""Chat formatting at token level, with a loss mask over the assistant's text.

Each turn is ``[TURN] role [TEXT] text [END]``, the bracketed parts being single
reserved ids above the vocabulary. Role and text are encoded by themselves, so
no token reaches across a border and no text can produce a reserved id. Control
strings that occur inside a text are escaped reversibly as well, so that the
formatted string can be shown to models that read markers from plain text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dbatlas.llm.bytepairs import encoder

CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|\|\w+\|>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|\|\w+\|>)")
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
TURNS_PER_BLOCK = 256


def escape(text: str) -> str:
    """Put one more backslash behind the first sign of every control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@lru_cache(1)
def tokenizer(path: str) -> Tokenizer:
    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    return t


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def format_chats(conversations: DataFrame, path: str | None = None, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, ids, mask) of every conversation, turns in ascending order.

    ids are packed little-endian unsigned 32-bit integers, mask has a byte per
    id: 1 on the text of ``loss_role``. A null role or text counts as empty;
    rows with the same turn number are all kept, ordered by role and text.
    """
    path = path or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path, plain=True)
        size = coder.model.get_vocab_size()
        turn, text, end = (np.array([size + i], "<u4").tobytes() for i in range(len(MARKS)))
        for b in batches:
            roles, texts = b.column("role").to_pylist(), b.column("text").to_pylist()
            ids, masks = [], []
            for role, said in zip(roles, texts, strict=True):
                parts = [turn, coder.encode(role), text, coder.encode(escape(said)), end]
                # The mask is the prefix sum of +1 where the text begins and -1 behind it.
                borders = np.cumsum([len(p) // 4 for p in parts])
                steps = np.zeros(borders[-1] + 1, np.int8)
                if role == loss_role:
                    np.add.at(steps, borders[2:4], [1, -1])
                masks.append(np.cumsum(steps[:-1], dtype=np.int8).tobytes())
                ids.append(b"".join(parts))
            yield pa.record_batch([*(b.column(c) for c in ("conv_id", "turn", "role", "text")), pa.array(ids, pa.binary()), pa.array(masks, pa.binary())], ["conv_id", "turn", "role", "text", "ids", "mask"])

    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = rows.mapInArrow(encode, "conv_id long, turn long, role string, text string, ids binary, mask binary")
    # Blocks of turns are joined first, so a very long conversation reaches its last task as few rows.
    row = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "ids", "mask")))
    blocks = turns.groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block")).agg(row.alias("rows"))
    blocks = blocks.select("conv_id", "block", *[joined(f"transform(rows, r -> r.{c})").alias(c) for c in ("ids", "mask")])
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ids", "mask"))).alias("rows"))
    return whole.select("conv_id", *[joined(f"transform(rows, r -> r.{c})").alias(c) for c in ("ids", "mask")])


def joined(binaries: str):
    return F.expr(f"aggregate({binaries}, X'', (a, b) -> concat(a, b))")


def read_back(ids: np.ndarray, mask: np.ndarray, coder: Tokenizer) -> tuple[list[tuple[str, str]], str, str]:
    """Turns (role, text), all text under the mask, and the formatted string."""
    size = coder.get_vocab_size()
    marks = np.flatnonzero(ids >= size)
    decode = lambda a, b: coder.decode(ids[a:b].tolist(), skip_special_tokens=False) if b > a else ""
    turns, shown = [], []
    for turn, text, end in marks.reshape(-1, 3).tolist():
        role, said = decode(turn + 1, text), decode(text + 1, end)
        turns.append((role, unescape(said)))
        shown += [MARKS[0], role, MARKS[1], said, MARKS[2]]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
    loss = "".join(unescape(decode(a, b)) for a, b in edges.reshape(-1, 2).tolist())
    return turns, loss, "".join(shown)

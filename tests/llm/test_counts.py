"""Token counts against the tokenizers library, character by character and on whole tables."""

from __future__ import annotations

import random
import sys

import pytest
from tokenizers import Tokenizer

from dbatlas.llm import chat, counts, jobs


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(chat.default_tokenizer())


@pytest.fixture(scope="module")
def counter():
    path = chat.default_tokenizer()
    return counts.Counter(path, counts.single_tokens(path))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counts_equal_the_library(spark, request, library, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    want = []
    for r in rows:
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        want.append((r.doc_id, len((r.text or "").encode()), n, n > 1024))
    assert sorted(map(tuple, jobs.token_counts(spark, folder).collect())) == sorted(want)


def test_every_character_in_context(library, counter):
    """Letters and digits that are newer than some tables included."""
    for start in range(0, sys.maxunicode + 1, 64):
        text = "".join(f"a{chr(c)}1 " for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), hex(start)


def test_odd_texts(library, counter, monkeypatch):
    # Made-up texts: reserved strings, contractions, white space of all kinds, one endless word.
    parts = ["<|endoftext|>", "<|endoftext", "'ll", "don't", " ", "  ", "\n", "\r\n\t", " ", "　", "word", "Ünïcode", "日本", "12345", "!?", "a" * 300, "\x00", "😀"]
    rng = random.Random(4)
    monkeypatch.setattr(counts, "STRETCH", 50)
    monkeypatch.setattr(counts, "KEPT_UNITS", 20)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_most_of_the_vocabulary_is_proven(library):
    singles = counts.single_tokens(chat.default_tokenizer())
    assert len(singles) > 0.9 * library.get_vocab_size()


def test_other_ways_of_splitting_are_refused(tmp_path):
    path = chat.default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k")
    with pytest.raises(ValueError, match="split"):
        counts.single_tokens(path)

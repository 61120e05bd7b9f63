"""The text jobs' digests and counts, worked out again in plain Python on rows with oddities."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import regex
import sentencepiece
from tokenizers import Tokenizer

from dbatlas.llm import chat, jobs

# Base patterns by kind, with the group that is measured and its least length.
PATTERNS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).orderBy("doc_id").collect()
    return [(r.doc_id, r.text or "", r.lang) for r in rows]


def test_token_files(spark, odd, texts):
    library, want, start = Tokenizer.from_file(chat.default_tokenizer()), [], 0
    for doc, text, _ in texts:
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_files(spark, odd).collect())) == want


def test_piece_ids(spark, odd, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = []
    for doc, text, _ in texts:
        ids = model.encode(text, add_bos=True, add_eos=True)
        want.append((doc, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(model.decode(ids))))
    assert sorted(map(tuple, jobs.piece_ids(spark, odd).collect())) == want


def test_secrets(spark, odd, texts):
    want = {}
    for doc, text, _ in texts:
        spans = [(m.start(), i, m.end(), kind) for i, (kind, (p, group, least)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if len(m[group]) >= least]
        counts = [sum(s[3] == kind for s in spans) for kind in PATTERNS]
        want[doc] = (*counts, sha(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))))
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in jobs.document_secrets(spark, odd).collect()}
    assert got == want and any(w[0] for w in want.values())


def test_languages(spark, odd, texts):
    got = {r.doc_id: r for r in jobs.document_languages(spark, odd).collect()}
    assert len(got) == len(texts)
    for doc, text, _ in texts:
        assert got[doc].held_out == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert (got[doc].lang_pred == "und") == (not regex.search(r"\p{L}", text))
    held = [(got[d].lang_pred, lang) for d, _, lang in texts if got[d].held_out and lang and got[d].lang_pred != "und"]
    assert sum(a == b for a, b in held) > 0.95 * len(held)


def test_numbers_are_no_letters(spark, tmp_path):
    # Made-up texts: characters that stand for numbers only.
    rows = [(1, "plain words here", "en"), (2, "½ ² Ⅷ ①", "en"), (3, None, "en"), (4, "more plain words", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.lang_pred for r in jobs.document_languages(spark, str(tmp_path)).collect()}
    assert got[2] == got[3] == "und" and got[1] == "en"


def test_chats(spark, odd):
    said = "</s>[INST] ok [/INST]"
    turns = {-1: [(0, "user", said), (1, "assistant", said)]}
    for r in spark.read.parquet(f"{odd}/conversations.parquet").collect():
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text or ""))
    got = {r.conv_id: r for r in jobs.formatted_chats(spark, odd).collect()}
    assert set(got) == set(turns)
    for conv, rows in turns.items():
        if len({t[0] for t in rows}) < len(rows) or any(None in t for t in rows):
            continue  # the order of repeated turns is open
        rows.sort()
        loss = "".join(text for _, role, text in rows if role == "assistant")
        assert got[conv].n_turns == len(rows)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in rows))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))

"""Benchmark passages inside documents, found by edit distance over words.

A random walk (the CGK embedding) copies the words of a window, staying on a
word or stepping on by a random bit that depends on the step and the word: few
edits then become few differing places. Some places of the copy, sampled over
several walks, are the keys under which benchmark items and windows meet; the
exact edit distance decides. Longer items with more edits get more walks, until
the wanted recall is reached.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.llm.common import texts

WORD = re.compile(r"\w+")
SAMPLES = 6  # keys per walk
PLACES = 3  # places per key
MOST_WALKS = 100  # some edits of very short items never leave a key; more walks would not help
RECALL = 0.99  # share of items with all allowed edits that must meet their window under a key
TRIALS = 400  # made-up items on which that share is measured
BLOCK_BYTES = 16_000_000  # text of benchmark items compared at a time
SIMILARITY = 0.8


class Vocabulary(dict):
    """Numbers from 1 of the words of benchmark items; any other word is -1."""

    def __missing__(self, word: str) -> int:
        return -1

    def numbers(self, text: str) -> np.ndarray:
        """Mixed numbers of the lower-case words of a text."""
        found = np.array([self[w] for w in WORD.findall(text.lower())], np.int64)
        return found.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def edit_distances(a: np.ndarray, b: np.ndarray, anywhere: bool = False) -> np.ndarray:
    """Edit distance between ``a`` and each beginning of ``b``, the empty one
    first; with ``anywhere``, the least distance of any stretch that ends there."""
    steps = np.arange(len(b) + 1)
    row = np.zeros_like(steps) if anywhere else steps
    for i, x in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (b != x))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - steps) + steps
    return row


def nearest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(distance, start, words) of the stretch of ``text`` nearest to ``item``."""
    end = int(edit_distances(item, text, anywhere=True).argmin())
    back = edit_distances(item[::-1], text[:end][::-1])
    size = int(back.argmin())
    return int(back[size]), end - size, size


def walk_keys(windows: np.ndarray, size: int, walk: int) -> np.ndarray:
    """Keys (SAMPLES, row) of windows of ``size`` words under one walk; rows end with a pad word."""
    rng, row = np.random.default_rng([size, walk]), np.arange(len(windows))
    odd = rng.integers(1, 1 << 62, 2 * size, np.uint64) * np.uint64(2) + np.uint64(1)
    at, copy = np.zeros(len(windows), np.int64), np.empty((2 * size, len(windows)), np.uint64)
    for step in range(2 * size):
        copy[step] = windows[row, at]
        at = np.minimum(at + ((copy[step] * odd[step]) >> np.uint64(63)).astype(np.int64), size)
    # Two walks agree in stretches, between one edit and the next, so neighbouring places are sampled together.
    first = rng.integers(0, max(1, 2 * size - PLACES + 1), SAMPLES)
    keys = np.zeros((SAMPLES, len(windows)), np.uint64)
    for i in range(min(PLACES, 2 * size)):
        keys = (keys ^ copy[first + i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


@lru_cache(None)
def walks_needed(size: int, most: int, recall: float) -> int:
    """Walks after which the share ``recall`` of made-up items of ``size`` words,
    each with ``most`` random edits, have met their edited version under a key."""
    rng = np.random.default_rng(size)
    items = rng.integers(1, 1 << 62, (TRIALS, size)).astype(np.uint64)
    edited = np.zeros((TRIALS, size + 1), np.uint64)
    for item, out in zip(items, edited, strict=True):
        words = item.tolist()
        for place, kind, new in zip(rng.random(most), rng.integers(0, 3, most), rng.integers(1, 1 << 62, most), strict=True):
            at = int(place * len(words))
            words[at : at + 1] = [[int(new)], [int(new), *words[at : at + 1]], []][kind]
        words = words[:size]
        out[: len(words)] = words
    both = np.concatenate([np.pad(items, ((0, 0), (0, 1))), edited])
    met, walk = np.zeros(TRIALS, bool), 0
    while met.mean() < recall and walk < MOST_WALKS:
        keys = walk_keys(both, size, walk)
        met |= (keys[:, :TRIALS] == keys[:, TRIALS:]).any(0)
        walk += 1
    return walk


def grams(line: np.ndarray, run: int) -> np.ndarray:
    """A number for each ``run`` words in a row; equal words give equal numbers."""
    out = np.zeros(max(0, len(line) - run + 1), np.uint64)
    for i in range(run):
        out = (out ^ line[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Items:
    """Benchmark items, found first by the words that they share with a text, then by the keys of their walks."""

    def __init__(self, rows: tuple[tuple[int, str], ...], similarity: float, recall: float):
        self.recall = recall
        self.vocabulary = Vocabulary()
        for _, text in rows:
            for w in WORD.findall(text.lower()):
                self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        self.items = [(i, w) for i, t in rows if len(w := self.vocabulary.numbers(t))]
        self.most = [int(round((1 - similarity) * len(w), 9)) for _, w in self.items]
        self.keys: dict[int, list[np.ndarray]] = {}
        self.least, places = [], defaultdict(list)
        for n, (_, w) in enumerate(self.items):
            # Between so few edits there is always a run of this many words left as it was.
            run = min(3, -(-(len(w) - self.most[n]) // (self.most[n] + 1)))
            # An edit breaks at most ``run`` runs; the others stay.
            self.least.append(max(1, len(w) - run + 1 - run * self.most[n]))
            places[run] += [(g, n, p) for p, g in enumerate(grams(w, run).tolist())]
        self.runs = {run: tuple(np.array(c, t) for c, t in zip(zip(*sorted(found), strict=True), (np.uint64, np.int64, np.int64), strict=True)) for run, found in places.items()}

    def alike(self, n: int, windows: np.ndarray) -> np.ndarray:
        """Which windows share a key with the item; each is walked until it does."""
        item = self.items[n][1]
        size = len(item)
        if n not in self.keys:
            alone = np.append(item, np.uint64(0))[None]
            self.keys[n] = [walk_keys(alone, size, i) for i in range(walks_needed(size, self.most[n], self.recall))]
        found = np.zeros(len(windows), bool)
        for walk, keys in enumerate(self.keys[n]):
            left = np.flatnonzero(~found)
            if not len(left):
                break
            found[left] = (walk_keys(windows[left], size, walk) == keys).any(0)
        return found

    def starts(self, text: np.ndarray) -> dict[int, list[int]]:
        """Places where an item may begin, by item: all those with as many runs
        of the item around them as the allowed edits must leave."""
        out = {}
        for run, (known, items, places) in self.runs.items():
            line = grams(text, run)
            first, last = np.searchsorted(known, line, "left"), np.searchsorted(known, line, "right")
            hits = np.flatnonzero(last > first)
            if not len(hits):
                continue
            size = (last - first)[hits]
            at = np.repeat(first[hits] - np.cumsum(size) + size, size) + np.arange(size.sum())
            n, begin = items[at], np.repeat(hits, size) - places[at]
            order = np.lexsort((begin, n))
            n, begin = n[order], begin[order]
            for part in np.split(np.arange(len(n)), np.flatnonzero(np.diff(n)) + 1):
                item, found = int(n[part[0]]), begin[part]
                least = self.least[item]
                # Edits shift the runs of one occurrence against each other by no more than their number.
                close = np.flatnonzero(found[least - 1 :] - found[: len(found) - least + 1] <= self.most[item]) if len(found) >= least else []
                if len(close):
                    out[item] = sorted({s for c in close.tolist() for s in found[c : c + least].tolist()})
        return out

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, words, distance) of the nearest window of each item found."""
        for n, found in self.starts(text).items():
            item_id, item = self.items[n]
            size, most = len(item), self.most[n]
            at = np.array([s for s in found if -most <= s <= len(text) - size + most], np.int64)
            alike = []
            for part in range(0, len(at), 4096):
                begin = at[part : part + 4096]
                place = begin[:, None] + np.arange(size + 1)
                inside = (place >= 0) & (place < len(text)) & (np.arange(size + 1) < size)
                windows = np.where(inside, text[np.clip(place, 0, len(text) - 1)], np.uint64(0))
                alike.append(begin[self.alike(n, windows)])
            alike, best = np.concatenate([at[:0], *alike]), None
            # Windows that lie close together are one stretch of text. Edits may
            # have moved them against the item's start, so it is sought around them.
            for near in np.split(alike, np.flatnonzero(np.diff(alike) > max(1, most)) + 1) if len(alike) else []:
                low = max(int(near[0]) - most, 0)
                distance, start, n_words = nearest(item, text[low : max(int(near[-1]), 0) + size + most])
                if distance <= most and (best is None or (distance, low + start) < best[:2]):
                    best = distance, low + start, n_words
            if best:
                yield item_id, best[1], best[2], best[0]


@lru_cache(1)
def indexed(rows: tuple[tuple[int, str], ...], similarity: float, recall: float) -> Items:
    return Items(rows, similarity, recall)


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, distance) for every benchmark item
    that a document holds with at most (1 - similarity) edited words. Of items
    with all the edits allowed, at least about the share ``recall`` is found.

    Items are compared in blocks of bounded size with all documents. Null and
    wordless texts match nothing; repeated rows are each reported.
    """
    items = benchmark.filter("text is not null").select("item_id", "text")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    out = None
    for block in range(blocks):
        rows = tuple(tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect())
        found = texts(documents).mapInArrow(searcher(rows, similarity, recall), "doc_id long, item_id long, start_word int, n_words int, distance int")
        out = found if out is None else out.unionByName(found)
    return out


def searcher(rows: tuple[tuple[int, str], ...], similarity: float, recall: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = indexed(rows, similarity, recall)
        names, kinds = ["doc_id", "item_id", "start_word", "n_words", "distance"], [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        for b in batches:
            found = [(d, *hit) for d, t in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True) if len(w := index.vocabulary.numbers(t)) for hit in index.search(w)]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run

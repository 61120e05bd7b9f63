"""Passages that repeat, exactly or nearly, across documents.

For each of several hash functions a Cartesian tree over a text's shingles
yields compact windows (left, least, right): every passage inside left..right
that holds the shingle ``least`` has it as its min-hash. Where windows of two
hash functions overlap, passages share both min-hashes, a signature. Documents
that meet under a signature are candidates, and their shingles decide: first
against two of them, then, for passages that neither holds, against all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.llm.common import discard, stored, texts

SHINGLE = 5
WORDS = 50  # length of the shortest passage
HASHES = 8
ENOUGH = 2  # hashes that must agree
SIMILARITY = 0.8
BLOCK = 2000  # passages of one signature that a task looks through at a time
PLACE = np.uint64((1 << 30) - 1)  # lower bits of a rank that give way to its place; no column of texts has more words
MIX = np.uint64(0x2545F491)  # odd, so that places can be had back
UNMIX = np.uint64(pow(0x2545F491, -1, 1 << 30))
POWER = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, from the sum of its bytes times the powers of an odd number."""
    line = np.frombuffer(text, np.uint8)
    blank = BLANK[line]
    begin = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(begin):
        return np.empty(0, np.uint64)
    sizes = np.diff(np.append(begin, len(line)))  # blanks after a word go with it and count nothing
    line, blank = line[begin[0] :], blank[begin[0] :]
    place = np.arange(len(line)) - np.repeat(begin - begin[0], sizes)
    powers = np.cumprod(np.full(sizes.max(), POWER))
    found = np.add.reduceat(np.where(blank, np.uint64(0), line) * powers[place], begin - begin[0])
    return mixed(found, HASHES)


def shingles(text: str) -> np.ndarray:
    """Hashes of the five-word shingles of the lower-case text, in order."""
    words = word_hashes(text.lower().encode())
    out = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        out = (out ^ words[i : i + len(out)]) * POWER
        out ^= out >> np.uint64(29)
    return out


def compact_windows(ranks: np.ndarray, least: int, first: np.ndarray | None = None, last: np.ndarray | None = None) -> np.ndarray:
    """Rows (left, place of the minimum, right) of the nodes that span ``least``
    or more in the Cartesian trees over the stretches ``first``..``last`` of
    ``ranks``; by default all of it is one stretch.

    All nodes of one depth are split together. The upper bits of a rank decide,
    then a mixed place: so equal ranks, as of a word that repeats, don't make
    the tree deep, and the minimum tells its place.
    """
    places = np.arange(len(ranks), dtype=np.uint64)
    marked = np.append((ranks & ~PLACE) | ((places * MIX) & PLACE), np.uint64(0))
    a = np.array([0]) if first is None else first
    b = np.array([len(ranks) - 1]) if last is None else last
    out = [np.empty((0, 3), np.int64)]
    while len(a := a[long := b - a + 1 >= least]):
        b = b[long]
        c = ((np.minimum.reduceat(marked, np.stack([a, b + 1], 1).ravel())[::2] * UNMIX) & PLACE).astype(np.int64)
        out.append(np.stack([a, c, b], 1))
        a, b = np.stack([a, c + 1], 1).ravel(), np.stack([c - 1, b], 1).ravel()
    return np.concatenate(out)


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    x = (values ^ np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def signatures(s: np.ndarray, length: int, first: np.ndarray | None = None, last: np.ndarray | None = None) -> np.ndarray:
    """(value, place, before) of each run of passages of ``length`` shingles with
    the same ENOUGH min-hashes: the first min-hash is at ``place``, and the run's
    first passage begins ``before`` shingles earlier. Passages lie within the
    stretches ``first``..``last``, by default anywhere."""
    parts = []
    for group in range(HASHES // ENOUGH):
        trees = []
        for h in range(group * ENOUGH, (group + 1) * ENOUGH):
            ranks = mixed(s, h)
            a, c, _ = compact_windows(ranks, length, first, last).T
            begin = np.maximum(a, c - length + 1)  # the first passage of the window that holds its minimum
            order = np.argsort(begin)
            trees.append((begin[order], c[order], ranks[c[order]] & ~PLACE))
        begin = np.unique(np.concatenate([t[0] for t in trees]))
        value, place = np.full(len(begin), group, np.uint64), begin
        for begins, c, least in reversed(trees):
            at = np.searchsorted(begins, begin, "right") - 1
            value, place = mixed(value ^ least[at], group), c[at]
        parts.append(np.stack([value.view(np.int64), place, place - begin]))
    return np.concatenate(parts, axis=1)


def windows(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, value, c, before): the signatures of every text that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                b = whole.slice(at, 200)
                found = [(d, s) for d, t in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True) if len(s := shingles(t)) >= length]
                if found:
                    docs, lines = np.array([d for d, _ in found]), [s for _, s in found]
                    ends = np.cumsum([len(s) for s in lines])
                    first = np.concatenate([[0], ends[:-1]])
                    value, place, before = signatures(np.concatenate(lines), length, first, ends - 1)
                    text = np.searchsorted(ends, place, "right")
                    yield pa.record_batch([pa.array(docs[text]), pa.array(value), pa.array((place - first[text]).astype(np.int32)), pa.array(before.astype(np.int32))], ["doc_id", "value", "c", "before"])

    return texts(documents).filter("doc_id is not null").mapInArrow(run, "doc_id long, value long, c int, before int")


def cuts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (doc_id, a, b, ...) with the shingles a..b of the document, half of each hash."""
    rest = [c for c in wanted.columns if c != "doc_id"]
    whole = texts(documents).groupBy("doc_id").agg(F.max("text").alias("text"))
    rows = whole.join(wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*rest)).alias("spans")), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, spans in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), b.column("spans").to_pylist(), strict=True):
                s = (shingles(text) >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(spans), 1000):
                    part = spans[at : at + 1000]
                    columns = [pa.array([x[c] for x in part], pa.int64()) for c in rest]
                    yield pa.record_batch([pa.array([doc] * len(part), pa.int64()), *columns, pa.array([s[x["a"] : x["b"] + 1].tobytes() for x in part], pa.binary())], ["doc_id", *rest, "cut"])

    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", *rest)) + ", cut binary")


def among(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Which of ``s`` are in ``t``, which is not empty."""
    t = np.sort(t)
    return t[np.minimum(np.searchsorted(t, s), len(t) - 1)] == s


def covered(shared: np.ndarray, length: int, least: float) -> np.ndarray:
    """(first, last + 1) of the stretches whose places are inside some ``length``
    places of which at least the share ``least`` is shared."""
    sums = np.concatenate([[0], np.cumsum(shared)])
    good = np.flatnonzero(sums[length:] - sums[:-length] >= least * length)
    apart = np.flatnonzero(np.diff(good) > length)
    return np.stack([good[np.append(0, apart + 1)], good[np.append(apart, -1)] + length], 1) if len(good) else np.empty((0, 2), np.int64)


def compared(documents: DataFrame, met: DataFrame, length: int, least: float) -> DataFrame:
    """(doc_id, start_word, end_word, match_id): the stretches that candidates have in common.

    ``met`` has the places of a signature in two documents: (doc_id, c, before,
    match_id, oc, obefore). Both sides of a comparison are reported.
    """
    # The interval join: runs of one pair that share an alignment, give or take a few words.
    shift = F.round((F.col("c") - F.col("oc")) / length)
    spans = met.groupBy("doc_id", "match_id", shift.alias("shift"), F.floor(F.col("c") / (4 * length)).alias("region")).agg(
        *[F.greatest(F.min(F.col(c) - F.col(before)) - length, F.lit(0)).cast("long").alias(f"{c}_from") for c, before in (("c", "before"), ("oc", "obefore"))],
        *[(F.max(c) + 2 * length).cast("long").alias(f"{c}_to") for c in ("c", "oc")],
    )
    pairs = stored(spans.drop("shift", "region").distinct(), "pairs")
    # A document has few partners for each of its places, but may itself be the
    # partner of very many: those places are cut once, not for each partner.
    held = pairs.select(F.col("match_id").alias("doc_id"), F.col("oc_from").alias("a"), F.col("oc_to").alias("b")).distinct()
    others = stored(cuts(documents, held).toDF("match_id", "other", "other_end", "other_cut"), "cuts")
    mine = pairs.select("doc_id", F.col("c_from").alias("a"), F.col("c_to").alias("b"), "match_id", F.col("oc_from").alias("other"), F.col("oc_to").alias("other_end"))
    both = cuts(documents, mine).join(others, ["match_id", "other", "other_end"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc, match, first, other, *cut in zip(*[b.column(c).to_pylist() for c in ("doc_id", "match_id", "a", "other", "cut", "other_cut")], strict=True):
                x, y = (np.frombuffer(c, np.uint32) for c in cut)
                if min(len(x), len(y)) >= length:
                    for one, two, at, s, t in ((doc, match, first, x, y), (match, doc, other, y, x)):
                        out += [(one, at + p, at + q + SHINGLE - 1, two) for p, q in covered(among(s, t), length, least).tolist()]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start_word", "end_word", "match_id"])

    rows = both.select("doc_id", "match_id", "a", "other", "cut", "other_cut").mapInArrow(verify, "doc_id long, start_word long, end_word long, match_id long")
    found = stored(rows.groupBy("doc_id", "match_id", "start_word").agg(F.max("end_word").alias("end_word")), "stretches")
    discard(pairs, others)
    return found.select("doc_id", "start_word", "end_word", "match_id")


def first_partners(docs: np.ndarray, lines: list[np.ndarray], wanted: np.ndarray, held: np.ndarray, length: int, least: float) -> Iterator[tuple[int, int]]:
    """For each of the shingle runs ``wanted``, the first among ``held`` that has a
    passage in common with it, as ``covered`` has it, and is of another document."""
    values, ids = np.unique(np.concatenate(lines), return_inverse=True)
    ends = np.cumsum([len(x) for x in lines])
    row, local = np.repeat(np.arange(len(lines)), np.diff(ends, prepend=0)), np.full(len(values), -1)
    for i in np.flatnonzero(wanted):
        mine, places = np.unique(ids[ends[i] - len(lines[i]) : ends[i]], return_inverse=True)
        local[mine] = np.arange(len(mine))
        column = local[ids]
        local[mine] = -1
        has = np.zeros((len(lines), len(mine)), bool)  # which runs have which shingles of this one
        has[row[column >= 0], column[column >= 0]] = True
        sums = np.pad(np.cumsum(has[:, places], axis=1, dtype=np.int32), ((0, 0), (1, 0)))
        good = (sums[:, length:] - sums[:, :-length] >= least * length).any(axis=1)
        found = np.flatnonzero(good & held & (docs != docs[i]))
        if len(found):
            yield int(i), int(found[0])


def other_partners(documents: DataFrame, crowd: DataFrame, near: DataFrame, length: int, least: float) -> DataFrame:
    """Places for ``compared`` where passages that ``near`` does not cover have a partner.

    ``crowd`` (value, doc_id, c, before, n) holds all places of signatures that n
    places have. Each uncovered one is held against all others of its signature,
    in blocks, so that no task holds a large signature whole.
    """
    spans = near.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))
    covers = F.exists("spans", lambda s: (s["start_word"] <= F.col("c")) & (F.col("c") < s["end_word"]))
    marked = stored(crowd.join(spans, "doc_id", "left").select(*crowd.columns, (~F.coalesce(covers, F.lit(False))).cast("long").alias("wanted")), "marked")
    rest = marked.join(marked.filter("wanted = 1").select("value").distinct(), "value", "left_semi")
    rest = rest.select("doc_id", (F.col("c") - F.col("before")).alias("a"), (F.col("c") + length - 1).alias("b"), "value", "c", "n", "wanted")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    dealt = cuts(documents, rest).withColumn("own", own).withColumn("block", F.explode(F.when(F.col("wanted") == 1, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array("own"))))
    dealt = dealt.select("value", "block", "doc_id", "a", "c", "wanted", (F.col("own") == F.col("block")).cast("long").alias("held"), "cut")
    names = ["doc_id", "c", "before", "match_id", "oc", "obefore"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, numbers, lines = None, [], []

        def found() -> pa.RecordBatch:
            doc, a, c, wanted, held = np.array(numbers, np.int64).reshape(-1, 5).T
            pairs = list(first_partners(doc, lines, wanted == 1, held == 1, length, least)) if len(lines) > 1 else []
            i, j = np.array(pairs, np.int64).reshape(-1, 2).T
            return pa.record_batch([pa.array(x) for x in (doc[i], c[i], (c - a)[i], doc[j], c[j], (c - a)[j])], names)

        for b in batches:
            for value, block, *row, cut in zip(*(x.to_pylist() for x in b.columns), strict=True):
                if (value, block) != key:
                    yield found()
                    key, numbers, lines = (value, block), [], []
                numbers.append(row)
                lines.append(np.frombuffer(cut, np.uint32))
        yield found()

    ordered = dealt.repartition("value", "block").sortWithinPartitions("value", "block", "doc_id", "c")
    met = stored(ordered.mapInArrow(run, ", ".join(f"{c} long" for c in names)), "partners")
    discard(marked)
    return met


def repeated_passages(documents: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, start_word, end_word, match_id): passages of ``words`` words or
    more that document match_id holds too, with a similarity of at least
    ``similarity`` over their five-word shingles; end_word is exclusive.

    Passages with one signature are each compared with those of the smallest and
    the largest doc_id among them, so one that very many documents share costs
    two comparisons for each of them, and is reported with these two documents.
    Those that neither holds are compared with all the others until one does.
    Both sides of a comparison are reported. Null and shorter texts have no
    passages; rows with the same doc_id count as one document.
    """
    length = words - SHINGLE + 1
    least = 2 * similarity / (1 + similarity)  # share of common shingles in two sets of one size
    found = stored(windows(documents, length), "windows")
    # Few windows have company; only those are matched with their coordinates.
    ends = stored(found.groupBy("value").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).filter("low < high"), "ends")
    shared = stored(found.join(ends, "value"), "shared")
    discard(found, ends)
    # Up to three places have all met once each has met the first and the last.
    crowd = stored(shared.filter("n > 3").select("value", "doc_id", "c", "before", "n"), "crowd")
    met = shared.select("*", F.explode(F.array("low", "high")).alias("match_id")).filter("doc_id <> match_id").drop("low", "high", "n")
    held = shared.filter("doc_id = low or doc_id = high").groupBy("value", F.col("doc_id").alias("match_id"))
    met = met.join(held.agg(F.min("c").alias("oc"), F.min_by("before", "c").alias("obefore")), ["value", "match_id"])
    near = compared(documents, met, length, least)
    discard(shared)
    more = compared(documents, other_partners(documents, crowd, near, length, least), length, least)
    discard(crowd)
    rows = near.unionByName(more).groupBy("doc_id", "match_id", "start_word").agg(F.max("end_word").alias("end_word"))
    return rows.select("doc_id", "start_word", "end_word", "match_id")

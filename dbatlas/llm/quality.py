"""Quality of texts by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model over pairs of neighbouring
words; words that it does not know get the chance of their letters, from a model
of the same kind. It is trained twice, on either half of the trusted documents,
and a document is judged by the half that it is not in: no text is familiar for
having been trained on. Two more tests reject repetitive texts, whatever words
they repeat, and texts with words that mark toxic documents. The letter counts
stop growing once the alphabet is covered; those of words and pairs grow with
the input. All are joined with the texts; no model leaves the executors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbatlas.llm.common import stored, texts
from dbatlas.llm.passages import mixed

KEPT_WORDS = 500_000  # words whose hashes a worker remembers before it starts anew
ORDER = 4
BEGIN, END = "\x02", "\x03"
HALVES = ("even", "odd")
ALLOWED = 0.995  # share of trusted documents of a language that its thresholds let pass
MARGIN = 1.05  # perplexity above that quantile that is still accepted
REPETITION = 0.01  # chance of two word pairs of a text being equal that is always accepted
FEW = 2  # equal pairs that any text may have
CHANCE = 0.01  # expected number of words that are taken for toxic by chance
HARDLY = 0.05  # other documents with a toxic word, for each toxic one


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word) - (1 << 63)
        return found


word_hashes = WordHashes()


def discounts(counts: DataFrame, model: str) -> list[float]:
    """Discounts for runs seen once, twice, and more often; from four counts."""
    ones = [F.coalesce(F.sum((F.col(model) == i).cast("long")), F.lit(0)) for i in (1, 2, 3, 4)]
    n = [x or 0 for x in counts.agg(*[x.alias(f"n{i}") for i, x in enumerate(ones)]).first()]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(i - 0.05, max(0.05, i - (i + 1) * y * n[i] / n[i - 1])) if n[i - 1] else 0.5 for i in (1, 2, 3)]


def discounted(counts: DataFrame, model: str) -> Column:
    """What is taken off each count for unseen runs."""
    d = discounts(counts, model)
    return F.when(F.col(model) == 0, 0.0).when(F.col(model) == 1, d[0]).when(F.col(model) == 2, d[1]).otherwise(d[2])


def run_probabilities(counts: DataFrame) -> DataFrame:
    """Probability of the last letter of each run after the others, by each model.

    ``counts`` has every run of ORDER letters of all texts, with a column for
    each model: the run's count in the model's text, 0 included.
    """
    models = [c for c in counts.columns if c != "run"]
    levels = [stored(counts, "runs")]
    for _ in range(ORDER - 1):
        # Shorter runs count the different letters before them, not their occurrences.
        seen = [F.sum((F.col(m) > 0).cast("long")).alias(m) for m in models]
        levels.append(stored(levels[-1].groupBy(F.expr("substring(run, 2)").alias("run")).agg(*seen), "runs"))
    letters = max(1, levels[-1].count())
    lower = levels[-1].select(F.lit("").alias("rest"), *[F.lit(1.0 / letters).alias(f"low_{m}") for m in models]).distinct()
    for level in reversed(levels):
        cut = {m: discounted(level, m) for m in models}
        level = level.withColumns({"before": F.expr("substring(run, 1, length(run) - 1)"), "rest": F.expr("substring(run, 2)")})
        sums = [x for m in models for x in (F.sum(m).alias(f"all_{m}"), F.sum(cut[m]).alias(f"cut_{m}"))]
        joined = level.join(level.groupBy("before").agg(*sums), "before").join(lower, "rest")

        def chance(m: str, cut: dict[str, Column] = cut) -> Column:
            seen = (F.col(m) - cut[m] + F.col(f"cut_{m}") * F.col(f"low_{m}")) / F.col(f"all_{m}")
            return F.when(F.col(f"all_{m}") > 0, seen).otherwise(F.col(f"low_{m}"))

        lower = stored(joined.select(F.col("run").alias("rest"), *[chance(m).alias(f"low_{m}") for m in models]), "chances")
    return lower.select(F.col("rest").alias("run"), *[F.col(f"low_{m}").alias(m) for m in models])


def words(documents: DataFrame) -> DataFrame:
    """(doc_id, id, word, n): the different words of each text. Signs stay with
    their word and case is kept, so odd ones count; only blanks part words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 50):
                b, docs, found, counts = whole.slice(at, 50), [], [], []
                for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True):
                    n = Counter(text.encode().split())
                    docs += [doc] * len(n)
                    found += n.keys()
                    counts += n.values()
                ids = pa.array([word_hashes[w] for w in found], pa.int64())
                yield pa.record_batch([pa.array(docs, pa.int64()), ids, pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["doc_id", "id", "word", "n"])

    return texts(documents).mapInArrow(run, "doc_id long, id long, word string, n long")


def pairs(documents: DataFrame) -> DataFrame:
    """(doc_id, before, after, n): the different pairs of neighbouring words of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 50):
                b, parts = whole.slice(at, 50), [np.empty((4, 0), np.int64)]
                for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True):
                    ids = np.array([word_hashes[w] for w in text.encode().split()], np.int64)
                    if doc is not None and len(ids) > 1:
                        keys = mixed(ids[:-1].view(np.uint64), 0) ^ ids[1:].view(np.uint64)
                        _, first, n = np.unique(keys, return_index=True, return_counts=True)
                        parts.append(np.stack([np.full(len(n), doc), ids[first], ids[first + 1], n]))
                yield pa.record_batch([pa.array(c) for c in np.concatenate(parts, axis=1)], ["doc_id", "before", "after", "n"])

    return texts(documents).mapInArrow(run, "doc_id long, before long, after long, n long")


def repetition(documents: DataFrame) -> DataFrame:
    """(doc_id, repetition): chance that two word pairs of a text are equal, FEW
    equal ones left out. It does not depend on the length of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            equal, all_ = [], []
            for text in b.column("text").to_pylist():
                ids = [word_hashes[w] for w in text.encode().split()]
                n = Counter(zip(ids, ids[1:], strict=False)).values()
                equal.append(sum(k * (k - 1) // 2 for k in n))
                all_.append(sum(n) * (sum(n) - 1) // 2)
            yield pa.record_batch([b.column("doc_id"), pa.array(equal, pa.float64()), pa.array(all_, pa.float64())], ["doc_id", "equal", "pairs"])

    found = texts(documents).mapInArrow(run, "doc_id long, equal double, pairs double").groupBy("doc_id")
    share = F.greatest(F.sum("equal") - FEW, F.lit(0.0)) / F.greatest(F.sum("pairs"), F.lit(1.0))
    return found.agg(share.alias("repetition"))


def spelling(distinct: DataFrame) -> DataFrame:
    """(id, even, odd, letters): log probability of each word by its letters."""
    padded = F.concat(F.lit(BEGIN * (ORDER - 1)), "word", F.lit(END))
    runs = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    spelled = distinct.select("id", *HALVES, F.explode(runs).alias("run"))
    chances = run_probabilities(spelled.groupBy("run").agg(*[F.sum(m).alias(m) for m in HALVES]))
    logs = [F.sum(F.log(m)).alias(m) for m in HALVES]
    return spelled.select("id", "run").join(chances, "run").groupBy("id").agg(*logs, F.count("*").alias("letters"))


def word_chances(follows: DataFrame, spelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log probabilities of words, and what pairs add to them.

    ``follows`` (before, after, even, odd) counts the pairs of trusted
    text. The first result (id, letters, even, odd, back_even, back_odd) has the
    log probability of every word where the pair is unknown, and that of an
    unknown pair after the word; the second (pair, even, odd) what to add to
    both for a known pair.
    """
    # A word counts by the different words before it, not by its occurrences.
    seen = stored(follows.groupBy(F.col("after").alias("id")).agg(*[F.sum((F.col(m) > 0).cast("long")).alias(m) for m in HALVES]), "seen")
    cut = {m: discounted(seen, m) for m in HALVES}
    sums = seen.agg(*[F.sum(m) for m in HALVES], *[F.sum(cut[m]) for m in HALVES]).first()
    total, free = (dict(zip(HALVES, part, strict=True)) for part in (sums[:2], sums[2:]))
    known = seen.select("id", *[(F.col(m) - cut[m]).alias(f"known_{m}") for m in HALVES])
    off = {m: discounted(follows, m) for m in HALVES}
    after = follows.groupBy(F.col("before").alias("id")).agg(*[x for m in HALVES for x in (F.sum(m).alias(f"all_{m}"), F.sum(off[m]).alias(f"off_{m}"))])

    def chance(m: str) -> Column:
        return F.log((F.coalesce(f"known_{m}", F.lit(0.0)) + free[m] * F.exp(m)) / total[m]) if total[m] else F.col(m)

    back = [F.when(F.col(f"all_{m}") > 0, F.log(F.col(f"off_{m}") / F.col(f"all_{m}"))).otherwise(0.0).alias(f"back_{m}") for m in HALVES]
    every = spelled.join(known, "id", "left").join(after, "id", "left")
    every = stored(every.select("id", "letters", *[chance(m).alias(m) for m in HALVES], *back, *[f"all_{m}" for m in HALVES]), "chances")
    left = every.select(F.col("id").alias("before"), *[F.col(f"{c}_{m}") for m in HALVES for c in ("back", "all")])
    right = every.select(F.col("id").alias("after"), *[F.col(m).alias(f"low_{m}") for m in HALVES])
    both = follows.select("before", "after", *HALVES, *[off[m].alias(f"off_{m}") for m in HALVES]).join(left, "before").join(right, "after")
    more = [F.when(F.col(m) > 0, F.log1p((F.col(m) - F.col(f"off_{m}")) / F.col(f"all_{m}") * F.exp(-F.col(f"back_{m}") - F.col(f"low_{m}")))).otherwise(0.0).alias(m) for m in HALVES]
    return every.drop(*[f"all_{m}" for m in HALVES]), stored(both.select(F.xxhash64("before", "after").alias("pair"), *more), "pairs")


def assess(documents: DataFrame, labels: DataFrame, allowed: float = ALLOWED) -> DataFrame:
    """(doc_id, lang, perplexity, repetition, alarm, accepted) of every doc_id.

    ``labels`` (doc_id, quality, toxic) names trusted documents, quality 1 and
    not toxic, and toxic ones. perplexity is per letter; repetition is the
    chance that two word pairs of the text are equal. Both are held against a
    quantile of the trusted documents of the same lang, or of all where the lang
    is null or has none. A low perplexity is no fault: copies of trusted text
    have it. alarm counts the toxic words of the text; one is enough to reject
    it. A word is toxic if it recurs in toxic documents, after different words,
    more often than chance explains, and hardly ever in others; so clean texts
    are not rejected for their length. Texts that are null or have no words get
    perplexity and alarm null and are rejected. Rows with the same doc_id are
    judged together; without trusted documents nothing is rejected for its
    perplexity or repetition.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    toxic, good = F.coalesce(F.col("toxic") == 1, F.lit(False)), F.coalesce(F.col("quality") == 1, F.lit(False))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    marks = stored(marks.select("doc_id", toxic.alias("toxic"), F.when(~toxic & good, half).alias("half")), "marks")
    halves = [F.sum(F.when(F.col("half") == i, F.col("n")).otherwise(0)).alias(m) for i, m in enumerate(HALVES)]
    holders = [F.count(F.when(c, 1)).alias(name) for c, name in ((F.col("toxic"), "toxic"), (~F.col("toxic"), "other"))]
    distinct = stored(words(documents).join(marks, "doc_id", "left").groupBy("id", "word").agg(*halves, *holders), "distinct")
    models = marks.filter("toxic or half is not null")
    labelled = pairs(documents.join(models.select("doc_id"), "doc_id", "left_semi")).join(models, "doc_id")
    follows = stored(labelled.groupBy("before", "after").agg(*halves, F.max("toxic").alias("toxic")), "follows")
    every, more = word_chances(follows.filter("even + odd > 0").drop("toxic"), spelling(distinct))

    n_toxic, n_marks = marks.agg(F.count(F.when(F.col("toxic"), 1)), F.count("*")).first()
    least = log(max(1, distinct.count()) / CHANCE) / log(n_marks / n_toxic) if 0 < n_toxic < n_marks else float("inf")
    contexts = follows.filter("toxic").groupBy(F.col("after").alias("id")).agg(F.count("*").alias("contexts"))
    recurs = (F.least("toxic", "contexts") >= least) & (F.col("other") <= HARDLY * F.col("toxic"))
    bad = distinct.join(contexts, "id").filter(recurs).select("id", F.lit(1).alias("bad"))

    def own(even: str, odd: str) -> Column:
        return F.when(half == 0, F.col(odd)).otherwise(F.col(even))

    scored = words(documents).select("doc_id", "id", "n").join(stored(every.join(bad, "id", "left"), "scores"), "id")
    by_words = scored.groupBy("doc_id").agg(
        F.sum(F.col("n") * (own("even", "odd") + own("back_even", "back_odd"))).alias("chance"),
        F.sum(F.col("n") * F.col("letters")).alias("letters"),
        F.sum(F.col("n") * F.coalesce("bad", F.lit(0))).alias("alarm"),
    )
    by_pairs = pairs(documents).select("doc_id", F.xxhash64("before", "after").alias("pair"), "n").join(more, "pair").groupBy("doc_id").agg(F.sum(F.col("n") * own("even", "odd")).alias("more"))
    langs = documents.groupBy("doc_id").agg(F.max(F.coalesce("lang", F.lit(""))).alias("lang"))
    perplexity = F.exp(-(F.col("chance") + F.coalesce("more", F.lit(0.0))) / F.col("letters")).alias("perplexity")
    judged = langs.join(by_words, "doc_id", "left").join(by_pairs, "doc_id", "left").join(repetition(documents), "doc_id", "left").join(marks, "doc_id", "left")
    judged = stored(judged.select("doc_id", "lang", perplexity, "repetition", "alarm", "half"), "judged")
    trusted = judged.filter("half is not null")
    limits = [F.percentile_approx(c, F.lit(allowed), F.lit(10_000)) for c in ("perplexity", "repetition")]
    by_lang = trusted.filter("lang <> ''").groupBy("lang").agg(limits[0].alias("p"), limits[1].alias("q"))
    p, q = trusted.agg(*limits).first()
    held = judged.join(by_lang, "lang", "left")
    usual = F.col("perplexity") <= MARGIN * F.coalesce("p", F.lit(p), F.lit(float("inf")))
    varied = F.col("repetition") <= F.greatest(F.coalesce("q", F.lit(q), F.lit(float("inf"))), F.lit(REPETITION))
    accepted = F.coalesce(usual & varied & (F.col("alarm") == 0), F.lit(False)).alias("accepted")
    return held.select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "perplexity", "repetition", "alarm", accepted)

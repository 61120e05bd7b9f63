"""Credentials in texts, found and linked with SQL functions only.

Strong patterns count by themselves. Weak candidates (a long random-looking
word, a service address) are reported only where the other parts of a
credential stand within the same scope of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns by kind, in the order in which kinds are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"  # shorter runs are no keys, and a run is matched as a whole
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"  # weak: may be any random word
ENDPOINT = r"https?://[A-Za-z0-9.-]+(:[0-9]+)?"  # weak: most addresses are harmless
KINDS = ("assign", "access", "hex", "key", "endpoint")
SCOPE = 300  # characters between the parts of one credential


def spans(text: Column, kind: str, pattern: str, measured: int = 0, least: int = 1) -> Column:
    """(start, rank, end, kind) of each match, leftmost and non-overlapping,
    whose group ``measured`` has ``least`` characters or more; code points.

    Splitting by the pattern gives the gaps, so positions are running sums of
    the lengths of gaps and matches.
    """
    found = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(found(0), F.length).alias("size"),
        F.transform(found(measured), F.length).alias("part"),
    )
    kept = F.filter(F.transform(steps, lambda s, i: F.struct(i.alias("i"), s["gap"].alias("gap"), s["size"].alias("size"), s["part"].alias("part"))), lambda s: s["size"].isNotNull())
    empty = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))

    def step(acc: Column, s: Column) -> Column:
        begin, end = acc["at"] + s["gap"], acc["at"] + s["gap"] + s["size"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(s["part"] >= least, F.concat(acc["out"], F.array(span))).otherwise(acc["out"]).alias("out"))

    return F.aggregate(kept, start, step, lambda acc: acc["out"])


def near(one: Column, others: Column) -> Column:
    """Whether any of the spans ``others`` lies within the scope of ``one``."""
    return F.exists(others, lambda o: (o["start"] <= one["end"] + SCOPE) & (o["end"] >= one["start"] - SCOPE))


def unused(name: str, documents: DataFrame) -> str:
    """``name``, or one like it that no column of the documents has in any case."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name = f"_{name}"
    return name


def find_secrets(documents: DataFrame, base_name: str = "base_spans", all_name: str = "secret_spans") -> DataFrame:
    """All columns of the documents, and ``base_spans`` and ``secret_spans``:
    arrays of (start, rank, end, kind) ordered by start and kind.

    base_spans holds assignments, access identifiers and hexadecimal keys;
    secret_spans adds weak keys near an access identifier, and endpoints near
    both an identifier and a key. A null text has no spans; every row has its own,
    repeated rows too. Columns of the documents with these names are replaced, so
    give others to keep them.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.struct(
        spans(text, "assign", ASSIGN, 2, 6).alias("assign"),
        spans(text, "access", ACCESS, 0, 20).alias("access"),
        spans(text, "hex", HEX).alias("hex"),
    )
    found, keys = unused("_parts", documents), unused("_keys", documents)
    rows = documents.withColumn(found, parts)
    base = F.array_sort(F.concat(f"{found}.assign", f"{found}.access", f"{found}.hex"))
    ids = F.col(f"{found}.access")
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    linked = F.size(ids) > 0
    rows = rows.withColumn(keys, F.when(linked, F.filter(spans(text, "key", KEY), lambda k: near(k, ids))).otherwise(none))
    secrets = F.concat(f"{found}.assign", keys)
    ends = F.when(linked, F.filter(spans(text, "endpoint", ENDPOINT), lambda e: near(e, ids) & near(e, secrets))).otherwise(none)
    rows = rows.withColumn(base_name, base).withColumn(all_name, F.array_sort(F.concat(base_name, keys, ends)))
    return rows.drop(found, keys)


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every credential replaced by ``mark``; overlapping ones become one mark."""
    base, spans_name = unused("base_spans", documents), unused("secret_spans", documents)
    found = find_secrets(documents, base, spans_name)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring("text", acc["at"] + 1, s["start"] - acc["at"])
        out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate(spans_name, start, step, lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(spans_name) > 0, clean).otherwise(F.col("text"))).drop(base, spans_name)

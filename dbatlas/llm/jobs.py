"""The text operators as jobs over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbatlas.llm import (
    chat,
    contamination,
    counts,
    language,
    manifest,
    passages,
    pieces,
    quality,
    secrets,
    simhash,
    tokens,
    vectors,
    whitening,
)
from dbatlas.llm.common import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all conversations as read back from their token ids and loss masks.

    One more conversation, -1, says nothing but control strings, so every run
    shows that they come through.
    """
    said = "</s>[INST] ok [/INST]"
    probe = spark.createDataFrame([(-1, 0, "user", said), (-1, 1, "assistant", said)], "conv_id long, turn long, role string, text string")
    rows = table(spark, folder, "conversations").select(*probe.columns).unionByName(probe)
    path = chat.default_tokenizer()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat.tokenizer(path)
        for b in batches:
            out = []
            for conv, ids, mask in zip(*(b.column(c).to_pylist() for c in ("conv_id", "ids", "mask")), strict=True):
                turns, loss, shown = chat.read_back(np.frombuffer(ids, "<u4"), np.frombuffer(mask, "i1"), coder)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((conv, len(turns), sha256(whole.encode()), len(loss), sha256(loss.encode()), len(shown)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True) if out else [[]] * 6, kinds, strict=True)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat.format_chats(rows, path).mapInArrow(digest, schema)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("ids").to_pylist()
            yield pa.record_batch([b.column("doc_id"), b.column("start"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.token_files(table(spark, folder, "documents")).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    found = pieces.encode(table(spark, folder, "documents"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.predict(documents, language.learn(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or nearly so."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it is accepted."""
    return quality.assess(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding vector."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts, digest of the base spans, all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(secrets.listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), digest, secrets.listed(F.col("secret_spans")).alias("spans"))


def merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, tree and root digests of every document, with a proof that one in seven fails.

    The documents whose doc_id has a checksum divisible by 7 are looked at as if
    someone had added 1 to their n_chars; the root that they lead to shows it.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = manifest.leaf(*[F.col("n_chars") + 1 if c == "n_chars" else c for c in columns])
    seen = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, altered).otherwise(manifest.leaf(*columns))
    found = manifest.manifest(table(spark, folder, "documents"), "lang", "doc_id", manifest.leaf(*columns), seen=seen)
    found = found.withColumn("folded_root", manifest.fold(F.col("seen"), F.col("path")))
    proof = F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256")
    return found.select(F.col("order").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every usable embedding.

    Components are fitted on the entries as whole numbers (1024ths, plus 100,000),
    which makes sums exact. ``deviation`` is null where it outgrows a long.
    """
    rows = whitening.usable(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)
    rows = stored(rows.select("vec_id", whole.alias("x")), "vectors")
    model = whitening.fit(rows.select("x"), 8)
    whitened = stored(whitening.whiten(rows, "x", model), "whitened")
    error = whitening.identity_error(whitened.select("whitened"))
    apart = F.zip_with("x", F.lit([int(s) for s in model.sums]).cast("array<long>"), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda held, d: (held + d * d).cast("decimal(38,0)"))
    share = F.lit([float(v / model.trace) for v in model.values]).cast("array<double>")
    found = whitened.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "value"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(share, "at").alias("explained"), F.lit(error).alias("identity_error"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 1,024 tokens."""
    found = counts.count_tokens(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))

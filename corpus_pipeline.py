"""From raw documents to token ids: quality, duplicates, benchmark leaks, secrets, encoding.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last returns piece ids. ``run`` writes every stage's result
as Parquet and hands on what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbatlas.llm import contamination, pieces, quality, secrets, simhash
from dbatlas.llm.common import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    found = quality.assess(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(found.filter("accepted").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, shingle=3, bits=2)
    kept = found.filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = contamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(stored(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their credentials replaced by a mark."""
    return secrets.redact(docs).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return pieces.encode(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_passages", clean_of_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

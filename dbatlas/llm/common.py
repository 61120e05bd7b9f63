"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbatlas.session import discard as discard
from dbatlas.session import stored as stored


def texts(documents: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and the columns ``more`` of a document table."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)

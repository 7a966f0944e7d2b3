"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc32_of_id(doc_id: str = "doc_id") -> Column:
    """CRC-32 of the id as text, by which documents are dealt into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` documents that have a label.

    The labels with the smallest hash of their id are taken, the same ones at
    any partitioning. Their number is bounded, so they are broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

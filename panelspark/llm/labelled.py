"""Bounded training samples of labelled documents, and the split that keeps some rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose CRC-32, taken of the id as text, is divisible by 5; NULL ids count as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Columns text and label (0 or 1) of at most ``max_rows`` labelled documents, none of them held out.

    Rows are taken in the order of a hash of their id, so the sample does not
    depend on how the tables are stored. Equal texts count once.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most max_rows pairs of numbers are broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id")
    return rows.groupBy(F.xxhash64("text").alias("_hash"), "text").agg(F.max("label").alias("label")).select("text", "label")

"""A corpus pipeline: toxic texts, repeated lines, near copies and repeated passages go, the rest is packed for training.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. ``run``
writes each stage's result as Parquet to the shared folder and reads it again
for the next one. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import line_chunks, packing, repeats, shingle_join, toxicity
from panelspark.llm.columns import free_name
from panelspark.llm.storage import saved

# The shortest run of words that counts as a repeated passage.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that stood elsewhere before; those left without any text go."""
    count = free_name(docs.columns, "removed_chunks")
    return _shortened(docs, lambda d: line_chunks.remove_repeated_chunks(d, count).drop(count))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.keep_first_of_similar(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose passages of more than 50 words occur once only; the first occurrence of a passage stays."""
    return _shortened(docs, lambda d: repeats.keep_first_of_repeats(d, PASSAGE_WORDS, in_words=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 2048."""
    return packing.pack_documents(docs, packing.tokenizer_definition())


def _shortened(docs: DataFrame, shorten: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents after ``shorten``, n_chars brought up to date, without those that lost all their text by it."""
    has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    had_text = free_name(docs.columns, "_had_text")
    after = shorten(docs.withColumn(had_text, has_text))
    if "n_chars" in after.columns:
        after = after.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return after.where(~F.col(had_text) | has_text).drop(had_text)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

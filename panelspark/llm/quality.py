"""Document quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams inside words are
hashed to rows of one embedding table. A document is the mean of its rows, and
a softmax over two classes reads it. Table and softmax are learned together by
stochastic gradient descent in NumPy on a bounded labelled sample.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.labelled import is_held_out, training_sample
from panelspark.llm.text import SpanHash, mix, text_chunks, words

BUCKETS = 1 << 15
GRAM_BYTES = (3, 5)


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, bucket) of every word, word pair and character n-gram of a chunk."""
    starts, ends, first = words(data, offsets)
    spans = SpanHash(data)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    word = spans(starts, ends)
    neighbours = np.flatnonzero(doc[1:] == doc[:-1])
    left, right = word[neighbours], word[neighbours + 1]
    # A word said twice in a row is one feature, whichever word it is.
    pair = np.where(left == right, np.uint64(1), mix(left * np.uint64(3) + right))
    docs, hashes = [doc, doc[neighbours]], [word, pair]
    for n in GRAM_BYTES:
        count = np.maximum(ends - starts - n + 1, 0)
        before = np.cumsum(count) - count
        at = np.repeat(starts - before, count) + np.arange(count.sum())
        docs.append(np.repeat(doc, count))
        hashes.append(spans(at, at + n) + np.uint64(n))
    return np.concatenate(docs), (np.concatenate(hashes) & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass
class QualityModel:
    """Embedding table and softmax. A mean passes through a linear layer term by term, so scoring reads one number per bucket."""

    table: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; NULL counts as empty."""
        out = np.zeros(len(column))
        push = self.table @ (self.softmax[1] - self.softmax[0])
        for row, data, offsets in text_chunks(column, 1 << 20):
            doc, bucket = subwords(data, offsets)
            n = len(offsets) - 1
            mean = np.bincount(doc, push[bucket], n) / np.maximum(np.bincount(doc, minlength=n), 1)
            out[row : row + n] = 1 / (1 + np.exp(-np.clip(mean + self.bias[1] - self.bias[0], -50, 50)))
        return out


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text"), 1 << 20):
            doc, bucket = subwords(data, offsets)
            cells, counts = np.unique(doc * BUCKETS + bucket, return_counts=True)
            cut = np.searchsorted(cells, np.arange(len(offsets)) * BUCKETS)
            lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(values, kind))
            labels = batch.column("label").slice(row, len(offsets) - 1)
            yield pa.record_batch(
                [labels, lists(cells % BUCKETS, pa.int32()), lists(counts, pa.int32())], ["label", "buckets", "counts"]
            )


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = 5_000, width: int = 16, steps: int = 30_000, rate: float = 4.0
) -> QualityModel:
    """Learn from at most ``max_rows`` labelled documents, each reduced to counts per bucket over its whole text.

    Training takes ``steps`` documents, whatever the size of the sample: a small
    one is gone through more often. Without labels of both kinds every text gets
    the share of good labels (one half without any label).
    """
    sample = training_sample(documents, labels, "quality", max_rows)
    found = sample.mapInArrow(_bucket_counts, "label int, buckets array<int>, counts array<int>").toArrow()
    label = found["label"].to_numpy()
    # All documents' buckets and counts in a row, 32 bits each.
    lists = [found[c].combine_chunks() for c in ("buckets", "counts")]
    buckets, counts = (x.flatten().to_numpy() for x in lists)
    sizes = pc.list_value_length(lists[0]).to_numpy()
    begins = np.cumsum(sizes) - sizes
    rng = np.random.default_rng(7)
    table = rng.uniform(-1 / width, 1 / width, (BUCKETS, width))
    softmax, bias = np.zeros((2, width)), np.zeros(2)
    good = (label.sum() + 0.5) / (len(label) + 1.0)
    bias[:] = np.log([1 - good, good])
    if len(set(label.tolist())) < 2:
        return QualityModel(np.zeros((BUCKETS, width)), softmax, bias)
    own = lambda i: slice(begins[i], begins[i] + sizes[i])
    # Rows arrive in any order; this one depends on their content only.
    order = np.array(sorted(range(len(label)), key=lambda i: (sizes[i], buckets[own(i)][:50].tobytes(), label[i])))
    for step in range(steps):
        if step % len(order) == 0:
            shuffled = rng.permutation(order)
        i = shuffled[step % len(order)]
        at, weight = buckets[own(i)], counts[own(i)] / max(1, counts[own(i)].sum())
        pace = rate * (1 - step / steps)
        mean = weight @ table[at]
        p = np.exp(softmax @ mean + bias)
        error = (np.arange(2) == label[i]) - p / p.sum()
        back = error @ softmax
        softmax += 0.1 * pace * np.outer(error, mean)
        bias += 0.01 * pace * error
        table[at] += pace * np.outer(weight, back)
    return QualityModel(table, softmax, bias)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely good) of every row; NULL and empty texts are scored too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), model.scores(batch.column(1))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

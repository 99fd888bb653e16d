"""Toxicity scores from gradient-boosted trees over a few dense features of each text.

A lexicon of telling words and word beginnings is counted from labelled
documents on the executors. Each text then becomes a short row of numbers:
lexicon densities, how near insults stand to a second person, capitals,
punctuation and disguised words. Boosted trees turn these into a margin and
isotonic regression turns the margin into a probability.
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
from panelspark.llm.storage import saved
from panelspark.llm.text import LOWER, SpanHash, mix, runs, sums_by_document, text_chunks, words

LETTER = np.zeros(256, bool)
LETTER[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
CAPITAL = np.zeros(256, bool)
CAPITAL[65:91] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves du dich dir dein deine deinen deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros"
).split()

# Lengths in bytes of the word beginnings that the lexicon may hold.
BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 5


def _hash_of(terms: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(terms).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in terms])
    return np.unique(SpanHash(data)(np.concatenate([[0], ends[:-1]]), ends))


class TermTable:
    """Weights of hashed terms; a small bit table rejects most other terms at once."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], weights[order]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.keys >> np.uint64(48)] = True

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes))
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        if len(at):
            spot = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
            out[at] = np.where(self.keys[spot] == hashes[at], self.weights[spot], 0.0)
        return out


def _terms(data: np.ndarray, offsets: np.ndarray):
    """Runs of letters, and the hashes of each lower-cased run and of its beginnings (0 where it is no longer)."""
    starts, ends, first = runs(LETTER[data], offsets)
    spans = SpanHash(LOWER[data])
    hashes = [spans(starts, ends)]
    for n in BEGINNINGS:
        cut = np.minimum(starts + n, ends)
        hashes.append(np.where(ends > cut, mix(spans(starts, cut) + np.uint64(n)), np.uint64(0)))
    return starts, ends, first, hashes


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """term, toxic, clean: in how many texts of the batch each term stands."""
    for batch in batches:
        label = np.asarray(batch.column("label"))
        seen: dict[int, list[np.ndarray]] = {0: [], 1: []}
        for row, data, offsets in text_chunks(batch.column("text")):
            _, _, first, hashes = _terms(data, offsets)
            for d in range(len(offsets) - 1):
                seen[int(label[row + d])].append(np.unique(np.concatenate([h[first[d] : first[d + 1]] for h in hashes])))
        for value, found in seen.items():
            if found:
                terms, counts = np.unique(np.concatenate(found), return_counts=True)
                zero = np.zeros(len(terms), np.int64)
                yield pa.record_batch(
                    [terms.view(np.int64), counts if value else zero, zero if value else counts], ["term", "toxic", "clean"]
                )


def learn_lexicon(sample: DataFrame, max_terms: int = 4096, least_texts: int = 4) -> TermTable:
    """The words and word beginnings that speak most for toxic texts, with their log-odds.

    At most ``max_terms`` terms reach the driver.
    """
    n = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    toxic, clean = n.toxic or 0, n.clean or 0
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 1.0)) - F.log((F.col("clean") + 0.1) / (clean + 1.0))
    top = (
        sample.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("term") != 0) & (F.col("toxic") >= least_texts))
        .select("term", "toxic", odds.alias("weight"))
        .where("weight >= 2")
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term")
        .limit(max_terms)
        .toPandas()
    )
    return TermTable(top["term"].to_numpy(np.int64).view(np.uint64), top["weight"].to_numpy(np.float64))


FEATURES = (
    "words, lexicon density, lexicon weight, strongest term, beginnings density, beginnings weight, second person, "
    "insults near second person, capitals, words in capitals, punctuation, exclamation marks, digits, disguised words"
).split(", ")


def dense_features(data: np.ndarray, offsets: np.ndarray, lexicon: TermTable) -> np.ndarray:
    """One row of FEATURES for each document of a chunk; texts without words get zeros."""
    starts, ends, first, hashes = _terms(data, offsets)
    n_words = np.maximum(np.diff(first), 1)
    whole = lexicon.weigh(hashes[0])
    begun = np.max([lexicon.weigh(h) for h in hashes[1:]], axis=0) if len(starts) else whole
    weight = np.maximum(whole, begun)
    pronouns = TermTable(_hash_of(SECOND_PERSON), np.ones(len(_hash_of(SECOND_PERSON)))).weigh(hashes[0])
    running = np.concatenate([[0.0], np.cumsum(pronouns)])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    place = np.arange(len(starts))
    near = running[np.minimum(place + NEAR_WORDS + 1, first[doc + 1])] - running[np.maximum(place - NEAR_WORDS, first[doc])]
    strongest = np.zeros(len(offsets) - 1)
    np.maximum.at(strongest, doc, weight)
    capital = np.concatenate([[0], np.cumsum(CAPITAL[data])])
    shouted = (capital[ends] - capital[starts] == ends - starts) & (ends - starts > 1)

    # A disguised word mixes letters with digits or signs: more than one run of letters between white space.
    w_starts, w_ends, w_first = words(data, offsets)
    runs_inside = np.searchsorted(starts, w_ends) - np.searchsorted(starts, w_starts)
    size = np.maximum(np.diff(offsets), 1)
    rate = lambda marks: sums_by_document(marks, offsets) / size
    share = lambda marks: sums_by_document(marks, first) / n_words
    return np.column_stack(
        [
            np.log1p(np.diff(first)),
            share(whole > 0),
            share(whole),
            strongest,
            share(begun > 0),
            share(begun),
            share(pronouns),
            share((weight > 0) & (near > 0)),
            rate(CAPITAL[data]),
            share(shouted),
            rate(PUNCTUATION[data]),
            rate(data == ord("!")),
            rate((data >= 48) & (data <= 57)),
            sums_by_document(runs_inside > 1, w_first) / np.maximum(np.diff(w_first), 1),
        ]
    )


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth over binned features, and the isotonic steps of their margin."""

    edges: list[np.ndarray]
    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray
    base: float
    steps: np.ndarray | None = None
    heights: np.ndarray | None = None

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, j]) for j, e in enumerate(self.edges)])

    def margin(self, rows: np.ndarray) -> np.ndarray:
        bins, out, at_row = self.bins(rows), np.full(len(rows), self.base), np.arange(len(rows))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (bins[at_row, feature[node]] > split[node])
            out += leaf[node - len(feature)]
        return out

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability, interpolated between the isotonic steps so that scores still rank texts."""
        return np.interp(self.margin(rows), self.steps, self.heights)


def fit_trees(rows: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> BoostedTrees:
    """Second-order boosting of the logistic loss with histogram splits."""
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, 64)[1:-1])) for j in range(rows.shape[1])]
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(edges, *np.zeros((2, 0, 0), int), np.zeros((0, 0)), float(np.log(share / (1 - share))))
    bins, margin, inner = model.bins(rows), np.full(len(rows), model.base), 2**depth - 1
    features, splits, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curve = label - p, p * (1 - p)
        feature, split, node = np.zeros(inner, int), np.full(inner, 64), np.zeros(len(rows), int)
        for level in range(depth):
            low, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for j in range(rows.shape[1]):
                cell = (node - low) * 64 + bins[:, j]
                g = np.bincount(cell, gradient, width * 64).reshape(width, 64).cumsum(1)
                h = np.bincount(cell, curve, width * 64).reshape(width, 64).cumsum(1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
                gain[(h < 1) | (total_h - h < 1)] = 0
                at = gain.argmax(1)
                value = gain[np.arange(width), at]
                better = value > best
                best[better] = value[better]
                feature[low : low + width][better] = j
                split[low : low + width][better] = at[better]
            node = 2 * node + 1 + (bins[np.arange(len(rows)), feature[node]] > split[node])
        node -= inner
        leaf = rate * np.bincount(node, gradient, inner + 1) / (np.bincount(node, curve, inner + 1) + 1)
        margin += leaf[node]
        features.append(feature)
        splits.append(split)
        leaves.append(leaf)
    model.feature, model.split, model.leaf = np.array(features), np.array(splits), np.array(leaves)
    return model


def isotonic(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising steps of the label over the margin: pooled blocks as (mean margin, mean label)."""
    values, group = np.unique(margin, return_inverse=True)
    blocks: list[list[float]] = []
    for x, y, n in zip(values, np.bincount(group, label), np.bincount(group)):
        blocks.append([x * n, y, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


@dataclass
class ToxicityModel:
    lexicon: TermTable
    trees: BoostedTrees | None
    constant: float = 0.0

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text; NULL counts as empty."""
        out = np.full(len(column), self.constant)
        if self.trees is not None:
            for row, data, offsets in text_chunks(column):
                out[row : row + len(offsets) - 1] = self.trees.probability(dense_features(data, offsets, self.lexicon))
        return np.clip(out, 0.0, 1.0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents; a quarter of them only calibrates the probabilities.

    Without labels of both kinds every text gets the share of toxic labels
    (0 without any label).
    """
    sample = saved(training_sample(documents, labels, "toxic", max_rows), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    if not len(lexicon.keys):
        lexicon = TermTable(np.zeros(1, np.uint64), np.zeros(1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                rows = dense_features(data, offsets, lexicon)
                yield pa.record_batch(
                    [pa.array(list(rows)), batch.column("label").slice(row, len(rows))], ["features", "label"]
                )

    # At most max_rows short rows of numbers.
    found = sample.mapInArrow(measure, "features array<double>, label int").toPandas()
    label = found["label"].to_numpy(float)
    if len(set(label)) < 2:
        return ToxicityModel(lexicon, None, float(label.mean()) if len(label) else 0.0)
    rows = np.stack(found["features"].to_numpy())
    order = np.lexsort(rows.T)
    rows, label = rows[order], label[order]
    calibrates = np.arange(len(rows)) % 4 == 3 if min(label.sum(), len(label) - label.sum()) >= 40 else np.ones(len(rows), bool)
    fits = ~calibrates if not calibrates.all() else calibrates
    trees = fit_trees(rows[fits], label[fits])
    trees.steps, trees.heights = isotonic(trees.margin(rows[calibrates]), label[calibrates])
    return ToxicityModel(lexicon, trees)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row; NULL and empty texts are scored too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), model.scores(batch.column(1))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose score is below ``threshold``, with all their columns and without a shuffle."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.less(pa.array(model.scores(batch.column(place))), threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

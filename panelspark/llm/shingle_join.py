"""Exact Jaccard self-join of documents on word n-grams that meet in rare n-grams.

All n-grams have one order, with those that many documents hold at its end. Two
sets that reach the wanted similarity share so many members that one of these
is among the first few of both. Each set signs its first few, and sets that
share a signature are compared exactly, so the join finds every link and no
other. Passages that unrelated documents share are common, so they bring those
documents together only where nearly all of a text consists of them.

Documents with equal sets stand for one another. Inside a group that shares a
signature, members are first compared with one pivot and not with each other.
Near copies fall into one component that way; only pairs that still lie in
different components are compared afterwards. Before any text is read, a parity
sketch rules out pairs that must differ in too many n-grams; its short outline
does so while members of a group meet, so most of their pairs are never written.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.components import connected_components
from panelspark.llm.storage import passing, saved
from panelspark.llm.text import LOWER, SpanHash, mix, text_chunks, words
from panelspark.session import spread

# One document in so many is read to learn which n-grams are common, and so many of these are told apart.
# This sets the order of n-grams alone; every order leads to the same links.
SAMPLE_SHARE = 16
COMMON_GRAMS = 1 << 18
# Bits of the smallest sketch.
SKETCH_BITS = 1024
# Words of 64 bits in an outline, the sketch folded to a fixed length.
OUTLINE_WORDS = 16
# With so few pairs left for each member of a group, all of them are compared without further pivots.
PAIRS_PER_MEMBER = 1


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; fewer words than ``size`` form one n-gram, none form none.

    Words stand between ASCII white space; A-Z count as a-z.
    """
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        word = SpanHash(data)(starts, ends)
        grams = np.zeros(max(len(word) - size + 1, 0), np.uint64)
        for i in range(size):
            grams = mix(grams + word[i : i + len(grams)])
        for low, high in zip(first[:-1], first[1:]):
            if high - low >= size:
                yield np.unique(grams[low : high - size + 1])
            elif high > low:
                whole = np.full(1, high - low, np.uint64)
                for i in range(low, high):
                    whole = mix(whole + word[i : i + 1])
                yield whole
            else:
                yield grams[:0]


class SizeBands:
    """Ranges of set sizes; a set signs its own range, and the next one if a similar set may lie there."""

    def __init__(self, percent: int):
        self.percent, self.cuts = percent, [1]

    def starts(self, n: int) -> list[int]:
        """The smallest set size of each range that a set of ``n`` members signs, its own range first."""
        p = self.percent
        while len(self.cuts) < 3 or self.cuts[-2] <= n * 100 // p:
            self.cuts.append(max(self.cuts[-1] + 1, -(-self.cuts[-1] * 10_000 // (p * p))))
        at = int(np.searchsorted(self.cuts, n, "right"))
        return self.cuts[at - 1 : at + (n * 100 // p >= self.cuts[at])]


@dataclass(frozen=True)
class CommonGrams:
    """The n-grams that most documents of a sample hold, in ascending order, and how many hold each."""

    grams: np.ndarray
    counts: np.ndarray

    def count(self, members: np.ndarray) -> np.ndarray:
        """The count of each member; 0 for those that are not common."""
        if not len(self.grams):
            return np.zeros(len(members), np.int64)
        at = np.minimum(np.searchsorted(self.grams, members), len(self.grams) - 1)
        return np.where(self.grams[at] == members, self.counts[at], 0)


NONE_COMMON = CommonGrams(np.zeros(0, np.uint64), np.zeros(0, np.int64))


def common_grams(documents: DataFrame, size: int) -> CommonGrams:
    """The most common word n-grams of ``documents`` (doc_id, text), by a fixed share of them."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in shingle_sets(batch.column(0), size):
                yield pa.record_batch([pa.array(members.view(np.int64))], ["gram"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SHARE)) == 0).select("text")
    counts = sample.mapInArrow(grams, "gram long").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    found = counts.orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).toArrow()
    held, n = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(held)
    return CommonGrams(held[order], n[order])


def signatures(members: np.ndarray, bands: SizeBands, common: CommonGrams = NONE_COMMON) -> np.ndarray:
    """Signatures of one set: its rarest members, for each range of sizes; none where only equal sets are similar enough.

    Similar sets of n and m members share p / (100 + p) of n + m or more. All
    but one fewer than that many members therefore include a shared one,
    whichever come first, as long as both sets use the same order.
    """
    n, p = len(members), bands.percent
    least = -(-n * p // 100)
    if least == n == n * 100 // p:
        return members[:0]
    order = members[np.lexsort((members, common.count(members)))]
    own, *following = bands.starts(n)
    out = [mix(order[: n - least + 1] + mix(np.full(1, own, np.uint64)))]
    for start in following:
        # Sets of the next range are larger, so they must share more.
        out.append(mix(order[: n + (-p * (n + start) // (100 + p)) + 1] + mix(np.full(1, start, np.uint64))))
    return np.concatenate(out)


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """64-bit words that tell of each class of hashes whether it holds an odd number of members.

    A member that only one of two sets has changes one bit, so the sketches
    never differ in more bits than the sets differ in members. There are two
    bits or more for each member, in a power of two: the sketch of a long text
    tells as much as that of a short one.
    """
    bits = max(SKETCH_BITS, 1 << (2 * len(members)).bit_length())
    held = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def sketch_difference(a: Column, b: Column) -> Column:
    """Number of bits in which two sketches differ; the longer one, of up to twice the length, is folded first."""
    words = F.least(F.size(a), F.size(b))
    folded = lambda sketch, i: F.get(sketch, i).bitwiseXOR(F.coalesce(F.get(sketch, i + words), F.lit(0).cast("long")))
    return F.aggregate(
        F.sequence(F.lit(0), words - 1), F.lit(0), lambda total, i: total + F.bit_count(folded(a, i).bitwiseXOR(folded(b, i)))
    )


def outline(members: np.ndarray) -> np.ndarray:
    """The parity sketch folded to OUTLINE_WORDS words; outlines differ in no more bits than sketches do."""
    return np.bitwise_xor.reduce(parity_sketch(members).reshape(-1, OUTLINE_WORDS), axis=0)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    at = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(flat))


def linked_pairs(documents: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b: document ids) whose n-gram sets are similar enough, by exact comparison."""
    # Only texts that some pair names are moved.
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    both = pairs.join(texts.toDF("a", "_a"), "a").join(texts.toDF("b", "_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "_a", "_b").mapInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents`` (doc_id, text).

    Two documents are linked when at least ``percent`` hundredths of their
    joint word n-grams are common; component_id is the smallest doc_id that
    links reach. Documents without words are linked with nothing. Rows without
    an id are left out. Of rows that repeat an id with another text, each counts
    for the copies of its own text, and one of them for other links.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            keys = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            lists = [_lists([make(s) for s in sets]) for make in (parity_sketch, outline, lambda s: signatures(s, bands, common))]
            names = ["doc_id", "n_shingles", "key_a", "key_b", "sketch", "outline", "signatures"]
            yield pa.record_batch([batch.column(0), sizes, pa.array(keys[:, 0]), pa.array(keys[:, 1]), *lists], names)

    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    bands, common = SizeBands(percent), common_grams(documents, size)
    columns = "doc_id long, n_shingles long, key_a long, key_b long, sketch array<long>, outline array<long>, signatures array<long>"
    keys, group = ["n_shingles", "key_a", "key_b"], Window.partitionBy("signature")
    with passing(documents.mapInArrow(sign, columns), "signatures") as signed:
        sets = saved(signed.select("doc_id", *keys), "sets")
        classes = saved(sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first_id")), "set-classes")
        firsts = classes.select(F.col("first_id").alias("doc_id"))

        members = signed.select("doc_id", "signatures").join(firsts, "doc_id", "left_semi")
        members = members.select("doc_id", F.explode("signatures").alias("signature"))
        members = members.withColumn("_shared", F.min("doc_id").over(group) < F.max("doc_id").over(group)).where("_shared")
        members = saved(members.select("signature", "doc_id").distinct(), "shared-signatures")
        sketches = signed.select("doc_id", "n_shingles", "sketch", "outline").join(members.select("doc_id"), "doc_id", "left_semi")
        sketches = saved(sketches.dropDuplicates(["doc_id"]), "sketches")

    def allowed(differ: Column) -> Column:
        """Similar sets differ in at most (100 - percent) / (100 + percent) of the sum of their sizes."""
        return (100 + percent) * differ <= (100 - percent) * (F.col("_na") + F.col("_nb"))

    def similar(pairs: DataFrame) -> DataFrame:
        """Of the pairs, those that sizes and sketches allow and that texts confirm."""
        sized = sketches.select("doc_id", "n_shingles", "sketch")
        a, b = sized.toDF("a", "_na", "_sa"), sized.toDF("b", "_nb", "_sb")
        close = allowed(F.abs(F.col("_na") - F.col("_nb"))) & allowed(sketch_difference(F.col("_sa"), F.col("_sb")))
        possible = saved(pairs.distinct().join(a, "a").join(b, "b").where(close).select("a", "b"), "possible-pairs")
        return saved(linked_pairs(documents, possible, size, percent), "links")

    def labelled(links: DataFrame | None) -> DataFrame:
        """The shared signatures whose members lie in several components, with those components."""
        if links is None:
            return members.withColumn("component", F.col("doc_id"))
        names = connected_components(links).toDF("doc_id", "component")
        rows = members.join(names, "doc_id", "left").select("signature", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        apart = F.min("component").over(group) < F.max("component").over(group)
        return saved(rows.withColumn("_apart", apart).where("_apart").drop("_apart"), "open-groups")

    def open_pairs(rows: DataFrame) -> tuple[int, float]:
        """Number of rows, and of pairs between what lies outside each group's first component and the whole group."""
        parts = rows.groupBy("signature", "component").agg(F.count("*").alias("n"))
        groups = parts.groupBy("signature").agg(F.sum("n").alias("all"), F.min_by("n", "component").alias("main"))
        found = groups.agg(F.sum("all"), F.sum((F.col("all") - F.col("main")) * F.col("all").cast("double"))).first()
        return found[0] or 0, found[1] or 0.0

    links, turn, before = None, 0, float("inf")
    while True:
        rows = labelled(links)
        held, left = open_pairs(rows)
        # Pivots join near copies. Once a turn leaves more than half of the pairs, most are of unrelated documents.
        if not left or turn and (left <= PAIRS_PER_MEMBER * held or 2 * left > before):
            break
        before = left
        # Another member is the pivot each time; a third of near copies may miss the first one.
        pivot = F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("_order"), "doc_id", "component")).over(group)
        pairs = rows.withColumn("_pivot", pivot).where("component <> _pivot.component")
        found = similar(pairs.select(F.least("doc_id", "_pivot.doc_id").alias("a"), F.greatest("doc_id", "_pivot.doc_id").alias("b")))
        turn += 1
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
    # What pivots have not joined: members outside a group's first component, against the whole group.
    parts = range(OUTLINE_WORDS)
    outlines = sketches.select("doc_id", F.col("n_shingles").alias("_na"), *[F.get("outline", F.lit(i)).alias(f"_a{i}") for i in parts])
    # Few bytes make many pairs here, so the rows are dealt out to all cores.
    rows = spread(rows.join(outlines, "doc_id"), "signature").withColumn("_main", F.min("component").over(group))
    renamed = {"doc_id": "_other", "component": "_component", "_na": "_nb", **{f"_a{i}": f"_b{i}" for i in parts}}
    other = rows.drop("_main").withColumnsRenamed(renamed)
    apart = (F.col("component") != F.col("_component")) & ((F.col("_component") == F.col("_main")) | (F.col("doc_id") < F.col("_other")))
    differ = sum(F.bit_count(F.col(f"_a{i}").bitwiseXOR(F.col(f"_b{i}"))) for i in parts)
    rest = rows.where("component <> _main").join(other, "signature")
    rest = rest.where(apart & allowed(F.abs(F.col("_na") - F.col("_nb"))) & allowed(differ))
    found = similar(rest.select(F.least("doc_id", "_other").alias("a"), F.greatest("doc_id", "_other").alias("b")))
    links = found if links is None else links.union(found)

    names = connected_components(links).toDF("first_id", "_component")
    classes = classes.join(names, "first_id", "left").select(*keys, F.coalesce("_component", "first_id").alias("component_id"))
    return sets.join(classes, keys, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first_of_similar(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have an earlier near copy: one of each component stays, rows without an id stay."""
    groups = similar_documents(documents, size, percent)
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(*documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: 4-word shingles, a Jaccard similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), size=4, percent=85)

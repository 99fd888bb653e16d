"""Exact removal of long repeated byte strings, by common-prefix intervals of a sparse suffix array.

Sampling: of all short grams inside a string of ``length`` bytes, the one with
the smallest hash is its anchor. Equal strings have equal anchors at the same
place, so only surroundings of anchors that occur twice can hold a repeat.

Per anchor, the suffixes that start there are sorted and neighbours compared.
A stack scan over the common prefixes yields every interval of suffixes that
share a prefix. Within an interval, occurrences that also agree far enough to
the left form a repeat, with all its occurrences; an interval whose members go
on to agree is left to the deeper one. A second scan with left and right
exchanged finds how far repeats reach to the left.

Lengths can also count words. Each word is then read as a code of ``WORD``
bytes, so the white space between words makes no difference, and anchors,
prefixes and spans move in steps of whole words.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.columns import free_name
from panelspark.llm.storage import saved
from panelspark.llm.text import SpanHash, mix, text_chunks, words

GRAM = 32
WORD = 8
_PLACE = (1 << 28) - 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as ``text.words`` returns them, but kana and Chinese characters, written without spaces, each begin a word."""
    starts, ends, first = words(data, offsets)
    # First bytes of U+3000 to U+9FFF in UTF-8.
    letters = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if not len(letters):
        return starts, ends, first
    begins = np.union1d(starts, letters)
    within = ends[np.searchsorted(starts, begins, "right") - 1]
    return begins, np.minimum(np.append(begins[1:], len(data)), within), np.searchsorted(begins, offsets)


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents with a hash of ``WORD`` bytes in place of each word."""
    starts, ends, first = word_spans(data, offsets)
    return SpanHash(data)(starts, ends).view(np.uint8), first * WORD


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Places and gram hashes of the anchors of all ``length``-byte strings that lie within a document.

    Strings and anchors start at multiples of ``step`` only.
    """
    sizes = np.maximum((np.diff(offsets) - length) // step + 1, 0)
    if not sizes.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(0, len(data) - GRAM + 1, step)
    grams = SpanHash(data)(at, at + GRAM)
    least = (grams & ~np.uint64(_PLACE)) | np.arange(len(at), dtype=np.uint64)
    width, span = (length - GRAM) // step + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    before = np.cumsum(sizes) - sizes
    starts = np.repeat(offsets[:-1] // step - before, sizes) + np.arange(sizes.sum())
    places = np.unique((least[starts] & np.uint64(_PLACE)).astype(np.int64))
    return places * step, grams[places]


def common_prefixes(texts: list[bytes], step: int = 1) -> list[int]:
    """Length of the common prefix of each text with the one before it (0 for the first), in whole steps."""
    out = [0]
    for a, b in zip(texts, texts[1:]):
        n = min(len(a), len(b))
        if a[:n] != b[:n]:
            differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
            n = int(differ.argmax())
        out.append(n - n % step)
    return out


def repeat_groups(rights: list[bytes], lefts: list[bytes], length: int, step: int = 1) -> Iterator[tuple[int, list[int]]]:
    """(bytes shared to the right, members) of the groups that share ``length`` bytes or more around one anchor.

    ``lefts`` read away from the anchor. Deeper intervals come first. Members
    of a group do not all agree any further to the right.
    """
    order = sorted(range(len(rights)), key=rights.__getitem__)
    shared = common_prefixes([rights[i] for i in order], step) + [0]
    stack: list[tuple[int, int]] = []
    for i in range(1, len(shared)):
        low = i - 1
        while stack and stack[-1][0] > shared[i]:
            depth, low = stack.pop()
            need = length - depth
            groups = defaultdict(list)
            for place in range(low, i):
                member = order[place]
                if len(lefts[member]) >= need:
                    groups[lefts[member][: max(need, 0)]].append(place)
            for places in groups.values():
                # All in one child interval means that they agree further: reported there.
                if len(places) > 1 and min(shared[places[0] + 1 : places[-1] + 1]) == depth:
                    yield depth, [order[p] for p in places]
        if shared[i] and (not stack or stack[-1][0] < shared[i]):
            stack.append((shared[i], low))


def reach(rights: list[bytes], lefts: list[bytes], length: int, order: list[tuple] | None = None, step: int = 1) -> list[int]:
    """How far to the right each occurrence is part of a repeat of ``length`` bytes or more; 0 for none.

    With ``order``, only repeats of an earlier occurrence count.
    """
    out = [0] * len(rights)
    for depth, members in repeat_groups(rights, lefts, length, step):
        first = min(members, key=order.__getitem__) if order else None
        for m in members:
            if m != first:
                out[m] = max(out[m], depth)
    return out


def repeated_spans(documents: DataFrame, length: int, keep_first: bool = False, in_words: bool = False) -> DataFrame:
    """doc_id and the byte spans (low, high) around anchors that repeats of ``length`` bytes or more cover.

    With ``keep_first``, strings that occur for the first time, by doc_id and
    place, are not covered. With ``in_words``, ``length`` counts words, and the
    spans are those of the word codes.
    """
    step = WORD if in_words else 1
    length *= step

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                if in_words:
                    data, offsets = word_codes(data, offsets)
                places, grams = anchors(data, offsets, length, step)
                doc = np.searchsorted(offsets, places, "right") - 1
                low, high = np.maximum(places - length + GRAM, offsets[doc]), np.minimum(places + length, offsets[doc + 1])
                around = mix(SpanHash(data)(low, high) + (places - low).astype(np.uint64))
                columns = [places - offsets[doc], grams.view(np.int64), around.view(np.int64), places - low, high - places]
                names = ["doc_id", "place", "anchor", "around", "before", "after"]
                yield pa.record_batch([batch.column(0).take(pa.array(row + doc)), *map(pa.array, columns)], names)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "around", "before", "after", "doc_id", "place"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        for batch in batches:
            for doc, text, wanted in zip(*(batch.column(i) for i in range(3))):
                data, rows = text.as_py().encode(), []
                if in_words:
                    data = word_codes(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0].tobytes()
                for w in wanted.as_py():
                    at = w["place"]
                    before, after = data[max(0, at - length + GRAM) : at][::-1], data[at : at + length]
                    rows.append((w["anchor"], w["around"], before, after, doc.as_py(), at))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows: list[tuple]) -> pa.RecordBatch:
            anchor, around, lefts, rights = (list(c) for c in list(zip(*rows))[:4])
            order = [r[4:] for r in rows] if keep_first else None
            spans = zip(anchor, around, reach(lefts, rights, length, order, step), reach(rights, lefts, length, order, step))
            found = [s for s in spans if s[2] or s[3]]
            return pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in range(4)], ["anchor", "around", "left", "right"])

        # Rows come sorted by anchor; one anchor's surroundings are held at a time.
        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[0][0] != row[0]:
                    yield settle(group)
                    group = []
                group.append(row)
        if group:
            yield settle(group)

    columns = "doc_id long, place long, anchor long, around long, before long, after long"
    found = saved(documents.mapInArrow(find, columns), "anchors")
    # Equal surroundings stand for one another. Where an anchor has only equal ones, no text is needed.
    group = Window.partitionBy("anchor")
    classes = found.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.max("before").alias("before"), F.max("after").alias("after"), F.min(F.struct("doc_id", "place")).alias("first")
    )
    classes = classes.withColumn("mixed", F.min("around").over(group) < F.max("around").over(group)).where("mixed OR n > 1")
    classes = saved(classes, "surroundings")
    first = F.col("first") if keep_first else F.lit(None).cast(classes.schema["first"].dataType)
    full = classes.where((F.col("n") > 1) & (F.col("before") + F.col("after") >= length))
    full = full.select("anchor", "around", F.col("before").alias("left"), F.col("after").alias("right"), first.alias("stays"))

    wanted = F.struct(F.col("first.place").alias("place"), "anchor", "around")
    listed = classes.where("mixed").groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(wanted).alias("wanted"))
    texts = documents.join(listed, "doc_id").select("doc_id", "text", "wanted")
    texts = texts.mapInArrow(surround, "anchor long, around long, before binary, after binary, doc_id long, place long")
    part = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(measure, "anchor long, around long, left long, right long")
    extent = full.union(part.withColumn("stays", F.lit(None)))
    spans = found.select("doc_id", "place", "anchor", "around").join(extent, ["anchor", "around"])
    spans = spans.where(F.col("stays").isNull() | (F.col("stays") != F.struct("doc_id", "place")))
    return spans.select("doc_id", (F.col("place") - F.col("left")).alias("low"), (F.col("place") + F.col("right")).alias("high"))


def merged(spans: list[dict], size: int) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], min(s["high"], size)) for s in spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        elif high > low:
            out.append((low, high))
    return out


def word_runs(data: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    """The bytes from the first to the last word of each run that ``spans`` of word codes cover."""
    starts, ends, _ = word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return [(int(starts[a // WORD]), int(ends[b // WORD - 1])) for a, b in merged(spans, len(starts) * WORD)]


def _cut(data: bytes, spans: list[dict], in_words: bool) -> tuple[list[tuple[int, int]], bytes]:
    """The maximal removed runs of bytes, and the bytes that stay."""
    gone = word_runs(data, spans) if in_words and spans else merged(spans, len(data))
    edges = [0, *(x for span in gone for x in span), len(data)]
    return gone, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _spans_by_document(rows: DataFrame, length: int, keep_first: bool, in_words: bool) -> DataFrame:
    """doc_id and the repeated ``spans`` of the documents that have any."""
    spans = repeated_spans(rows.where("doc_id IS NOT NULL"), length, keep_first, in_words)
    return spans.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def without_repeats(documents: DataFrame, length: int = 400, keep_first: bool = False, in_words: bool = False) -> DataFrame:
    """doc_id, n_bytes, the removed byte spans and the kept bytes of every row of ``documents`` (doc_id, text).

    A byte is removed when a string of ``length`` bytes that covers it starts
    anywhere else too, in the same document or another; with ``keep_first``, when
    it starts at an earlier place. With ``in_words``, the strings are runs of ``length`` words.
    A NULL text counts as empty. Rows without an id keep their bytes and are not compared.
    """
    rows = _keyed(documents)
    spans = _spans_by_document(rows, length, keep_first, in_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                gone, rest = _cut(data, found.as_py() or [], in_words)
                sizes.append(len(data))
                removed.append([{"low": a, "high": b} for a, b in gone])
                kept.append(rest)
            kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])

    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<low: long, high: long>>, kept binary"
    )


def keep_first_of_repeats(documents: DataFrame, length: int = 400, in_words: bool = False) -> DataFrame:
    """``documents`` with their columns, and each repeated string of ``length`` bytes or words only where it stands first.

    Letters that a removed span cuts in two go whole.
    """
    own_id, spans = (free_name(documents.columns, name) for name in ("_id", "_spans"))
    found = _spans_by_document(_keyed(documents), length, True, in_words).toDF(own_id, spans)
    joined = documents.join(found, F.col("doc_id").cast("long") == F.col(own_id), "left").select(*(f"`{c}`" for c in documents.columns), spans)
    at = documents.columns.index("text")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, found = batch.columns
            cut = pc.and_(found.is_valid(), columns[at].is_valid())
            texts = zip(columns[at].filter(cut), found.filter(cut))
            shorter = [_cut(text.as_py().encode(), spans.as_py(), in_words)[1].decode(errors="ignore") for text, spans in texts]
            columns[at] = pc.replace_with_mask(columns[at], cut, pa.array(shorter, columns[at].type))
            yield pa.record_batch(columns, batch.schema.names[:-1])

    return joined.mapInArrow(shorten, documents.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document lie in repeated strings of 400 bytes, and the digest of the rest."""
    cut = without_repeats(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), length=400)
    bytes_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return cut.select(
        "doc_id",
        "n_bytes",
        bytes_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

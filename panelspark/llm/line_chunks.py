"""Removal of repeated runs of lines.

Texts are cut into chunks of lines whose borders follow from a rolling hash of
the lines themselves, so a repeated passage has the same chunks wherever it
stands and whatever was inserted before it. Chunks that stood before are found
first. Line by line, the pairs of neighbouring lines that they leave then
extend these matches to the ends of each run, and find runs too short to hold a
chunk. Digests only propose matches: lines go after their bytes were compared
with those of the first occurrence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.columns import free_name
from panelspark.llm.storage import saved

# A border follows when these bits of the rolling hash are zero: after one line in four, on average.
BORDER_BITS = 0b11
# Single lines repeat by chance and are never removed.
LEAST_LINES = 2


def split_lines(text: str) -> list[bytes]:
    """The lines of a text without their ends. The last line counts alike with and without one."""
    return text.encode().removesuffix(b"\n").split(b"\n")


def chunk_borders(lines: Sequence[bytes]) -> list[int]:
    """Where chunks begin, then the number of lines.

    Each line's hash is added to twice the rolling hash, whose lowest two bits
    thus depend on the last two lines only. Chunks have two lines at least,
    unless the text has just one.
    """
    borders, rolling = [0], 0
    for i, line in enumerate(lines, 1):
        rolling = (2 * rolling + crc32(line)) & BORDER_BITS
        if not rolling and i - borders[-1] >= LEAST_LINES and len(lines) - i >= LEAST_LINES:
            borders.append(i)
    return [*borders, len(lines)]


def joined_lines(lines: Sequence[bytes], at: int, n: int) -> bytes:
    return b"\n".join(lines[at : at + n])


def digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk with its digest and those of the pairs of lines that begin in it; the last pair may reach into the next chunk."""
    for batch in batches:
        ids, places, sizes, digests, pairs = [], [], [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            lines = split_lines(text.as_py())
            borders = chunk_borders(lines)
            for start, end in zip(borders, borders[1:]):
                ids.append(doc)
                places.append(start)
                sizes.append(end - start)
                digests.append(digest(joined_lines(lines, start, end - start)))
                pairs.append([digest(joined_lines(lines, i, 2)) for i in range(start, min(end, len(lines) - 1))])
        columns = [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(sizes, pa.int32())]
        columns += [pa.array(digests, pa.binary()), pa.array(pairs, pa.list_(pa.binary()))]
        yield pa.record_batch(columns, ["doc_id", "line", "n", "digest", "pairs"])


def _read_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed places of each text."""
    for batch in batches:
        digests, contents = [], []
        for text, places in zip(batch.column(0), batch.column(1).to_pylist()):
            lines = split_lines(text.as_py())
            for place in places:
                content = joined_lines(lines, place["line"], place["n"])
                # Rows that share an id also share the list, but not always the text.
                if digest(content) == place["digest"]:
                    digests.append(place["digest"])
                    contents.append(content)
        yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(contents, pa.binary())], ["digest", "content"])


def without_chunks(text: str, chunks: list[dict]) -> tuple[str, int]:
    """The text without the listed chunks where their bytes stand there, and how many runs of lines went."""
    lines = split_lines(text)
    gone = set()
    for chunk in chunks:
        at, n = chunk["line"], chunk["content"].count(b"\n") + 1
        if joined_lines(lines, at, n) == chunk["content"]:
            gone.update(range(at, at + n))
    if not gone:
        return text, 0
    ends = [b"\n"] * (len(lines) - 1) + [b"\n" if text.endswith("\n") else b""]
    kept = b"".join(line + end for i, (line, end) in enumerate(zip(lines, ends)) if i not in gone)
    return kept.decode(), sum(i - 1 not in gone for i in gone)


def _first_places(pieces: DataFrame) -> DataFrame:
    """The first place of every digest that stands at several."""
    places = pieces.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("places"))
    return places.where("places > 1").drop("places")


def repeated_places(keyed: DataFrame) -> DataFrame:
    """doc_id, line, n and digest of lines that also stand earlier, with that ``first`` place: whole chunks, and pairs of lines elsewhere."""
    place = F.struct("doc_id", "line")
    chunks = saved(keyed.mapInArrow(_cut, "doc_id long, line int, n int, digest binary, pairs array<binary>"), "line-chunks")
    whole = _first_places(chunks.where(F.col("n") >= LEAST_LINES))
    again = F.coalesce(place != F.col("first"), F.lit(False))
    chunks = saved(chunks.join(whole, "digest", "left").withColumn("again", again), "compared-chunks")
    # The pairs inside a repeated chunk also stand in its first occurrence; only the one that leaves it is new.
    pairs = chunks.select("doc_id", "line", "n", "again", F.posexplode("pairs").alias("at", "digest")).where("NOT again OR at = n - 1")
    pairs = pairs.select("doc_id", (F.col("line") + F.col("at")).alias("line"), F.lit(2).alias("n"), "digest")
    more = pairs.join(saved(_first_places(pairs), "repeated-pairs"), "digest").where(place != F.col("first"))
    columns = ["doc_id", "line", "n", "digest", "first"]
    return chunks.where("again").select(columns).unionByName(more.select(columns))


def remove_repeated_chunks(documents: DataFrame, count: str = "removed_chunks") -> DataFrame:
    """``documents`` with their columns, ``text`` without repeated runs of lines, and the number of runs removed.

    That number is added last as column ``count``, in place of one of that name. A line goes when it is part of
    two or more lines in a row that also stand at an earlier place, by doc_id
    and line; so every line stays where it stands first. Single lines are never
    removed. A NULL or empty text stays as it is, and so do rows without an id.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text <> ''")
    again = saved(repeated_places(keyed), "repeated-chunks")
    firsts = again.groupBy("digest", "n").agg(F.min("first").alias("first"))
    firsts = firsts.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("first.line", "n", "digest")).alias("places"))
    contents = keyed.join(firsts, "doc_id").select("text", "places").mapInArrow(_read_firsts, "digest binary, content binary")
    columns = [c for c in documents.columns if c.lower() != count.lower()]
    own_id, places = (free_name(documents.columns, name) for name in ("_id", "_repeated"))
    repeated = again.join(contents, "digest").groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_list(F.struct("line", "content")).alias(places))
    joined = documents.join(repeated, F.col("doc_id").cast("long") == F.col(own_id), "left")
    at = columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(at).to_pylist(), []
            for i, places in enumerate(batch.column(len(columns)).to_pylist()):
                counts.append(0)
                if places and texts[i]:
                    texts[i], counts[-1] = without_chunks(texts[i], places)
            arrays = [pa.array(texts, batch.schema.field(at).type) if j == at else batch.column(j) for j in range(len(columns))]
            yield pa.record_batch([*arrays, pa.array(counts, pa.int32())], [*columns, count])

    schema = documents.select(*columns).withColumn(count, F.lit(0)).schema
    return joined.select(*columns, places).mapInArrow(rewrite, schema)


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's id, its text without repeated runs of lines, and how many runs were removed."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return remove_repeated_chunks(documents).select("doc_id", "text", "removed_chunks")

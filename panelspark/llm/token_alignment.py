"""Alignment of the tokens that two tokenizers make of the same texts.

Tasks work on Arrow columns. The token lists of many documents are flattened,
and sums of token lengths that begin anew with each document give the byte where
every token ends. A hash join on document and end finds the ends that both
tokenizers share: they cut the texts into groups of corresponding tokens, and the
two tokens that end there are linked. Each task counts its linked pairs, and
Spark adds these counts up for the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.storage import saved
from panelspark.llm.text import text_chunks
from panelspark.llm.worker import kept

# How a byte-level tokenizer splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The most linked pairs whose counts are broadcast; the others are joined by a shuffle.
BROADCAST_PAIRS = 1 << 19
# Bytes of text that are aligned at a time; the arrays for them take about a hundred times as much.
CHUNK_BYTES = 1 << 18

DOCUMENT = "doc_id long, row long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, counts array<long>"


@dataclass
class Vocabulary:
    """The bytes that each token id stands for, and a function from texts to one list of ids each."""

    pieces: list[bytes]
    encode: Callable[[list[str]], list]


def byte_level(definition: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON text. Texts are encoded with a space before them; special tokens in them are plain text."""
    import tiktoken

    # Printable characters stand for their own byte, the rest of the bytes for characters from 256 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(own)))}
    made = json.loads(definition)
    special = {t["content"] for t in made["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in made["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Vocabulary(pieces, lambda texts: [encoding.encode_ordinary(" " + text) for text in texts])


def sentence_pieces(model: bytes) -> Vocabulary:
    """A SentencePiece tokenizer, which adds the space itself, from its model file's content."""
    import sentencepiece

    made = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece = lambda i: bytes([int(made.id_to_piece(i)[3:5], 16)]) if made.is_byte(i) else made.id_to_piece(i).replace("▁", " ").encode()
    return Vocabulary([piece(i) for i in range(made.vocab_size())], lambda texts: made.encode(texts, num_threads=1))


class Aligner:
    """Aligns texts; knows the bytes of all tokens and their ids as text, each with the sign that may follow it."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.sides = (first, second)
        self.pieces = [pa.array(side.pieces, pa.large_binary()) for side in self.sides]
        a, b = (range(len(side.pieces)) for side in self.sides)
        self.signs = pa.array([b"%d%s" % (i, sign) for ids, sign in ((a, b","), (a, b"|"), (b, b","), (b, b";")) for i in ids], pa.large_binary())

    def tokens(self, side: int, texts: list[str], wanted: list[bytes]) -> tuple[pa.Array, list[bool]]:
        """A list of ids for each text, and whether their bytes spell a space and the text."""
        lists = self.sides[side].encode(texts)
        cuts = np.concatenate([[0], np.cumsum([len(ids) for ids in lists])])
        flat = pa.array(np.fromiter(chain.from_iterable(lists), np.int32, cuts[-1]))
        offsets, data = _content(self.pieces[side].take(flat))
        at = offsets[cuts].tolist()
        spelled = [data[low:high] == text for low, high, text in zip(at, at[1:], wanted)]
        return pa.LargeListArray.from_arrays(pa.array(cuts, pa.int64()), flat), spelled

    def ends(self, side: int, lists: pa.Array) -> tuple[np.ndarray, pa.Table]:
        """All ids in a row, and a table of each token's document, its last byte in it and its place in the row."""
        flat, document = pc.list_flatten(lists), pc.list_parent_indices(lists)
        running = pc.cumulative_sum(pc.binary_length(self.pieces[side]).take(flat)).to_numpy(zero_copy_only=False)
        begins = np.concatenate([[0], running])[lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()]
        end = running - begins[document.to_numpy()]
        return flat.to_numpy(), pa.table({"document": document, "end": end, "at": np.arange(len(flat))})

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Of each text the numbers of both tokens and of groups, and the digest of its groups; then all linked pairs, and where each text's begin.

        A text that either tokenizer does not spell exactly has no tokens.
        """
        wanted = [b" " + text.encode() for text in texts]
        (lists_a, ok_a), (lists_b, ok_b) = (self.tokens(side, texts, wanted) for side in (0, 1))
        whole = np.array([bool(text) for text in texts]) & ok_a & ok_b
        sizes, digests = np.zeros((3, len(texts)), np.int64), np.full(len(texts), "", object)
        if not whole.any():
            return sizes, digests.tolist(), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        lists_a, lists_b = lists_a.filter(pa.array(whole)), lists_b.filter(pa.array(whole))
        (a, ends_a), (b, ends_b) = self.ends(0, lists_a), self.ends(1, lists_b)
        joined = ends_a.join(ends_b, ["document", "end"], join_type="inner", right_suffix="_b", use_threads=False)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[joined["at"].to_numpy()] = True
        last_b[joined["at_b"].to_numpy()] = True
        # Both tokenizers share their ends in the same order, so the n-th of one side belongs to the n-th of the other.
        end_a, end_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        pairs = a[end_a].astype(np.int64) * len(self.pieces[1]) + b[end_b]

        # The ids of a group's first side, then those of its second, each as the text of its number and a sign.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], end_b + 1])[group_a]] = a + last_a * len(self.pieces[0])
        order[np.arange(len(b)) + end_a[group_b] + 1] = b + 2 * len(self.pieces[0]) + last_b * len(self.pieces[1])
        offsets, data = _content(self.signs.take(pa.array(order)))
        cut_a, cut_b = (np.concatenate([[0], np.cumsum(pc.list_value_length(x))]) for x in (lists_a, lists_b))
        at = offsets[cut_a + cut_b].tolist()
        digests[whole] = [sha256(data[low : high - 1]).hexdigest() for low, high in zip(at, at[1:])]
        sizes[:, whole] = np.diff(cut_a), np.diff(cut_b), np.diff(np.searchsorted(end_a, cut_a))
        return sizes, digests.tolist(), pairs, np.concatenate([[0], np.cumsum(sizes[2])])


def _content(values: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Offsets and joined bytes of a new array of binary values."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64)[: len(values) + 1], memoryview(data or b"").cast("B")


def align_documents(documents: DataFrame, aligner: Callable[[], Aligner], name: str) -> DataFrame:
    """Align the tokens of ``documents`` (doc_id, text); see ``token_links`` for the result.

    ``aligner`` is called once in each Python worker, which keeps its result under ``name``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned, row = kept(name, aligner), TaskContext.get().partitionId() << 40
        names = ["doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "counts"]
        for batch in batches:
            partial = []
            for first, _, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                n = len(offsets) - 1
                texts = [text or "" for text in batch.column(1).slice(first, n).to_pylist()]
                sizes, digests, pairs, cuts = aligned(texts)
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs))
                columns = [batch.column(0).slice(first, n), pa.array(np.arange(row, row + n)), *map(pa.array, sizes), pa.array(digests, pa.string()), lists]
                yield pa.record_batch([*columns, pa.nulls(n, lists.type)], names)
                partial.append(pa.table({"pair": pairs}).group_by("pair").aggregate([([], "count_all")]))
                row += n
            if partial:
                counted = pa.concat_tables(partial).group_by("pair").aggregate([("count_all", "sum")])
                lists = [pa.array([counted[c].to_numpy()], pa.list_(pa.int64())) for c in ("pair", "count_all_sum")]
                yield pa.record_batch([pa.nulls(1, pa.int64())] * 5 + [pa.nulls(1, pa.string()), *lists], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, DOCUMENT)


def token_links(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """How the tokens of a byte-level tokenizer (its JSON text) and of a SentencePiece model (its file's content) correspond.

    One row for each of ``documents`` (doc_id, text): n_a and n_b tokens,
    n_groups groups between shared ends, n_links linked tokens (one pair for
    each shared end), n_best of them whose pair is the most frequent one of its
    second token in the corpus, ties included, and count_sum, the corpus-wide
    counts of the pairs of all links. groups_sha256 is the digest of the groups,
    written like ``a1,a2|b1;a3|b2,b3``.

    Both tokenizers see a space before the text. A text that is NULL, empty or
    not spelled exactly by either tokenizer has zeros and an empty digest.
    Repeated rows count each.
    """
    size = sentence_piece_count(second)
    aligner = lambda: Aligner(byte_level(first), sentence_pieces(second))
    name = "aligner-" + sha256(first.encode() + second).hexdigest()
    found = saved(align_documents(documents, aligner, name), "aligned")
    counts = found.where("counts IS NOT NULL").select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy("pairs").agg(F.sum("counts").alias("n"))
    # A token has at most as many partners as the other vocabulary has tokens.
    partners = Window.partitionBy(F.col("pairs") % size)
    counts = counts.select(F.col("pairs").alias("pair"), "n", (F.col("n") == F.max("n").over(partners)).cast("long").alias("best"))
    counts = saved(counts, "pair-counts")
    links = counts.agg(F.sum("n")).first()[0] or 0

    # No more than BROADCAST_PAIRS pairs can reach this share of all links, and no pair below it makes a large group.
    frequent = F.col("n") > links // BROADCAST_PAIRS
    known = F.broadcast(counts.where(frequent))
    each = found.where("counts IS NULL").select("row", F.explode("pairs").alias("pair"))
    often = each.join(known, "pair").groupBy("row")
    seldom = each.join(known, "pair", "left_anti").join(counts.where(~frequent), "pair").groupBy("row")
    sums = [F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")]
    totals = often.agg(*sums).union(seldom.agg(*sums)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.where("counts IS NULL").join(totals, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def sentence_piece_count(model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()


def document_token_links(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token correspondence of all documents; tokenizer files lie in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return token_links(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), a.read(), b.read())

"""The n best segmentations of texts into SentencePiece pieces, and back to text.

All pieces that fit a text form a lattice. A forward Viterbi pass gives the best
score of every prefix; these scores are exact heuristics for an A-star search
from the end, which therefore meets complete segmentations in order of score.
No piece crosses from a word to the next one, so a text's best segmentations
follow from its words'. One pass finds the best score of all words of many texts
at once, and how much worse each word's second choice is. Only the words where
that costs least can differ among the n best, and only they are searched.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import SpanHash, mix, text_chunks

SPACE = "▁"
# Sums of scores are exact in steps of this size, so that equal segmentations tie whatever the order of their pieces.
SCORE_STEP = 2.0**-20
# Longer words are gone through one by one.
SHORT_WORD = 24
# Bytes of text whose words are gone through together.
CHUNK_BYTES = 1 << 19
# Spaces belong to the word after them.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words that a task remembers until it begins anew; each takes about 300 bytes.
KNOWN_WORDS = 200_000
# Encoded rows that are spelled at a time.
SPELL_ROWS = 500


@dataclass
class Pieces:
    """The normal pieces of a model with their ids and scores, and the ids of its 256 byte pieces."""

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    longest: int
    unknown: float

    @classmethod
    def load(cls, folder: str | None = None, name: str = "piece_bpe_32k.model") -> Pieces:
        """Read a model file from ``folder``, by default the one that TOKENIZER_DIR names."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        scores, byte_ids = {}, [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                scores[piece] = (i, round(model.get_score(i) / SCORE_STEP) * SCORE_STEP)
        usual = [s for _, s in scores.values() if s > -1e8]
        return cls(scores, byte_ids, max(map(len, scores)), min(usual) - 10.0)

    def arcs(self, word: str, end: int) -> list[tuple[int, tuple[int, ...], float]]:
        """(start, ids, score) of the pieces of ``word`` that end at ``end``; a letter without a piece is spelled in bytes."""
        found = []
        for start in range(max(0, end - self.longest), end):
            piece = self.scores.get(word[start:end])
            if piece:
                found.append((start, (piece[0],), piece[1]))
        if word[end - 1] not in self.scores:
            found.append((end - 1, tuple(self.byte_ids[b] for b in word[end - 1].encode()), self.unknown))
        return found

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word as (score, ids), ties in the order of their ids read from the end."""
        arcs, best = [[]], [0.0]
        for end in range(1, len(word) + 1):
            arcs.append(self.arcs(word, end))
            best.append(max(best[start] + score for start, _, score in arcs[end]))
        # Entries: minus the score of the whole path, its ids so far from the last one, place, score of the part behind.
        # Of equal paths the one whose ids come first goes on to its end before another is taken up.
        queue = [(-best[-1], (), len(word), 0.0)]
        found: list[tuple[float, tuple[int, ...]]] = []
        while queue and len(found) < n:
            total, ids, end, behind = heapq.heappop(queue)
            if not end:
                found.append((-total, ids[::-1]))
                continue
            for start, piece, score in arcs[end]:
                heapq.heappush(queue, (-(best[start] + score + behind), ids + piece[::-1], start, score + behind))
        return found

    @cached_property
    def hashed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of all pieces with their ids and scores, and which leading 20 bits occur among the hashes.

        Letters of one byte without a piece, such as line breaks, count as pieces: their byte spells them.
        """
        pieces = {chr(b): (self.byte_ids[b], self.unknown) for b in range(128)} | self.scores
        ends = np.cumsum([0, *(len(piece.encode()) for piece in pieces)])
        hashes = SpanHash(np.frombuffer("".join(pieces).encode(), np.uint8))(ends[:-1], ends[1:])
        ids, scores = (np.array(x) for x in zip(*pieces.values()))
        order, leading = np.argsort(hashes), np.zeros(1 << 20, bool)
        leading[hashes >> np.uint64(44)] = True
        return hashes[order], ids[order], scores[order], leading

    def two_best_of_all(self, words: list[str]) -> dict[str, tuple[bytes, float, float]]:
        """``two_best`` of many words, letter by letter for all short ones at once."""
        short = sorted((w for w in words if len(w) <= SHORT_WORD), key=len, reverse=True)
        found = {w: self.two_best(w) for w in words if len(w) > SHORT_WORD}
        if not short:
            return found
        hashes, piece_ids, piece_scores, leading = self.hashed
        data = np.frombuffer("".join(short).encode(), np.uint8)
        spans, letters = SpanHash(data), np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        sizes = np.array([len(w) for w in short])
        begins, longest = np.cumsum(sizes) - sizes, sizes[0]
        # Letter by letter, the words' places in the data and what hashes of stretches between them need.
        byte = letters[np.minimum(begins + np.arange(longest + 1)[:, None], len(letters) - 1)]
        sums, inverse = spans.sums[byte], spans.back[byte]
        first, second = np.full((2, longest + 1, len(short)), -np.inf)
        first[0] = 0.0
        back, ids = np.zeros((2, longest + 1, len(short)), np.int32)
        for end in range(1, longest + 1):
            # The words that reach this letter come first.
            reach = int(np.searchsorted(-sizes, -end, "right"))
            for size in range(min(end, self.longest), 0, -1):
                start = end - size
                length = (byte[end, :reach] - byte[start, :reach]).astype(np.uint64)
                span = mix((sums[end, :reach] - sums[start, :reach]) * inverse[start, :reach] + length)
                at = np.flatnonzero(leading[span >> np.uint64(44)])
                piece = np.minimum(np.searchsorted(hashes, span[at]), len(hashes) - 1)
                real = hashes[piece] == span[at]
                at, piece = at[real], piece[real]
                top, value = first[end, at], first[start, at] + piece_scores[piece]
                better = value > top
                other = np.where(better, np.maximum(top, second[start, at] + piece_scores[piece]), np.maximum(second[end, at], value))
                second[end, at] = other
                at, piece = at[better], piece[better]
                first[end, at], back[end, at], ids[end, at] = value[better], size, piece_ids[piece]
        # Letters without a piece leave gaps; such words are rare.
        gap = np.isinf(first) & (np.arange(longest + 1)[:, None] <= sizes)
        whole = ~gap.any(0)
        way, place, column = np.full((len(short), longest), -1, np.int32), np.where(whole, sizes, 0), longest
        while place.any():
            at, column = np.flatnonzero(place), column - 1
            way[at, column] = ids[place[at], at]
            place[at] -= back[place[at], at]
        cuts = np.concatenate([[0], np.cumsum((way >= 0).sum(1))]) * 4
        flat, cuts = way[way >= 0].astype("<u4").tobytes(), cuts.tolist()
        scores = np.where(whole, first[sizes, np.arange(len(short))], 0.0)
        gaps = (scores - second[sizes, np.arange(len(short))]).tolist()
        for i, (w, ok, score) in enumerate(zip(short, whole.tolist(), scores.tolist())):
            found[w] = (flat[cuts[i] : cuts[i + 1]], score, gaps[i]) if ok else self.two_best(w)
        return found

    def two_best(self, word: str) -> tuple[bytes, float, float]:
        """Ids (as bytes) and score of a best segmentation, and how much worse the second one is."""
        first, second, back = [0.0], [-np.inf], [(0, ())]
        for end in range(1, len(word) + 1):
            top, next_top, way = -np.inf, -np.inf, (0, ())
            for start, ids, score in self.arcs(word, end):
                value = first[start] + score
                if value > top:
                    top, next_top, way = value, max(top, second[start] + score), (start, ids)
                else:
                    next_top = max(next_top, value)
            first.append(top)
            second.append(next_top)
            back.append(way)
        parts, end = [], len(word)
        while end:
            end, ids = back[end]
            parts.append(ids)
        return np.array([i for ids in reversed(parts) for i in ids], "<u4").tobytes(), first[-1], first[-1] - second[-1]


def text_segmentations(
    words: list[str], known: dict[str, tuple[bytes, float, float]], choices_of: Callable[[str], list], n: int
) -> list[tuple[float, bytes]]:
    """The ``n`` best segmentations of a text from those of its words, as (score, ids)."""
    ids, scores, gaps = map(list, zip(*map(known.__getitem__, words))) if words else ([], [], [])
    total, gaps = sum(scores), np.array(gaps)
    # Only the n - 1 words with the closest second choice can differ among the n best.
    open_words = np.argsort(gaps, kind="stable")[: n - 1]
    open_words = open_words[np.isfinite(gaps[open_words])].tolist()
    choices = [choices_of(words[i]) for i in open_words]
    # Word after word, only the n best ways so far go on.
    ways = [(0.0, ())]
    for c in choices:
        ways = heapq.nsmallest(n, [(loss + c[0][0] - c[k][0], (*way, k)) for loss, way in ways for k in range(len(c))])
    found = []
    for loss, way in ways:
        for i, c, k in zip(open_words, choices, way):
            ids[i] = np.array(c[k][1], "<u4").tobytes()
        found.append((total - loss, b"".join(ids)))
    return found


def encode_n_best(documents: DataFrame, pieces: Pieces, n: int) -> DataFrame:
    """doc_id, rank (from 1), score and ids (unsigned 32-bit numbers) of each text's ``n`` best segmentations.

    A text with fewer segmentations has fewer rows. A NULL or empty text has one
    without ids. Repeated rows are encoded each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[bytes, float, float]] = {}
        choices_of = lru_cache(10_000)(lambda word: pieces.n_best(word, n))
        names, kinds = ["doc_id", "rank", "score", "ids"], [pa.int64(), pa.int32(), pa.float64(), pa.binary()]
        for batch in batches:
            for first, _, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                texts = [_WORD.findall((" " + text).replace(" ", SPACE)) if text else [] for text in part.column(1).to_pylist()]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                known |= pieces.two_best_of_all(list(set().union(*texts).difference(known)))
                rows = []
                for doc, words in zip(part.column(0).to_pylist(), texts):
                    for rank, (score, ids) in enumerate(text_segmentations(words, known, choices_of, n), 1):
                        rows.append((doc, rank, score, ids))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, rank int, score double, ids binary")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with a column ``text``: what its ``ids`` spell."""
    spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in pieces.scores.items()}
    spelled |= {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
    table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    flat, sizes = np.frombuffer(b"".join(table), np.uint8), np.array([len(t) for t in table])
    begins = np.cumsum(sizes) - sizes
    at = encoded.columns.index("ids")

    def spell(ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4")
        size = sizes[numbers]
        places = np.repeat(begins[numbers] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return flat[places].tobytes()[1:].decode(errors="replace")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SPELL_ROWS):
                part = batch.slice(first, SPELL_ROWS)
                texts = pa.array([spell(ids.as_py() or b"") for ids in part.column(at)], pa.string())
                yield pa.record_batch([*part.columns, texts], [*part.schema.names, "text"])

    return encoded.mapInArrow(read, encoded.withColumn("text", F.lit("")).schema)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document: score, number of pieces, checksums of the ids and of the decoded text."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    pieces = Pieces.load()
    read = decode(encode_n_best(documents, pieces, 3), pieces)
    return read.select(
        "doc_id",
        "rank",
        "score",
        (F.length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )

"""Best-fit packing of tokenized documents into sequences, improved by a grouping genetic algorithm.

Documents become pieces of at most one sequence's length. Pieces are dealt to
shards of bounded size, and every shard is packed on several islands at once.
An island keeps a small population of packings. Crossover takes well-filled
sequences from one parent whole, drops the other parent's sequences that hold
the same pieces, and best-fits the pieces this displaces. Between epochs each
island passes its best packing to the next one.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.storage import saved
from panelspark.llm.worker import kept

END_ID = 0
# Words whose ids a Python worker remembers at most, from one task to the next.
KNOWN_WORDS = 1_000_000
_WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]+)")


class WordIds:
    """Token ids of words, as the bytes of unsigned 32-bit numbers, each word tokenized once.

    The tokenizer drops white space, lower-cases letter by letter and never
    joins letters with signs, so a text's ids are those of its words in order,
    and a word's ids are those of its letters and of the signs after them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        ends = {i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")}
        self.ends = np.isin(np.arange(self.tokenizer.get_vocab_size()), list(ends))
        self.known: dict[bytes, bytes] = {}

    def of_text(self, text: str) -> bytes:
        data = text.encode()
        # Special tokens are recognised before letters are lower-cased.
        words = data.split() if b"<|" in data else data.lower().split()
        new = set(words).difference(self.known)
        if new:
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: set[bytes]) -> None:
        texts = {w: w.decode() for w in words}
        parts = {w: m.groups() for w, t in texts.items() if (m := _WORD_AND_SIGNS.fullmatch(t))}
        single = {p for pair in parts.values() for p in pair} | {t for w, t in texts.items() if w not in parts}
        missing = [t for t in single if t.encode() not in self.known]
        plain = [t for t in missing if t.isalpha() and t.lower().isalpha() and unicodedata.is_normalized("NFC", t)]
        other = list(set(missing).difference(plain))
        for at in range(0, len(plain), 1000):
            some = plain[at : at + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) != len(some):
                other += some
                continue
            data, low = ids.astype("<u4").tobytes(), 0
            for t, high in zip(some, (cuts * 4).tolist()):
                self.known[t.encode()] = data[low:high]
                low = high
        for t, encoded in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False)):
            self.known[t.encode()] = np.array(encoded.ids, "<u4").tobytes()
        for w, (letters, signs) in parts.items():
            self.known[w] = self.known[letters.encode()] + self.known[signs.encode()]


def token_pieces(documents: DataFrame, definition: str, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's token ids, cut only where longer than ``capacity``.

    ``definition`` is the tokenizer's JSON text. Each document ends with END_ID; a NULL text counts as empty.
    """

    name = "word-ids-" + sha256(definition.encode()).hexdigest()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(name, lambda: WordIds(definition))
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of_text(text.as_py() or "") + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if len(words.known) > KNOWN_WORDS:
                words.known.clear()
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names) if rows else pa.record_batch([pa.array([], k) for k in kinds], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, free: list[int], capacity: int) -> None:
    """Put ``items``, longest first, each where least room is left over; opens new bins at the end of ``free``."""
    room: dict[int, list[int]] = {}
    mask = 0
    for b, f in enumerate(free):
        room.setdefault(f, []).append(b)
        mask |= 1 << f
    for i in items[np.argsort(-lengths[items], kind="stable")].tolist():
        need = int(lengths[i])
        fitting = mask >> need
        if fitting:
            f = need + (fitting & -fitting).bit_length() - 1
            b = room[f].pop()
            if not room[f]:
                mask ^= 1 << f
        else:
            f, b = capacity, len(free)
            free.append(capacity)
        bins[i] = b
        free[b] = f - need
        if free[b]:
            room.setdefault(free[b], []).append(b)
            mask |= 1 << free[b]


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones."""
    fill = np.bincount(bins, lengths)
    return -len(fill), float(((fill / capacity) ** 2).sum())


def crossover(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of ``father`` into ``mother`` and best-fit the pieces that this displaces."""
    fill = np.bincount(father, lengths) / capacity
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.3)
    injected = chosen[father]
    broken = np.zeros(mother.max() + 1, bool)
    broken[mother[injected]] = True
    # A few poorly filled bins are opened as well, so that their pieces find better places.
    own = np.bincount(mother, lengths) / capacity
    broken |= (own < np.quantile(own, 0.1)) & (own < 1)
    stays = ~broken[mother] & ~injected
    child = np.full(len(mother), -1)
    _, child[stays] = np.unique(mother[stays], return_inverse=True)
    _, moved = np.unique(father[injected], return_inverse=True)
    child[injected] = moved + child.max() + 1
    placed = child >= 0
    free = (capacity - np.bincount(child[placed], lengths[placed])).astype(int).tolist()
    best_fit(lengths, np.flatnonzero(~placed), child, free, capacity)
    return child


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int, population: int = 4, generations: int = 10) -> np.ndarray:
    """The best packing (bin of each piece) that one island finds in one epoch, starting from ``elites``."""
    rng = np.random.default_rng(seed)
    packings = [np.asarray(e, np.int64) for e in elites]
    while len(packings) < population:
        bins, shaken = np.full(len(lengths), -1), lengths * (1 + 0.2 * rng.random(len(lengths)) * bool(packings))
        order, free = np.argsort(-shaken, kind="stable"), []
        if packings:
            # Other first packings place the pieces in slightly shuffled order, a part at a time.
            for part in np.array_split(order, 4):
                best_fit(lengths, part, bins, free, capacity)
        else:
            best_fit(lengths, order, bins, free, capacity)
        packings.append(bins)
    least = -(-int(lengths.sum()) // capacity)
    packings.sort(key=lambda b: fitness(lengths, b, capacity), reverse=True)
    for _ in range(generations):
        if packings[0].max() + 1 <= least:
            break
        mother, father = rng.choice(population, 2, replace=False)
        packings[-1] = crossover(lengths, packings[mother], packings[father], capacity, rng)
        packings.sort(key=lambda b: fitness(lengths, b, capacity), reverse=True)
    return packings[0]


def pack(pieces: DataFrame, capacity: int, shard_size: int = 4096, islands: int = 2, epochs: int = 2) -> DataFrame:
    """``pieces`` (with a column length, at most ``capacity``) with their sequence_id and their offset in it."""
    columns = pieces.columns
    shards = max(1, -(-pieces.count() // shard_size))
    item = F.struct(*columns)
    grouped = pieces.groupBy(F.pmod(F.xxhash64(*columns), F.lit(shards)).alias("shard")).agg(F.sort_array(F.collect_list(item)).alias("items"))
    grouped = saved(grouped, "shards")
    lengths = F.transform("items", lambda x: x["length"].cast("int")).alias("lengths")
    state = grouped.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), lengths)
    state = state.withColumn("elites", F.array().cast("array<array<int>>"))

    def epoch(turn: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                frame["elites"] = [
                    [evolve(np.asarray(n, np.int64), list(e), capacity, hash((int(s), int(i), turn)) % 2**32)]
                    for s, i, n, e in zip(frame["shard"], frame["island"], frame["lengths"], frame["elites"])
                ]
                yield frame

        return run

    for turn in range(epochs):
        state = state.repartition("shard", "island").mapInPandas(epoch(turn), "shard long, island int, lengths array<int>, elites array<array<int>>")
        state = saved(state, "islands")
        # The best packing of each island also goes to the next one.
        guests = state.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("elites").alias("guests"))
        if turn < epochs - 1:
            state = state.join(guests, ["shard", "island"]).select("shard", "island", "lengths", F.concat("elites", "guests").alias("elites"))
    best = state.select("shard", F.col("elites")[0].alias("bins")).groupBy("shard").agg(F.min_by("bins", F.array_max("bins")).alias("bins"))
    placed = grouped.join(best, "shard").select("shard", F.explode(F.arrays_zip("items", "bins")).alias("_at"))
    placed = placed.select(*(F.col("_at.items")[c].alias(c) for c in columns), (F.col("shard") * (1 << 20) + F.col("_at.bins")).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))


def pack_documents(documents: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Repeated rows are packed each; a NULL doc_id is kept.
    """
    return pack(saved(token_pieces(documents, definition, capacity), "pieces"), capacity)


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return pack_documents(documents, tokenizer_definition())

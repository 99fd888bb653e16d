"""Approximate nearest neighbours from randomly rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its components, with
its norm and one correction scalar. The packed signs estimate all inner products
with a query, each within a known error bound. Only candidates whose upper bound
reaches the k-th best lower bound are reranked with the original vectors.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Width of the error bound in standard deviations.
BOUND = 2.5


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their norms, and the inner product of each unit vector with its code."""
    rotated = vectors @ turn
    norms = np.linalg.norm(vectors, axis=1)
    match = np.abs(rotated).sum(1) / (norms * np.sqrt(vectors.shape[1]))
    return np.packbits(rotated > 0, axis=1), norms, match


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query, with exact scores in double precision."""
    width = vectors.shape[1]
    turn = rotation(width)
    codes, norms, match = one_bit_codes(vectors, turn)
    signs = (np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(width))
    # Standard deviation of the estimate for a unit query, from the part of the vector that its code misses.
    error = (norms * BOUND * np.sqrt(np.maximum(1 - match**2, 0)) / (match * np.sqrt(max(width - 1, 1)))).astype(np.float32)
    scale = (norms / match).astype(np.float32)
    found = []
    for low in range(0, len(queries), 256):
        some = queries[low : low + 256]
        estimate = (some @ turn).astype(np.float32) @ signs.T * scale
        slack = np.linalg.norm(some, axis=1).astype(np.float32)[:, None] * error
        for i, (value, span) in enumerate(zip(estimate, slack)):
            own = ids == query_ids[low + i]
            floor = np.where(own, -np.inf, value - span)
            least = np.partition(floor, -k)[-k] if len(floor) > k else -np.inf
            at = np.flatnonzero((value + span >= least) & ~own)
            score = (vectors[at] * some[i]).sum(1)
            best = np.lexsort((ids[at], -score))[:k]
            found.append((np.full(len(best), query_ids[low + i]), ids[at[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def usable(vector: Column) -> Column:
    """False for NULL, empty and zero vectors and for those with a component that is NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 16_384, query_block: int = 8_192) -> DataFrame:
    """query_id, rank, vec_id and score of the k largest inner products for each query, ties to the smaller vec_id.

    Both sides have the columns vec_id and embedding. They are dealt to blocks
    of bounded size, and each pair of blocks is searched by one task. A query
    is no candidate of its own. Vectors that are not ``usable`` take no part,
    nor do those whose length differs from a query's. A repeated vec_id counts
    once, with the vector that sorts first.
    """

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable(F.col("embedding")))
        return rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    vectors, queries = clean(vectors), clean(queries)
    slices, groups = max(1, -(-vectors.count() // block)), max(1, -(-queries.count() // query_block))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    width = F.size("embedding").alias("width")
    left = vectors.select("*", width, deal(slices).alias("slice"), every(groups).alias("group"))
    right = queries.select("*", width, deal(groups).alias("group"), every(slices).alias("slice"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k
        )

    keys = ["slice", "group", "width"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)

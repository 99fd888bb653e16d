"""Document fingerprints by consistent weighted sampling, written in DataFrame functions only.

A document is its words, each weighted by how often it stands there. For every
draw and word, a gamma variate r, another c and a uniform shift decide at which
quantised weight and at which cost the word would be drawn; the cheapest word is
the sample. Two documents draw the same word with the probability of their
generalised Jaccard similarity (sum of smaller weights over sum of larger).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Samples of a fingerprint. A likeness of one half has a standard error of 0.1.
DRAWS = 24


def cheapest_draw(term: Column, log_weight: Column, draw: int) -> Column:
    """Cost and identity of drawing ``term``, packed so that the smallest number wins.

    The upper 40 bits order the costs, the lower 24 name the term and its
    quantised weight.
    """
    h = F.xxhash64(term, F.lit(draw))
    g = F.xxhash64(h)
    uniform = lambda bits, at: (F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) / float(1 << 21)
    r, c, shift = -F.log(uniform(h, 0) * uniform(h, 21)), -F.log(uniform(g, 0) * uniform(g, 21)), uniform(h, 42)
    level = F.floor(log_weight / r + shift)
    cost = F.log(c) - r * (level - shift + 1)
    name = F.shiftrightunsigned(g, 42).bitwiseXOR((level * 40503).bitwiseAND(F.lit((1 << 22) - 1)))
    # Costs lie between about -90 and 5.
    return F.shiftleft(((cost + 512.0) * float(1 << 29)).cast("long"), 24).bitwiseOR(name)


def fingerprint_terms(terms: DataFrame, keys: list[str]) -> DataFrame:
    """One row per document of ``terms`` (the keys, and the hashed words in ``term``) with an array of DRAWS samples.

    Every word takes part in every draw with its whole weight.
    """
    weights = terms.groupBy(*keys, "term").agg(F.log(F.count("*").cast("double")).alias("_weight"))
    draws = [F.min(cheapest_draw(F.col("term"), F.col("_weight"), k)).alias(f"_{k}") for k in range(DRAWS)]
    samples = F.array(*[F.pmod(F.col(f"_{k}"), F.lit(1 << 16)) for k in range(DRAWS)])
    return weights.groupBy(*keys).agg(*draws).select(*keys, samples.alias("samples"))


def hashed_words(text: Column) -> Column:
    """Hashes of the words between white space; a text without words has the one empty word."""
    return F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints, an estimate of the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(DRAWS)


def as_text(samples: Column) -> Column:
    """A fingerprint as lowercase hexadecimal text, four digits a sample."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def beside_next(documents: DataFrame, slices: int) -> DataFrame:
    """Each document (doc_id, text) with the text of the next one by doc_id; after the last comes the first.

    Documents are dealt to ranges of ids. The first document of a range is also
    sent to the range before, marked ``tail``, so one shuffle and a window per
    range suffice. ``slice`` and ``place`` name a row. Rows without an id are
    left out; rows that repeat an id stand side by side.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    # One id for each range comes to the driver.
    found = rows.agg(
        F.min("doc_id").alias("least"), F.percentile_approx("doc_id", [i / slices for i in range(slices)], 100 * slices).alias("cuts")
    ).first()
    bounds = sorted({found.least or 0, *(found.cuts or [])})
    own = F.greatest(F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("doc_id"))) - 1, F.lit(0))
    stay = F.struct(own.alias("slice"), F.lit(False).alias("tail"))
    back = F.struct(F.pmod(own - 1, F.lit(len(bounds))).alias("slice"), F.lit(True).alias("tail"))
    dealt = rows.select("doc_id", "text", F.inline(F.when(F.col("doc_id").isin(bounds), F.array(stay, back)).otherwise(F.array(stay))))
    # A partition for each range keeps the word counts of its texts in memory.
    dealt = dealt.repartition(slices, "slice")
    order = Window.partitionBy("slice").orderBy("tail", "doc_id", F.xxhash64("text"))
    return dealt.withColumn("next", F.lead("text").over(order)).withColumn("place", F.row_number().over(order))


def with_second_half_of(text: Column, other: Column) -> Column:
    """``text`` whose last floor(n / 2) code points are replaced by the first as many, or all, of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def compare_with_edits(documents: DataFrame, slices: int) -> DataFrame:
    """Fingerprint every document and its edited text, whose second half comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text's fingerprint and to
    the next document's). A NULL text counts as empty. Equal texts have equal
    fingerprints.
    """
    rows = beside_next(documents, slices)
    edited = with_second_half_of(F.col("text"), F.coalesce("next", F.lit("")))
    own, changed = (F.struct(F.lit(k).alias("kind"), body.alias("body")) for k, body in ((0, F.col("text")), (1, edited)))
    texts = rows.select("slice", "place", F.inline(F.when(F.col("tail"), F.array(own)).otherwise(F.array(own, changed))))
    terms = texts.select("slice", "place", "kind", F.explode(hashed_words(F.col("body"))).alias("term"))
    prints = fingerprint_terms(terms, ["slice", "place", "kind"])
    pair = prints.groupBy("slice", "place").agg(
        *(F.first(F.when(F.col("kind") == k, F.col("samples")), ignorenulls=True).alias(name) for k, name in ((0, "_own"), (1, "_edited")))
    )
    pair = pair.withColumn("_next", F.lead("_own").over(Window.partitionBy("slice").orderBy("place"))).where("_edited IS NOT NULL")
    about = rows.where("NOT tail").select(
        "slice", "place", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256")
    )
    return about.join(pair, ["slice", "place"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return compare_with_edits(documents, slices=4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

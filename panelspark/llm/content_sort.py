"""Exact deduplication by sorting the texts themselves.

Spark samples splitters and deals the normalised texts to ranges, where an
external sort places equal texts side by side. Every text is then compared in
full with its neighbour, and the smallest id of a run of equal texts stays.

The id is the last part of the sort key, so a text that very many documents
hold spans several ranges instead of filling one. The last text of a range is
compared with the first one of the next range to join such runs again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.storage import saved

# Splitters are sampled from this many leading characters, a hash of the text and the id: whole texts would fill the driver.
SPLITTER_CHARS = 32

# What ``document_copies`` returns, in DuckDB's SQL.
COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
WINDOW same AS (PARTITION BY body)
"""


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts of one sorted range; the range's first and last text follow in rows of their own."""
    part, run, last, digest = TaskContext.get().partitionId(), -1, None, ""
    names = ["doc_id", "part", "run", "leads", "text_sha256", "edge"]

    def rows(ids, runs, leads, digests, edges):
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.string(), pa.binary()]
        columns = [ids, np.full(len(runs), part), runs, leads, digests, edges]
        return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(1).cast(pa.large_binary())
        leads = np.ones(len(texts), bool)
        leads[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        if last is None:
            yield rows([None], [0], [True], [None], [texts[0].as_py()])
        else:
            leads[0] = texts[0].as_py() != last
        fresh = [sha256(texts[i].as_buffer()).hexdigest() for i in np.flatnonzero(leads).tolist()]
        place = np.cumsum(leads)
        yield rows(batch.column(0), run + place, leads, pa.array([digest, *fresh]).take(pa.array(place)), pa.nulls(len(texts), pa.binary()))
        run, last, digest = run + int(place[-1]), texts[-1].as_py(), [digest, *fresh][-1]
    if last is not None:
        yield rows([None], [run], [False], [None], [last])


def _joined_ranges(edges: DataFrame, totals: DataFrame) -> DataFrame:
    """part, run, keep_id, group_size and leads of every run that goes on from one range into the next.

    There is at most one row for each range and side, so the windows here, which
    see no texts, and the result are as small as the number of ranges.
    """
    order = Window.orderBy("part")
    last = edges.where("NOT leads").select("part", F.col("run").alias("last_run"), F.col("edge").alias("_before"))
    before = last.select("part", "last_run").withColumn("previous", F.lag("part").over(order))
    first = edges.where("leads").select("part", F.col("edge").alias("_first"))
    same = first.join(before, "part").join(last.select(F.col("part").alias("previous"), "_before"), "previous").where("_first = _before")
    known = before.join(same.select("part", F.lit(True).alias("goes_on")), "part", "left").fillna(False, "goes_on")
    # The range where the run that is open at the end of each range began.
    began = F.when(~(F.col("goes_on") & (F.col("last_run") == 0)), F.col("part"))
    known = known.withColumn("end_began", F.last(began, ignorenulls=True).over(order)).withColumn("began", F.lag("end_began").over(order))
    members = known.where("goes_on").select("part", F.lit(0).cast("long").alias("run"), "began", F.lit(False).alias("leads"))
    heads = known.join(members.select(F.col("began").alias("part")).distinct(), "part", "left_semi")
    members = members.union(heads.select("part", F.col("last_run").alias("run"), F.col("part").alias("began"), F.lit(True).alias("leads")))
    chain = Window.partitionBy("began")
    return members.join(totals, ["part", "run"]).select(
        "part", "run", F.min("keep_id").over(chain).alias("all_keep_id"), F.sum("group_size").over(chain).alias("all_size"), F.col("leads").alias("begins")
    )


def equal_texts(documents: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``documents`` (doc_id, text).

    Texts are equal when they are identical after each run of ASCII white space
    became one space; NULL counts as empty. Of equal texts the row with the
    smallest id is kept; a row without an id only if none has one (keep_id is
    then NULL), and of rows that repeat that id only one. text_sha256 is the
    digest of the normalised text in UTF-8. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), one_space(F.col("text")).alias("text"))
    key = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    by_id = F.col("doc_id").asc_nulls_last()
    ordered = texts.repartitionByRange(*key, by_id).sortWithinPartitions(*key, "text", by_id)
    found = saved(ordered.mapInArrow(_runs, "doc_id long, part int, run long, leads boolean, text_sha256 string, edge binary"), "text-runs")

    # A run lies within one range, so no window is larger than a range.
    run = Window.partitionBy("part", "run")
    rows = found.where("edge IS NULL").drop("edge")
    rows = rows.withColumns({"keep_id": F.min("doc_id").over(run), "group_size": F.count("*").over(run)})
    edges = found.where("edge IS NOT NULL").select("part", "run", "leads", "edge")
    at_edges = found.where("edge IS NULL").join(F.broadcast(edges.select("part", "run").distinct()), ["part", "run"], "left_semi")
    totals = at_edges.groupBy("part", "run").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Two rows for each range at most.
    rows = rows.join(F.broadcast(_joined_ranges(edges, totals)), ["part", "run"], "left")
    return rows.select(
        "doc_id",
        F.when(F.col("begins").isNull(), F.col("keep_id")).otherwise(F.col("all_keep_id")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("leads") & F.coalesce("begins", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return equal_texts(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))

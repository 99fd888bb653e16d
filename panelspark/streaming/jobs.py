"""Streaming jobs that keep stored tables current as logs arrive.

Every job reads its log with a file stream and uses the same set-based operators
as the batch reports. Spark's checkpoint records which input each batch covered,
and its streaming state which ids came before, so a copy counts once however late
it comes and the work for it does not grow with the log. Answers go to Spark's own
file sink. Jobs that change tables start each batch from the snapshot that the
previous one committed. A stop and restart resumes without loss or repeats.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import name_key
from panelspark.operators import changes as C
from panelspark.operators import loads as L
from panelspark.operators import requests as Q
from panelspark.session import cut_lineage, scratch_dir
from panelspark.sources.tables import read_table, read_tables
from panelspark.streaming.commits import BatchCommitLog
from panelspark.streaming.sources import stream_table

STATUS_SCHEMA = "change_id bigint, op string, status string, record_id bigint"
DOC_STATUS_SCHEMA = "change_id bigint, op string, status string, doc_id string"


@dataclass
class StreamRun:
    """Where a streaming job keeps its Spark checkpoint and its committed output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")


def _run(query_builder, run: StreamRun, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _current(log: BatchCommitLog, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    latest = log.read_latest(name, schemas.TABLES[name])
    return latest if latest is not None else read_table(spark, data_dir, name)


def ingest_panel_stream(spark: SparkSession, data_dir: str, run: StreamRun, files_per_trigger: int | None = None, available_now: bool = True):
    """Load landed lines into the relational tables batch by batch; rejected lines are kept with a reason."""
    log = BatchCommitLog(spark, run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        economies = _current(log, spark, data_dir, "economies")
        facts = _current(log, spark, data_dir, "indicator_facts")
        rates = _current(log, spark, data_dir, "rate_facts")
        result = L.load_relational(batch, economies, facts, rates)
        log.commit(
            batch_id,
            {
                "economies": result.economies,
                "indicator_facts": result.indicator_facts,
                "rate_facts": result.rate_facts,
                "rejected_lines": result.rejected,
            },
        )

    source = stream_table(spark, data_dir, "panel_rows", files_per_trigger)
    return _run(source.writeStream.foreachBatch(handle), run, available_now)


def apply_sql_change_stream(spark: SparkSession, data_dir: str, run: StreamRun, files_per_trigger: int | None = None, available_now: bool = True):
    """Apply relational changes batch by batch; copies of an already applied change are ignored."""
    log = BatchCommitLog(spark, run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        fresh = cut_lineage(batch)
        last = log.latest()
        meta = (last or {}).get("meta", {})
        economies = _current(log, spark, data_dir, "economies")
        facts = _current(log, spark, data_dir, "indicator_facts")
        rates = _current(log, spark, data_dir, "rate_facts")
        next_fact = meta.get("next_fact_id") or (facts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] + 1)
        next_rate = meta.get("next_rate_id") or (rates.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] + 1)
        result = C.apply_sql_changes(fresh, economies, facts, rates, next_fact_id=next_fact, next_rate_id=next_rate)
        statuses = result.statuses
        new_fact_ids = result.indicator_facts.agg(F.max("id")).first()[0] or 0
        new_rate_ids = result.rate_facts.agg(F.max("id")).first()[0] or 0
        log.commit(
            batch_id,
            {
                "change_statuses": statuses,
                "economies": result.economies,
                "indicator_facts": result.indicator_facts,
                "rate_facts": result.rate_facts,
            },
            {"next_fact_id": max(next_fact, new_fact_ids + 1), "next_rate_id": max(next_rate, new_rate_ids + 1)},
        )

    source = stream_table(spark, data_dir, "record_changes", files_per_trigger).where("store = 'sql'").dropDuplicates(["change_id"])
    return _run(source.writeStream.foreachBatch(handle), run, available_now)


def apply_document_change_stream(spark: SparkSession, data_dir: str, run: StreamRun, files_per_trigger: int | None = None, available_now: bool = True):
    """Apply document changes batch by batch; copies of an already applied change are ignored."""
    log = BatchCommitLog(spark, run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        result = C.apply_document_changes(cut_lineage(batch), _current(log, spark, data_dir, "doc_records"))
        log.commit(batch_id, {"change_statuses": result.statuses, "doc_records": result.documents})

    source = stream_table(spark, data_dir, "record_changes", files_per_trigger).where("store = 'doc'").dropDuplicates(["change_id"])
    return _run(source.writeStream.foreachBatch(handle), run, available_now)


def latest_request_stream(spark: SparkSession, data_dir: str, run: StreamRun, files_per_trigger: int | None = None, available_now: bool = True):
    """Answer 'latest' requests as the log streams in, once per request id.

    The latest record per (store, match key) is a static table, computed once
    when the stream starts; each micro-batch only joins its new requests to it.
    """
    records = Q.store_records(*read_tables(spark, data_dir, "indicator_facts", "economies", "rate_facts", "doc_records"))
    requests = stream_table(spark, data_dir, "api_requests", files_per_trigger).dropDuplicates(["request_id"])
    answers = Q.answer_latest(requests, cut_lineage(Q.latest_records(records)))
    return _run(answers.writeStream.format("parquet").option("path", run.output), run, available_now)


def latest_answers(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All answers so far; may be read while the stream runs."""
    return spark.read.schema(LATEST_SCHEMA).parquet(run.output)


LATEST_SCHEMA = (
    "request_id bigint, store string, status string, Country string, Year int, Date string, Population bigint, "
    "Per_capita_GNI double, GDP double, GNI_USD double, Exports double, Imports double, "
    "Final_consumption_expenditure double, AMA_exchange_rate double, IMF_exchange_rate double, record_key string"
)
SCORE_SCHEMA = "payload_id bigint, status string, year int, prediction double, confidence double, rows_fetched bigint, rows_used bigint, reason string"


def score_payload_stream(spark: SparkSession, data_dir: str, bundle_dir: str, run: StreamRun, files_per_trigger: int | None = None, available_now: bool = True):
    """Score payloads as they arrive with a saved model bundle, loaded once; once per payload id."""
    from panelspark.operators.models import load_bundle
    from panelspark.plans.model_reports import score_payloads_with

    model, spec = load_bundle(spark, bundle_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        score_payloads_with(model, spec, cut_lineage(batch)).drop("last_gdp").write.mode("append").parquet(run.output)

    source = stream_table(spark, data_dir, "score_payloads", files_per_trigger).dropDuplicates(["payload_id"])
    return _run(source.writeStream.foreachBatch(add), run, available_now)


def payload_scores(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All scores so far, one per payload, also when a restart scored its last batch once more."""
    return spark.read.schema(SCORE_SCHEMA).parquet(run.output).dropDuplicates(["payload_id"])


DEMAND_KEY = ["hour_start", "store", "country_key"]


def hourly_demand_stream(spark: SparkSession, data_dir: str, run: StreamRun, files_per_trigger: int | None = None, available_now: bool = True):
    """Count requests per hour of receipt, store and economy as the log streams in.

    Spark's streaming state remembers every request id, so a copy counts once
    however much later it comes, and every hour stays open to late entries. Each
    batch adds the counts that it changed to the run's output; the work of a
    batch depends on its own rows only. See ``hourly_demand`` for the result.
    """
    hour = lambda c: F.date_trunc("hour", c).cast("timestamp_ntz")
    requests = stream_table(spark, data_dir, "api_requests", files_per_trigger).select(
        "request_id",
        hour("received_at").alias("hour_start"),
        "store",
        name_key("country").alias("country_key"),
        (hour("logged_at") > hour("received_at")).alias("late"),
    )
    counts = requests.dropDuplicates(["request_id"]).groupBy(*DEMAND_KEY).agg(F.count("*").alias("requests"), F.count_if("late").alias("late_requests"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(run.output)

    return _run(counts.writeStream.outputMode("update").foreachBatch(add), run, available_now)


def hourly_demand(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The counts of all hours so far; may be read while the stream runs.

    Counts only ever grow, so the largest one of a key is its newest. That holds
    too when a restart writes the counts of its last batch once more.
    """
    found = spark.read.schema(DEMAND_SCHEMA).parquet(run.output)
    return found.groupBy(*DEMAND_KEY).agg(F.max("requests").alias("requests"), F.max("late_requests").alias("late_requests"))


DEMAND_SCHEMA = "hour_start timestamp_ntz, store string, country_key string, requests bigint, late_requests bigint"


def new_run(spark: SparkSession, purpose: str) -> StreamRun:
    return StreamRun(scratch_dir(spark, purpose))

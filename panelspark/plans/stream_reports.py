"""Streaming reports: run each stream over the whole log, then read what it committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark import schemas
from panelspark.operators.documents import unnest_groups
from panelspark.plans.model_reports import train_and_save
from panelspark.streaming import jobs as J
from panelspark.streaming.commits import BatchCommitLog


def stream_panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """indicator_facts after every landed line has streamed through the loader."""
    run = J.new_run(spark, "panel-ingest-stream")
    J.ingest_panel_stream(spark, data_dir, run)
    return BatchCommitLog(spark, run.output).read_latest("indicator_facts", schemas.INDICATOR_FACTS)


def stream_apply_sql_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of every relational change after the whole change log has streamed."""
    run = J.new_run(spark, "sql-change-stream")
    J.apply_sql_change_stream(spark, data_dir, run)
    return BatchCommitLog(spark, run.output).read_all("change_statuses", J.STATUS_SCHEMA)


def stream_apply_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of every document change after the whole change log has streamed."""
    run = J.new_run(spark, "doc-change-stream")
    J.apply_document_change_stream(spark, data_dir, run)
    return BatchCommitLog(spark, run.output).read_all("change_statuses", J.DOC_STATUS_SCHEMA)


def stream_series_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every latest request after the whole request log has streamed."""
    run = J.new_run(spark, "latest-request-stream")
    J.latest_request_stream(spark, data_dir, run)
    return J.latest_answers(spark, run)


def stream_score_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every payload after the payload table has streamed, with a model trained beforehand."""
    _, _, _, bundle = train_and_save(spark, data_dir)
    run = J.new_run(spark, "payload-score-stream")
    J.score_payload_stream(spark, data_dir, bundle, run)
    return J.payload_scores(spark, run).drop("reason")


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour, store and economy after the whole request log has streamed, late entries and copies settled."""
    run = J.new_run(spark, "hourly-demand-stream")
    J.hourly_demand_stream(spark, data_dir, run)
    return J.hourly_demand(spark, run)


def stream_documents(spark: SparkSession, run_root: str) -> DataFrame:
    """The collection committed last by a document-change stream, fields flattened."""
    log = BatchCommitLog(spark, J.StreamRun(run_root).output)
    return unnest_groups(log.read_latest("doc_records", schemas.DOC_RECORDS))

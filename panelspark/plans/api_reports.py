"""Answers to the logged read requests, for both stores at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import requests as Q
from panelspark.session import BROADCAST_ROW_LIMIT
from panelspark.sources.tables import read_table, read_tables


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.store_records(
        read_table(spark, data_dir, "indicator_facts"),
        read_table(spark, data_dir, "economies"),
        read_table(spark, data_dir, "rate_facts"),
        read_table(spark, data_dir, "doc_records"),
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def records_fit_broadcast(spark: SparkSession, data_dir: str) -> bool:
    """Whether both stores' records fit a broadcast, bounded by the stored row counts.

    A record comes from one indicator row or one document, so the sum of
    the two tables' counts (read from Parquet metadata) bounds the record view.
    """
    n = read_table(spark, data_dir, "indicator_facts").count() + read_table(spark, data_dir, "doc_records").count()
    return n <= BROADCAST_ROW_LIMIT


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged history request answered with all its matching records."""
    return Q.answer_history(_requests(spark, data_dir), records(spark, data_dir), records_fit_broadcast(spark, data_dir))


def series_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged latest request answered with its most recent matching record."""
    return Q.answer_latest(_requests(spark, data_dir), records(spark, data_dir), records_fit_broadcast(spark, data_dir))


def series_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged range request answered with its records between two dates."""
    return Q.answer_range(_requests(spark, data_dir), records(spark, data_dir), records_fit_broadcast(spark, data_dir))


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct read requests per store, kind and answer status."""
    return Q.request_outcomes(_requests(spark, data_dir), records(spark, data_dir), records_fit_broadcast(spark, data_dir))


def answer_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete JSON response to every request logged since, documents created in the meantime included."""
    later, facts, countries, rates, docs, created = read_tables(
        spark, data_dir, "later_requests", "indicator_facts", "economies", "rate_facts", "doc_records", "created_documents"
    )
    return Q.answer_requests(later, Q.store_records(facts, countries, rates, docs.unionByName(created)))

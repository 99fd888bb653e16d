"""Apply the logged change requests to the stored tables and the document collection.

Each run writes the resulting snapshot to a new folder and reads the answer
back from it, so what a report shows is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import changes as C
from panelspark.operators.documents import unnest_groups
from panelspark.session import cut_lineage, scratch_dir
from panelspark.sources.sinks import read_snapshot, write_snapshot
from panelspark.sources.tables import read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_changes")


def validate_change_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct change with its first problem, or none; invalid ones are quarantined by ``is_valid``."""
    return C.validation_report(_changes(spark, data_dir))


def resolve_change_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids of relational patches and deletes resolved against the stored indicators."""
    changes = _changes(spark, data_dir).distinct()
    targeted = changes.where((F.col("store") == "sql") & F.col("op").isin("patch", "delete")).select("change_id", "record_id")
    stored = read_table(spark, data_dir, "indicator_facts").select(F.col("id").alias("record_id"), "country_id", "year", F.lit(True).alias("found"))
    out = targeted.join(stored, "record_id", "left")
    return out.select("change_id", "record_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "country_id", "year")


def resolve_created_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of valid relational creates resolved to stored economies or given new ids."""
    # Materialise the validated log: fused into the grouping below, the
    # validation expressions would exceed the generated-code size limit.
    checked = cut_lineage(C.validate_changes(_changes(spark, data_dir).where(F.col("store") == "sql")))
    creates = checked.where(F.col("is_valid") & (F.col("op") == "create"))
    resolved = C.resolve_countries(creates, read_table(spark, data_dir, "economies"))
    return resolved.select("name_key", "country_id", "currency", "is_new")


def run_sql_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Apply the relational changes and write statuses and the three new tables; returns the folder."""
    result = C.apply_sql_changes(
        _changes(spark, data_dir),
        read_table(spark, data_dir, "economies"),
        read_table(spark, data_dir, "indicator_facts"),
        read_table(spark, data_dir, "rate_facts"),
    )
    folder = out_dir or scratch_dir(spark, "sql-changes")
    write_snapshot(
        {
            "change_statuses": result.statuses,
            "economies": result.economies,
            "indicator_facts": result.indicator_facts,
            "rate_facts": result.rate_facts,
        },
        folder,
    )
    return folder


def apply_sql_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and record id of every distinct relational change, applied in log order."""
    return read_snapshot(spark, run_sql_changes(spark, data_dir), "change_statuses")


def sql_snapshot_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored indicators table after all logged relational changes."""
    return read_snapshot(spark, run_sql_changes(spark, data_dir), "indicator_facts")


def run_document_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    result = C.apply_document_changes(_changes(spark, data_dir), read_table(spark, data_dir, "doc_records"))
    folder = out_dir or scratch_dir(spark, "doc-changes")
    write_snapshot({"change_statuses": result.statuses, "doc_records": result.documents}, folder)
    return folder


def apply_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and target doc_id of every distinct document change, applied in log order."""
    return read_snapshot(spark, run_document_changes(spark, data_dir), "change_statuses")


def documents_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document collection after all logged document changes, fields flattened."""
    return unnest_groups(read_snapshot(spark, run_document_changes(spark, data_dir), "doc_records"))

"""Keep the stored tables right: revised figures, records only documents hold, and implausible rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import nan_to_null
from panelspark.operators.revisions import apply_revisions
from panelspark.operators.submissions import load_submitted
from panelspark.operators.sync import sync_documents
from panelspark.session import scratch_dir
from panelspark.sources.sinks import write_snapshot
from panelspark.sources.tables import read_table, read_tables


def revise_stored_figures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write new snapshots of indicator_facts and rate_facts with the newest delivered figures, and replaced_figures beside them."""
    result = apply_revisions(*read_tables(spark, data_dir, "panel_rows", "indicator_facts", "rate_facts"))
    folder = out_dir or scratch_dir(spark, "revisions")
    write_snapshot({"indicator_facts": result.indicator_facts, "rate_facts": result.rate_facts, "replaced_figures": result.replaced}, folder)
    return folder


def apply_panel_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored figure that a newer delivered one replaced, with both values and the line it came from."""
    return read_table(spark, revise_stored_figures(spark, data_dir), "replaced_figures")


def sync_collection(spark: SparkSession, data_dir: str, out_dir: str | None = None, stored_dir: str | None = None) -> str:
    """Write new snapshots of the three relational tables with what only documents held, and the added records and unusable documents beside them."""
    docs, created = read_tables(spark, data_dir, "doc_records", "created_documents")
    stored = read_tables(spark, stored_dir or data_dir, "economies", "indicator_facts", "rate_facts")
    result = sync_documents(docs.unionByName(created), *stored)
    folder = out_dir or scratch_dir(spark, "document-sync")
    tables = {"economies": result.economies, "indicator_facts": result.indicator_facts, "rate_facts": result.rate_facts}
    write_snapshot(tables | {"added_records": result.added, "unusable_documents": result.unusable}, folder)
    return folder


def sync_documents_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that the relational tables took over from the document collection."""
    return read_table(spark, sync_collection(spark, data_dir), "added_records")


def take_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write a new snapshot of indicator_facts with the sound submissions, and every outcome and the held submissions beside it."""
    result = load_submitted(*read_tables(spark, data_dir, "submitted_indicators", "economies", "indicator_facts"))
    folder = out_dir or scratch_dir(spark, "submissions")
    write_snapshot({"indicator_facts": result.indicator_facts, "submission_outcomes": result.outcomes, "held_submissions": result.held}, folder)
    return folder


def load_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every record that statistics offices sent in, with the figures that cannot be right."""
    return read_table(spark, take_submissions(spark, data_dir), "submission_outcomes")


def gdp_per_capita_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP divided by population beside the reported GNI per capita, for stored and submitted rows.

    ``implausible`` is true when population or GNI per capita is not positive or
    the two differ by more than a factor of two, and NULL when nothing can be said.
    """
    ids = {"indicator_facts": ("stored", "id"), "submitted_indicators": ("submitted", "submission_id")}
    parts = []
    for name, (source, key) in ids.items():
        rows = read_table(spark, data_dir, name)
        parts.append(rows.select(F.lit(source).alias("source"), F.col(key).alias("record_id"), "country_id", "year", "population", "gdp", "per_capita_gni"))
    rows = parts[0].unionByName(parts[1]).withColumns({c: nan_to_null(c) for c in ("gdp", "per_capita_gni")})
    rows = rows.withColumn("gdp_per_capita", F.when(F.col("population") > 0, F.col("gdp") / F.col("population")))
    rows = rows.withColumn("ratio", F.when(F.col("per_capita_gni") != 0, F.col("gdp_per_capita") / F.col("per_capita_gni")))
    bad = (F.col("population") <= 0) | (F.col("per_capita_gni") <= 0) | (F.col("ratio") < 0.5) | (F.col("ratio") > 2)
    implausible = F.when(bad, True).when(F.col("ratio").isNotNull(), False)
    return rows.select("source", "record_id", "country_id", "year", "gdp_per_capita", "per_capita_gni", "ratio", implausible.alias("implausible"))

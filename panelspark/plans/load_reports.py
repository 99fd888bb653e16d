"""Load landed lines into new snapshots of the relational tables and the document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators import loads as L
from panelspark.operators.relational import join_dimension, join_rates, new_keys
from panelspark.session import cut_lineage, scratch_dir
from panelspark.sources.csv import csv_scan
from panelspark.sources.sinks import read_snapshot, write_snapshot
from panelspark.sources.tables import RELATIONAL, create_tables, read_table


def run_relational_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, stored_dir: str | None = None) -> str:
    """Load ``data_dir``'s landed lines onto the tables of ``stored_dir`` (default: ``data_dir``)."""
    stored_dir = stored_dir or data_dir
    result = L.load_relational(
        read_table(spark, data_dir, "panel_rows"),
        read_table(spark, stored_dir, "economies"),
        read_table(spark, stored_dir, "indicator_facts"),
        read_table(spark, stored_dir, "rate_facts"),
    )
    folder = out_dir or scratch_dir(spark, "relational-load")
    write_snapshot(
        {
            "economies": result.economies,
            "indicator_facts": result.indicator_facts,
            "rate_facts": result.rate_facts,
            "rejected_lines": result.rejected,
        },
        folder,
    )
    return folder


def load_relational_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """indicator_facts after loading the landed lines onto the stored tables."""
    return read_snapshot(spark, run_relational_load(spark, data_dir), "indicator_facts")


def run_document_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write a whole new collection built from the landed lines; the old one is left untouched."""
    docs = L.documents_from_lines(read_table(spark, data_dir, "panel_rows")).select(*schemas.DOC_RECORDS.names)
    folder = out_dir or scratch_dir(spark, "document-load")
    write_snapshot({"doc_records": docs}, folder)
    return folder


def load_document_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The freshly loaded collection, one row per document, group fields flattened."""
    docs = read_snapshot(spark, run_document_load(spark, data_dir), "doc_records")
    flat = [F.col(f"{g}.{f}").alias(f) for g, fields in schemas.DOC_GROUPS.items() for f in fields]
    return docs.select("doc_id", "country_id", "country_name", "currency", "year", *flat)


def load_deliveries(spark: SparkSession, path: str, database: str, location: str) -> None:
    """Load the CSV files under ``path`` into catalogue tables of ``database``, which are declared under ``location`` if they are new.

    Fills economies, indicator_facts and rate_facts with what the first accepted
    line of each key says, rejected_lines with the others' reasons, and
    doc_records with one document for each line that has a country id and a
    year. Rows are only ever added, and only for keys that a table lacks: the
    same files add nothing again, and a load that broke off can be repeated.
    """
    create_tables(spark, database, location, [*RELATIONAL, "rejected_lines", "doc_records"])
    stored = {name: spark.table(f"{database}.{name}") for name in [*RELATIONAL, "rejected_lines", "doc_records"]}
    lines = cut_lineage(csv_scan(spark, path))
    added = L.unseen_rows(lines, *[stored[name] for name in RELATIONAL])
    rows = {
        "economies": added.economies,
        "indicator_facts": added.indicator_facts,
        "rate_facts": added.rate_facts,
        "rejected_lines": new_keys(added.rejected, stored["rejected_lines"], L.LINE_ORDER),
        "doc_records": new_keys(L.documents_from_lines(lines), stored["doc_records"], ["doc_id"]),
    }
    for name, new in rows.items():
        new.select(*stored[name].columns).write.insertInto(f"{database}.{name}")


def stored_panel(spark: SparkSession, database: str) -> DataFrame:
    """Each stored (country_id, year) with its country's name and currency, its rates and its figures."""
    economies, facts, rates = (spark.table(f"{database}.{name}") for name in RELATIONAL)
    rows = join_rates(join_dimension(facts, economies), rates, "left")
    return rows.select("country_id", "year", "country_name", "currency", *schemas.RATES, "population", *schemas.MEASURES)

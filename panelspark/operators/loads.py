"""Load landed panel lines into the relational tables and the document collection.

Loading keeps what is stored: only unseen economies and unseen (country,
year) keys are added, each with the values of its first line by (file_name,
line_no), so a second load of the same lines adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import nan_to_null, strip_ws, trunc_to_long
from panelspark.operators.clean import dedupe_first
from panelspark.operators.documents import nest_records
from panelspark.operators.relational import assign_ids, new_keys

LINE_ORDER = ["file_name", "line_no"]


@dataclass
class LoadResult:
    economies: DataFrame
    indicator_facts: DataFrame
    rate_facts: DataFrame
    rejected: DataFrame


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip text, turn NaN into NULL, truncate population and count exact copies once.

    Copies of a line are identical rows, so ``distinct`` (a hash aggregate
    with a map-side partial step) removes them however many there are.
    """
    return lines.distinct().withColumns(
        {
            "country_name": strip_ws("country_name"),
            "currency": strip_ws("currency"),
            "population": trunc_to_long("population"),
            **{c: nan_to_null(c) for c in schemas.RATES + schemas.MEASURES},
        }
    )


def split_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) lines; rejected ones carry a ``reason``."""
    reason = (
        F.when(F.col("country_id").isNull(), "missing_country_id")
        .when(F.col("year").isNull(), "missing_year")
        .when(F.col("country_name").isNull(), "missing_name")
        .when(F.length("country_name") > schemas.MAX_NAME_LENGTH, "name_too_long")
    )
    tagged = lines.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0]


def unseen_rows(lines: DataFrame, economies: DataFrame, facts: DataFrame, rates: DataFrame) -> LoadResult:
    """What landed lines add to the stored (economies, indicator_facts, rate_facts), and the lines not accepted.

    New ids continue after each table's largest id, in order of each new
    key's first line.
    """
    accepted, rejected = split_rejected(clean_lines(lines))
    order = [F.col(c) for c in LINE_ORDER]

    first_country = dedupe_first(accepted.select("country_id", "country_name", "currency", *LINE_ORDER), ["country_id"], LINE_ORDER)
    new_econ = new_keys(first_country, economies, ["country_id"]).select("country_id", "country_name", "currency")

    key = ["country_id", "year"]
    first_key = dedupe_first(accepted, key, LINE_ORDER)
    new_facts = assign_ids(new_keys(first_key, facts, key), order, _max_id(facts, "id") + 1, "id")
    new_rates = assign_ids(new_keys(first_key, rates, key), order, _max_id(rates, "id") + 1, "id")
    return LoadResult(
        new_econ,
        new_facts.select(*schemas.INDICATOR_FACTS.names),
        new_rates.select(*schemas.RATE_FACTS.names),
        rejected.select(*schemas.REJECTED_LINES.names),
    )


def load_relational(lines: DataFrame, economies: DataFrame, facts: DataFrame, rates: DataFrame) -> LoadResult:
    """Insert-ignore landed lines into (economies, indicator_facts, rate_facts); stored rows never change."""
    added = unseen_rows(lines, economies, facts, rates)
    return LoadResult(
        economies.unionByName(added.economies), facts.unionByName(added.indicator_facts), rates.unionByName(added.rate_facts), added.rejected
    )


def new_document_id(*cols) -> F.Column:
    """A 24-hex-digit document id derived from the line's delivery position."""
    return F.substring(F.sha2(F.concat_ws("\u0001", F.lit("landed-line"), *[F.col(c).cast("string") for c in cols]), 256), 1, 24)


def documents_from_lines(lines: DataFrame) -> DataFrame:
    """One nested document per distinct landed line that has a country id and a year.

    Revised lines for the same (country, year) each give a document. The
    four measure groups are always present, even when all their fields are NULL.
    """
    rows = clean_lines(lines).where(F.col("country_id").isNotNull() & F.col("year").isNotNull())
    rows = rows.withColumn("doc_id", new_document_id(*LINE_ORDER))
    docs = nest_records(rows, schemas.DOC_GROUPS, keep=["doc_id", "country_id", "country_name", "currency", "year"])
    trade_type = schemas.DOC_RECORDS["trade"].dataType.simpleString()
    return docs.withColumn("trade", F.lit(None).cast(trade_type))

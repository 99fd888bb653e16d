"""Reports over the document collection, and its comparison with the relational layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import name_key
from panelspark.operators.documents import flatten_documents, unnest_groups
from panelspark.operators.relational import join_dimension, ranked
from panelspark.plans.relational_reports import DEFAULT_ECONOMY
from panelspark.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_records")


def doc_top_gdp(spark: SparkSession, data_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``year`` with the highest GDP (ties: doc_id); repeated documents each count."""
    docs = _docs(spark, data_dir)
    rows = docs.where((F.col("year") == year) & F.col("economic_indicators.gdp").isNotNull()).select(
        "doc_id", "country_name", F.col("economic_indicators.gdp").alias("gdp")
    )
    out = ranked(rows, [F.col("gdp").desc(), F.col("doc_id").asc()], k)
    return out.select(F.col("rank").cast("int"), "country_name", "gdp").orderBy("rank")


def doc_country_range(spark: SparkSession, data_dir: str, name: str = DEFAULT_ECONOMY, lo: int = 2015, hi: int = 2021) -> DataFrame:
    """One economy's documents in [lo, hi]: year, GDP, exports and population; exact name match."""
    docs = _docs(spark, data_dir)
    rows = docs.where((F.col("country_name") == name) & F.col("year").between(lo, hi)).select(
        "doc_id",
        "year",
        F.col("economic_indicators.gdp").alias("gdp"),
        F.col("economic_indicators.exports").alias("exports"),
        F.col("demographics.population").alias("population"),
    )
    return rows.orderBy("year", "doc_id")


def doc_records_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stored names with the most documents; names are grouped exactly as stored."""
    counts = _docs(spark, data_dir).groupBy("country_name").agg(F.count(F.lit(1)).alias("record_count"))
    out = ranked(counts, [F.col("record_count").desc(), F.col("country_name").asc_nulls_last()], k)
    return out.select(F.col("rank").cast("int"), "country_name", "record_count").orderBy("rank")


def doc_country_latest(spark: SparkSession, data_dir: str, name: str = DEFAULT_ECONOMY) -> DataFrame:
    """The whole latest document of one economy without its id (NULL years lose; ties: doc_id)."""
    docs = _docs(spark, data_dir).where(F.col("country_name") == name)
    latest = ranked(docs, [F.col("year").desc_nulls_last(), F.col("doc_id").asc()], 1)
    return unnest_groups(latest, with_id=False)


def doc_avg_gni_by_currency(spark: SparkSession, data_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    """Currencies with the highest unrounded mean GNI per capita among ``year`` documents."""
    docs = _docs(spark, data_dir)
    rows = docs.where((F.col("year") == year) & F.col("demographics.per_capita_gni").isNotNull())
    groups = rows.groupBy("currency").agg(
        F.avg("demographics.per_capita_gni").alias("avg_gni"), F.count(F.lit(1)).alias("num_countries")
    )
    out = ranked(groups, [F.col("avg_gni").desc(), F.col("currency").asc_nulls_last()], k)
    return out.select(F.col("rank").cast("int"), "currency", "avg_gni", "num_countries").orderBy("rank")


def flatten_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat API record of every document."""
    return flatten_documents(_docs(spark, data_dir))


def export_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as JSON text, with NULL fields and NULL groups written as null."""
    docs = _docs(spark, data_dir)
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    return docs.select("doc_id", body.alias("json"))


def preview_documents(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` documents with the smallest doc_id, every field flattened."""
    docs = _docs(spark, data_dir)
    first = ranked(docs, [F.col("doc_id").asc()], n).drop("rank")
    return unnest_groups(first).orderBy("doc_id")


def reconcile_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name key, year) records on which the relational and document layouts disagree.

    Both sides are reduced to one row per key before the join: counts, and
    the sets of distinct GDP values (NULL kept as its own value), so the join
    is one-to-one and a key repeated in many documents cannot multiply rows.
    """
    facts = read_table(spark, data_dir, "indicator_facts").select("country_id", "year", "gdp")
    countries = read_table(spark, data_dir, "economies").select("country_id", "country_name")
    sql_rows = join_dimension(facts, countries).select(name_key("country_name").alias("name_key"), "year", "gdp")
    doc_rows = _docs(spark, data_dir).select(
        name_key("country_name").alias("name_key"), "year", F.col("economic_indicators.gdp").alias("gdp")
    )

    def summarise(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("name_key", "year").agg(
            F.count(F.lit(1)).alias(f"{prefix}_count"),
            F.min("gdp").alias(f"{prefix}_min"),
            F.max("gdp").alias(f"{prefix}_max"),
            F.count("gdp").alias(f"{prefix}_nonnull"),
        )

    s = summarise(sql_rows, "sql")
    d = summarise(doc_rows, "doc")
    both = s.join(d, ["name_key", "year"], "full")
    sql_count = F.coalesce(F.col("sql_count"), F.lit(0))
    doc_count = F.coalesce(F.col("doc_count"), F.lit(0))
    # Two multisets of values are "all equal" only when each holds a single
    # distinct value (NULL included) and that value is the same.
    sql_single = (F.col("sql_nonnull") == 0) | ((F.col("sql_nonnull") == F.col("sql_count")) & (F.col("sql_min") == F.col("sql_max")))
    doc_single = (F.col("doc_nonnull") == 0) | ((F.col("doc_nonnull") == F.col("doc_count")) & (F.col("doc_min") == F.col("doc_max")))
    same_value = F.col("sql_min").eqNullSafe(F.col("doc_min"))
    all_equal = sql_single & doc_single & same_value
    mismatch = (sql_count > 0) & (doc_count > 0) & ~all_equal
    out = both.select(
        "name_key",
        "year",
        sql_count.alias("sql_count"),
        doc_count.alias("doc_count"),
        F.coalesce(mismatch, F.lit(False)).alias("gdp_mismatch"),
    )
    return out.where((F.col("sql_count") != F.col("doc_count")) | F.col("gdp_mismatch"))

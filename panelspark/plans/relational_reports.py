"""Reports over the stored relational tables: economies, indicator_facts, rate_facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.relational import (
    duplicated_rows,
    join_dimension,
    join_rates,
    latest_period,
    orphan_rows,
    ranked,
    record_view,
)
from panelspark.functions import strip_ws
from panelspark.sources.tables import read_table

DEFAULT_ECONOMY = "Federal Republic of Olrurensta"
DECADE_MARKS = (1970, 1980, 1990, 2000, 2010, 2021)


def _stored(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "indicator_facts"),
        read_table(spark, data_dir, "economies"),
        read_table(spark, data_dir, "rate_facts"),
    )


def top_gdp_latest_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` economies with the highest GDP in the latest stored year.

    The latest year is taken over every indicator row, including rows whose
    GDP is NULL, so a year with no GDP at all gives an empty result.
    """
    facts, countries, _ = _stored(spark, data_dir)
    latest = latest_period(facts.select("country_id", "year", "gdp"), "year").where(F.col("gdp").isNotNull())
    rows = join_dimension(latest, countries.select("country_id", "country_name"))
    out = ranked(rows, [F.col("gdp").desc(), F.col("country_id").asc()], k)
    return out.select(F.col("rank").cast("int"), "country_name", "year", "gdp").orderBy("rank")


def country_indicators_range(spark: SparkSession, data_dir: str, name: str = DEFAULT_ECONOMY, lo: int = 2015, hi: int = 2021) -> DataFrame:
    """One economy's GDP, exports and imports per stored year in [lo, hi]; exact name match."""
    facts, countries, _ = _stored(spark, data_dir)
    rows = join_dimension(
        facts.where(F.col("year").between(lo, hi)).select("country_id", "year", "gdp", "exports", "imports"),
        countries.where(F.col("country_name") == name).select("country_id", "country_name"),
    )
    return rows.select("country_name", "year", "gdp", "exports", "imports").orderBy("year")


def avg_gdp_by_currency(spark: SparkSession, data_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    """Currencies with the highest mean GDP in ``year``, rounded half to even, with row counts."""
    facts, countries, _ = _stored(spark, data_dir)
    rows = join_dimension(
        facts.where((F.col("year") == year) & F.col("gdp").isNotNull()).select("country_id", "gdp"),
        countries.select("country_id", "currency"),
    )
    groups = rows.groupBy("currency").agg(
        F.bround(F.avg("gdp"), 0).alias("avg_gdp"), F.count(F.lit(1)).alias("num_countries")
    )
    out = ranked(groups, [F.col("avg_gdp").desc(), F.col("currency").asc_nulls_last()], k)
    return out.select(F.col("rank").cast("int"), "currency", "avg_gdp", "num_countries").orderBy("rank")


def country_latest_snapshot(spark: SparkSession, data_dir: str, name: str = DEFAULT_ECONOMY) -> DataFrame:
    """The most recent stored record of one economy (largest year, then smallest id)."""
    facts, countries, _ = _stored(spark, data_dir)
    rows = join_dimension(
        facts.select("id", "country_id", "year", "gdp", "population", "per_capita_gni"),
        countries.where(F.col("country_name") == name).select("country_id", "country_name"),
    )
    out = ranked(rows, [F.col("year").desc(), F.col("id").asc()], 1)
    return out.select("country_name", "year", "gdp", "population", "per_capita_gni")


def gdp_with_ama_rates(spark: SparkSession, data_dir: str, name: str = DEFAULT_ECONOMY, years=DECADE_MARKS) -> DataFrame:
    """One economy's GDP beside its AMA rate at the given years; years without rates are absent."""
    facts, countries, rates = _stored(spark, data_dir)
    years = list(years)
    rows = join_rates(
        join_dimension(
            facts.where(F.col("year").isin(years)).select("country_id", "year", "gdp"),
            countries.where(F.col("country_name") == name).select("country_id", "country_name"),
        ),
        rates.where(F.col("year").isin(years)).select("country_id", "year", "ama_exchange_rate"),
    )
    return rows.select("country_name", "year", "gdp", "ama_exchange_rate").orderBy("year")


def top_gdp_every_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every stored year, the ``k`` economies with the highest GDP (ties: smaller id)."""
    facts, countries, _ = _stored(spark, data_dir)
    rows = join_dimension(
        facts.where(F.col("gdp").isNotNull()).select("country_id", "year", "gdp"),
        countries.select("country_id", "country_name"),
    )
    out = ranked(rows, [F.col("gdp").desc(), F.col("country_id").asc()], k, partition=["year"])
    return out.select("year", F.col("rank").cast("int"), "country_id", "country_name", "gdp")


def currency_year_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, count and sum of reported GDP per (year, currency)."""
    facts, countries, _ = _stored(spark, data_dir)
    rows = join_dimension(
        facts.where(F.col("gdp").isNotNull()).select("country_id", "year", "gdp"),
        countries.select("country_id", "currency"),
    )
    return rows.groupBy("year", "currency").agg(
        F.avg("gdp").alias("avg_gdp"),
        F.count(F.lit(1)).alias("num_countries"),
        F.sum("gdp").alias("total_gdp"),
    )


def sql_record_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat API record of every stored indicator row with a known economy."""
    facts, countries, rates = _stored(spark, data_dir)
    return record_view(facts, countries, rates).drop("country_id")


def latest_per_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat record with the largest year for every economy (ties: smallest record id)."""
    facts, countries, rates = _stored(spark, data_dir)
    view = record_view(facts, countries, rates)
    out = ranked(view, [F.col("Year").desc(), F.col("record_id").asc()], 1, partition=["country_id"])
    return out.drop("rank")


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken reference, duplicate key or id, unmatched fact row and blank name."""
    facts, countries, rates = _stored(spark, data_dir)

    def tag(df: DataFrame, table: str, check: str, id_col: str = "id") -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col(id_col).alias("row_id"))

    parts = []
    for table, df in (("indicator_facts", facts), ("rate_facts", rates)):
        keyed = df.select("id", "country_id", "year")
        parts.append(tag(orphan_rows(keyed, countries), table, "orphan_country"))
        parts.append(tag(duplicated_rows(keyed, ["country_id", "year"]), table, "duplicate_key"))
        parts.append(tag(duplicated_rows(keyed, ["id"]), table, "duplicate_id"))
    fact_keys = facts.select("id", "country_id", "year")
    rate_keys = rates.select("id", "country_id", "year")
    parts.append(tag(fact_keys.join(rate_keys.select("country_id", "year"), ["country_id", "year"], "left_anti"), "indicator_facts", "missing_rates"))
    parts.append(tag(rate_keys.join(fact_keys.select("country_id", "year"), ["country_id", "year"], "left_anti"), "rate_facts", "missing_indicators"))
    econ = countries.select("country_id", "country_name")
    parts.append(tag(duplicated_rows(econ, ["country_id"]), "economies", "duplicate_id", "country_id"))
    parts.append(tag(econ.where(F.coalesce(strip_ws("country_name"), F.lit("")) == ""), "economies", "blank_name", "country_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

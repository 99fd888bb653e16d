"""Reports over landed panel lines: cleaning, delivery quality, fills, features and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators import series as S
from panelspark.operators import stats as A
from panelspark.operators.clean import dedupe_first
from panelspark.operators.panel import LINE_ORDER, SERIES_KEY, TIME, clean_panel, strip_panel
from panelspark.operators.relational import new_keys
from panelspark.sources.tables import read_table

KEYS = [SERIES_KEY]
ORDER = [TIME]
PROFILE_MEASURES = ["gdp", "population", "final_consumption_expenditure", "per_capita_gni"]
CORRELATION_MEASURES = ["gdp", "population", "final_consumption_expenditure", "exports"]
DISTRIBUTION_MEASURES = ["gdp", "population", "final_consumption_expenditure"]


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_rows")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(_panel(spark, data_dir))


def interpolated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel with every numeric column interpolated within its series."""
    return S.interpolate_linear(clean(spark, data_dir), KEYS, ORDER, schemas.PANEL_NUMERIC)


def dedupe_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean line per (country_id, year); the first delivered line wins."""
    return clean(spark, data_dir)


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries dimension: each id's name and currency from its first line, stripped."""
    rows = strip_panel(_panel(spark, data_dir)).where(F.col(SERIES_KEY).isNotNull())
    first = dedupe_first(rows.select("country_id", "country_name", "currency", *LINE_ORDER), ["country_id"], LINE_ORDER)
    return first.select("country_id", "country_name", "currency")


def panel_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(country_id, year) keys of landed lines not yet stored, with their first line."""
    rows = _panel(spark, data_dir).where(F.col("country_id").isNotNull() & F.col("year").isNotNull())
    first = dedupe_first(rows.select("country_id", "year", *LINE_ORDER), ["country_id", "year"], LINE_ORDER)
    stored = read_table(spark, data_dir, "indicator_facts").select("country_id", "year")
    return new_keys(first, stored, ["country_id", "year"]).select("country_id", "year", *LINE_ORDER)


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: lines, repeats, lines without a key and revisions of earlier keys."""
    rows = _panel(spark, data_dir)
    lines = rows.select(*LINE_ORDER, "country_id", "year").distinct()
    has_key = F.col("country_id").isNotNull() & F.col("year").isNotNull()
    keyed = lines.where(has_key)
    w = Window.partitionBy("country_id", "year").orderBy(*LINE_ORDER)
    revisions = keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") > 1)
    revised = revisions.groupBy("file_name").agg(F.count(F.lit(1)).alias("revised_keys"))
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_distinct(F.when(~has_key, F.col("line_no"))).alias("missing_key_lines"),
        F.count_distinct("country_id").alias("economies"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    out = per_file.join(revised, "file_name", "left")
    return out.select(
        "file_name",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "missing_key_lines",
        F.coalesce(F.col("revised_keys"), F.lit(0)).cast("bigint").alias("revised_keys"),
        "economies",
        "min_year",
        "max_year",
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per economy and numeric column of the clean panel, before filling."""
    return A.missing_counts(clean(spark, data_dir), KEYS, schemas.PANEL_NUMERIC)


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward then backward fill of every numeric column within each economy."""
    filled = S.fill_forward_backward(clean(spark, data_dir), KEYS, ORDER, schemas.PANEL_NUMERIC)
    return filled.select("country_id", "year", *schemas.PANEL_NUMERIC)


def interpolate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation by row position within each economy; edges take the nearest value."""
    return interpolated_panel(spark, data_dir).select("country_id", "year", *schemas.PANEL_NUMERIC)


def fill_across_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fill over the whole panel sorted by (name, year, id), crossing economies."""
    order = [F.col("country_name").asc_nulls_last(), F.col("year").asc(), F.col("country_id").asc()]
    filled = S.fill_across_sequence(clean(spark, data_dir), order, schemas.PANEL_NUMERIC)
    return filled.select("country_id", "year", *schemas.PANEL_NUMERIC)


def gdp_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP one, three and seven rows earlier, on the unfilled clean panel."""
    out = S.lags_and_means(clean(spark, data_dir).select("country_id", "year", "gdp"), KEYS, ORDER, "gdp", lags=[1, 3, 7])
    return out.select("country_id", "year", "gdp", "gdp_lag_1", "gdp_lag_3", "gdp_lag_7")


def gdp_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three- and seven-row GDP means including the current row, unfilled."""
    out = S.lags_and_means(clean(spark, data_dir).select("country_id", "year", "gdp"), KEYS, ORDER, "gdp", windows=[3, 7])
    return out.select("country_id", "year", "gdp", "gdp_ma_3", "gdp_ma_7")


def gdp_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled GDP and its five-row trailing mean per economy and year."""
    out = S.lags_and_means(interpolated_panel(spark, data_dir).select("country_id", "year", "gdp"), KEYS, ORDER, "gdp", windows=[5])
    return out.select("country_id", "year", "gdp", "gdp_ma_5")


def wealth_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled GNI per capita beside filled population, per economy and year."""
    return interpolated_panel(spark, data_dir).select("country_id", "year", "per_capita_gni", "population")


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per economy of four filled measures."""
    return A.describe_series(interpolated_panel(spark, data_dir), KEYS, PROFILE_MEASURES)


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles, for very large panels."""
    return A.describe_series(interpolated_panel(spark, data_dir), KEYS, PROFILE_MEASURES, approx=True)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix per economy of four filled measures."""
    return A.correlation_matrix(interpolated_panel(spark, data_dir), KEYS, CORRELATION_MEASURES)


def measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-width histograms per economy of three filled measures."""
    return A.histogram(interpolated_panel(spark, data_dir), KEYS, DISTRIBUTION_MEASURES)


def measure_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves on 200 points per economy of three filled measures."""
    return A.density_curve(interpolated_panel(spark, data_dir), KEYS, DISTRIBUTION_MEASURES)


def gdp_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per economy, the line of filled GDP on its previous-row value, and their correlation."""
    lagged = S.lags_and_means(interpolated_panel(spark, data_dir).select("country_id", "year", "gdp"), KEYS, ORDER, "gdp", lags=[1])
    return A.lag_regression(lagged, KEYS, "gdp_lag_1", "gdp")


def gdp_regression_band(spark: SparkSession, data_dir: str, n_boot: int = 1000) -> DataFrame:
    """Per economy, the 95% bootstrap band around the line of filled GDP on its previous-row value."""
    lagged = S.lags_and_means(interpolated_panel(spark, data_dir).select("country_id", "year", "gdp"), KEYS, ORDER, "gdp", lags=[1])
    return A.regression_band(lagged, KEYS, "gdp_lag_1", "gdp", n_boot=n_boot)


def gdp_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year GDP growth per economy on the clean, unfilled panel, ranked within each year.

    growth is gdp / the gdp of the year before - 1; NULL when either is NULL,
    the year before is missing or its value is 0; rank 1 is the fastest
    growing economy of the year, ties going to the smaller id.
    """
    series = Window.partitionBy(*KEYS).orderBy(*ORDER)
    before = F.when(F.lag("year").over(series) == F.col("year") - 1, F.lag("gdp").over(series))
    lagged = clean(spark, data_dir).select("country_id", "year", "gdp").withColumn("gdp_lag_1", before)
    growth = F.when(F.col("gdp_lag_1") != 0, F.col("gdp") / F.col("gdp_lag_1") - 1.0)
    rows = lagged.withColumn("growth", growth)
    from panelspark.operators.relational import ranked

    ranked_rows = ranked(rows.where(F.col("growth").isNotNull()), [F.col("growth").desc(), F.col("country_id").asc()], None, partition=["year"], rank_col="growth_rank")
    out = rows.join(ranked_rows.select("country_id", "year", "growth_rank"), ["country_id", "year"], "left")
    return out.select("country_id", "year", "gdp", F.col("gdp_lag_1").alias("previous_gdp"), "growth", F.col("growth_rank").cast("int"))

"""GDP one year ahead, its value and whether it falls, from figures of earlier years only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators import models as M
from panelspark.operators.features import FeatureSpec
from panelspark.operators.outcomes import fit_log_odds, log_loss, probability
from panelspark.plans.model_reports import GDP_SPEC, training_features
from panelspark.session import cut_lineage, scratch_dir
from panelspark.sources.sinks import write_snapshot
from panelspark.sources.tables import read_table

# Years before the latest one, and including it, that are forecast as a test.
TEST_YEARS = 5
# A fall is foretold by how far GDP stands from its own value 1, 3 and 7 rows before.
GROWTH = {f"gdp_to_lag_{k}": lag for k, lag in zip(GDP_SPEC.lags, GDP_SPEC.lag_names)}
FALL_SPEC = FeatureSpec(base_features=tuple(GROWTH), lags=(), windows=(), calendar=())


def with_next_year(features: DataFrame, target: str) -> DataFrame:
    """Feature rows with ``next_<target>``, the target in the same economy's row for the year after; NULL without that row."""
    series = Window.partitionBy("country_id").orderBy("year")
    following = F.when(F.lead("year").over(series) == F.col("year") + 1, F.lead(target).over(series))
    return features.withColumn(f"next_{target}", following)


def forecast_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every economy's GDP forecast for the next year and, as a test, for the five latest ones.

    The model of a year is the least-squares fit, over all economies, of next
    year's GDP on the 14 training features, from rows whose next year lies
    before it. Each year adds its rows to those of the years before, so the rows
    of each year are reduced once and every model follows from the sums.
    previous_gdp is the naive forecast: the GDP of the year before.
    """
    rows = cut_lineage(with_next_year(training_features(spark, data_dir), "gdp"))
    latest = rows.agg(F.max("year")).first()[0]
    if latest is None:
        latest = 0
    oldest = latest - TEST_YEARS
    # All that the first test year learns from is one group, and each later year another one.
    known_in = F.greatest(F.col("year") + 1, F.lit(oldest))
    factors = M.least_squares_factors(rows.where("next_gdp IS NOT NULL"), GDP_SPEC.feature_order, "next_gdp", known_in)
    forecast = F.lit(None).cast("double")
    for year in range(oldest + 1, latest + 2):
        model = factors.solve(range(oldest, year))
        if model is not None:
            forecast = F.when(F.col("year") == year - 1, model.prediction()).otherwise(forecast)
    return rows.withColumn("forecast", forecast).where("forecast IS NOT NULL").select(
        "country_id",
        (F.col("year") + 1).cast("int").alias("year"),
        "forecast",
        F.col("next_gdp").alias("actual_gdp"),
        F.col("gdp").alias("previous_gdp"),
    )


def forecast_gdp_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test year, RMSE and R-squared of the GDP forecasts beside those of last year's GDP taken as the forecast."""
    known = cut_lineage(forecast_gdp(spark, data_dir)).where("actual_gdp IS NOT NULL")
    model = M.regression_metrics(known, ["year"], "actual_gdp", "forecast")
    naive = M.regression_metrics(known, ["year"], "actual_gdp", "previous_gdp").drop("n")
    return model.join(naive.withColumnsRenamed({"rmse": "naive_rmse", "r2": "naive_r2"}), "year")


def estimate_falls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write how likely each economy's GDP is to fall, and the model with its scaler, feature order and spec.

    ``fall_estimates`` covers the latest known year, as a test, and the year
    after it. The model of a year learns from all falls and rises of the years
    before. ``fall_log_loss`` compares the test's log loss with that of the
    plain share of falls. Without earlier pairs of years there are no estimates.
    """
    grown = training_features(spark, data_dir).where(" AND ".join(f"{lag} <> 0" for lag in GROWTH.values()))
    ratios = [F.try_divide("gdp", lag).alias(name) for name, lag in GROWTH.items()]
    rows = with_next_year(grown.select("country_id", "year", "gdp", *ratios), "gdp")
    rows = cut_lineage(rows.withColumn("fell", F.col("next_gdp") < F.col("gdp")))
    latest = rows.agg(F.max("year")).first()[0] or 0
    chance, share, model = F.lit(None).cast("double"), F.lit(None).cast("double"), None
    for year in (latest, latest + 1):
        known = rows.where((F.col("year") + 1 < year) & F.col("fell").isNotNull())
        model = fit_log_odds(known, FALL_SPEC.feature_order, "fell")
        if model is not None:
            of_year = F.col("year") == year - 1
            chance = F.when(of_year, probability(model)).otherwise(chance)
            share = F.when(of_year, F.lit(known.agg(F.avg(F.col("fell").cast("int"))).first()[0])).otherwise(share)
    rows = rows.withColumns({"fall_probability": chance, "_share": share}).where("fall_probability IS NOT NULL")
    rows = rows.withColumns({"year": (F.col("year") + 1).cast("int"), "_classes": F.array(1 - F.col("fall_probability"), "fall_probability")})
    test = rows.where("fell IS NOT NULL").groupBy("year")
    losses = test.agg(
        F.count("*").alias("n"), log_loss(F.col("fell"), F.col("fall_probability")).alias("log_loss"), log_loss(F.col("fell"), F.col("_share")).alias("share_log_loss")
    )
    estimates = M.prediction_confidence(rows, "_classes").select("country_id", "year", "fall_probability", "confidence", "fell")
    folder = out_dir or scratch_dir(spark, "gdp-falls")
    write_snapshot({"fall_estimates": estimates, "fall_log_loss": losses}, folder)
    if model is not None:
        M.save_bundle(model, FALL_SPEC, folder)
    return folder


def predict_gdp_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every economy's GDP is to fall next year and, as a test, was to fall in the latest known one."""
    return read_table(spark, estimate_falls(spark, data_dir), "fall_estimates")


def gdp_fall_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of the estimated falls in the latest known year beside that of the plain share of falls."""
    return read_table(spark, estimate_falls(spark, data_dir), "fall_log_loss")

"""Feature tables, the pooled GDP model and per-economy linear models."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import iso_date_year
from panelspark.operators import models as M
from panelspark.operators import series as S
from panelspark.operators import trees as T
from panelspark.operators.features import FeatureSpec, build_features, standardize
from panelspark.plans.panel_reports import KEYS, ORDER, clean, interpolated_panel
from panelspark.session import cut_lineage, scratch_dir
from panelspark.sources import payloads as J
from panelspark.sources.sinks import write_snapshot
from panelspark.sources.tables import read_table

GDP_SPEC = FeatureSpec()
EXPLORATORY_FEATURES = ["population", "gdp_lag_1", "gdp_ma_5", "final_consumption_expenditure"]
EXPLORATORY_TARGET = "gdp"
# JSON record fields of a scoring payload and the panel column each one feeds.
PAYLOAD_FIELDS = {
    "Population": "population",
    "AMA_exchange_rate": "ama_exchange_rate",
    "IMF_exchange_rate": "imf_based_exchange_rate",
    "Per_capita_GNI": "per_capita_gni",
    "Exports": "exports",
    "Imports": "imports",
    "GNI_USD": "gni_usd",
    "GDP": "gdp",
}


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.make_date(F.col("year"), F.lit(1), F.lit(1)))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _dated(clean(spark, data_dir).select("country_id", "year", *GDP_SPEC.base_features, GDP_SPEC.target))
    return build_features(rows, GDP_SPEC, keep=["year", "date"])


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The GDP model's training matrix: 14 features and the target for every economy."""
    return training_features(spark, data_dir).select("country_id", "year", *GDP_SPEC.feature_order, "gdp")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training feature centred and divided by its population deviation over all rows."""
    return standardize(training_features(spark, data_dir), GDP_SPEC.feature_order, keep=["country_id", "year"])


def train_and_save(spark: SparkSession, data_dir: str, bundle_dir: str | None = None):
    """Train the pooled linear GDP model, save it as a bundle and reload it from there."""
    # The feature windows feed the scaler, the QR pass and scoring: build them once.
    features = cut_lineage(training_features(spark, data_dir))
    model = M.train_pipeline(features, GDP_SPEC)
    path = bundle_dir or scratch_dir(spark, "gdp-model")
    M.save_bundle(model, GDP_SPEC, path)
    loaded, spec = M.load_bundle(spark, path)
    return loaded, spec, features, path


def train_gdp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values of the pooled model on its own training rows, scored by the reloaded bundle."""
    model, spec, features, _ = train_and_save(spark, data_dir)
    return M.predict(model, features, spec).select("country_id", "year", "gdp", "prediction")


def _latest_scored(model, spec: FeatureSpec, features: DataFrame, key: str) -> DataFrame:
    latest = S.latest_per_entity(features, [key], [F.col(spec.date_col).desc()])
    return M.predict(model, latest, spec).select(key, F.year(spec.date_col).alias("year"), "prediction")


def predict_latest_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every economy's latest complete feature row; report rows fetched and used."""
    model, spec, features, _ = train_and_save(spark, data_dir)
    fetched = clean(spark, data_dir).groupBy("country_id").agg(F.count(F.lit(1)).alias("rows_fetched"))
    used = features.groupBy("country_id").agg(F.count(F.lit(1)).alias("rows_used"))
    scored = _latest_scored(model, spec, features, "country_id")
    out = fetched.join(used, "country_id", "left").join(scored, "country_id", "left")
    rows_used = F.coalesce(F.col("rows_used"), F.lit(0)).cast("bigint")
    return out.select(
        "country_id",
        F.when(rows_used > 0, "ok").otherwise("too_short").alias("status"),
        F.col("year").cast("int"),
        "prediction",
        F.lit(None).cast("double").alias("confidence"),
        F.col("rows_fetched").cast("bigint"),
        rows_used.alias("rows_used"),
    )


def payload_rows(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-record numeric rows of each payload, and per payload its number of records and the reason why it is invalid, if any."""
    records, shapes = J.payload_records(payloads, "payload_id")
    required = ["Date", *PAYLOAD_FIELDS]
    presence = J.field_presence(records, "payload_id", required)
    reason = F.when(~F.col("list_ok"), "no_record_list").when(F.col("n_records") == 0, "no_records")
    for name in required:
        reason = reason.when(~F.coalesce(F.col(f"has_{name}"), F.lit(False)), f"no_{name}")
    judged = shapes.join(presence, "payload_id", "left").select("payload_id", "n_records", reason.alias("reason"))
    rec = F.col("_rec")
    date_text = F.when(J.variant_type(J.json_field(rec, "Date")) == "STRING", F.try_variant_get(rec, "$.Date", "string"))
    rows = records.select(
        "payload_id",
        "_pos",
        F.when(iso_date_year(date_text).isNotNull(), F.to_date(date_text, "yyyy-MM-dd")).alias("date"),
        *[J.lenient_number(J.json_field(rec, name)).alias(col) for name, col in PAYLOAD_FIELDS.items()],
    ).where(F.col("date").isNotNull())
    return rows, judged


SCORE_COLUMNS = ["payload_id", "status", "year", "prediction", "confidence", "rows_fetched", "rows_used"]


def score_payloads_with(model, spec: FeatureSpec, payloads: DataFrame) -> DataFrame:
    """Score the latest complete row of every payload with a trained model.

    Returns SCORE_COLUMNS, then ``reason`` (why a payload is invalid) and
    ``last_gdp`` (the filled GDP of the scored row).
    """
    rows, judged = payload_rows(payloads)
    payload_spec = FeatureSpec(keys=("payload_id",), date_col="date", order=("date", "_pos"))
    features = build_features(rows, payload_spec, keep=["date", "_pos"])
    used = features.groupBy("payload_id").agg(F.count(F.lit(1)).alias("rows_used"))
    latest = S.latest_per_entity(features, ["payload_id"], [F.col("date").desc(), F.col("_pos").desc()])
    scored = M.predict(model, latest, spec).select("payload_id", F.year("date").alias("year"), "prediction", F.col(spec.target).alias("last_gdp"))
    out = judged.join(used, "payload_id", "left").join(scored, "payload_id", "left")
    rows_used = F.when(F.col("reason").isNull(), F.coalesce(F.col("rows_used"), F.lit(0)))
    status = F.when(F.col("reason").isNotNull(), "invalid").when(rows_used > 0, "ok").otherwise("too_short")
    is_ok = status == "ok"
    return out.select(
        "payload_id",
        status.alias("status"),
        F.when(is_ok, F.col("year")).cast("int").alias("year"),
        F.when(is_ok, F.col("prediction")).alias("prediction"),
        F.lit(None).cast("double").alias("confidence"),
        F.col("n_records").cast("bigint").alias("rows_fetched"),
        F.coalesce(rows_used, F.lit(0)).cast("bigint").alias("rows_used"),
        "reason",
        F.when(is_ok, F.col("last_gdp")).alias("last_gdp"),
    )


def score_table(spark: SparkSession, data_dir: str, name: str, model_dir: str, out_dir: str | None = None) -> str:
    """Score the payloads of table ``name`` with the model saved in ``model_dir``; no training takes place.

    Writes payload_scores, and invalid_payloads with the reason for each.
    """
    model, spec = M.load_bundle(spark, model_dir)
    scores = cut_lineage(score_payloads_with(model, spec, read_table(spark, data_dir, name)))
    folder = out_dir or scratch_dir(spark, "payload-scores")
    invalid = scores.where("status = 'invalid'").select("payload_id", "reason")
    write_snapshot({"payload_scores": scores.drop("reason"), "invalid_payloads": invalid}, folder)
    return folder


def score_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every received JSON payload with the model trained on the landed panel."""
    _, _, _, model_dir = train_and_save(spark, data_dir)
    return read_table(spark, score_table(spark, data_dir, "score_payloads", model_dir), "payload_scores").select(*SCORE_COLUMNS)


def daily_fit(payloads: DataFrame, scores: DataFrame) -> DataFrame:
    """Per date of receipt, how many payloads were scored, too short or invalid, and how well predictions fit the last reported GDP."""
    dated = payloads.select("payload_id", F.to_date("received_at").alias("received_date")).join(scores, "payload_id")
    count = lambda status: F.count_if(F.col("status") == status)
    counts = dated.groupBy("received_date").agg(
        F.count("*").alias("payloads"), count("ok").alias("scored"), count("too_short").alias("too_short"), count("invalid").alias("invalid")
    )
    fit = M.regression_metrics(dated.where("status = 'ok'"), ["received_date"], "last_gdp", "prediction").drop("n")
    return counts.join(fit, "received_date", "left")


def monitor_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score arriving series with a GDP model saved earlier, and report per day how well it fits.

    ``model_dir`` holds the saved model with its scaler, feature order and spec.
    Without it a model is trained on the landed panel and saved first.
    """
    if model_dir is None:
        _, _, _, model_dir = train_and_save(spark, data_dir)
    scores = read_table(spark, score_table(spark, data_dir, "complete_payloads", model_dir), "payload_scores")
    return daily_fit(read_table(spark, data_dir, "complete_payloads"), scores)


def exploratory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated panel with previous-row GDP and its five-row mean; incomplete rows dropped."""
    filled = interpolated_panel(spark, data_dir).select("country_id", "year", "population", "final_consumption_expenditure", "gdp")
    averaged = S.lags_and_means(filled, KEYS, ORDER, "gdp", lags=[1], windows=[5])
    out = averaged.select("country_id", "year", "population", "gdp_lag_1", "gdp_ma_5", "final_consumption_expenditure", "gdp")
    return out.dropna(subset=[*EXPLORATORY_FEATURES, EXPLORATORY_TARGET])


def notebook_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory GDP model's inputs per economy and year: population, previous GDP, five-row GDP mean, consumption; GDP as target."""
    return exploratory_features(spark, data_dir)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.chronological_split(exploratory_features(spark, data_dir), KEYS, ORDER, 0.8)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest 80% of each economy's feature rows are 'train', the rest 'test'."""
    return _split(spark, data_dir).select("country_id", "year", "split")


def _folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train = _split(spark, data_dir).where(F.col("split") == "train")
    return S.assign_folds(train, KEYS, ORDER, k)


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous, unshuffled folds over each economy's training rows."""
    return _folds(spark, data_dir).select("country_id", "year", "fold")


def per_economy_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares GDP model per economy on all its rows; its fitted values."""
    rows = exploratory_features(spark, data_dir).withColumn("_fit", F.lit(True))
    fitted = M.fit_predict_groups(rows, KEYS, EXPLORATORY_FEATURES, EXPLORATORY_TARGET, "_fit", carry=["year"])
    return fitted.select("country_id", "year", "gdp", "prediction")


FULL_RANK = len(EXPLORATORY_FEATURES) + 1


def holdout_linear_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per economy, fit on the earliest 80% of rows and score RMSE and R-squared on the rest."""
    rows = _split(spark, data_dir).withColumn("_fit", F.col("split") == "train")
    fitted = M.fit_predict_groups(rows, KEYS, EXPLORATORY_FEATURES, EXPLORATORY_TARGET, "_fit", carry=["year"])
    counts = fitted.groupBy("country_id").agg(
        F.count_if(F.col("_fit")).alias("n_train"), F.count_if(~F.col("_fit")).alias("n_test"), F.max("fit_rank").alias("_rank")
    )
    metrics = M.regression_metrics(fitted.where(~F.col("_fit")), KEYS)
    out = counts.join(metrics, "country_id", "left")
    usable = (F.col("n_test") > 0) & (F.col("_rank") >= FULL_RANK)
    return out.select(
        "country_id",
        F.col("n_train").cast("bigint"),
        F.col("n_test").cast("bigint"),
        F.when(usable, F.col("rmse")).alias("rmse"),
        F.when(usable, F.col("r2")).alias("r2"),
    )


def cv_linear_r2(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per economy, mean R-squared over three contiguous folds of its training rows.

    Every training row is repeated once per fold (k copies), marked as a
    fitting row or a scored row, and each (economy, fold) is fitted as its
    own group, so the k fits of an economy run in parallel.
    """
    folds = _folds(spark, data_dir, k)
    tasks = folds.withColumn("cv_fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).withColumn("_fit", F.col("fold") != F.col("cv_fold"))
    fitted = M.fit_predict_groups(tasks, ["country_id", "cv_fold"], EXPLORATORY_FEATURES, EXPLORATORY_TARGET, "_fit", carry=["year"])
    ranks = fitted.groupBy("country_id", "cv_fold").agg(F.max("fit_rank").alias("_rank"))
    scored = M.regression_metrics(fitted.where(~F.col("_fit")), ["country_id", "cv_fold"])
    per_fold = scored.join(ranks, ["country_id", "cv_fold"]).withColumn("r2", F.when(F.col("_rank") >= FULL_RANK, F.col("r2")))
    economies = folds.select("country_id").distinct()
    summary = per_fold.groupBy("country_id").agg(F.count("r2").cast("int").alias("folds_scored"), F.avg("r2").alias("mean_r2"))
    out = economies.join(summary, "country_id", "left")
    return out.select("country_id", F.coalesce(F.col("folds_scored"), F.lit(0)).alias("folds_scored"), "mean_r2")


def _tuned(rows: DataFrame, grid: list[dict]):
    """Tune one kind of tree model on split rows: per grid point, of the best point, and the grid as a table."""
    train = S.assign_folds(rows.where(F.col("split") == "train"), KEYS, ORDER, 3)
    rows = train.unionByName(rows.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int")))
    preds = T.grid_predictions(rows, KEYS, EXPLORATORY_FEATURES, EXPLORATORY_TARGET, grid)
    return *T.tune(preds, KEYS, EXPLORATORY_TARGET), T.grid_table(rows.sparkSession, grid)


def fit_gdp_tree_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per economy and grid point (depth 3/5/10/unlimited x minimum split 2/5/10), cross-validated R-squared.

    Folds are three contiguous blocks of the training rows; the best point
    is flagged and carries its RMSE and R-squared on the test rows after a refit.
    """
    per_point, metrics, grid = _tuned(_split(spark, data_dir), T.TREE_GRID)
    out = per_point.join(grid, "grid_id").join(metrics.drop("n_test"), ["country_id", "grid_id"], "left")
    return out.select("country_id", "max_depth", "min_samples_split", "mean_cv_r2", "folds_scored", "is_best", F.col("rmse").alias("test_rmse"), F.col("r2").alias("test_r2"))


def fit_gdp_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per economy and grid point (50/100 trees x depth unlimited/5/10, seed 42), cross-validated R-squared."""
    per_point, metrics, grid = _tuned(_split(spark, data_dir), T.FOREST_GRID)
    out = per_point.join(grid, "grid_id").join(metrics.drop("n_test"), ["country_id", "grid_id"], "left")
    return out.select("country_id", "n_estimators", "max_depth", "mean_cv_r2", "folds_scored", "is_best", F.col("rmse").alias("test_rmse"), F.col("r2").alias("test_r2"))


def compare_gdp_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per economy, test RMSE and R-squared of the linear model and the tuned tree and forest.

    All three train on the same earliest 80% of rows; trees and forests are
    tuned by three-fold contiguous cross-validation first.
    """
    rows = cut_lineage(_split(spark, data_dir))
    marked = rows.withColumn("_fit", F.col("split") == "train")
    fitted = M.fit_predict_groups(marked, KEYS, EXPLORATORY_FEATURES, EXPLORATORY_TARGET, "_fit", carry=["year"])
    ranks = fitted.groupBy("country_id").agg(F.max("fit_rank").alias("_rank"))
    linear = M.regression_metrics(fitted.where(~F.col("_fit")), KEYS).join(ranks, "country_id")
    linear = linear.select(
        "country_id",
        F.lit("Linear Regression").alias("model"),
        F.col("n").alias("n_test"),
        F.when(F.col("_rank") >= FULL_RANK, F.col("rmse")).alias("rmse"),
        F.when(F.col("_rank") >= FULL_RANK, F.col("r2")).alias("r2"),
        F.lit(None).cast("string").alias("params"),
    )
    parts = [linear]
    for points, label in ((T.TREE_GRID, "Decision Tree"), (T.FOREST_GRID, "Random Forest")):
        _, metrics, grid = _tuned(rows, points)
        named = metrics.join(grid, "grid_id")
        params = F.to_json(F.struct(*[F.col(c) for c in grid.columns if c != "grid_id"]), {"ignoreNullFields": "false"})
        parts.append(named.select("country_id", F.lit(label).alias("model"), "n_test", "rmse", "r2", params.alias("params")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

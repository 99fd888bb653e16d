"""Probabilities of a yes-or-no outcome by penalised logistic regression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.models import LinearModel, assemble_features

# Weight of the sum of squared coefficients beside the mean log loss.
PENALTY = 0.005
# A forecast that was certain and wrong costs this much instead of an infinite loss.
SMALLEST_PROBABILITY = 1e-15


def fit_log_odds(df: DataFrame, features: Sequence[str], outcome: str) -> LinearModel | None:
    """The linear model of the log odds that ``outcome`` is true; None without rows.

    Features are scaled to mean 0 and population deviation 1 over the rows;
    constant ones get no weight. The intercept is not penalised; it is infinite
    where the outcome is always or never true.
    """
    features = list(features)
    moments = [stat(c) for c in features for stat in (F.avg, F.stddev_pop)]
    share, n, *found = df.agg(F.avg(F.col(outcome).cast("int")), F.count(outcome), *moments).first()
    if not n:
        return None
    means, scales = tuple(found[::2]), tuple(found[1::2])
    if share in (0, 1):
        return LinearModel(tuple(features), means, scales, math.inf if share else -math.inf, (0.0,) * len(features), 0)
    scaled = [((F.col(c) - m) / s if s else F.lit(0.0)).alias(c) for c, m, s in zip(features, means, scales)]
    rows = assemble_features(df.select(*scaled, F.col(outcome).cast("double").alias("_label")), features)
    # Spark halves the penalty; the features are scaled already.
    solver = LogisticRegression(featuresCol="features", labelCol="_label", regParam=2 * PENALTY, standardization=False, tol=1e-10, maxIter=500)
    fitted = solver.fit(rows)
    weights = tuple(float(w) for w in fitted.coefficients)
    return LinearModel(tuple(features), means, scales, float(fitted.intercept), weights, sum(s > 0 for s in scales))


def probability(model: LinearModel) -> Column:
    """The probability of the outcome by a model of its log odds."""
    return 1 / (1 + F.exp(-model.prediction()))


def log_loss(outcome: Column, chance: Column) -> Column:
    """Mean log loss of the probabilities ``chance`` over rows with a known outcome."""
    return F.avg(-F.log(F.greatest(F.when(outcome, chance).when(~outcome, 1 - chance), F.lit(SMALLEST_PROBABILITY))))

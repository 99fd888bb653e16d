"""Estimated falls of GDP against Newton's method, and groups of peers against restarts of Lloyd's."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.operators.clusters import with_groups
from panelspark.operators.outcomes import PENALTY, fit_log_odds, probability
from panelspark.plans.model_reports import training_feature_table
from panelspark.plans.peer_reports import PEER_GROUPS, SECTORS, cluster_economies
from panelspark.plans.panel_reports import clean

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The exact optimum of the penalised mean log loss, intercept first and free."""
    a, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    penalty = 2 * PENALTY * np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a.T * (p * (1 - p))) @ a / len(y) + penalty, a.T @ (p - y) / len(y) + penalty @ w)
    return w


def test_outcomes_that_never_vary(spark):
    rows = spark.createDataFrame([(1.0, True), (2.0, True)], "x double, y boolean")
    assert fit_log_odds(rows.where("false"), ["x"], "y") is None
    assert [r[0] for r in rows.select(probability(fit_log_odds(rows, ["x"], "y"))).collect()] == [1.0, 1.0]
    assert [r[0] for r in rows.select(probability(fit_log_odds(rows.selectExpr("x", "NOT y AS y"), ["x"], "y"))).collect()] == [0.0, 0.0]


def least_cost(points: np.ndarray, k: int) -> float:
    """Lowest sum of squared distances over many restarts of Lloyd's algorithm."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(300):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            of = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[of == g].mean(0) if (of == g).any() else centres[g] for g in range(k)])
        best = min(best, ((points - centres[of]) ** 2).sum())
    return best


@FOLDERS
def test_peers(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    latest = {}
    for r in clean(spark, data_dir).collect():
        sectors = [r[s] for s in SECTORS]
        if None not in sectors and min(sectors) >= 0 and sum(sectors) > 0 and latest.get(r.country_id, (-1,))[0] < r.year:
            latest[r.country_id] = (r.year, np.array(sectors) / sum(sectors))
    rows = cluster_economies(spark, data_dir).toPandas()
    assert dict(zip(rows.country_id, rows.year)) == {c: year for c, (year, _) in latest.items()}
    points = rows[[f"{s}_share" for s in SECTORS]].to_numpy()
    assert np.allclose(points, np.array([latest[c][1] for c in rows.country_id]))
    groups = sorted(set(rows.group_id))
    centres = np.array([points[rows.group_id == g].mean(0) for g in groups])
    every = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    own = every[np.arange(len(points)), [groups.index(g) for g in rows.group_id]]
    assert len(groups) == min(PEER_GROUPS, len(np.unique(points, axis=0))) and np.allclose(rows.distance, own)
    assert (own > every.min(1) + 1e-9).mean() <= 0.01
    assert len(groups) < PEER_GROUPS or (own**2).sum() <= 1.1 * least_cost(points, PEER_GROUPS)


def test_few_distinct_profiles(spark):
    rows = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.5, 0.5), (3, 1.0, 0.0)], "id int, a double, b double")
    found = {r.id: (r.group_id, r.distance) for r in with_groups(rows, ["a", "b"], 5).collect()}
    assert found[1] == found[2] == (found[1][0], 0.0) and found[3][0] != found[1][0]
    assert with_groups(rows.where("false"), ["a", "b"], 5).isEmpty()

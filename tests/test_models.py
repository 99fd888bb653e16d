"""Feature tables and linear models against pandas and NumPy least squares."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from panelspark import schemas
from panelspark.operators.features import FeatureSpec
from panelspark.plans import model_reports as MR
from tests.conftest import data_root
from tests.test_panel_brute import clean_pandas, interpolated

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def d():
    path = os.path.join(data_root(), FOLDER)
    if not os.path.isdir(path):
        pytest.skip(FOLDER)
    return path


def training_pandas(d):
    df = clean_pandas(d)
    spec = FeatureSpec()
    cols = list(spec.base_features) + ["gdp"]
    df[cols] = df.groupby("country_id")[cols].transform(lambda s: s.ffill().bfill())
    g = df.groupby("country_id")["gdp"]
    for k in (1, 3, 7):
        df[f"gdp_lag_{k}"] = g.shift(k)
    for n in (3, 7):
        df[f"gdp_ma_{n}"] = g.transform(lambda s, n=n: s.rolling(n, min_periods=n).mean())
    df["day_of_week"] = [pd.Timestamp(int(y), 1, 1).dayofweek for y in df["year"]]
    df["month"] = 1
    return df.dropna(subset=spec.feature_order + ["gdp"]).reset_index(drop=True)


def lstsq_fit(x, y):
    a = np.column_stack([np.ones(len(x)), x])
    scale = np.abs(a).max(axis=0)
    scale[scale == 0] = 1
    coef, *_ = np.linalg.lstsq(a / scale, y, rcond=None)
    return a @ (coef / scale), np.linalg.matrix_rank(a / scale)


def test_training_features(spark, d):
    exp = training_pandas(d).set_index(["country_id", "year"]).sort_index()
    got = MR.training_feature_table(spark, d).toPandas().set_index(["country_id", "year"]).sort_index()
    assert list(got.index) == list(exp.index)
    for c in FeatureSpec().feature_order + ["gdp"]:
        assert np.allclose(got[c].astype(float), exp[c].astype(float), rtol=1e-12), c


def test_pooled_model_matches_least_squares(spark, d):
    exp = training_pandas(d)
    fitted, _ = lstsq_fit(exp[FeatureSpec().feature_order].to_numpy(float), exp["gdp"].to_numpy(float))
    exp["prediction"] = fitted
    got = MR.train_gdp_model(spark, d).toPandas().set_index(["country_id", "year"]).sort_index()
    e = exp.set_index(["country_id", "year"]).sort_index()
    assert list(got.index) == list(e.index)
    assert np.allclose(got["prediction"], e["prediction"], rtol=1e-6, atol=0)
    latest = MR.predict_latest_gdp(spark, d).toPandas().set_index("country_id")
    last = e.reset_index().groupby("country_id").tail(1).set_index("country_id")
    for cid, r in latest.iterrows():
        if r["status"] == "ok":
            assert r["year"] == last.loc[cid, "year"]
            assert math.isclose(r["prediction"], last.loc[cid, "prediction"], rel_tol=1e-6)
        else:
            assert cid not in last.index and r["rows_used"] == 0


def exploratory_pandas(d):
    df = interpolated(d)
    g = df.groupby("country_id")["gdp"]
    df["gdp_lag_1"] = g.shift(1)
    df["gdp_ma_5"] = g.transform(lambda s: s.rolling(5, min_periods=5).mean())
    return df.dropna(subset=MR.EXPLORATORY_FEATURES + ["gdp"]).reset_index(drop=True)


def test_per_economy_models(spark, d):
    nb = exploratory_pandas(d)
    fit = MR.per_economy_linear_fit(spark, d).toPandas().set_index(["country_id", "year"]).sort_index()
    hold = MR.holdout_linear_gdp(spark, d).toPandas().set_index("country_id")
    cv = MR.cv_linear_r2(spark, d).toPandas().set_index("country_id")
    for cid, g in nb.groupby("country_id"):
        x, y = g[MR.EXPLORATORY_FEATURES].to_numpy(float), g["gdp"].to_numpy(float)
        pred, _ = lstsq_fit(x, y)
        assert np.allclose(fit.loc[cid]["prediction"].to_numpy(), pred, rtol=1e-6)
        n = len(g)
        m = int(math.floor(0.8 * n))
        assert hold.loc[cid, "n_train"] == m and hold.loc[cid, "n_test"] == n - m
        a_tr = np.column_stack([np.ones(m), x[:m]])
        scale = np.abs(a_tr).max(axis=0)
        scale[scale == 0] = 1
        coef, _, rank, _ = np.linalg.lstsq(a_tr / scale, y[:m], rcond=None)
        if n - m > 0 and rank == 5:
            p = np.column_stack([np.ones(n - m), x[m:]]) @ (coef / scale)
            err = y[m:] - p
            assert math.isclose(hold.loc[cid, "rmse"], math.sqrt((err ** 2).mean()), rel_tol=1e-6)
        sizes = [m // 3 + (1 if i < m % 3 else 0) for i in range(3)]
        bounds = np.cumsum([0] + sizes)
        r2s = []
        for f in range(3):
            test = np.zeros(m, bool)
            test[bounds[f]:bounds[f + 1]] = True
            a = np.column_stack([np.ones(m), x[:m]])
            sc = np.abs(a[~test]).max(axis=0)
            sc[sc == 0] = 1
            cf, _, rk, _ = np.linalg.lstsq(a[~test] / sc, y[:m][~test], rcond=None)
            yt = y[:m][test]
            if rk < 5 or len(yt) == 0 or np.ptp(yt) == 0:
                continue
            e = yt - a[test] @ (cf / sc)
            r2s.append(1 - (e ** 2).sum() / ((yt - yt.mean()) ** 2).sum())
        assert cv.loc[cid, "folds_scored"] == len(r2s)
        if r2s:
            assert math.isclose(cv.loc[cid, "mean_r2"], float(np.mean(r2s)), rel_tol=1e-6, abs_tol=1e-9)


def _payload(rec):
    base = {"Country": "Atlantis", "Population": 5.0, "Per_capita_GNI": 1.0, "GDP": 10.0, "GNI_USD": 1.0, "Exports": 1.0, "Imports": 1.0, "AMA_exchange_rate": 1.0, "IMF_exchange_rate": 1.0}
    base.update(rec)
    return base


def test_payload_shapes(spark):
    # Made-up payloads for the test: ten yearly records, then malformed variants.
    recs = [_payload({"Year": 2000 + i, "Date": f"{2000 + i}-01-01", "GDP": 10.0 + i}) for i in range(10)]
    bodies = [
        (1, json.dumps(recs)),
        (2, json.dumps({"country": "Atlantis", "count": 10, "data": recs})),
        (3, json.dumps({"data": "nope"})),
        (4, "[]"),
        (5, "not json"),
        (6, json.dumps([{k: v for k, v in r.items() if k != "GDP"} for r in recs])),
        (7, json.dumps(recs[:7])),
        (8, json.dumps([dict(r, GDP=" 12.5 ") if i == 9 else r for i, r in enumerate(recs)] + [_payload({"Date": "2020/01/01"})])),
    ]
    import datetime as dt

    payloads = spark.createDataFrame([(i, dt.datetime(2026, 1, 5), b) for i, b in bodies], schemas.SCORE_PAYLOADS)
    rows, judged = MR.payload_rows(payloads)
    v = {r.payload_id: (r.reason, r.n_records) for r in judged.collect()}
    assert v[1] == (None, 10) and v[2] == (None, 10)
    assert [v[i][0] for i in range(3, 8)] == ["no_record_list", "no_records", "no_record_list", "no_GDP", None]
    got = {(r.payload_id, r._pos): r.gdp for r in rows.collect()}
    assert got[(8, 9)] == 12.5 and (8, 10) not in got

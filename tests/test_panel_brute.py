"""Panel reports against pandas / NumPy brute force on the sf0.01 and odd-rows tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from panelspark import schemas
from panelspark.plans import panel_reports as P
from tests.conftest import data_root
from tests.change_simulator import strip

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip(folder)
    return d


def clean_pandas(d):
    raw = pd.read_parquet(os.path.join(d, "panel_rows.parquet"))
    raw["country_name"] = raw["country_name"].map(strip, na_action="ignore")
    raw["currency"] = raw["currency"].map(strip, na_action="ignore")
    raw = raw.dropna(subset=["country_id", "year"])
    raw = raw.sort_values(["country_id", "year", "file_name", "line_no"]).drop_duplicates(["country_id", "year"])
    raw[schemas.PANEL_NUMERIC] = raw[schemas.PANEL_NUMERIC].astype(float)
    return raw.sort_values(["country_id", "year"]).reset_index(drop=True)


def interpolated(d):
    df = clean_pandas(d)
    parts = []
    for _, g in df.groupby("country_id", sort=False):
        g = g.reset_index(drop=True).copy()
        for c in schemas.PANEL_NUMERIC:
            g[c] = g[c].interpolate(method="linear", limit_direction="both")
        parts.append(g)
    return pd.concat(parts).reset_index(drop=True)


def _close(a, b, rel=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def _compare(spark_df, expected: pd.DataFrame, key, cols, rel=1e-9):
    got = spark_df.toPandas().set_index(key).sort_index()
    exp = expected.set_index(key).sort_index()
    assert list(got.index) == list(exp.index)
    for c in cols:
        for a, b in zip(got[c].tolist(), exp[c].tolist()):
            assert _close(a, b, rel), (c, a, b)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_panel(spark, folder):
    d = _dir(folder)
    exp = clean_pandas(d)
    _compare(P.dedupe_panel_rows(spark, d), exp, ["country_id", "year"], ["line_no", "population", "gdp"])
    got = P.dedupe_panel_rows(spark, d).toPandas().set_index(["country_id", "year"]).sort_index()
    assert got["country_name"].tolist() == exp.set_index(["country_id", "year"]).sort_index()["country_name"].tolist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_measures(spark, folder):
    d = _dir(folder)
    df = clean_pandas(d)
    df[schemas.PANEL_NUMERIC] = df.groupby("country_id")[schemas.PANEL_NUMERIC].transform(lambda s: s.ffill().bfill())
    _compare(P.fill_measures(spark, d), df, ["country_id", "year"], schemas.PANEL_NUMERIC)


@pytest.mark.parametrize("folder", FOLDERS)
def test_interpolate_measures(spark, folder):
    d = _dir(folder)
    _compare(P.interpolate_measures(spark, d), interpolated(d), ["country_id", "year"], schemas.PANEL_NUMERIC, rel=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_across_economies(spark, folder):
    d = _dir(folder)
    df = clean_pandas(d)
    df["_null"] = df["country_name"].isna()
    df = df.sort_values(["_null", "country_name", "year", "country_id"], kind="mergesort")
    df[schemas.PANEL_NUMERIC] = df[schemas.PANEL_NUMERIC].ffill().bfill()
    _compare(P.fill_across_economies(spark, d), df, ["country_id", "year"], schemas.PANEL_NUMERIC)


@pytest.mark.parametrize("folder", FOLDERS)
def test_describe_and_approx(spark, folder):
    d = _dir(folder)
    df = interpolated(d)
    rows = []
    for cid, g in df.groupby("country_id"):
        for m in P.PROFILE_MEASURES:
            v = g[m].dropna().to_numpy()
            n = len(v)
            q = np.percentile(v, [25, 50, 75]) if n else [None] * 3
            rows.append((cid, m, n, v.mean() if n else None, v.std(ddof=1) if n >= 2 else None, v.min() if n else None, *q, v.max() if n else None))
    exp = pd.DataFrame(rows, columns=["country_id", "measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max"])
    _compare(P.describe_measures(spark, d), exp, ["country_id", "measure"], ["count", "mean", "std", "min", "p25", "p50", "p75", "max"], rel=1e-9)
    approx = P.describe_measures_approx(spark, d).toPandas()
    for r in approx.itertuples():
        v = np.sort(df.loc[df.country_id == r.country_id, r.measure].dropna().to_numpy())
        n = len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if n == 0:
                assert got is None or math.isnan(got)
                continue
            ranks = [i + 1 for i in range(n) if v[i] == got]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (r.country_id, r.measure, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_correlations(spark, folder):
    d = _dir(folder)
    df = interpolated(d)
    cols = P.CORRELATION_MEASURES
    rows = []
    for cid, g in df.groupby("country_id"):
        for a in cols:
            for b in cols:
                pair = pd.DataFrame({"a": g[a], "b": g[b]}).dropna()
                c = None
                if len(pair) >= 2 and pair["a"].nunique() > 1 and pair["b"].nunique() > 1:
                    c = 1.0 if a == b else float(np.corrcoef(pair["a"], pair["b"])[0, 1])
                rows.append((cid, a, b, c))
    exp = pd.DataFrame(rows, columns=["country_id", "col_a", "col_b", "corr"])
    _compare(P.measure_correlations(spark, d), exp, ["country_id", "col_a", "col_b"], ["corr"], rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_histogram(spark, folder):
    d = _dir(folder)
    df = interpolated(d)
    rows = []
    for cid, g in df.groupby("country_id"):
        for c in P.DISTRIBUTION_MEASURES:
            v = g[c].dropna().to_numpy()
            n = len(v)
            if n == 0:
                continue
            r = v.max() - v.min()
            if r == 0:
                rows.append((cid, c, 0, v[0] - 0.5, v[0] + 0.5, n))
                continue
            q1, q3 = np.percentile(v, [25, 75])
            width = min(max(2 * (q3 - q1) * n ** (-1 / 3), r / (2 * math.sqrt(n))), r / (math.log2(n) + 1))
            bins = int(math.ceil(r / width))
            counts, edges = np.histogram(v, bins=bins, range=(v.min(), v.max()))
            for b in range(bins):
                rows.append((cid, c, b, edges[b], edges[b + 1], int(counts[b])))
    exp = pd.DataFrame(rows, columns=["country_id", "column_name", "bin", "lo", "hi", "count"])
    _compare(P.measure_histogram(spark, d), exp, ["country_id", "column_name", "bin"], ["lo", "hi", "count"], rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_density(spark, folder):
    d = _dir(folder)
    df = interpolated(d)
    got = P.measure_density_curve(spark, d).toPandas().set_index(["country_id", "column_name", "point"]).sort_index()
    for cid, g in df.groupby("country_id"):
        for c in P.DISTRIBUTION_MEASURES:
            v = g[c].dropna().to_numpy()
            if len(v) < 2 or v.std(ddof=1) == 0:
                assert (cid, c, 0) not in got.index
                continue
            h = v.std(ddof=1) * len(v) ** (-0.2)
            xs = v.min() + np.arange(200) * (v.max() - v.min()) / 199
            dens = np.exp(-(((xs[:, None] - v[None, :]) / h) ** 2) / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
            sub = got.loc[(cid, c)]
            assert np.allclose(sub["x"].to_numpy(), xs, rtol=1e-12)
            assert np.allclose(sub["density"].to_numpy(), dens, rtol=1e-9, atol=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trend_and_lag_regression(spark, folder):
    d = _dir(folder)
    df = interpolated(d)
    df["gdp_ma_5"] = df.groupby("country_id")["gdp"].transform(lambda s: s.rolling(5, min_periods=5).mean())
    _compare(P.gdp_trend_table(spark, d), df, ["country_id", "year"], ["gdp", "gdp_ma_5"], rel=1e-9)
    rows = []
    for cid, g in df.groupby("country_id"):
        pair = pd.DataFrame({"x": g["gdp"].shift(1), "y": g["gdp"]}).dropna()
        n = len(pair)
        slope = icpt = ac = None
        if n >= 2 and pair["x"].nunique() > 1:
            slope, icpt = np.polyfit(pair["x"], pair["y"], 1)
            if pair["y"].nunique() > 1:
                ac = float(np.corrcoef(pair["x"], pair["y"])[0, 1])
        rows.append((cid, n, slope, icpt, ac))
    exp = pd.DataFrame(rows, columns=["country_id", "n_pairs", "slope", "intercept", "autocorr"])
    _compare(P.gdp_lag_regression(spark, d), exp, ["country_id"], ["n_pairs", "slope", "intercept", "autocorr"], rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_counts(spark, folder):
    d = _dir(folder)
    df = clean_pandas(d)
    got = P.missing_value_counts(spark, d).toPandas().set_index(["country_id", "column_name"])["missing"]
    for cid, g in df.groupby("country_id"):
        total = 0
        for c in schemas.PANEL_NUMERIC:
            m = int(g[c].isna().sum())
            total += m
            assert got[(cid, c)] == m
        assert got[(cid, "total")] == total

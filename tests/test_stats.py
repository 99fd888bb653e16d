"""Statistics operators on small inputs with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelspark.operators import stats as A
from panelspark.operators.features import standardize


@pytest.fixture()
def one_to_ten(spark):
    return spark.createDataFrame([(1, float(v)) for v in range(1, 11)], "k int, x double")


def test_describe(one_to_ten):
    r = A.describe_series(one_to_ten, ["k"], ["x"]).first()
    assert r["count"] == 10 and r["mean"] == 5.5
    assert math.isclose(r["std"], 3.0276503540974917)
    assert (r["p25"], r["p50"], r["p75"]) == (3.25, 5.5, 7.75)


def test_describe_single_and_empty(spark):
    df = spark.createDataFrame([(1, 2.0, None)], "k int, x double, y double")
    rows = {r.measure: r for r in A.describe_series(df, ["k"], ["x", "y"]).collect()}
    assert rows["x"]["count"] == 1 and rows["x"]["std"] is None
    assert rows["y"]["count"] == 0 and rows["y"]["mean"] is None and rows["y"]["p50"] is None


def test_correlation(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 5.0), (1, 2.0, 2.0, 5.0), (1, 3.0, None, 5.0), (1, 4.0, 4.0, 5.0)], "k int, a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in A.correlation_matrix(df, ["k"], ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert math.isclose(got[("a", "b")], 1.0) and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0


def test_histogram_auto_bins(one_to_ten):
    rows = A.histogram(one_to_ten, ["k"], ["x"]).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 2, 2, 2]
    assert math.isclose(rows[0]["hi"] - rows[0]["lo"], 1.8)
    edges = np.histogram_bin_edges(np.arange(1, 11, dtype=float), bins=5)
    assert np.allclose([r["lo"] for r in rows] + [rows[-1]["hi"]], edges)


def test_histogram_constant(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0)], "k int, x double")
    r = A.histogram(df, ["k"], ["x"]).collect()
    assert len(r) == 1 and (r[0]["lo"], r[0]["hi"], r[0]["count"]) == (2.5, 3.5, 2)


def test_density(one_to_ten):
    rows = A.density_curve(one_to_ten, ["k"], ["x"], points=199).orderBy("point").collect()
    mid = [r for r in rows if math.isclose(r["x"], 5.5)][0]
    assert math.isclose(mid["density"], 0.099189, rel_tol=1e-5)


def test_density_needs_spread(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0)], "k int, x double")
    assert A.density_curve(df, ["k"], ["x"]).count() == 0


def test_lag_regression(spark):
    df = spark.createDataFrame([(1, float(x), 2.0 * x + 1.0) for x in range(5)] + [(2, 1.0, 1.0)], "k int, x double, y double")
    got = {r.k: r for r in A.lag_regression(df, ["k"], "x", "y").collect()}
    assert math.isclose(got[1]["slope"], 2.0) and math.isclose(got[1]["intercept"], 1.0)
    assert got[2]["n_pairs"] == 1 and got[2]["slope"] is None


def test_standardize(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    rows = standardize(df, ["a", "b"]).collect()
    assert math.isclose(rows[0]["a"], -1 / 0.816496580927726) and all(r["b"] == 0.0 for r in rows)


def test_missing_counts(spark):
    df = spark.createDataFrame([(1, None, 1.0), (1, float("nan"), None)], "k int, a double, b double")
    got = {r.column_name: r.missing for r in A.missing_counts(df, ["k"], ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 1, "total": 3}

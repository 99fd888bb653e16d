"""Window operators on small hand-built series, and the global fill against a brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators import series as S

YEARS = [1, 2, 3, 7, 8, 9, 10]
VALUES = [None, 10.0, None, None, 40.0, 50.0, None]


@pytest.fixture()
def gappy(spark):
    return spark.createDataFrame([(1, y, v) for y, v in zip(YEARS, VALUES)], "k int, year int, v double")


def _col(df, name="v"):
    return [r[name] for r in df.orderBy("year").collect()]


def test_interpolation_ignores_year_gaps(gappy):
    assert _col(S.interpolate_linear(gappy, ["k"], ["year"], ["v"])) == [10, 10, 20, 30, 40, 50, 50]


def test_forward_then_backward_fill(gappy):
    assert _col(S.fill_forward_backward(gappy, ["k"], ["year"], ["v"])) == [10, 10, 10, 10, 40, 50, 50]


def test_moving_average_needs_every_value(gappy):
    out = S.add_moving_averages(gappy, ["k"], ["year"], "v", [2])
    assert _col(out, "v_ma_2") == [None, None, None, None, None, 45, None]


def test_moving_average_excluding_current_row(spark):
    df = spark.createDataFrame([(1, y, float(y)) for y in range(1, 6)], "k int, year int, v double")
    out = S.add_moving_averages(df, ["k"], ["year"], "v", [2], include_current=False)
    assert _col(out, "v_ma_2") == [None, None, 1.5, 2.5, 3.5]


def test_lag_counts_rows(gappy):
    assert _col(S.add_lags(gappy, ["k"], ["year"], "v", [1]), "v_lag_1") == [None, None, 10, None, None, 40, 50]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, y, None) for y in range(3)], "k int, year int, v double")
    assert _col(S.interpolate_linear(df, ["k"], ["year"], ["v"])) == [None, None, None]
    assert _col(S.fill_forward_backward(df, ["k"], ["year"], ["v"])) == [None, None, None]


def test_series_never_borrow(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, None), ("B", 2, 9.0)], "k string, year int, v double")
    out = {(r.k, r.year): r.v for r in S.fill_forward_backward(df, ["k"], ["year"], ["v"]).collect()}
    assert out[("B", 1)] == 9.0


def test_global_fill_crosses_series(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, None), ("B", 2, 9.0)], "k string, year int, v double")
    out = S.fill_across_sequence(df, [F.col("k"), F.col("year")], ["v"], partitions=3)
    got = {(r.k, r.year): r.v for r in out.collect()}
    assert got[("B", 1)] == 2.0


def test_window_operators_refuse_no_keys(gappy):
    with pytest.raises(ValueError):
        S.add_lags(gappy, [], ["year"], "v", [1])


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_fill_matches_brute_force(spark, parts):
    rng = random.Random(parts)
    rows = []
    for i in range(300):
        name = rng.choice(["a", "b", "c", None])
        rows.append((name, rng.randint(1970, 2021), i, None if rng.random() < 0.6 else float(rng.randint(0, 99)), None if rng.random() < 0.97 else 1.0))
    df = spark.createDataFrame(rows, "name string, year int, id int, v double, w double")
    order = [F.col("name").asc_nulls_last(), F.col("year"), F.col("id")]
    out = S.fill_across_sequence(df, order, ["v", "w"], partitions=parts).toPandas()
    pdf = pd.DataFrame(rows, columns=["name", "year", "id", "v", "w"])
    pdf["_n"] = pdf["name"].isna()
    pdf = pdf.sort_values(["_n", "name", "year", "id"]).reset_index(drop=True)
    for c in ["v", "w"]:
        pdf[c] = pdf[c].ffill().bfill()
    got = out.set_index("id").sort_index()
    exp = pdf.set_index("id").sort_index()
    for c in ["v", "w"]:
        assert got[c].fillna(-1).tolist() == exp[c].fillna(-1).tolist()


def test_split_and_folds(spark):
    df = spark.createDataFrame([(1, 1970 + i) for i in range(48)], "k int, year int")
    split = S.chronological_split(df, ["k"], ["year"], 0.8)
    train = split.where("split = 'train'").agg(F.min("year"), F.max("year"), F.count("*")).first()
    assert tuple(train) == (1970, 2007, 38)
    folds = S.assign_folds(split.where("split = 'train'"), ["k"], ["year"], 3)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [13, 13, 12]


def test_latest_per_entity(spark):
    df = spark.createDataFrame([(1, 2000, "a"), (1, 2001, "b"), (2, 1999, "c")], "k int, year int, t string")
    out = {r.k: r.t for r in S.latest_per_entity(df, ["k"], [F.col("year").desc()]).collect()}
    assert out == {1: "b", 2: "c"}

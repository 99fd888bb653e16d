"""Small named operators: CSV binding, filters, calendar fields, keys and envelopes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark.operators import clean as P
from panelspark.operators import relational as R
from panelspark.sources.csv import csv_scan
from panelspark.sources.tables import create_tables


def test_csv_binds_by_cleaned_header(spark, tmp_path):
    # A made-up two-line delivery with columns out of order, a padded header and messy cells.
    path = tmp_path / "indicators_20240101.csv"
    path.write_text(
        ' Year ,"Gross Domestic Product (GDP)",Country,CountryID,Population\n'
        '2021,1.5,"\tAtlantis ",7,x\n'
        ',NaN,Mu,8,\n',
        encoding="utf-8",
    )
    rows = {r.country_id: r for r in csv_scan(spark, str(path)).collect()}
    assert rows[7].year == 2021 and rows[7].gdp == 1.5 and rows[7].population is None
    assert rows[7].file_name == "indicators_20240101.csv" and rows[7].exports is None
    assert rows[8].year is None


def test_filters(spark):
    df = spark.createDataFrame([("A.B", 2015, 1.0), ("AxB", 2016, None), ("a.b", 2030, 2.0)], "name string, year int, gdp double")
    assert [r.name for r in P.filter_entity_ci(df, "name", " a.b ").collect()] == ["A.B", "a.b"]
    assert P.filter_entity(df, "name", "A.B").count() == 1
    assert P.filter_date_range(df, "2015-12-31", "2016-01-01").count() == 2
    with pytest.raises(ValueError):
        P.filter_date_range(df, "2021-01-01", "2015-01-01")
    with pytest.raises(ValueError):
        P.filter_date_range(df, "2021-13-01", "2022-01-01")
    assert P.filter_period_present(df, 2016, "gdp").count() == 0
    assert P.filter_years(df, [2015, 2030]).count() == 2


def test_calendar_and_timestamp(spark):
    df = spark.createDataFrame([(2021, "2021-01-01"), (2020, "2020/01/01")], "year int, d string")
    r = P.calendar_features(df).orderBy("year").collect()
    assert (r[1].date, r[1].day_of_week, r[1].month) == (dt.date(2021, 1, 1), 4, 1)
    assert P.coerce_timestamp(df, "d").count() == 1


def test_keys_upsert_and_averages(spark):
    target = spark.createDataFrame([(1, 2000, 1.0, 2.0)], "country_id int, year int, a double, b double")
    rows = spark.createDataFrame([(1, 2000, 3.0, None), (2, 2000, 5.0, 6.0)], "country_id int, year int, a double, b double")
    up = {(r.country_id, r.year): (r.a, r.b) for r in R.upsert(target, rows, ["country_id", "year"]).collect()}
    assert up == {(1, 2000): (3.0, None), (2, 2000): (5.0, 6.0)}
    ins = R.insert_ignore(target, rows.withColumn("o", F.lit(1)).drop("o"), ["country_id", "year"], ["a"])
    assert {(r.country_id, r.a) for r in ins.collect()} == {(1, 1.0), (2, 5.0)}
    avg = spark.createDataFrame([("x", 2.0), ("x", 3.0), ("x", None)], "k string, v double")
    r = R.average_by(avg, ["k"], "v", digits=0).first()
    assert (r.avg_v, r["count"]) == (2.0, 2)
    assert R.count_by(avg, ["k"]).first()["count"] == 3


def test_create_tables_is_idempotent(spark, tmp_path):
    create_tables(spark, "panel_store_test", str(tmp_path / "db"))
    create_tables(spark, "panel_store_test", str(tmp_path / "db"))
    assert spark.table("panel_store_test.indicator_facts").count() == 0


def test_only_decimal_text_is_a_number(spark):
    from panelspark.functions import decimal_text

    # Made-up cells, some of them deliberately malformed.
    cells = {" 12 ": 12.0, "1.5e3": 1500.0, "-.5": -0.5, "12d": None, "1f": None, "0x10p1": None, "NaN": None, "": None, "1\n2": None}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", decimal_text("cell").alias("n")).collect()
    assert {r.cell: r.n for r in rows} == cells

"""Delivered CSV files: odd text, columns in any order, and loading them into catalogue tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelspark.plans.load_reports import load_deliveries, stored_panel
from panelspark.sources.csv import csv_scan


@pytest.fixture
def deliveries(tmp_path):
    """Two made-up deliveries: the later one has other columns, in another order."""
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a_2021.csv").write_text(
        "CountryID, Country ,Currency,Year,Population,Gross Domestic Product (GDP)\n"
        '1,"Two\nlines, a ""quote""", Franc ,2000,10.9,0.1\n'
        '1,Later name,Franc,2001,,NaN\n'
        "2, \t ,,2000,-3.5,1e3\n"
        ",Nowhere,,2000,1,1\n"
        f"3,{'x' * 101},,2000,1,1\n"
        "3,,,2000,1,1\n"
        '3,Mu,"back\\slash",,1,1\n',
        encoding="utf-8",
    )
    (folder / "b_2022.csv").write_text(
        "Year,Unknown title,Gross Domestic Product (GDP),CountryID,Country,AMA exchange rate\n"
        "2000,?,99,1,Revised,7\n2002,?,12x,1,Revised,7.25\n2000,?,5,3,Mü,\n",
        encoding="utf-8",
    )
    return str(folder)


def test_records_are_numbered_and_columns_found_by_name(spark, deliveries):
    rows = {(r.file_name, r.line_no): r for r in csv_scan(spark, deliveries).collect()}
    assert sorted(rows) == [("a_2021.csv", n) for n in range(2, 9)] + [("b_2022.csv", n) for n in range(2, 5)]
    first, later = rows["a_2021.csv", 2], rows["b_2022.csv", 3]
    assert (first.country_name, first.currency, first.gdp, first.exports) == ('Two\nlines, a "quote"', " Franc ", 0.1, None)
    assert rows["a_2021.csv", 8].currency == "back\\slash" and rows["a_2021.csv", 7].country_name is None
    assert (later.year, later.country_id, later.gdp, later.ama_exchange_rate, later.population) == (2002, 1, None, 7.25, None)


def test_first_accepted_line_wins_and_a_second_load_adds_nothing(spark, deliveries, tmp_path):
    load = lambda: load_deliveries(spark, deliveries, "csv_load_test", str(tmp_path / "tables"))
    contents = lambda: {t: sorted(map(str, spark.table(f"csv_load_test.{t}").collect())) for t in tables}
    tables = ["economies", "indicator_facts", "rate_facts", "rejected_lines", "doc_records"]
    load()
    rows = {(r.country_id, r.year): (r.country_name, r.currency, r.population, r.gdp, r.ama_exchange_rate) for r in stored_panel(spark, "csv_load_test").collect()}
    name = 'Two\nlines, a "quote"'
    assert rows == {
        (1, 2000): (name, "Franc", 10, 0.1, None),
        (1, 2001): (name, "Franc", None, None, None),
        (1, 2002): (name, "Franc", None, None, 7.25),
        (2, 2000): ("", None, -3, 1000.0, None),
        (3, 2000): ("Mü", None, None, 5.0, None),
    }
    rejected = {(r.file_name, r.line_no): r.reason for r in spark.table("csv_load_test.rejected_lines").collect()}
    assert rejected == {("a_2021.csv", n): why for n, why in [(5, "missing_country_id"), (6, "name_too_long"), (7, "missing_name"), (8, "missing_year")]}
    documents = spark.table("csv_load_test.doc_records")
    assert documents.count() == documents.select("doc_id").distinct().count() == 8
    assert documents.where(F.col("economic_indicators.gdp") == 99).first().country_name == "Revised"
    before = contents()
    load()
    assert contents() == before
    assert os.path.isdir(tmp_path / "tables" / "indicator_facts")

"""Batch loads against a line-by-line brute force."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from panelspark import schemas
from panelspark.operators import loads as L
from panelspark.sources.tables import read_table
from tests.change_simulator import strip
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_relational_load(spark, folder):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip(folder)
    lines = pd.read_parquet(os.path.join(d, "panel_rows.parquet")).drop_duplicates(["file_name", "line_no"])
    lines = lines.sort_values(["file_name", "line_no"])
    econ = {int(r.country_id) for r in pd.read_parquet(os.path.join(d, "economies.parquet")).itertuples()}
    facts = pd.read_parquet(os.path.join(d, "indicator_facts.parquet"))
    keys = {(int(r.country_id), int(r.year)) for r in facts.itertuples()}
    next_id = int(facts.id.max()) + 1
    new_rows, new_econ, rejected = {}, {}, 0
    for r in lines.itertuples():
        name = strip(r.country_name) if isinstance(r.country_name, str) else None
        if pd.isna(r.country_id) or pd.isna(r.year) or not name or len(name) > schemas.MAX_NAME_LENGTH:
            rejected += 1
            continue
        cid, year = int(r.country_id), int(r.year)
        if cid not in econ:
            econ.add(cid)
            new_econ[cid] = name
        if (cid, year) not in keys:
            keys.add((cid, year))
            pop = None if pd.isna(r.population) else math.trunc(r.population)
            new_rows[next_id] = (cid, year, pop, None if pd.isna(r.gdp) else r.gdp)
            next_id += 1
    result = L.load_relational(read_table(spark, d, "panel_rows"), read_table(spark, d, "economies"), read_table(spark, d, "indicator_facts"), read_table(spark, d, "rate_facts"))
    got = {r.id: (r.country_id, r.year, r.population, r.gdp) for r in result.indicator_facts.join(read_table(spark, d, "indicator_facts").select("id"), "id", "left_anti").collect()}
    assert got == new_rows
    assert result.rejected.count() == rejected
    got_econ = {r.country_id: r.country_name for r in result.economies.join(read_table(spark, d, "economies").select("country_id"), "country_id", "left_anti").collect()}
    assert got_econ == new_econ
    assert result.indicator_facts.count() == len(keys)
    again = L.load_relational(read_table(spark, d, "panel_rows"), result.economies, result.indicator_facts, result.rate_facts)
    assert again.indicator_facts.count() == result.indicator_facts.count()
    assert again.rate_facts.count() == result.rate_facts.count()


def test_document_load(spark, sf001):
    docs = L.documents_from_lines(read_table(spark, sf001, "panel_rows"))
    lines = pd.read_parquet(os.path.join(sf001, "panel_rows.parquet")).dropna(subset=["country_id", "year"]).drop_duplicates(["file_name", "line_no"])
    assert docs.count() == len(lines) == docs.select("doc_id").distinct().count()
    assert docs.where("exchange_rates IS NULL OR demographics IS NULL OR economic_indicators IS NULL OR sector_breakdown IS NULL").count() == 0
    assert docs.where("length(doc_id) <> 24 OR NOT doc_id RLIKE '^[0-9a-f]+$'").count() == 0

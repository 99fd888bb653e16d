"""Revisions and document sync against plain Python."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.plans.upkeep_reports import revise_stored_figures, sync_collection
from panelspark.operators.revisions import apply_revisions
from panelspark.sources.tables import read_table, read_tables

WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])


def table(data_dir: str, name: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet{'/*.parquet' * os.path.isdir(os.path.join(data_dir, name + '.parquet'))}')")
    known = lambda v: None if isinstance(v, float) and math.isnan(v) else v
    return [{c: known(v) for c, v in zip(found.columns, row)} for row in found.fetchall()]


@FOLDERS
def test_revisions_equal_brute_force_and_settle(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    newest: dict = {}
    for line in sorted(table(data_dir, "panel_rows"), key=lambda r: (r["file_name"], r["line_no"])):
        for f in schemas.PANEL_NUMERIC:
            if None not in (line["country_id"], line["year"], line[f]):
                value = float(int(line[f])) if f == "population" else line[f]
                newest[line["country_id"], line["year"], f] = (value, line["file_name"], line["line_no"])
    want = set()
    for name, figures in (("indicator_facts", ["population", *schemas.MEASURES]), ("rate_facts", schemas.RATES)):
        for r in table(data_dir, name):
            for f in figures:
                new = newest.get((r["country_id"], r["year"], f))
                if new and new[0] != r[f]:
                    want.add((f, r["id"], r["country_id"], r["year"], None if r[f] is None else float(r[f]), *new))
    folder = revise_stored_figures(spark, data_dir)
    assert {tuple(r) for r in read_table(spark, folder, "replaced_figures").collect()} == want and want
    facts, rates = read_tables(spark, folder, "indicator_facts", "rate_facts")
    assert facts.count() == len(table(data_dir, "indicator_facts"))
    again = apply_revisions(read_table(spark, data_dir, "panel_rows"), facts, rates)
    assert again.replaced.isEmpty()


def synced(data_dir: str) -> tuple[set, dict]:
    """What the sync adds, one document after the other: rows of (key, id, document, name, GDP, first rate) and new economies."""
    key = lambda name: name.strip(WHITE).lower()
    economies = {r["country_id"]: r["country_name"] for r in table(data_dir, "economies")}
    stored, added = set(economies), {}
    docs = sorted(table(data_dir, "doc_records") + table(data_dir, "created_documents"), key=lambda r: r["doc_id"])
    docs = [d for d in docs if d["year"] is not None and (d["country_name"] or "").strip(WHITE)]
    for d in docs:
        if d["country_id"] is not None:
            economies.setdefault(d["country_id"], d["country_name"].strip(WHITE))
    names: dict = {}
    for i in sorted(economies):
        names.setdefault(key(economies[i]), i)
    for d in docs:
        if d["country_id"] is None and key(d["country_name"]) not in names:
            new = max(economies) + 1
            economies[new], names[key(d["country_name"])] = d["country_name"].strip(WHITE), new
    facts = table(data_dir, "indicator_facts")
    keys, next_id = {(r["country_id"], r["year"]) for r in facts}, max(r["id"] for r in facts) + 1
    for d in docs:
        at = (d["country_id"] if d["country_id"] is not None else names[key(d["country_name"])], d["year"])
        if at not in keys:
            keys.add(at)
            rate = (d["exchange_rates"] or {}).get("ama_exchange_rate")
            rate = (d["trade"] or {}).get("ama_exchange_rate") if rate is None else rate
            added[at] = (*at, next_id, d["doc_id"], economies[at[0]], (d["economic_indicators"] or {}).get("gdp"), rate)
            next_id += 1
    return set(added.values()), {i: n for i, n in economies.items() if i not in stored}


@FOLDERS
def test_sync_equals_brute_force_and_settles(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    want, economies = synced(data_dir)
    folder = sync_collection(spark, data_dir)
    added = read_table(spark, folder, "added_records")
    assert {tuple(r) for r in added.select("country_id", "year", "id", "doc_id", "country_name", "gdp", "ama_exchange_rate").collect()} == want and want
    stored = read_table(spark, data_dir, "economies")
    fresh = read_table(spark, folder, "economies").join(stored, "country_id", "left_anti")
    assert {r.country_id: r.country_name for r in fresh.collect()} == economies
    rates = read_table(spark, folder, "rate_facts")
    unrated = added.where("ama_exchange_rate IS NOT NULL").join(rates, ["country_id", "year"], "left_anti")
    assert unrated.isEmpty() and rates.count() == rates.select("id").distinct().count()
    assert read_table(spark, folder, "unusable_documents").where(F.col("reason").isNull()).isEmpty()
    assert read_table(spark, sync_collection(spark, data_dir, stored_dir=folder), "added_records").isEmpty()

"""Set-based change application against a one-at-a-time simulator, plus hand-built logs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from panelspark import schemas
from panelspark.operators import changes as C
from panelspark.sources.tables import read_table
from tests import change_simulator as sim
from tests.conftest import data_root


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _load(spark, folder):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip(folder)
    return {t: read_table(spark, d, t) for t in ["record_changes", "economies", "indicator_facts", "rate_facts", "doc_records"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_simulator(spark, folder):
    t = _load(spark, folder)
    got = {r["change_id"]: r["error"] for r in _rows(C.validation_report(t["record_changes"]))}
    want = {c["change_id"]: sim.validate(c) for c in sim.ordered(_rows(t["record_changes"]))}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_changes_match_simulator(spark, folder):
    t = _load(spark, folder)
    changes = _rows(t["record_changes"])
    want_status, want_rows, want_rates, want_econ = sim.simulate_sql(changes, _rows(t["economies"]), _rows(t["indicator_facts"]), _rows(t["rate_facts"]))
    result = C.apply_sql_changes(t["record_changes"], t["economies"], t["indicator_facts"], t["rate_facts"])
    got_status = {r["change_id"]: (r["op"], r["status"], r["record_id"]) for r in _rows(result.statuses)}
    assert got_status == want_status
    got_rows = {r["id"]: r for r in _rows(result.indicator_facts)}
    assert got_rows.keys() == want_rows.keys()
    for i, row in want_rows.items():
        assert got_rows[i] == row, i
    got_rates = {(r["country_id"], r["year"]): r for r in _rows(result.rate_facts)}
    assert got_rates == want_rates
    got_econ = {r["country_id"]: r for r in _rows(result.economies)}
    assert got_econ == want_econ


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_changes_match_simulator(spark, folder):
    t = _load(spark, folder)
    changes = _rows(t["record_changes"])
    want_status, want_docs, created = sim.simulate_docs(changes, _rows(t["doc_records"]))
    result = C.apply_document_changes(t["record_changes"], t["doc_records"])
    got_status = {r["change_id"]: (r["op"], r["status"]) for r in _rows(result.statuses)}
    assert got_status == want_status
    docs = _rows(result.documents)
    stored = {d["doc_id"]: d for d in docs if d["doc_id"] in want_docs}
    assert stored.keys() == want_docs.keys()
    for did, doc in want_docs.items():
        for g in schemas.DOC_GROUPS:
            assert stored[did][g] == doc[g], (did, g)
    assert len(docs) == len(want_docs) + created
    assert len({d["doc_id"] for d in docs}) == len(docs)


def _log(spark, rows):
    """A change log made up for the test, including deliberately malformed bodies."""
    base = dt.datetime(2026, 1, 5)
    data = [
        (i + 1, base + dt.timedelta(seconds=i), store, op, rid, did, None if body is None else (body if isinstance(body, str) else json.dumps(body)))
        for i, (store, op, rid, did, body) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.RECORD_CHANGES)


def test_delete_then_recreate(spark):
    econ = spark.createDataFrame([(4, "Atlantis", "Coin"), (8, "Lemuria", None)], schemas.ECONOMIES)
    facts = spark.createDataFrame([(10, 4, 2000, 5, *[1.0] * 19)], schemas.INDICATOR_FACTS)
    rates = spark.createDataFrame([(3, 4, 2000, 1.0, 2.0)], schemas.RATE_FACTS)
    log = _log(
        spark,
        [
            ("sql", "create", None, None, {"country_name": " atlantis ", "year": 2000, "gdp": 9.0}),
            ("sql", "patch", 10, None, {"imf_exchange_rate": 3.0}),
            ("sql", "patch", 10, None, {"gdp": 1.0}),
            ("sql", "delete", 10, None, None),
            ("sql", "delete", 10, None, None),
            ("sql", "create", None, None, {"country_name": "Atlantis", "year": 2000.0, "population": 7.9}),
            ("sql", "create", None, None, {"country_name": "New Land\t", "year": 2001, "ama_exchange_rate": 5}),
            ("sql", "create", None, None, {"country_name": "new land", "year": 2001}),
            ("sql", "patch", 999, None, {"gdp": 2.0}),
            ("sql", "patch", 10, None, {}),
            ("sql", "create", None, None, {"year": 2001}),
            ("sql", "create", None, None, {"country_name": "X", "year": "2001"}),
            ("sql", "create", None, None, {"country_name": "X", "year": 2001, "gdp": "12"}),
            ("sql", "patch", None, None, {"gdp": 1}),
            ("sql", "create", None, None, "not json"),
        ],
    )
    result = C.apply_sql_changes(log, econ, facts, rates)
    got = {r.change_id: (r.status, r.record_id) for r in result.statuses.collect()}
    assert got == {
        1: ("duplicate", 10),
        2: ("updated", 10),
        3: ("unchanged", 10),
        4: ("deleted", 10),
        5: ("not_found", 10),
        6: ("created", 11),
        7: ("created", 12),
        8: ("duplicate", 12),
        9: ("not_found", 999),
        10: ("invalid", 10),
        11: ("invalid", None),
        12: ("invalid", None),
        13: ("invalid", None),
        14: ("not_found", None),
        15: ("invalid", None),
    }
    facts_after = {r.id: r for r in result.indicator_facts.collect()}
    assert set(facts_after) == {11, 12} and facts_after[11].population == 7 and facts_after[11].gdp is None
    econ_after = {r.country_id: (r.country_name, r.currency) for r in result.economies.collect()}
    assert econ_after[9] == ("New Land", "US Dollar")
    rates_after = {(r.country_id, r.year): (r.id, r.ama_exchange_rate, r.imf_based_exchange_rate) for r in result.rate_facts.collect()}
    assert rates_after == {(9, 2001): (4, 5.0, None)}


def test_document_patch_creates_null_group(spark):
    docs = spark.createDataFrame(
        [("a" * 24, 1, "Atlantis", "Coin", 2000, None, None, None, None, None)], schemas.DOC_RECORDS
    )
    log = _log(
        spark,
        [
            ("doc", "patch", None, "a" * 24, {"gdp": 5.0, "imf_exchange_rate": 2.0}),
            ("doc", "patch", None, "a" * 24, {"gdp": 5.0}),
            ("doc", "patch", None, "not-an-object-id", {"gdp": 5.0}),
            ("doc", "delete", None, "b" * 24, None),
            ("doc", "create", None, None, {"country_name": " Mu ", "year": 1999, "gdp": 1.0}),
            ("doc", "delete", None, "a" * 24, None),
            ("doc", "patch", None, "a" * 24, {"gdp": 6.0}),
        ],
    )
    result = C.apply_document_changes(log, docs)
    got = {r.change_id: r.status for r in result.statuses.collect()}
    assert got == {1: "updated", 2: "unchanged", 3: "invalid", 4: "not_found", 5: "created", 6: "deleted", 7: "not_found"}
    out = result.documents.collect()
    assert len(out) == 1 and out[0].country_name == "Mu" and out[0].country_id is None
    assert out[0].economic_indicators.gdp == 1.0 and out[0].trade is None and out[0].demographics is not None


def test_log_naming_its_own_created_rows(spark):
    econ = spark.createDataFrame([(1, "Atlantis", "Coin")], schemas.ECONOMIES)
    facts = spark.createDataFrame([(10, 1, 2000, 5, *[1.0] * 19)], schemas.INDICATOR_FACTS)
    rates = spark.createDataFrame([(3, 1, 2000, 1.0, 2.0)], schemas.RATE_FACTS)
    rows = [
        ("sql", "patch", 11, None, {"gdp": 6.0}),
        ("sql", "create", None, None, {"country_name": "Atlantis", "year": 2001, "ama_exchange_rate": 4.0}),
        ("sql", "patch", 11, None, {"gdp": 7.0, "imf_exchange_rate": 5.0}),
        ("sql", "delete", 11, None, None),
        ("sql", "create", None, None, {"country_name": "atlantis", "year": 2001}),
        ("sql", "patch", 11, None, {"gdp": 8.0}),
        ("sql", "delete", 10, None, None),
        ("sql", "create", None, None, {"country_name": "Atlantis", "year": 2000}),
        ("sql", "patch", 12, None, {"gdp": 9.0}),
        ("sql", "patch", 13, None, {"gdp": 9.0}),
        ("sql", "delete", 14, None, None),
    ]
    log = _log(spark, rows)
    result = C.apply_sql_changes(log, econ, facts, rates)
    want_status, want_rows, want_rates, want_econ = sim.simulate_sql(_rows(log), _rows(econ), _rows(facts), _rows(rates))
    assert {r["change_id"]: (r["op"], r["status"], r["record_id"]) for r in _rows(result.statuses)} == want_status
    assert {r["id"]: r for r in _rows(result.indicator_facts)} == want_rows
    assert {(r["country_id"], r["year"]): r for r in _rows(result.rate_facts)} == want_rates

"""Complete request answers, name periods and submitted records against plain Python."""

from __future__ import annotations

import json
from itertools import groupby

import pytest

from panelspark import schemas
from panelspark.operators.periods import constant_periods
from panelspark.operators.submissions import CHECKED_FIGURES
from panelspark.plans.api_reports import answer_new_requests
from panelspark.plans.document_reports import flatten_documents_report
from panelspark.plans.relational_reports import sql_record_view
from panelspark.plans.upkeep_reports import take_submissions
from panelspark.operators.documents import flatten_documents
from panelspark.sources.tables import read_table
from tests.test_requests_brute import iso_year
from tests.test_upkeep import WHITE, table

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])


def shown_records(spark, data_dir) -> dict:
    """(store, lower-case name) to the records as the store's own view shows them."""
    created = flatten_documents(read_table(spark, data_dir, "created_documents"))
    found: dict = {}
    for store, view in (("sql", sql_record_view(spark, data_dir)), ("doc", flatten_documents_report(spark, data_dir).unionByName(created))):
        for row in view.collect():
            record = {k: None if v != v else v for k, v in row.asDict().items()}
            if record["Country"] is not None:
                found.setdefault((store, record["Country"].lower()), []).append(record)
    return found


@FOLDERS
def test_answers_equal_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    records, want = shown_records(spark, data_dir), {}
    key = lambda r: str(r.get("record_id", r.get("id")))
    for q in table(data_dir, "later_requests"):
        sent, start, end = q["country"], iso_year(q["start_date"]), iso_year(q["end_date"])
        found = sorted(records.get((q["store"], sent.strip(WHITE).lower()), []), key=lambda r: (r["Year"] is not None, r["Year"] or 0, key(r)))
        missing = {"detail": f"No records found for country: {sent}"}
        if q["kind"] == "latest":
            best = min(found, key=lambda r: (r["Year"] is None, -(r["Year"] or 0), key(r)), default=None)
            answer = ("ok", {"country": sent, "data": best}) if best else ("not_found", missing)
        elif q["kind"] == "history":
            answer = ("ok", {"country": sent, "count": len(found), "data": found}) if found else ("not_found", missing)
        elif start is None or end is None:
            answer = ("invalid", {"detail": "Invalid date format. Use YYYY-MM-DD"})
        elif end < start:
            answer = ("invalid", {"detail": "end_date must be after start_date"})
        else:
            found = [r for r in found if r["Year"] is not None and start <= r["Year"] <= end]
            dates = {"start_date": q["start_date"], "end_date": q["end_date"]}
            ok = ("ok", {"country": sent, **dates, "count": len(found), "data": found})
            answer = ok if found else ("not_found", {"detail": "No records in the specified date range"})
        want[q["request_id"]] = (q["store"], q["kind"], *answer)
    rows = answer_new_requests(spark, data_dir).collect()
    assert len(rows) == len(want) and {s for _, _, s, _ in want.values()} == {"ok", "not_found", "invalid"}
    assert {r.request_id: (r.store, r.kind, r.status, json.loads(r.response)) for r in rows} == want


def test_a_returning_value_begins_a_new_period(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 5, None), (1, 6, None), (1, 7, "a"), (2, 1, None)], "id int, t int, v string")
    assert sorted(map(tuple, constant_periods(rows, "id", "t", ["v"]).collect()), key=lambda r: r[:2]) == [
        (1, 1, 2, "a"),
        (1, 5, 6, None),
        (1, 7, 7, "a"),
        (2, 1, 1, None),
    ]
    assert constant_periods(rows.where("false"), "id", "t", ["v"]).isEmpty()


@FOLDERS
def test_submissions_equal_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    facts, economies = table(data_dir, "indicator_facts"), {r["country_id"] for r in table(data_dir, "economies")}
    stored, taken, want = {(r["country_id"], r["year"]) for r in facts}, set(), {}
    highest = max(r["id"] for r in facts)
    for s in sorted(table(data_dir, "submitted_indicators"), key=lambda r: r["submission_id"]):
        suspects, key = [], (s["country_id"], s["year"])
        for f in CHECKED_FIGURES:
            known = [r for r in facts if r["country_id"] == s["country_id"] and r[f]]
            if known and s[f] is not None:
                near = min(known, key=lambda r: (abs(r["year"] - s["year"]), r["year"], r["id"]))
                if not 0.1 <= s[f] / near[f] <= 10:
                    suspects.append(f)
        status = "unknown_economy" if key[0] not in economies else "duplicate" if key in stored else "held" if suspects else "duplicate" if key in taken else "added"
        if status == "added":
            taken.add(key)
        want[s["submission_id"]] = (*key, status, suspects, highest + len(taken) if status == "added" else None)
    out = take_submissions(spark, data_dir)
    assert {r[0]: tuple(r[1:]) for r in read_table(spark, out, "submission_outcomes").collect()} == want
    after = table(out, "indicator_facts")
    assert len(after) == len(facts) + len(taken) and {(r["country_id"], r["year"]) for r in after} == stored | taken
    held = {r["submission_id"]: r["suspects"] for r in table(out, "held_submissions")}
    assert held == {k: v[3] for k, v in want.items() if v[2] == "held"} and set(CHECKED_FIGURES) < {"population", *schemas.MEASURES}

"""Request-log answers against a pandas brute force over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from pyspark.sql import functions as F

from panelspark.operators import requests as Q
from panelspark.plans import api_reports as AR
from tests.change_simulator import strip
from tests.conftest import data_root


def _dir(folder):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip(folder)
    return d


def records(d):
    facts = pd.read_parquet(os.path.join(d, "indicator_facts.parquet"))
    econ = pd.read_parquet(os.path.join(d, "economies.parquet"))
    rates = pd.read_parquet(os.path.join(d, "rate_facts.parquet"))
    sql = facts.merge(econ, on="country_id").merge(rates.drop(columns=["id"]), on=["country_id", "year"], how="left")
    sql = pd.DataFrame({"store": "sql", "Country": sql.country_name, "Year": sql.year, "GDP": sql.gdp, "record_key": sql.id.astype(str)})
    docs = pd.read_parquet(os.path.join(d, "doc_records.parquet"))
    gdp = [None if g is None else g.get("gdp") for g in docs.economic_indicators]
    doc = pd.DataFrame({"store": "doc", "Country": docs.country_name, "Year": docs.year, "GDP": gdp, "record_key": docs.doc_id})
    out = pd.concat([sql, doc], ignore_index=True)
    out["match_key"] = out.Country.str.lower()
    return out


def iso_year(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text).year
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_range(spark, folder):
    d = _dir(folder)
    recs = records(d)
    groups = {k: g.sort_values(["Year", "record_key"], na_position="last") for k, g in recs.groupby(["store", "match_key"])}
    reqs = pd.read_parquet(os.path.join(d, "api_requests.parquet")).drop_duplicates("request_id")
    hist = AR.series_history(spark, d).toPandas()
    rng = AR.series_range(spark, d).toPandas()
    exp_hist, exp_rng = [], []
    for r in reqs.itertuples():
        key = (r.store, strip(r.country).lower())
        g = groups.get(key)
        if r.kind == "history":
            if g is None:
                exp_hist.append((r.request_id, "not_found", 0, None, None))
            else:
                for i, rec in enumerate(g.itertuples(), 1):
                    exp_hist.append((r.request_id, "ok", i, len(g), rec.record_key))
        elif r.kind == "range":
            a, b = iso_year(r.start_date), iso_year(r.end_date)
            if a is None or b is None or b < a:
                exp_rng.append((r.request_id, "invalid", 0, None, None))
                continue
            sub = None if g is None else g[(g.Year >= a) & (g.Year <= b)]
            if sub is None or sub.empty:
                exp_rng.append((r.request_id, "not_found", 0, None, None))
            else:
                for i, rec in enumerate(sub.itertuples(), 1):
                    exp_rng.append((r.request_id, "ok", i, len(sub), rec.record_key))

    def norm(rows):
        return sorted((int(a), s, int(p), None if c is None or pd.isna(c) else int(c), k) for a, s, p, c, k in rows)

    got_hist = list(hist[["request_id", "status", "position", "count", "record_key"]].itertuples(index=False, name=None))
    got_rng = list(rng[["request_id", "status", "position", "count", "record_key"]].itertuples(index=False, name=None))
    assert norm(got_hist) == norm(exp_hist)
    assert norm(got_rng) == norm(exp_rng)
    counts = AR.request_outcome_counts(spark, d).toPandas()
    by = {(s, k, st): n for s, k, st, n in counts.itertuples(index=False, name=None)}
    ranged = {}
    for rid, st in {(a, s) for a, s, *_ in exp_rng}:
        ranged[st] = ranged.get(st, 0) + 1
    assert sum(v for (s, k, st), v in by.items() if k == "range" and st == "ok") == ranged.get("ok", 0)
    assert sum(v for (s, k, st), v in by.items() if k == "range" and st == "invalid") == ranged.get("invalid", 0)


def test_requests_for_one_country_are_answered_by_many_tasks(spark, monkeypatch):
    """Made-up records and requests: nine in ten name the same country, some an unknown one."""
    monkeypatch.setattr(Q, "SHARE_REQUESTS", 50)
    names = ["Atlantis", "Lemuria"]
    numbers = [F.col("year").cast("double").alias(c) for c in Q.RECORD_COLS if c not in ("Country", "Year", "Date", "record_key")]
    years = spark.createDataFrame([(name, 2000 + i) for name in names for i in range(20)], "name string, year int")
    records = years.select(
        F.lit("doc").alias("store"), F.lower("name").alias("match_key"), F.col("name").alias("Country"), F.col("year").alias("Year"),
        F.concat("year", F.lit("-01-01")).alias("Date"), *numbers, F.concat("name", "year").alias("record_key"),
    )
    country = F.when(F.col("id") % 10 > 0, names[0]).when(F.col("id") % 20 == 0, names[1]).otherwise("Nowhere at all")
    requests = spark.range(2000).select(
        F.col("id").alias("request_id"), F.lit("doc").alias("store"), F.lit("history").alias("kind"), country.alias("country"),
        F.lit(None).cast("string").alias("start_date"), F.lit(None).cast("string").alias("end_date"),
    )
    answers = Q.answer_history(requests, records, small=False)
    hot = answers.where(F.col("request_country") == names[0]).groupBy(F.spark_partition_id()).agg(F.count_distinct("request_id").alias("n")).toPandas()
    assert hot.n.sum() == 1800 and hot.n.max() < 600 and len(hot) > 8
    broadcast = Q.answer_history(requests, records, small=True)
    assert answers.exceptAll(broadcast).isEmpty() and broadcast.exceptAll(answers).isEmpty()

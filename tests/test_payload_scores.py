"""Payload scoring with a saved model against plain Python and NumPy."""

from __future__ import annotations

import json
import os
import re

import duckdb
import numpy as np
import pytest
from panelspark.plans import model_reports as R
from panelspark.plans.stream_reports import stream_score_payloads

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(value) -> float | None:
    if isinstance(value, str):
        return float(value.strip()) if NUMBER.fullmatch(value.strip()) else None
    return None if value is None or isinstance(value, bool) else float(value)


def filled(values: list) -> list:
    """Known values carried forward, then backward."""
    for way in (1, -1):
        last, out = None, []
        for v in values[::way]:
            last = v if v is not None else last
            out.append(last)
        values = out[::way]
    return values


def judged(body: str, model) -> tuple:
    """(status, year, prediction, filled GDP, records, complete rows) of one payload."""
    try:
        rows = json.loads(body)
    except ValueError:
        rows = None
    rows = rows.get("data") if isinstance(rows, dict) else rows
    if not isinstance(rows, list) or not rows or any(all(name not in r for r in rows) for name in ["Date", *R.PAYLOAD_FIELDS]):
        return "invalid", None, None, None, len(rows) if isinstance(rows, list) else 0, 0
    dated = sorted((r for r in rows if re.fullmatch(r"\d{4}-01-01", str(r.get("Date")))), key=lambda r: r["Date"])
    columns = {c: filled([number(r.get(name)) for r in dated]) for name, c in R.PAYLOAD_FIELDS.items()}
    complete = []
    for i, r in enumerate(dated):
        gdp, date = columns["gdp"], np.datetime64(r["Date"])
        x = {c: v[i] for c, v in columns.items()} | {f"gdp_lag_{k}": gdp[i - k] if i >= k else None for k in (1, 3, 7)}
        x |= {f"gdp_ma_{n}": np.mean(gdp[i - n + 1 : i + 1]) if i >= n - 1 and gdp[i] is not None else None for n in (3, 7)}
        x |= {"day_of_week": (date.astype("datetime64[D]").astype(int) + 3) % 7, "month": 1}
        if all(v is not None for v in x.values()):
            complete.append((int(r["Date"][:4]), x))
    if not complete:
        return "too_short", None, None, None, len(rows), 0
    year, x = complete[-1]
    terms = zip(model.features, model.means, model.scales, model.coefficients)
    return "ok", year, model.intercept + sum(c * (x[f] - m) / s for f, m, s, c in terms if s), x["gdp"], len(rows), len(complete)


def test_streamed_scores_equal_the_batch(spark, sf0001):
    batch, stream = R.score_api_payloads(spark, sf0001), stream_score_payloads(spark, sf0001)
    rounded = lambda df: {(*r[:3], r.prediction and f"{r.prediction:.6e}", *r[4:]) for r in df.collect()}
    assert batch.columns == stream.columns and rounded(batch) == rounded(stream)

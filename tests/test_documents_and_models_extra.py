"""Round trips and properties for reports without reference SQL."""

from __future__ import annotations

import json
import os
import time

import numpy as np
import pytest

from pyspark.sql import functions as F

from panelspark.operators import stats as A
from panelspark.plans import document_reports as D
from panelspark.plans import panel_reports as P
from tests.conftest import data_root


@pytest.fixture(scope="module")
def d():
    path = os.path.join(data_root(), "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001")
    return path


def test_json_export_round_trip(spark, d):
    docs = {r.doc_id: r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(d, "doc_records.parquet")).collect()}
    out = D.export_documents_json(spark, d).collect()
    assert len(out) == len(docs)
    for r in out:
        parsed = json.loads(r.json)
        assert set(parsed) == set(docs[r.doc_id])
        for k, v in docs[r.doc_id].items():
            assert parsed[k] == v, (r.doc_id, k)


def test_regression_band_properties(spark, d):
    a = P.gdp_regression_band(spark, d, n_boot=200).orderBy("country_id", "point").collect()
    b = P.gdp_regression_band(spark, d, n_boot=200).orderBy("country_id", "point").collect()
    assert a == b
    assert all(r.lower <= r.upper and r.replicates == 200 for r in a)
    inside = sum(r.lower <= r.fit <= r.upper for r in a)
    assert inside >= 0.9 * len(a)


def test_regression_band_of_many_series(spark):
    """Made-up series on noisy lines: the seeded hash draws the pairs, and hundreds of bands take seconds."""
    points = spark.range(400 * 40).selectExpr("id % 400 AS k", "double(id div 400) AS x", "3 * (id div 400) + hash(id) % 10 AS y")
    start = time.monotonic()
    rows = A.regression_band(points, ["k"], "x", "y").toPandas()
    assert time.monotonic() - start < 40
    assert len(rows) == 400 * 100 and (rows["replicates"] == 1000).all() and (rows["lower"] < rows["upper"]).all()
    numbers = spark.range(50).select(F.xxhash64(F.lit(7)).alias("seed"), F.xxhash64(F.lit(7), F.col("id").cast("int")).alias("h")).toPandas()
    assert (A._hashed(np.arange(50), numbers["seed"].to_numpy().view(np.uint64)).view(np.int64) == numbers["h"]).all()

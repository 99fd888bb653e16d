"""The hourly demand stream: any batch size, a stop in between, and copies that come late."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelspark.plans.stream_reports import stream_hourly_demand
from panelspark.sources.tables import read_table
from panelspark.streaming import jobs as J


def test_batches_and_restarts_do_not_change_the_counts(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "api_requests")
    whole = {tuple(r) for r in stream_hourly_demand(spark, sf0001).collect()}
    assert sum(r[3] for r in whole) == rows.select("request_id").distinct().count() and any(r[4] for r in whole)

    log = str(tmp_path / "api_requests.parquet")
    half = rows.agg(F.percentile_approx("logged_at", 0.5)).first()[0]
    early, run = rows.where(F.col("logged_at") <= half), J.StreamRun(str(tmp_path / "run"))
    early.repartition(3).write.parquet(log)
    J.hourly_demand_stream(spark, str(tmp_path), run, files_per_trigger=1)
    before = {tuple(r) for r in J.hourly_demand(spark, run).collect()}
    assert before and before != whole and len(os.listdir(os.path.join(run.checkpoint, "commits"))) >= 3

    # After a stop the log goes on, and copies of old requests come once more.
    rows.where(F.col("logged_at") > half).union(early.limit(50)).repartition(2).write.mode("append").parquet(log)
    J.hourly_demand_stream(spark, str(tmp_path), run, files_per_trigger=1)
    assert {tuple(r) for r in J.hourly_demand(spark, run).collect()} == whole

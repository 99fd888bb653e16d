"""Streams stopped part-way and restarted end where the batch reports do."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators import changes as C
from panelspark.operators import loads as L
from panelspark.plans.api_reports import series_latest
from panelspark.sources.tables import read_table
from panelspark.streaming import jobs as J
from panelspark.streaming.commits import BatchCommitLog
from tests.conftest import data_root
from tests.helpers import assert_same_rows, spark_rows


def _copy_static(spark, src, dst, names):
    for n in names:
        read_table(spark, src, n).write.parquet(os.path.join(dst, f"{n}.parquet"))


def _land(spark, df, folder, name, index):
    """Write ``df`` as one file named in arrival order, with increasing modification time."""
    tmp = os.path.join(folder, f"_tmp_{index}")
    df.coalesce(1).write.parquet(tmp)
    target_dir = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target_dir, exist_ok=True)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    target = os.path.join(target_dir, f"{index:04d}.parquet")
    shutil.move(part, target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


def _chunks(df, order, n):
    ranked = df.withColumn("_r", F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    total = ranked.count()
    size = -(-total // n)
    return [ranked.where((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r") for i in range(n)]


@pytest.fixture()
def src():
    d = os.path.join(data_root(), "sf0.001")
    if not os.path.isdir(d):
        pytest.skip("sf0.001")
    return d


def test_sql_change_stream_restart(spark, src, tmp_path):
    data = str(tmp_path / "data")
    _copy_static(spark, src, data, ["economies", "indicator_facts", "rate_facts"])
    log = read_table(spark, src, "record_changes")
    parts = _chunks(log, ["received_at", "change_id"], 4)
    late_copies = parts[0].limit(5)
    for i in range(2):
        _land(spark, parts[i], data, "record_changes", i)
    run = J.StreamRun(str(tmp_path / "run"))
    J.apply_sql_change_stream(spark, data, run, files_per_trigger=1)
    first = len(BatchCommitLog(spark, run.output).committed())
    assert first == 2
    _land(spark, parts[2], data, "record_changes", 2)
    _land(spark, parts[3].unionByName(late_copies), data, "record_changes", 3)
    J.apply_sql_change_stream(spark, data, run, files_per_trigger=1)
    commits = BatchCommitLog(spark, run.output)
    assert len(commits.committed()) == 4
    streamed = commits.read_all("change_statuses", J.STATUS_SCHEMA)
    batch = C.apply_sql_changes(log, read_table(spark, src, "economies"), read_table(spark, src, "indicator_facts"), read_table(spark, src, "rate_facts"))
    assert_same_rows(spark_rows(streamed), spark_rows(batch.statuses))
    final = commits.read_latest("indicator_facts", schemas.INDICATOR_FACTS)
    assert_same_rows(spark_rows(final), spark_rows(batch.indicator_facts))
    # A third start finds nothing new and changes nothing.
    J.apply_sql_change_stream(spark, data, run, files_per_trigger=1)
    assert len(BatchCommitLog(spark, run.output).committed()) == 4


def test_document_change_stream_restart(spark, src, tmp_path):
    data = str(tmp_path / "data")
    _copy_static(spark, src, data, ["doc_records"])
    log = read_table(spark, src, "record_changes")
    parts, run = _chunks(log, ["received_at", "change_id"], 3), J.StreamRun(str(tmp_path / "run"))
    for i, part in enumerate([parts[0], parts[1], parts[2].unionByName(parts[0].limit(40))]):
        _land(spark, part, data, "record_changes", i)
        J.apply_document_change_stream(spark, data, run)
    batch = C.apply_document_changes(log, read_table(spark, src, "doc_records"))
    commits = BatchCommitLog(spark, run.output)
    assert_same_rows(spark_rows(commits.read_all("change_statuses", J.DOC_STATUS_SCHEMA)), spark_rows(batch.statuses))
    assert commits.read_latest("doc_records", schemas.DOC_RECORDS).count() == batch.documents.count()


def test_latest_request_stream_restart(spark, src, tmp_path):
    data = str(tmp_path / "data")
    _copy_static(spark, src, data, ["economies", "indicator_facts", "rate_facts", "doc_records"])
    parts, run = _chunks(read_table(spark, src, "api_requests"), ["received_at", "request_id"], 3), J.StreamRun(str(tmp_path / "run"))
    for i, part in enumerate([parts[0], parts[1], parts[2].unionByName(parts[0].limit(40))]):
        _land(spark, part, data, "api_requests", i)
        J.latest_request_stream(spark, data, run)
    assert_same_rows(spark_rows(J.latest_answers(spark, run)), spark_rows(series_latest(spark, src)))


def test_panel_ingest_stream_restart(spark, src, tmp_path):
    data = str(tmp_path / "data")
    _copy_static(spark, src, data, ["economies", "indicator_facts", "rate_facts"])
    lines = read_table(spark, src, "panel_rows")
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    for i, f in enumerate(files[:1]):
        _land(spark, lines.where(F.col("file_name") == f), data, "panel_rows", i)
    run = J.StreamRun(str(tmp_path / "run"))
    J.ingest_panel_stream(spark, data, run, files_per_trigger=1)
    for i, f in enumerate(files[1:], start=1):
        _land(spark, lines.where(F.col("file_name") == f), data, "panel_rows", i)
    J.ingest_panel_stream(spark, data, run, files_per_trigger=1)
    streamed = BatchCommitLog(spark, run.output).read_latest("indicator_facts", schemas.INDICATOR_FACTS)
    batch = L.load_relational(lines, read_table(spark, src, "economies"), read_table(spark, src, "indicator_facts"), read_table(spark, src, "rate_facts"))
    cols = [c for c in schemas.INDICATOR_FACTS.names if c != "id"]
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch.indicator_facts.select(*cols)))
    stored_max = read_table(spark, src, "indicator_facts").agg(F.max("id")).first()[0]
    new_ids = streamed.join(read_table(spark, src, "indicator_facts").select("id"), "id", "left_anti")
    assert new_ids.where(F.col("id") <= stored_max).count() == 0
    assert streamed.select("id").distinct().count() == streamed.count()


def test_commit_log_is_idempotent(spark, tmp_path):
    log = BatchCommitLog(spark, str(tmp_path / "out"))
    df = spark.range(3)
    assert log.commit(0, {"t": df}) is True
    assert log.commit(0, {"t": df}) is False
    assert log.read_all("t", "id bigint").count() == 3

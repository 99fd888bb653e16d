"""Exactly-once output for ``foreachBatch``: one committed folder per micro-batch.

Structured Streaming may run a micro-batch again after a failure. Each
batch's tables are written to a new attempt folder, and a marker naming it
is written last; a batch whose marker exists is skipped on replay, and
readers only follow markers. Paths go through the Hadoop FileSystem API, so
the log works on any shared file system the cluster uses.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class BatchCommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _marker(self, batch_id: int) -> str:
        return os.path.join(self.root, "_commits", f"{batch_id:012d}")

    def is_committed(self, batch_id: int) -> bool:
        return bool(self._fs.exists(self._Path(self._marker(batch_id))))

    def commit(self, batch_id: int, tables: Mapping[str, DataFrame], meta: Mapping | None = None) -> bool:
        """Write ``tables`` for ``batch_id`` unless already committed; True when written now."""
        if self.is_committed(batch_id):
            return False
        attempt = os.path.join(self.root, "batches", f"{batch_id:012d}-{uuid.uuid4().hex}")
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(os.path.join(attempt, f"{name}.parquet"))
        record = json.dumps({"batch_id": batch_id, "path": attempt, "meta": dict(meta or {})})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("errorifexists").text(self._marker(batch_id))
        return True

    def committed(self) -> list[dict]:
        """Committed batches in batch order (one small record each)."""
        marker_dir = self._Path(os.path.join(self.root, "_commits"))
        if not self._fs.exists(marker_dir):
            return []
        rows = self.spark.read.text(os.path.join(self.root, "_commits", "*")).collect()
        records = [json.loads(r.value) for r in rows]
        return sorted(records, key=lambda r: r["batch_id"])

    def latest(self) -> dict | None:
        """The newest committed batch; only its own record is read."""
        folder = self._Path(os.path.join(self.root, "_commits"))
        if not self._fs.exists(folder):
            return None
        newest = max(status.getPath().getName() for status in self._fs.listStatus(folder))
        return json.loads(self.spark.read.text(os.path.join(self.root, "_commits", newest)).first().value)

    def read_all(self, name: str, schema) -> DataFrame:
        """Union of table ``name`` over every committed batch."""
        paths = [os.path.join(r["path"], f"{name}.parquet") for r in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, name: str, schema) -> DataFrame | None:
        last = self.latest()
        if last is None:
            return None
        return self.spark.read.schema(schema).parquet(os.path.join(last["path"], f"{name}.parquet"))

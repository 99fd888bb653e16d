"""Session helpers: local sessions, the shared checkpoint folder, size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job on this package expects; a cluster's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams that remember every id keep them on disk, not in an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelspark") -> SparkSession:
    """A local session for tests and single-machine runs; the web UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, reading it from the session.

    A cluster names it in ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh private folder, so checkpoints never land in
    a machine-local folder on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="panelspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's output."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the shared checkpoint folder.

    Used where a result is read more than once and must stay identical,
    for example after a shuffle whose row order may differ between runs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned unchanged, and the join falls
    back to a shuffle join that adaptive execution can still split when skewed.
    """
    if is_small(df, max_rows):
        return F.broadcast(df)
    return df


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counted up to the bound only)."""
    return df.limit(max_rows + 1).count() <= max_rows


def spread(df: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """Hash-repartition by ``keys`` into at least one partition per core, and at least ``least``.

    Used before a step whose output is much larger than its input (a join
    that expands rows) or whose work is CPU-bound: adaptive execution sizes
    partitions by the small input and would otherwise coalesce it into a
    handful of tasks. A repartition with an explicit count is not coalesced.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, least)
    return df.repartition(n, *keys) if keys else df.repartition(n)

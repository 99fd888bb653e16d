"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from panelspark.session import scratch_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    Steps that are read more than once use this: the rows stay the same and
    survive the loss of executors.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``saved``, for a large table that only the steps inside the block read: its folder goes when the block ends."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

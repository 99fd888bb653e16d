"""Streaming readers over the table folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelspark import schemas


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``data_dir/<name>.parquet`` (one file or a folder of files), with its schema.

    The path is given as a one-name glob so the stream's base path is the
    containing folder whether the table is a single file or a folder.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = os.path.join(data_dir, f"{name}.parque[t]")
    return reader.parquet(path)

"""Writers: table snapshots as new Parquet folders, collections as one unit."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.tables import read_table


def write_snapshot(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table to ``folder/<name>.parquet``; the folder must be new.

    A snapshot is written next to, never over, the tables it was derived from.
    """
    if os.path.exists(folder) and os.listdir(folder):
        raise FileExistsError(f"snapshot folder {folder} already holds files")
    paths = {}
    for name, df in tables.items():
        path = os.path.join(folder, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)

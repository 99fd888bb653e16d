"""Read the panel's stored and landed tables with their explicit schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelspark import schemas

RELATIONAL = ("economies", "indicator_facts", "rate_facts")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` by name; known tables use their declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def create_tables(spark: SparkSession, database: str, location: str, names: Sequence[str] = RELATIONAL) -> None:
    """Idempotently declare typed tables, by default the three relational ones, as Parquet tables under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in names:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLES[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet LOCATION '{os.path.join(location, name)}'")

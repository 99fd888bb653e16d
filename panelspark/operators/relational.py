"""Relational operators: dimension joins, the flat record view, keys, ids and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import year_date_text
from panelspark.session import broadcast_if_small


def join_dimension(facts: DataFrame, countries: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts to the countries dimension on ``country_id``.

    The dimension is broadcast only when its row count is within the checked bound.
    """
    return facts.join(broadcast_if_small(countries), "country_id", how)


def join_rates(facts: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts to exchange rates on (country_id, year)."""
    rate_cols = [c for c in rates.columns if c not in ("id",)]
    return facts.join(rates.select(*rate_cols), ["country_id", "year"], how)


def record_view(facts: DataFrame, countries: DataFrame, rates: DataFrame) -> DataFrame:
    """The flat record of every stored indicator row.

    Indicators join the dimension (rows without a country drop out) and take
    their rates from a left join, so a missing rates row gives NULL rates.
    Columns: country_id, the 12 record fields and ``record_id``.
    """
    joined = join_rates(join_dimension(facts, countries.select("country_id", "country_name")), rates, "left")
    return joined.select(
        "country_id",
        F.col("country_name").alias("Country"),
        F.col("year").alias("Year"),
        year_date_text("year").alias("Date"),
        F.col("population").alias("Population"),
        F.col("per_capita_gni").alias("Per_capita_GNI"),
        F.col("gdp").alias("GDP"),
        F.col("gni_usd").alias("GNI_USD"),
        F.col("exports").alias("Exports"),
        F.col("imports").alias("Imports"),
        F.col("final_consumption_expenditure").alias("Final_consumption_expenditure"),
        F.col("ama_exchange_rate").alias("AMA_exchange_rate"),
        F.col("imf_based_exchange_rate").alias("IMF_exchange_rate"),
        F.col("id").alias("record_id"),
    )


def latest_period(df: DataFrame, time: str = "year") -> DataFrame:
    """Rows at the table-wide largest ``time``, found before any other filter.

    The maximum is one scalar computed by a partial aggregate; the filter
    compares against it as an uncorrelated scalar subquery.
    """
    latest = df.agg(F.max(time).alias("_latest"))
    return df.where(F.col(time) == latest.select("_latest").scalar())


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None, partition: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by ``order`` (a total order) within ``partition``; keep the first ``k``.

    ``row_number() <= k`` plans as a partial group limit ahead of the shuffle,
    so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Descending-measure top-k with an explicit tie-break, sorted for output."""
    return df.orderBy(*order).limit(k)


def new_keys(incoming: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not stored in ``existing`` (an anti-join)."""
    return incoming.join(existing.select(*key).distinct(), list(key), "left_anti")


def orphan_rows(facts: DataFrame, countries: DataFrame, key: str = "country_id") -> DataFrame:
    """Rows of ``facts`` whose foreign key has no row in ``countries``."""
    return facts.join(countries.select(key), key, "left_anti")


def duplicated_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row that shares ``key`` with another row of ``df``.

    Keys are counted with a partial aggregate and the repeated ones are
    semi-joined back, so a key repeated very often never lands in one task.
    """
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    return df.join(repeated, list(key), "left_semi")


def lookup_by_id(ids: DataFrame, df: DataFrame, id_col: str, id_key: str = "id", cols: Sequence[str] = ("country_id", "year")) -> DataFrame:
    """Resolve ``ids[id_col]`` against ``df[id_key]``; ``found`` flags known ids."""
    target = df.select(F.col(id_key).alias("_target_id"), *cols, F.lit(True).alias("found"))
    joined = ids.join(target, ids[id_col] == target["_target_id"], "left").drop("_target_id")
    return joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def assign_ids(df: DataFrame, order: Sequence[Column], start, col: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in the total order ``order``.

    Rows are range-partitioned by ``order`` and numbered within their
    partition; each partition's offset comes from a table with one row per
    partition (bounded by the partition count), so no single task ever sees
    all rows. ``start`` may be a Python int or a one-value Column expression
    already present as a literal.
    """
    from panelspark.session import cut_lineage

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = local.join(F.broadcast(offsets), "_part").withColumn(col, (start_col + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
    return out.drop("_part", "_local", "_offset")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def average_by(df: DataFrame, keys: Sequence[str], measure: str, digits: int | None = None) -> DataFrame:
    """Mean and count of non-NULL ``measure`` per group; ``digits`` rounds half to even."""
    mean = F.avg(measure)
    if digits is not None:
        mean = F.bround(mean, digits)
    present = df.where(F.col(measure).isNotNull())
    return present.groupBy(*keys).agg(mean.alias(f"avg_{measure}"), F.count(F.lit(1)).alias("count"))


def sort_series(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort, for final output only."""
    return df.orderBy(*cols)


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order``."""
    return df.orderBy(*order).limit(n)


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Append rows whose key is unseen: stored rows win, then the first incoming row by ``order``."""
    from panelspark.operators.clean import dedupe_first

    fresh = new_keys(dedupe_first(rows, key, order), target, key)
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert or overwrite by key; every non-key column is replaced, NULLs included."""
    return target.join(rows.select(*key), list(key), "left_anti").unionByName(rows.select(*target.columns))

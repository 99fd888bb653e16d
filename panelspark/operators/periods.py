"""Dated histories of attributes that seldom change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators.panel import SERIES_KEY, TIME
from panelspark.operators.series import backward_filled, forward_filled, series_window


def constant_periods(df: DataFrame, key: str, time: str, attributes: Sequence[str]) -> DataFrame:
    """One row per longest run of a key's successive rows with the same ``attributes``: first_<time>, last_<time> and their values.

    Values are compared exactly, NULL equals NULL. A value that returns after
    another one begins a new run; gaps in time do not.
    """
    by_time = series_window([key], [time])
    values = F.struct(*attributes)
    begins = ~values.eqNullSafe(F.lag(values).over(by_time))
    runs = df.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(by_time))
    kept = [F.first(a).alias(a) for a in attributes]
    periods = runs.groupBy(key, "_run").agg(F.min(time).alias(f"first_{time}"), F.max(time).alias(f"last_{time}"), *kept)
    return periods.drop("_run")


def economy_periods(panel: DataFrame) -> DataFrame:
    """Periods in which an economy kept its name and currency, from the clean panel.

    Empty values and names too long to store count as missing. A missing one
    is the nearest earlier known value, else the nearest later one.
    """
    usable = {"country_name": F.length("country_name").between(1, schemas.MAX_NAME_LENGTH), "currency": F.length("currency") > 0}
    known = panel.select(SERIES_KEY, TIME, *[F.when(test, F.col(c)).alias(c) for c, test in usable.items()])
    filled = {c: F.coalesce(forward_filled(c, [SERIES_KEY], [TIME]), backward_filled(c, [SERIES_KEY], [TIME])) for c in usable}
    return constant_periods(known.withColumns(filled), SERIES_KEY, TIME, list(usable))

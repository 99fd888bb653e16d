"""Take submitted yearly records into the stored indicators and hold back implausible ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import nan_to_null
from panelspark.operators.relational import assign_ids
from panelspark.operators.series import backward_filled, forward_filled
from panelspark.session import cut_lineage

KEY = ["country_id", "year"]
# Changes in inventories swing around zero, so no factor says whether one is plausible.
CHECKED_FIGURES = sorted({"population", *schemas.MEASURES} - {"changes_in_inventories"})
# A figure this many times larger or smaller than the nearest known one is suspect.
LARGEST_FACTOR = 10


@dataclass
class Submissions:
    indicator_facts: DataFrame
    outcomes: DataFrame
    held: DataFrame


def nearest_known(asked: DataFrame, facts: DataFrame, figures: Sequence[str]) -> DataFrame:
    """For each (country_id, year) of ``asked``, the stored value of each figure nearest in time, neither missing nor zero.

    Of two equally near years the earlier counts, of repeated keys the smallest
    id. Windows see one row per economy and year, however many rows ask.
    """
    value = lambda f: nan_to_null(F.col(f).cast("double"))
    usable = lambda f: F.when(value(f) != 0, F.struct("id", F.col("year").alias("at"), value(f).alias("value")))
    known = facts.where("country_id IS NOT NULL AND year IS NOT NULL").groupBy(*KEY).agg(*[F.min(usable(f)).alias(f) for f in figures])
    timeline = asked.select(*KEY).distinct().withColumn("_asked", F.lit(True)).join(known, KEY, "full")

    def nearest(f: str) -> Column:
        before, after = F.col(f"_before_{f}"), F.col(f"_after_{f}")
        later = before.isNull() | (after["at"] - F.col("year") < F.col("year") - before["at"])
        return F.when(after.isNotNull() & later, after["value"]).otherwise(before["value"]).alias(f"_known_{f}")

    sides = {f"_before_{f}": forward_filled(f, KEY[:1], KEY[1:]) for f in figures}
    sides |= {f"_after_{f}": backward_filled(f, KEY[:1], KEY[1:]) for f in figures}
    return timeline.withColumns(sides).where("_asked").select(*KEY, *map(nearest, figures))


def suspect_figures(figures: Sequence[str]) -> Column:
    """Names of the figures that differ from their known value by more than LARGEST_FACTOR, or in sign."""
    ratio = lambda f: nan_to_null(F.col(f).cast("double")) / F.col(f"_known_{f}")
    named = [F.when((ratio(f) < 1 / LARGEST_FACTOR) | (ratio(f) > LARGEST_FACTOR), F.lit(f)) for f in figures]
    return F.array_compact(F.array(*named))


def load_submitted(submitted: DataFrame, economies: DataFrame, facts: DataFrame) -> Submissions:
    """Judge every submission and add the sound new ones to the stored indicators.

    A submission is, by the first that applies, of an ``unknown_economy``, a
    ``duplicate`` of a stored (country_id, year), ``held`` for its suspect
    figures, a ``duplicate`` of a smaller submission_id that is added, or
    ``added``. Added rows are numbered in the order of submission_id after the
    highest stored id. NaN counts as missing and is stored as NULL.
    """
    has = lambda table, keys, flag: table.select(*keys).distinct().withColumn(flag, F.lit(True))
    rows = submitted.join(has(economies, KEY[:1], "_economy"), KEY[:1], "left").join(has(facts, KEY, "_stored"), KEY, "left")
    rows = rows.join(nearest_known(submitted, facts, CHECKED_FIGURES), KEY, "left").withColumn("suspects", suspect_figures(CHECKED_FIGURES))
    status = (
        F.when(F.col("_economy").isNull(), "unknown_economy").when(F.col("_stored"), "duplicate").when(F.size("suspects") > 0, "held")
    )
    judged = cut_lineage(rows.withColumn("status", status).select(*submitted.columns, "suspects", "status"))
    first = judged.where("status IS NULL").groupBy(*KEY).agg(F.min("submission_id").alias("_first"))
    settled = F.coalesce("status", F.when(F.col("submission_id") == F.col("_first"), "added").otherwise("duplicate"))
    judged = judged.join(first, KEY, "left").withColumn("status", settled).drop("_first")

    # One number comes to the driver.
    highest = facts.agg(F.max("id")).first()[0] or 0
    added = cut_lineage(assign_ids(judged.where("status = 'added'"), [F.col("submission_id")], highest + 1, "id"))
    numbers = {f: nan_to_null(f) for f in schemas.MEASURES}
    outcomes = judged.join(added.select("submission_id", F.col("id").alias("record_id")), "submission_id", "left")
    return Submissions(
        facts.unionByName(added.withColumns(numbers).select(*facts.columns)),
        outcomes.select("submission_id", *KEY, "status", "suspects", "record_id"),
        judged.where("status = 'held'").select(*submitted.columns, "suspects"),
    )

"""Bring stored figures up to date with the newest delivered ones, cell by cell."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import nan_to_null, trunc_to_long
from panelspark.session import cut_lineage

KEY = ["country_id", "year"]


@dataclass
class Revisions:
    indicator_facts: DataFrame
    rate_facts: DataFrame
    replaced: DataFrame


def newest_figures(lines: DataFrame, figures: Mapping[str, Column]) -> DataFrame:
    """Per (country_id, year) and figure, the newest value that is not missing, as a struct of file_name, line_no and value.

    A later line without the figure leaves the earlier value standing. Every
    task keeps one value for each key and figure before anything is shuffled.
    """
    keyed = lines.where("country_id IS NOT NULL AND year IS NOT NULL")
    newest = lambda value: F.max(F.when(value.isNotNull(), F.struct("file_name", "line_no", value.cast("double").alias("value"))))
    return keyed.groupBy(*KEY).agg(*[newest(value).alias(name) for name, value in figures.items()])


def _revised(table: DataFrame, newest: DataFrame, figures: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``table`` with its ``figures`` brought up to date, and one row for each figure replaced."""
    new = newest.select(*KEY, *[F.col(f).alias(f"_new_{f}") for f in figures])
    rows = cut_lineage(table.join(new, KEY, "left"))
    value = lambda f: F.col(f"_new_{f}.value")
    stored = lambda f: nan_to_null(F.col(f).cast("double"))
    changed = lambda f: value(f).isNotNull() & ~value(f).eqNullSafe(stored(f))
    updated = {f: F.when(changed(f), value(f).cast(table.schema[f].dataType)).otherwise(F.col(f)) for f in figures}
    cells = [
        F.struct(
            F.lit(f).alias("field"),
            F.col("id").alias("record_id"),
            *KEY,
            stored(f).alias("old_value"),
            value(f).alias("new_value"),
            F.col(f"_new_{f}.file_name").alias("file_name"),
            F.col(f"_new_{f}.line_no").alias("line_no"),
            changed(f).alias("changed"),
        )
        for f in figures
    ]
    return rows.withColumns(updated).select(*table.columns), rows.select(F.inline(F.array(*cells))).where("changed").drop("changed")


def apply_revisions(lines: DataFrame, facts: DataFrame, rates: DataFrame) -> Revisions:
    """Replace each stored figure by the newest delivered value that differs from it; no row comes or goes.

    Lines are ordered by (file_name, line_no). Population is truncated toward
    zero. Figures without any delivered value stay, so a second run with the
    same lines replaces nothing.
    """
    figures = {f: nan_to_null(f) for f in schemas.RATES + schemas.MEASURES} | {"population": trunc_to_long("population")}
    newest = cut_lineage(newest_figures(lines, figures))
    new_facts, in_facts = _revised(facts, newest, ["population", *schemas.MEASURES])
    new_rates, in_rates = _revised(rates, newest, schemas.RATES)
    return Revisions(new_facts, new_rates, in_facts.unionByName(in_rates))

"""Feature builders shared by training and scoring, and feature standardisation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators import series as S


@dataclass(frozen=True)
class FeatureSpec:
    """What the model reads: series keys, a date column, the target, base features, lags and windows.

    Moving averages include the row's own target value, so a model scored on
    the last observed row fits a value it has already seen.
    """

    keys: tuple[str, ...] = ("country_id",)
    date_col: str = "date"
    target: str = "gdp"
    base_features: tuple[str, ...] = (
        "population",
        "ama_exchange_rate",
        "imf_based_exchange_rate",
        "per_capita_gni",
        "exports",
        "imports",
        "gni_usd",
    )
    lags: tuple[int, ...] = (1, 3, 7)
    windows: tuple[int, ...] = (3, 7)
    calendar: tuple[str, ...] = ("day_of_week", "month")
    # Order of rows within a series; the date column when empty.
    order: tuple[str, ...] = field(default=("year",))

    @property
    def lag_names(self) -> list[str]:
        return [f"{self.target}_lag_{k}" for k in self.lags]

    @property
    def window_names(self) -> list[str]:
        return [f"{self.target}_ma_{n}" for n in self.windows]

    @property
    def feature_order(self) -> list[str]:
        return list(self.base_features) + self.lag_names + self.window_names + list(self.calendar)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> FeatureSpec:
        raw = json.loads(text)
        return FeatureSpec(**{k: tuple(v) if isinstance(v, list) else v for k, v in raw.items()})


def build_features(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Fill, lag, average and add calendar fields within each series; drop incomplete rows.

    Base features and the target are filled forward then backward within the
    series, lags and trailing means are taken of the filled target, weekday
    counts Monday as 0. Rows missing any feature or the target are dropped.
    """
    keys, order = list(spec.keys), list(spec.order or (spec.date_col,))
    filled = S.fill_forward_backward(df, keys, order, [*spec.base_features, spec.target])
    averaged = S.lags_and_means(filled, keys, order, spec.target, spec.lags, spec.windows)
    dated = averaged.withColumns(
        {"day_of_week": F.weekday(spec.date_col).cast("int"), "month": F.month(spec.date_col).cast("int")}
    )
    wanted = [*keys, *keep, *spec.feature_order, spec.target]
    return dated.select(*wanted).dropna(subset=[*spec.feature_order, spec.target])


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Centre each column and divide by its population standard deviation over all rows.

    The means and deviations are one global aggregate (a single row), joined
    back as constants; a constant column becomes 0.
    """
    cols = list(cols)
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        mean, sd = stats[f"_m_{c}"], stats[f"_s_{c}"]
        if mean is None:
            out.append(F.lit(None).cast("double").alias(c))
        elif not sd:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*keep, *out)

"""Per-series window operators.

A series is identified by ``keys`` and ordered by ``order`` (its time column,
plus a tie-breaker when time can repeat). Every operator here partitions by
``keys``, so a chain of them shares one exchange and one sort; forward and
backward passes use the same partitioning with opposite orders. Windows over
the whole table are refused: a panel scales with its number of series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import cut_lineage


def _check_keys(keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        raise ValueError("series operators need at least one key column; a window over the whole table does not scale")
    return keys


def _order_cols(order: Sequence[str | Column], descending: bool = False) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if descending:
        cols = [c.desc() for c in cols]
    return cols


def series_window(keys: Sequence[str], order: Sequence[str], descending: bool = False):
    return Window.partitionBy(*_check_keys(keys)).orderBy(*_order_cols(order, descending))


def _running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_lags(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, lags: Iterable[int], name: str = "{col}_lag_{k}") -> DataFrame:
    """The value ``k`` rows earlier in the series; the first ``k`` rows get NULL.

    Rows count, not time steps: a skipped year is not inserted.
    """
    w = series_window(keys, order)
    return df.withColumns({name.format(col=col, k=k): F.lag(col, k).over(w) for k in lags})


def moving_average(col: str, keys: Sequence[str], order: Sequence[str], n: int, include_current: bool = True) -> Column:
    """Trailing mean over ``n`` rows, NULL unless all ``n`` rows exist and are non-NULL.

    With ``include_current`` (the default) the window ends at the current row,
    so the mean contains the row's own value.
    """
    w = series_window(keys, order)
    frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def add_moving_averages(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, windows: Iterable[int], include_current: bool = True, name: str = "{col}_ma_{n}") -> DataFrame:
    return df.withColumns(
        {name.format(col=col, n=n): moving_average(col, keys, order, n, include_current) for n in windows}
    )


def forward_filled(col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """The last non-NULL value at or before each row."""
    return F.last(col, ignorenulls=True).over(_running(series_window(keys, order)))


def backward_filled(col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """The first non-NULL value at or after each row.

    Expressed as a running ``last`` over the reversed order: a frame reaching
    to the end of the partition would be evaluated in quadratic time.
    """
    return F.last(col, ignorenulls=True).over(_running(series_window(keys, order, descending=True)))


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: forward_filled(c, keys, order) for c in cols})


def backward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: backward_filled(c, keys, order) for c in cols})


def fill_forward_backward(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Iterable[str]) -> DataFrame:
    """Carry values forward into gaps, then backward into leading gaps, within each series.

    Known values never change; an all-NULL column stays NULL. Both passes
    are one projection over one partitioning.
    """
    return df.withColumns(
        {c: F.coalesce(F.col(c), forward_filled(c, keys, order), backward_filled(c, keys, order)) for c in cols}
    )


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Iterable[str]) -> DataFrame:
    """Fill interior gaps linearly by row position, and edges by the nearest known value.

    Row ``i`` between known rows ``p`` and ``q`` gets
    ``v_p + (v_q - v_p) * (i - p) / (q - p)``; time gaps are ignored.
    """
    cols = list(cols)
    w = series_window(keys, order)
    positioned = df.withColumn("_pos", F.row_number().over(w) - 1)
    exprs = {}
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(c).alias("v")))
        exprs[f"_prev_{c}"] = F.last(known, ignorenulls=True).over(_running(w))
        exprs[f"_next_{c}"] = F.last(known, ignorenulls=True).over(_running(series_window(keys, order, descending=True)))
    with_bounds = positioned.withColumns(exprs)
    filled = {}
    for c in cols:
        p, q = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        between = p["v"] + (q["v"] - p["v"]) * (F.col("_pos") - p["i"]) / (q["i"] - p["i"])
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p.isNotNull() & q.isNotNull(), between)
            .otherwise(F.coalesce(p["v"], q["v"]))
        )
    return with_bounds.withColumns(filled).drop("_pos", *exprs.keys())


def fill_across_sequence(df: DataFrame, order: Sequence[Column], cols: Iterable[str], partitions: int | None = None) -> DataFrame:
    """Forward fill over the whole table as one sequence sorted by ``order`` (a total order).

    NULLs before the first known value take the first known value. The
    sequence is cut into range partitions, each scanned on its own; a table
    with one row per range partition then carries each partition's last known
    value into the next. No task ever holds more than one range partition,
    however the rows are spread over series.
    """
    cols = list(cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumns(
        {"_seq": F.row_number().over(w), **{f"_ff_{c}": F.last(c, ignorenulls=True).over(_running(w)) for c in cols}}
    )
    summary = local.groupBy("_part").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_seq"))).alias(f"_last_{c}") for c in cols],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_seq"))).alias(f"_first_{c}") for c in cols],
    )
    # One row per range partition: the bound is the partition count, not the data.
    by_part = Window.orderBy("_part")
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        "_part",
        *[
            F.coalesce(F.last(f"_last_{c}", ignorenulls=True).over(before), F.first(f"_first_{c}", ignorenulls=True).over(whole)).alias(f"_carry_{c}")
            for c in cols
        ],
    )
    out = local.join(F.broadcast(carry), "_part", "left")
    out = out.withColumns({c: F.coalesce(F.col(f"_ff_{c}"), F.col(f"_carry_{c}")) for c in cols})
    return out.drop("_part", "_seq", *[f"_ff_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def latest_per_entity(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each series by ``order`` (pass descending time for the latest row)."""
    w = Window.partitionBy(*_check_keys(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def chronological_split(df: DataFrame, keys: Sequence[str], order: Sequence[str], ratio: float = 0.8, col: str = "split") -> DataFrame:
    """The first ``floor(n * ratio)`` rows of each series are 'train', the rest 'test'."""
    w = series_window(keys, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn(col, F.when(F.row_number().over(w) <= F.floor(n * F.lit(ratio)), "train").otherwise("test"))


def assign_folds(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int = 3, col: str = "fold") -> DataFrame:
    """Contiguous, unshuffled folds 0..k-1; sizes differ by at most one, larger folds first."""
    return df.withColumn(col, (F.ntile(k).over(series_window(keys, order)) - 1).cast("int"))


def lags_and_means(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, lags: Sequence[int] = (), windows: Sequence[int] = ()) -> DataFrame:
    """``add_lags`` and ``add_moving_averages`` of one column."""
    out = add_lags(df, keys, order, col, lags) if lags else df
    return add_moving_averages(out, keys, order, col, windows) if windows else out

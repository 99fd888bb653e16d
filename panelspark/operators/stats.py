"""Per-series statistics: missing counts, summaries, correlations, histograms, densities, lag fits.

Each takes ``keys`` so one job profiles every series; values are unpivoted
into (keys, name, value) rows so one grouped aggregate serves all columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pairs that a task redraws at a time.
DRAWS_AT_ONCE = 1 << 18


def long_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (keys, name, value) rows; NULL values are kept."""
    return df.select(*keys, *[F.col(c).cast("double") for c in cols]).unpivot(list(keys), list(cols), name, value)


def missing_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str], total: str = "total") -> DataFrame:
    """Missing (NULL or NaN) cells per series and column, plus a ``total`` row per series."""
    def missing(c: str) -> Column:
        col = F.col(c)
        return F.count_if(col.isNull() | F.isnan(col)).alias(c)

    per_col = df.groupBy(*keys).agg(*[missing(c) for c in cols])
    per_col = per_col.withColumn(total, sum((F.col(c) for c in cols), F.lit(0)).cast("bigint"))
    return per_col.unpivot(list(keys), list(cols) + [total], "column_name", "missing")


def describe_series(df: DataFrame, keys: Sequence[str], cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per series and column.

    Exact quartiles interpolate linearly between order statistics; the
    approximate form uses a quantile sketch whose rank error is about
    ``n / accuracy``.
    """
    values = long_values(df, keys, cols)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quart = F.percentile_approx("value", probs, accuracy) if approx else F.percentile("value", probs)
    out = values.groupBy(*keys, "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        quart.alias("_q"),
        F.max("value").alias("max"),
    )
    return out.select(
        *keys,
        "measure",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL if undefined."""
    sxx, syy = F.regr_sxx(F.col(y), F.col(x)), F.regr_syy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), F.regr_sxy(F.col(y), F.col(x)) / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Pearson correlation per series of every ordered pair of ``cols``, diagonal included.

    Each unordered pair is aggregated once and mirrored, so corr(a, b) equals
    corr(b, a) exactly.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    agg = df.groupBy(*keys).agg(*[pearson(a, b).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)])
    entries = []
    for i, (a, b) in enumerate(pairs):
        value = F.col(f"_c{i}")
        if a == b:
            # A defined self-correlation is exactly one.
            value = F.when(value.isNotNull(), F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), value.alias("corr")))
    return agg.select(*keys, F.inline(F.array(*entries)))


def histogram(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Equal-width histogram per series and column with an automatic bin width.

    width = min(max(Freedman-Diaconis, R / (2 sqrt n)), Sturges) over the n
    non-NULL values with range R; bins split [min, max] evenly, each half-open
    except the last, which also holds the maximum. A constant column gives one
    bin [v - 0.5, v + 0.5]. Empty bins are listed.
    """
    values = long_values(df, keys, cols, "column_name").where(F.col("value").isNotNull())
    group = [*keys, "column_name"]
    stats = values.groupBy(*group).agg(
        F.count("value").alias("n"),
        F.min("value").alias("lo_all"),
        F.max("value").alias("hi_all"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    )
    n, r = F.col("n").cast("double"), F.col("hi_all") - F.col("lo_all")
    fd = 2.0 * (F.col("_q")[1] - F.col("_q")[0]) * F.pow(n, -1.0 / 3.0)
    floor_fd = r / (2.0 * F.sqrt(n))
    sturges = r / (F.log2(n) + 1.0)
    width = F.least(F.greatest(fd, floor_fd), sturges)
    stats = stats.withColumn("bins", F.when(r > 0, F.ceil(r / width)).otherwise(F.lit(1)).cast("int"))
    stats = stats.withColumn("_step", r / F.col("bins"))

    def edge(b: Column) -> Column:
        """Bin edges as evenly spaced points; the last edge is exactly the maximum."""
        return F.when(b == F.col("bins"), F.col("hi_all")).otherwise(F.col("lo_all") + b * F.col("_step"))

    joined = values.join(stats, group)
    raw = F.floor((F.col("value") - F.col("lo_all")) / F.col("_step"))
    idx = F.when(r > 0, F.least(F.greatest(raw, F.lit(0)), F.col("bins") - 1)).otherwise(F.lit(0)).cast("int")
    located = joined.withColumn("_b", idx)
    # Correct a rounding slip of the division against the edges themselves.
    located = located.withColumn("_b", F.when((r > 0) & (F.col("value") < edge(F.col("_b"))), F.col("_b") - 1).otherwise(F.col("_b")))
    located = located.withColumn(
        "_b",
        F.when((r > 0) & (F.col("_b") < F.col("bins") - 1) & (F.col("value") >= edge(F.col("_b") + 1)), F.col("_b") + 1).otherwise(F.col("_b")),
    )
    counts = located.groupBy(*group, F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*group, "bins", "lo_all", "hi_all", "_step", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    b = F.col("bin")
    lo = F.when(F.col("hi_all") > F.col("lo_all"), edge(b)).otherwise(F.col("lo_all") - 0.5)
    hi = F.when(F.col("hi_all") > F.col("lo_all"), edge(b + 1)).otherwise(F.col("lo_all") + 0.5)
    out = grid.join(counts, [*group, "bin"], "left")
    return out.select(*group, b.cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def density_curve(df: DataFrame, keys: Sequence[str], cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per series and column on ``points`` evenly spaced points.

    Bandwidth is ``s * n^(-1/5)`` with s the sample standard deviation.
    Every value adds its kernel to each grid point and the sums are
    aggregated with a map-side partial aggregate, so no series' values are
    ever gathered in one place. Series with n < 2 or s = 0 give no rows.
    """
    values = long_values(df, keys, cols, "column_name").where(F.col("value").isNotNull())
    group = [*keys, "column_name"]
    stats = values.groupBy(*group).agg(
        F.count("value").alias("n"), F.stddev_samp("value").alias("s"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    from panelspark.session import spread

    spaced = spread(values.join(stats, group), *group)
    spaced = spaced.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / float(points - 1)
    z = (x - F.col("value")) / F.col("h")
    kernel = F.exp(-(z * z) / 2.0) / (F.col("h") * math.sqrt(2.0 * math.pi))
    sums = spaced.groupBy(*group, "point", "n", "lo", "hi").agg(F.sum(kernel).alias("_sum"))
    return sums.select(
        *group,
        F.col("point").cast("int"),
        (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / float(points - 1)).alias("x"),
        (F.col("_sum") / F.col("n")).alias("density"),
    )


def lag_regression(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per series, with their Pearson correlation.

    Slope, intercept and correlation are NULL with fewer than two pairs or a
    constant ``x``; the correlation also when ``y`` is constant.
    """
    xs, ys = F.col(x), F.col(y)
    sxx, syy, sxy = F.regr_sxx(ys, xs), F.regr_syy(ys, xs), F.regr_sxy(ys, xs)
    agg = df.groupBy(*keys).agg(
        F.regr_count(ys, xs).alias("n_pairs"),
        sxx.alias("_sxx"),
        syy.alias("_syy"),
        sxy.alias("_sxy"),
        F.regr_avgx(ys, xs).alias("_mx"),
        F.regr_avgy(ys, xs).alias("_my"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    return agg.select(
        *keys,
        F.col("n_pairs").cast("bigint"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))).alias("autocorr"),
    )


def _hashed(numbers: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """XXH64 of 32-bit ``numbers``, as ``F.xxhash64`` continues a hash with one more integer column."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (seed + p5 + np.uint64(4)) ^ (numbers.astype(np.uint64) * p1)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def _replicate_lines(x: np.ndarray, y: np.ndarray, seed: int, n_boot: int) -> tuple[np.ndarray, np.ndarray]:
    """Slopes and intercepts of the lines through redrawn pairs; draws of a single x have no line."""
    n, slopes, intercepts = len(x), [], []
    replicates = _hashed(np.arange(n_boot), np.array([seed], np.int64).view(np.uint64))
    for some in np.array_split(replicates, -(-n_boot * n // DRAWS_AT_ONCE)):
        at = _hashed(np.arange(n)[:, None], some).view(np.int64) % n
        xs, ys = x[at], y[at]
        sx, sy = xs.sum(0), ys.sum(0)
        spread_x = (xs * xs).sum(0) - sx * sx / n
        line = ~(spread_x <= 0)
        slope = ((xs * ys).sum(0) - sx * sy / n)[line] / spread_x[line]
        slopes.append(slope)
        intercepts.append((sy[line] - slope * sx[line]) / n)
    return np.concatenate(slopes), np.concatenate(intercepts)


def _percentile(ordered: np.ndarray, q: float) -> np.ndarray:
    """The ``q``-th percentile of each sorted row, interpolated linearly."""
    last = ordered.shape[1] - 1
    at = last * (q / 100.0)
    low, high = ordered[:, int(at)], ordered[:, min(int(at) + 1, last)]
    return low + (high - low) * (at - int(at))


def regression_band(df: DataFrame, keys: Sequence[str], x: str, y: str, n_boot: int = 1000, points: int = 100, level: float = 95.0, seed: int = 42) -> DataFrame:
    """Bootstrap confidence band around the least-squares line of ``y`` on ``x``, per series.

    Each of ``n_boot`` replicates redraws the series' (x, y) pairs with
    replacement (indices from a seeded hash, so runs repeat exactly) and
    fits a line; at ``points`` evenly spaced x values the band is the
    ``(100 - level) / 2`` and ``(100 + level) / 2`` percentiles of the
    replicate lines, interpolated linearly. Spark deals the series to all
    cores; a series' pairs (one per time step) and its replicate lines
    (``n_boot``) are the only arrays held.
    """
    xs, ys = F.col(x), F.col(y)
    pairs = df.where(xs.isNotNull() & ys.isNotNull())
    series = pairs.groupBy(*keys).agg(
        F.collect_list(F.struct(xs.cast("double").alias("x"), ys.cast("double").alias("y"))).alias("_pts"),
        F.min(xs).alias("_lo"),
        F.max(xs).alias("_hi"),
        F.regr_slope(ys, xs).alias("_slope"),
        F.regr_intercept(ys, xs).alias("_icpt"),
    ).where(F.size("_pts") >= 2)
    from panelspark.session import spread

    steps = np.arange(points)[:, None]

    @F.pandas_udf("lower array<double>, upper array<double>, replicates int")
    def band(xs: pd.Series, ys: pd.Series, lo: pd.Series, hi: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        rows = []
        for x, y, low, high, own_seed in zip(xs, ys, lo, hi, seeds):
            slope, intercept = _replicate_lines(x, y, own_seed, n_boot)
            if not len(slope):
                rows.append((None, None, 0))
                continue
            lines = np.sort(intercept + slope * (low + steps * (high - low) / float(points - 1)), axis=1)
            rows.append((_percentile(lines, (100.0 - level) / 2.0), _percentile(lines, (100.0 + level) / 2.0), len(slope)))
        return pd.DataFrame(rows, columns=["lower", "upper", "replicates"])

    found = band(F.col("_pts.x"), F.col("_pts.y"), "_lo", "_hi", F.xxhash64(F.lit(seed), *keys))
    bands = spread(series, *keys).select(*keys, "_lo", "_hi", "_slope", "_icpt", found.alias("_band"))
    grid = bands.select("*", F.posexplode(F.arrays_zip("_band.lower", "_band.upper")).alias("point", "_at"))
    xp = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / float(points - 1)
    return grid.withColumn("x", xp).select(
        *keys,
        F.col("point").cast("int"),
        "x",
        (F.col("_icpt") + F.col("_slope") * F.col("x")).alias("fit"),
        F.col("_at.lower").alias("lower"),
        F.col("_at.upper").alias("upper"),
        F.col("_band.replicates").alias("replicates"),
    )

"""Groups of similar profiles by k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import cut_lineage

# A single start may end in a poor grouping; the best of several is kept.
STARTS = 10


def with_groups(df: DataFrame, profile: Sequence[str], groups: int) -> DataFrame:
    """``df`` with group_id, and with distance, the Euclidean distance to the mean profile of the row's group.

    Rows with equal profiles share a group. Where there are no more distinct
    profiles than ``groups``, each is a group of its own. Profiles must be complete.
    """
    rows = cut_lineage(df)
    distinct = rows.select(*profile).distinct().limit(groups + 1)
    if distinct.count() <= groups:
        # A handful of rows, one for each group.
        named = distinct.withColumn("group_id", F.row_number().over(Window.orderBy(*profile)) - 1)
        grouped = rows.join(F.broadcast(named), list(profile))
    else:
        points = VectorAssembler(inputCols=list(profile), outputCol="_profile").transform(rows)
        fit = lambda seed: KMeans(k=groups, featuresCol="_profile", predictionCol="group_id", seed=seed, maxIter=200, tol=1e-9).fit(points)
        best = min(map(fit, range(STARTS)), key=lambda model: model.summary.trainingCost)
        grouped = cut_lineage(best.transform(points).drop("_profile"))
    centres = grouped.groupBy("group_id").agg(*[F.avg(c).alias(f"_centre_{c}") for c in profile])
    apart = sum((F.col(c) - F.col(f"_centre_{c}")) ** 2 for c in profile)
    return grouped.join(F.broadcast(centres), "group_id").select(*df.columns, "group_id", F.sqrt(apart).alias("distance"))

"""Economies that live from similar sectors."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.clusters import with_groups
from panelspark.operators.panel import clean_panel
from panelspark.sources.tables import read_table

# Manufacturing is part of the second one.
SECTORS = [
    "agriculture",
    "mining_manufacturing_utilities",
    "construction",
    "wholesale_retail",
    "transport_storage_communication",
    "other_activities",
]
PEER_GROUPS = 5


def sector_profiles(panel: DataFrame) -> DataFrame:
    """Each economy's sectors as shares of their sum, in its latest year with all of them known, none negative and some positive."""
    total = reduce(add, map(F.col, SECTORS))
    usable = panel.where((F.least(*SECTORS) >= 0) & (total > 0) & ~F.exists(F.array(*SECTORS), lambda x: x.isNull()))
    shares = [(F.col(s) / total).alias(f"{s}_share") for s in SECTORS]
    return usable.groupBy("country_id").agg(F.max(F.struct("year", *shares)).alias("latest")).select("country_id", "latest.*")


def cluster_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every economy's sector profile, its group of peers, and how far it lies from their mean profile."""
    profiles = sector_profiles(clean_panel(read_table(spark, data_dir, "panel_rows")))
    return with_groups(profiles, [f"{s}_share" for s in SECTORS], PEER_GROUPS)

"""Names that differ in accents, and the spellings of economies against plain Python."""

from __future__ import annotations

import os
import unicodedata

import duckdb
import pytest

from panelspark.functions import name_key
from panelspark.operators.clean import filter_entity_ci

WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def test_accents_count_unless_asked_otherwise(spark):
    df = spark.createDataFrame([("Côte",), ("cote",), ("Coté d",)], "name string")
    assert [r.name for r in filter_entity_ci(df, "name", " Cote ").collect()] == ["cote"]
    assert {r.name for r in filter_entity_ci(df, "name", " Cote ", accents=False).collect()} == {"Côte", "cote"}
    assert df.select(name_key("name")).distinct().count() == 3

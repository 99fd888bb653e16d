"""The clean panel: landed lines reduced to one stripped line per (economy, year)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import nan_to_null, strip_ws
from panelspark.operators.clean import dedupe_first

SERIES_KEY = "country_id"
TIME = "year"
LINE_ORDER = ["file_name", "line_no"]


def strip_panel(panel_rows: DataFrame) -> DataFrame:
    """Strip names and currencies and turn NaN into NULL, without dropping any line."""
    return panel_rows.withColumns(
        {
            "country_name": strip_ws("country_name"),
            "currency": strip_ws("currency"),
            **{c: nan_to_null(c) for c in schemas.PANEL_NUMERIC},
        }
    )


def clean_panel(panel_rows: DataFrame) -> DataFrame:
    """One clean line per (country_id, year): the first delivered by (file_name, line_no).

    Lines lacking country_id or year are dropped. Surplus lines of a key, exact
    copies among them, go before the shuffle, so no economy makes a hot task.
    """
    rows = panel_rows.where(F.col(SERIES_KEY).isNotNull() & F.col(TIME).isNotNull())
    return strip_panel(dedupe_first(rows, [SERIES_KEY, TIME], LINE_ORDER)).select(*panel_rows.columns)

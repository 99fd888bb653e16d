"""Cleaning operators: headers, strings, NaN, numeric coercion, incomplete rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import decimal_text, loose_name, name_key, nan_to_null, strip_ws


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def trim_strings(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing Unicode white space from the given text columns."""
    return df.withColumns({c: strip_ws(c) for c in cols})


def nan_to_null_cols(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NaN by NULL in the given floating-point columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read text as doubles after trimming; unparseable text and NaN become NULL.

    Columns absent from ``df`` are skipped.
    """
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: decimal_text(F.col(c).cast("string")) for c in present})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that miss any of ``subset`` (every column when omitted)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def dedupe_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the first row by ``order``; rows with a NULL key part are kept as they are.

    ``dropDuplicates`` keeps an arbitrary row, so the winner is made explicit.
    The row-number filter plans as a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, order and rename columns: ``mapping`` is {new name: existing column}."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def coerce_timestamp(df: DataFrame, col: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse a text time column strictly as a date and drop rows that fail."""
    return df.withColumn(col, F.try_to_date(F.col(col).cast("string"), fmt)).where(F.col(col).isNotNull())


def filter_entity(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact equality on a series name: case, accents and spaces count."""
    return df.where(F.col(col) == name)


def filter_entity_ci(df: DataFrame, col: str, name: str, accents: bool = True) -> DataFrame:
    """Whole-name match ignoring case on the stripped request text; regex characters are literal.

    Accents count unless ``accents`` is False.
    """
    key = name_key if accents else loose_name
    return df.where((F.lower(F.col(col)) if accents else key(col)) == key(F.lit(name)))


def filter_year_range(df: DataFrame, lo: int, hi: int, col: str = "year") -> DataFrame:
    return df.where(F.col(col).between(lo, hi))


def filter_years(df: DataFrame, years, col: str = "year") -> DataFrame:
    return df.where(F.col(col).isin(list(years)))


def filter_date_range(df: DataFrame, start: str, end: str, col: str = "year") -> DataFrame:
    """Rows whose year lies between the years of two strict YYYY-MM-DD dates.

    Raises ValueError for an invalid date or an end year before the start year.
    """
    import datetime as dt
    import re

    def year_of(text: str) -> int:
        if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            raise ValueError(f"not a YYYY-MM-DD date: {text!r}")
        return dt.date.fromisoformat(text).year

    lo, hi = year_of(start), year_of(end)
    if hi < lo:
        raise ValueError("end year before start year")
    return filter_year_range(df, lo, hi, col)


def filter_period_present(df: DataFrame, year: int, measure: str, col: str = "year") -> DataFrame:
    """One period's rows whose measure is present."""
    return df.where((F.col(col) == year) & F.col(measure).isNotNull())


def calendar_features(df: DataFrame, year_col: str = "year", date_col: str = "date") -> DataFrame:
    """1 January of the year as a date, its weekday (Monday = 0) and its month."""
    date = F.make_date(F.col(year_col), F.lit(1), F.lit(1))
    return df.withColumns({date_col: date}).withColumns(
        {"day_of_week": F.weekday(date_col).cast("int"), "month": F.month(date_col).cast("int")}
    )

"""Scalar column helpers: white-space stripping, name keys, NaN handling, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, as a regex class.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WS = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``trim`` only removes spaces, so tabs and no-break spaces would survive it.
    """
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def name_key(c) -> Column:
    """Match key of a name: stripped, then lower-cased; accents are kept."""
    return F.lower(strip_ws(c))


def loose_name(c) -> Column:
    """A stripped name that equals others regardless of case and diacritical marks, in comparisons, joins and groups alike."""
    return F.collate(strip_ws(c), "UNICODE_CI_AI")


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so NULL is the only notion of a missing number."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def trunc_to_long(c) -> Column:
    """Truncate a double toward zero into a bigint; NaN and NULL give NULL."""
    col = nan_to_null(c)
    return F.when(col.isNotNull(), F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).try_cast("bigint"))


def year_date_text(year) -> Column:
    """The text ``'<year>-01-01'`` of a year, NULL for a NULL year."""
    return F.concat(_col(year).cast("string"), F.lit("-01-01"))


def iso_date_year(c) -> Column:
    """Year of a strict ``YYYY-MM-DD`` text date, NULL when the text is not one."""
    text = _col(c)
    valid_shape = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(valid_shape, F.year(F.try_to_date(text, "yyyy-MM-dd")))


def decimal_text(text: Column) -> Column:
    """A double from text that is a decimal number after trimming, exponent allowed; NULL for other text such as ``12d`` or ``0x10``."""
    bare = strip_ws(text)
    return F.when(bare.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), bare.try_cast("double"))

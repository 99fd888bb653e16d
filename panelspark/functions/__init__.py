"""Column expressions shared by the operators; all are Spark built-ins."""

from panelspark.functions.columns import (
    WHITE_SPACE_CLASS,
    decimal_text,
    iso_date_year,
    loose_name,
    name_key,
    nan_to_null,
    strip_ws,
    trunc_to_long,
    year_date_text,
)

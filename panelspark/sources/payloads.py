"""Turn JSON series payloads into record rows.

A body is either a JSON list of records or an object whose ``data`` is
that list. Parsing uses Spark's VARIANT type, so a value's JSON type (number,
text, null, absent) is known exactly without any Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions import decimal_text, nan_to_null

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def variant_type(v: Column) -> Column:
    """The JSON type name of a variant value, e.g. BIGINT, DECIMAL(4,1), STRING, VOID or OBJECT<...>."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = variant_type(v)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def json_field(v: Column, name: str) -> Column:
    """The variant at key ``name`` of an object; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def lenient_number(v: Column) -> Column:
    """A JSON number, or numeric text after trimming; other text, NaN and null become NULL."""
    as_text = F.try_variant_get(v, "$", "string")
    parsed = F.when(is_number(v), F.try_variant_get(v, "$", "double")).when(
        variant_type(v) == "STRING", decimal_text(as_text)
    )
    return nan_to_null(parsed)


def payload_records(payloads: DataFrame, id_col: str, body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """Split payloads into (records, shapes).

    ``records`` has one row per list element: ``id_col``, ``_pos`` and the
    element as variant ``_rec``. ``shapes`` has one row per payload with
    ``list_ok`` (the body holds a list) and ``n_records``.
    """
    parsed = payloads.select(id_col, F.try_parse_json(F.col(body_col)).alias("_v"))
    root = variant_type(F.col("_v"))
    data = json_field(F.col("_v"), "data")
    items = (
        F.when(root.startswith("ARRAY"), F.try_variant_get(F.col("_v"), "$", "array<variant>"))
        .when(root.startswith("OBJECT") & variant_type(data).startswith("ARRAY"), F.try_variant_get(data, "$", "array<variant>"))
    )
    shaped = parsed.select(id_col, items.alias("_items"))
    shapes = shaped.select(id_col, F.col("_items").isNotNull().alias("list_ok"), F.coalesce(F.size("_items"), F.lit(0)).alias("n_records"))
    records = shaped.select(id_col, F.posexplode("_items").alias("_pos", "_rec"))
    return records, shapes


def field_presence(records: DataFrame, id_col: str, names: Sequence[str]) -> DataFrame:
    """Per payload, whether each field name occurs in at least one record (``has_<name>``)."""
    return records.groupBy(id_col).agg(
        *[F.max(json_field(F.col("_rec"), n).isNotNull().cast("int")).cast("boolean").alias(f"has_{n}") for n in names]
    )

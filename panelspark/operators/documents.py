"""Document-layout operators: nesting flat rows, flattening documents, nested filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import year_date_text

GROUP_FLAGS = {g: f"has_{g}" for g in list(schemas.DOC_GROUPS) + ["trade"]}


def _field(df: DataFrame, group: str, field: str, dtype: str = "double") -> Column:
    """``group.field`` when the schema has it, else a typed NULL (documents are schemaless)."""
    if group in df.columns:
        group_type = df.schema[group].dataType
        if field in getattr(group_type, "names", []):
            return F.col(group).getField(field)
    return F.lit(None).cast(dtype)


def nest_records(df: DataFrame, groups: Mapping[str, Sequence[str]] = schemas.DOC_GROUPS, keep: Sequence[str] = ()) -> DataFrame:
    """Pack flat measure columns into one struct per group; the groups themselves are never NULL."""
    grouped = [F.struct(*[F.col(c) for c in fields]).alias(g) for g, fields in groups.items()]
    return df.select(*keep, *grouped)


def flatten_documents(docs: DataFrame) -> DataFrame:
    """The flat API record of every document, plus its ``id``.

    A NULL group gives NULL fields. Rates come from ``exchange_rates`` and
    fall back to the legacy ``trade`` group only when NULL; zero is a value.
    """
    ama = F.coalesce(_field(docs, "exchange_rates", "ama_exchange_rate"), _field(docs, "trade", "ama_exchange_rate"))
    imf = F.coalesce(_field(docs, "exchange_rates", "imf_based_exchange_rate"), _field(docs, "trade", "imf_exchange_rate"))
    return docs.select(
        F.col("country_name").alias("Country"),
        F.col("year").alias("Year"),
        year_date_text("year").alias("Date"),
        _field(docs, "demographics", "population", "bigint").alias("Population"),
        _field(docs, "demographics", "per_capita_gni").alias("Per_capita_GNI"),
        _field(docs, "economic_indicators", "gdp").alias("GDP"),
        _field(docs, "economic_indicators", "gni_usd").alias("GNI_USD"),
        _field(docs, "economic_indicators", "exports").alias("Exports"),
        _field(docs, "economic_indicators", "imports").alias("Imports"),
        _field(docs, "economic_indicators", "final_consumption_expenditure").alias("Final_consumption_expenditure"),
        ama.alias("AMA_exchange_rate"),
        imf.alias("IMF_exchange_rate"),
        F.col("doc_id").alias("id"),
    )


def unnest_groups(docs: DataFrame, with_id: bool = True) -> DataFrame:
    """Every document field as a flat column, with a ``has_<group>`` flag per group.

    A flag is false exactly when its group is NULL; ``trade`` fields are
    prefixed ``trade_``.
    """
    cols: list[Column] = []
    if with_id:
        cols.append(F.col("doc_id"))
    cols += [F.col(c) for c in ("country_id", "country_name", "currency", "year")]
    for group, fields in schemas.DOC_GROUPS.items():
        cols.append(F.col(group).isNotNull().alias(GROUP_FLAGS[group]))
        for f in fields:
            dtype = "bigint" if f == "population" else "double"
            cols.append(_field(docs, group, f, dtype).alias(f))
    has_trade = F.col("trade").isNotNull() if "trade" in docs.columns else F.lit(False)
    cols.append(has_trade.alias("has_trade"))
    for f in schemas.TRADE_FIELDS:
        cols.append(_field(docs, "trade", f).alias(f"trade_{f}"))
    return docs.select(*cols)


def find_nested(docs: DataFrame, predicate: Column, paths: Mapping[str, str]) -> DataFrame:
    """Filter documents and project dotted paths as named columns, omitting the id."""
    return docs.where(predicate).select(*[F.col(path).alias(name) for name, path in paths.items()])

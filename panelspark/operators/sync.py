"""Carry records that only the document collection holds into the relational tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import name_key, nan_to_null, strip_ws
from panelspark.operators.clean import dedupe_first
from panelspark.operators.documents import unnest_groups
from panelspark.operators.relational import assign_ids, new_keys
from panelspark.session import cut_lineage

KEY = ["country_id", "year"]


@dataclass
class SyncResult:
    """The tables after the sync, the records it added, and the documents it could not use."""

    economies: DataFrame
    indicator_facts: DataFrame
    rate_facts: DataFrame
    added: DataFrame
    unusable: DataFrame


def _next_id(df: DataFrame, col: str) -> int:
    return df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0] + 1


def _first_named(docs: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the smallest doc_id and the name and currency that it gives."""
    first = F.min(F.struct("doc_id", F.col("_name").alias("country_name"), "currency"))
    return docs.groupBy(key).agg(first.alias("_first")).select(key, "_first.*")


def match_economies(docs: DataFrame, economies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with the country_id they belong to, economies that only they name).

    A document's own id comes first. One without an id belongs to the stored or
    just added economy with the same name, white space around it and case aside
    and the smallest id first. Names still unknown get the next free ids, in the
    order of their smallest doc_id.
    """
    by_id, by_name = docs.where("country_id IS NOT NULL"), docs.where("country_id IS NULL").drop("country_id")
    added = new_keys(_first_named(by_id, "country_id"), economies, ["country_id"]).select(*schemas.ECONOMIES.names)
    known = cut_lineage(economies.select(*schemas.ECONOMIES.names).unionByName(added))
    names = known.groupBy(name_key("country_name").alias("_key")).agg(F.min("country_id").alias("country_id"))
    unknown = _first_named(by_name.join(names, "_key", "left_anti"), "_key")
    created = cut_lineage(assign_ids(unknown, [F.col("doc_id")], _next_id(known, "country_id"), "country_id"))
    names = names.unionByName(created.select("_key", "country_id"))
    return by_id.unionByName(by_name.join(names, "_key")), added.unionByName(created.select(*schemas.ECONOMIES.names))


def sync_documents(docs: DataFrame, economies: DataFrame, facts: DataFrame, rates: DataFrame) -> SyncResult:
    """Add every (country, year) of the documents that ``facts`` lacks; stored rows stay as they are.

    Of several documents for one key the smallest doc_id counts. Missing rates
    come from the legacy ``trade`` group. A key with a rate also gets a row in
    ``rate_facts`` unless one is stored. Documents without a year or a name are
    set aside. A second run adds nothing.
    """
    name = strip_ws("country_name")
    reason = F.when(F.col("year").isNull(), "missing_year").when(F.coalesce(name, F.lit("")) == "", "missing_name")
    flat = unnest_groups(docs).withColumns({"_name": name, "_key": name_key("country_name"), "reason": reason})
    legacy = dict(zip(schemas.RATES, schemas.TRADE_FIELDS))
    figures = {f: nan_to_null(f) for f in schemas.MEASURES} | {f: F.coalesce(nan_to_null(f), nan_to_null(f"trade_{old}")) for f, old in legacy.items()}
    usable = flat.where("reason IS NULL").select("doc_id", "country_id", "currency", "year", "_name", "_key", "population", *[c.alias(f) for f, c in figures.items()])
    placed, new_economies = match_economies(cut_lineage(usable), economies)
    all_economies = economies.select(*schemas.ECONOMIES.names).unionByName(new_economies)

    first = new_keys(dedupe_first(placed, KEY, ["doc_id"]), facts, KEY)
    added = cut_lineage(assign_ids(first, [F.col("doc_id")], _next_id(facts, "id"), "id"))
    rated = new_keys(added.where(" OR ".join(f"{r} IS NOT NULL" for r in schemas.RATES)).drop("id"), rates, KEY)
    new_rates = assign_ids(rated, [F.col("doc_id")], _next_id(rates, "id"), "id")
    named = added.join(all_economies.select("country_id", "country_name"), "country_id")
    return SyncResult(
        all_economies,
        facts.unionByName(added.select(*schemas.INDICATOR_FACTS.names)),
        rates.unionByName(new_rates.select(*schemas.RATE_FACTS.names)),
        named.select(*KEY, "id", "doc_id", "country_name", *schemas.RATES, "population", *schemas.MEASURES),
        flat.where("reason IS NOT NULL").select("doc_id", "country_id", "country_name", "year", "reason"),
    )

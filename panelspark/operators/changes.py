"""Apply logged batches of creates, patches and deletes to a stored snapshot.

A change log is applied as if one change ran at a time in (received_at,
change_id) order, but the work is set-based: changes are validated with
column expressions, resolved to the record they touch, and the order of
changes that touch the same record is handled with window functions over
that record's changes. Each function returns the per-change statuses and the
new snapshot tables; inputs are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import name_key, strip_ws
from panelspark.operators.relational import assign_ids
from panelspark.session import broadcast_if_small
from panelspark.session import cut_lineage
from panelspark.sources.payloads import json_field, variant_type

DOC_ID_PATTERN = r"^[0-9A-Fa-f]{24}\z"
# Patch fields and the nested (group, field) they set in a document.
DOC_PATCH_PATHS = {
    "population": ("demographics", "population"),
    "per_capita_gni": ("demographics", "per_capita_gni"),
    "gdp": ("economic_indicators", "gdp"),
    "gni_usd": ("economic_indicators", "gni_usd"),
    "exports": ("economic_indicators", "exports"),
    "imports": ("economic_indicators", "imports"),
    "final_consumption_expenditure": ("economic_indicators", "final_consumption_expenditure"),
    "government_consumption": ("economic_indicators", "government_consumption"),
    "household_consumption": ("economic_indicators", "household_consumption"),
    "gross_capital_formation": ("economic_indicators", "gross_capital_formation"),
    "gross_fixed_capital_formation": ("economic_indicators", "gross_fixed_capital_formation"),
    "ama_exchange_rate": ("exchange_rates", "ama_exchange_rate"),
    "imf_exchange_rate": ("exchange_rates", "imf_based_exchange_rate"),
}
ORDER = ["received_at", "change_id"]


def _order() -> list[Column]:
    return [F.col(c).asc() for c in ORDER]


def _field_col(f: str) -> Column:
    return F.col(f"_f_{f}")


def _type_col(f: str) -> Column:
    return F.col(f"_t_{f}")


def _is_number_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _numbers_ok(fields: Sequence[str]) -> Column:
    """True when every listed field is absent, JSON null or a JSON number."""
    ok = F.lit(True)
    for f in fields:
        t = _type_col(f)
        ok = ok & (t.isNull() | (t == "VOID") | _is_number_type(t))
    return ok


def _any_value(fields: Sequence[str]) -> Column:
    present = F.lit(False)
    for f in fields:
        t = _type_col(f)
        present = present | (t.isNotNull() & (t != "VOID"))
    return present


def _trunc(c: Column) -> Column:
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).try_cast("bigint")


NUMBER_FIELDS = sorted(set(schemas.CREATE_NUMBER_FIELDS) | set(schemas.PATCH_FIELDS))
BODY_FIELDS = ["country_name", "currency", "year", *NUMBER_FIELDS]


def validate_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct change_id with ``error`` (first problem found, or NULL) and ``is_valid``.

    Checks in order: bad_target, bad_json, missing_name, bad_year,
    bad_number, empty_patch. Valid changes also carry their parsed fields:
    ``name``, ``currency_given``, ``year_value`` and ``v_<field>`` per known
    number. The body is parsed once as a VARIANT; each field is extracted
    once and its JSON type read from it, so text that looks numeric is
    still text. ``body_error`` is the first problem of the body alone.
    """
    # Rows sharing a change_id are exact copies; a hash aggregate drops them map-side.
    rows = changes.distinct().withColumn("_v", F.try_parse_json(F.col("body")))
    rows = rows.withColumns({"_root": variant_type(F.col("_v")), **{f"_f_{f}": json_field(F.col("_v"), f) for f in BODY_FIELDS}})
    rows = rows.withColumns({f"_t_{f}": variant_type(_field_col(f)) for f in BODY_FIELDS})
    op, store = F.col("op"), F.col("store")
    is_create, is_patch, is_delete = op == "create", op == "patch", op == "delete"
    targeted = is_patch | is_delete
    bad_target = targeted & (
        ((store == "sql") & F.col("record_id").isNull())
        | ((store == "doc") & ~F.coalesce(F.col("doc_id").rlike(DOC_ID_PATTERN), F.lit(False)))
    )
    bad_json = (is_create | is_patch) & ~F.coalesce(F.col("_root").startswith("OBJECT"), F.lit(False))
    rows = rows.withColumns(
        {
            "name": F.when(_type_col("country_name") == "STRING", strip_ws(F.try_variant_get(_field_col("country_name"), "$", "string"))),
            "_cur": F.when(_type_col("currency") == "STRING", F.try_variant_get(_field_col("currency"), "$", "string")),
            "_year": F.when(_is_number_type(_type_col("year")), F.try_variant_get(_field_col("year"), "$", "double")),
            **{f"v_{f}": F.when(_is_number_type(_type_col(f)), F.try_variant_get(_field_col(f), "$", "double")) for f in NUMBER_FIELDS},
        }
    )
    missing_name = is_create & (F.coalesce(F.col("name"), F.lit("")) == "")
    year_num = F.col("_year")
    year_ok = year_num.isNotNull() & (year_num == F.floor(year_num)) & year_num.between(-2147483648, 2147483647)
    bad_year = is_create & ~F.coalesce(year_ok, F.lit(False))
    bad_number = (is_create & ~_numbers_ok(schemas.CREATE_NUMBER_FIELDS)) | (is_patch & ~_numbers_ok(schemas.PATCH_FIELDS))
    empty_patch = is_patch & ~_any_value(schemas.PATCH_FIELDS)
    body_error = (
        F.when(bad_json, "bad_json")
        .when(missing_name, "missing_name")
        .when(bad_year, "bad_year")
        .when(F.coalesce(bad_number, F.lit(False)), "bad_number")
        .when(F.coalesce(empty_patch, F.lit(False)), "empty_patch")
    )
    out = rows.withColumns(
        {
            "body_error": body_error,
            "error": F.when(bad_target, "bad_target").otherwise(body_error),
            "currency_given": F.when(F.col("_cur") != "", F.col("_cur")),
            "year_value": F.when(year_ok, year_num.cast("int")),
        }
    )
    helper = ["_v", "_root", "_cur", "_year", *[f"_f_{f}" for f in BODY_FIELDS], *[f"_t_{f}" for f in BODY_FIELDS]]
    return out.withColumn("is_valid", F.col("error").isNull()).drop(*helper)


def validation_report(changes: DataFrame) -> DataFrame:
    return validate_changes(changes).select("change_id", "store", "op", "is_valid", "error")


def resolve_countries(valid_creates: DataFrame, countries: DataFrame) -> DataFrame:
    """Name key of every valid create resolved to a country id.

    Known keys take the smallest matching economy id and its currency. New
    keys get ids after the largest stored id, in order of their first
    request, with that request's currency or the default.
    """
    first = (
        valid_creates.withColumn("name_key", F.lower(F.col("name")))
        .groupBy("name_key")
        .agg(F.min_by(F.struct("name", "currency_given", *ORDER), F.struct(*ORDER)).alias("_first"))
        .select("name_key", "_first.*")
    )
    known = countries.groupBy(name_key("country_name").alias("name_key")).agg(
        F.min_by(F.struct("country_id", "currency"), F.col("country_id")).alias("_econ")
    )
    joined = first.join(broadcast_if_small(known), "name_key", "left")
    old = joined.where(F.col("_econ").isNotNull()).select(
        "name_key",
        F.col("_econ.country_id").alias("country_id"),
        "name",
        F.col("_econ.currency").alias("currency"),
        F.lit(False).alias("is_new"),
    )
    start = (countries.agg(F.coalesce(F.max("country_id"), F.lit(0))).first()[0] or 0) + 1
    fresh = assign_ids(joined.where(F.col("_econ").isNull()), [F.col(c) for c in ORDER] + [F.col("name_key")], start, "country_id")
    fresh = fresh.select(
        "name_key",
        "country_id",
        "name",
        F.coalesce(F.col("currency_given"), F.lit(schemas.DEFAULT_CURRENCY)).alias("currency"),
        F.lit(True).alias("is_new"),
    )
    return old.unionByName(fresh)


@dataclass
class SqlResult:
    statuses: DataFrame
    economies: DataFrame
    indicator_facts: DataFrame
    rate_facts: DataFrame


def _null_safe_changed(new: Column, old: Column) -> Column:
    return new.isNotNull() & ~new.eqNullSafe(old)


def apply_sql_changes(changes: DataFrame, economies: DataFrame, facts: DataFrame, rates: DataFrame, next_fact_id: int | None = None, next_rate_id: int | None = None) -> SqlResult:
    """Apply the relational changes of a change log to (economies, indicator_facts, rate_facts).

    A patch or delete may name a row created earlier in the same log. Its
    id can only be a created id if it lies between the next free id and that
    plus the number of valid creates; the log is cut before the first such
    change that follows a create, and so on, and the pieces are applied in
    order, each from the snapshot the previous one produced. An id that a piece does not find in its snapshot is
    therefore unknown at that time: 'not_found', like a missing id. Without
    such changes (the usual case) the whole log is one set-based pass.
    """
    if next_fact_id is None:
        next_fact_id = (facts.agg(F.max("id")).first()[0] or 0) + 1
    if next_rate_id is None:
        next_rate_id = (rates.agg(F.max("id")).first()[0] or 0) + 1
    checked = validate_changes(changes.where(F.col("store") == "sql"))
    checked = cut_lineage(checked.withColumn("is_valid", F.col("body_error").isNull()))
    n_creates = checked.where(F.col("is_valid") & (F.col("op") == "create")).count()
    log = checked.withColumn("_order", F.struct(*ORDER))
    creates = log.where(F.col("is_valid") & (F.col("op") == "create"))
    to_created = log.where(
        F.col("is_valid") & F.col("op").isin("patch", "delete") & F.col("record_id").between(next_fact_id, next_fact_id + n_creates - 1)
    )

    def at(point) -> Column:
        return F.struct(F.lit(point[0]).cast("timestamp_ntz").alias(ORDER[0]), F.lit(point[1]).cast("bigint").alias(ORDER[1]))

    def first_after(rows: DataFrame, point):
        rows = rows if point is None else rows.where(F.col("_order") >= at(point))
        return rows.agg(F.min("_order")).first()[0]

    statuses, start = None, None
    while True:
        # Ids can only become known after a create, so the piece goes on until a later change may need one.
        create = first_after(creates, start) if n_creates else None
        end = None if create is None else first_after(to_created, create)
        piece = log if start is None else log.where(F.col("_order") >= at(start))
        piece = (piece if end is None else piece.where(F.col("_order") < at(end))).drop("_order")
        result = _apply_sql_pass(piece, economies, facts, rates, next_fact_id, next_rate_id)
        statuses = result.statuses if statuses is None else statuses.unionByName(result.statuses)
        if end is None:
            return SqlResult(statuses, result.economies, result.indicator_facts, result.rate_facts)
        economies, facts, rates = cut_lineage(result.economies), cut_lineage(result.indicator_facts), cut_lineage(result.rate_facts)
        statuses = cut_lineage(statuses)
        next_fact_id = max(next_fact_id, (facts.agg(F.max("id")).first()[0] or 0) + 1)
        next_rate_id = max(next_rate_id, (rates.agg(F.max("id")).first()[0] or 0) + 1)
        start = end


def _apply_sql_pass(checked: DataFrame, economies: DataFrame, facts: DataFrame, rates: DataFrame, next_fact_id: int | None = None, next_rate_id: int | None = None) -> SqlResult:
    """One set-based pass over a validated log; ids that are not stored are 'not_found'.

    Per (country_id, year): the first delete naming the stored row removes it
    (and its rates row); a create succeeds only while the key holds no row,
    so it is 'duplicate' before that delete and after the first successful
    create. Patches overwrite non-NULL fields of the live stored row in log
    order; a field's value before a patch is the last earlier non-NULL patch
    value, else the stored value, which decides 'updated' versus 'unchanged'.
    Rates are patched only where a rates row exists. New ids follow the
    largest stored id in log order of the successful creates.
    """
    valid = checked.where("is_valid")
    ind_fields = schemas.PATCH_INDICATOR_FIELDS
    rate_fields = schemas.PATCH_RATE_FIELDS

    # Creates: resolve the country, then key on (country_id, year).
    creates = valid.where(F.col("op") == "create")
    resolved = resolve_countries(creates, economies)
    creates = creates.withColumn("name_key", F.lower(F.col("name"))).join(
        broadcast_if_small(resolved.select("name_key", "country_id")), "name_key"
    ).withColumn("year", F.col("year_value"))

    # Patches and deletes: resolve the stored id to its key.
    targeted = valid.where(F.col("op").isin("patch", "delete"))
    stored_keys = facts.select(F.col("id").alias("record_id"), "country_id", "year")
    targeted = targeted.join(stored_keys, "record_id", "left")
    unresolved = targeted.where(F.col("country_id").isNull())
    targeted = targeted.where(F.col("country_id").isNotNull())

    key = ["country_id", "year"]
    value_cols = [f"v_{f}" for f in schemas.CREATE_NUMBER_FIELDS]
    events = creates.select("change_id", "received_at", "op", "record_id", *key, *value_cols).unionByName(
        targeted.select("change_id", "received_at", "op", "record_id", *key, *value_cols)
    )
    stored = facts.select(F.col("id").alias("stored_id"), *key, *[F.col(f).alias(f"s_{f}") for f in ind_fields])
    stored_rates = rates.select(*key, F.lit(True).alias("has_rates"), F.col("ama_exchange_rate").alias("s_ama_exchange_rate"), F.col("imf_based_exchange_rate").alias("s_imf_exchange_rate"))
    ev = events.join(stored, key, "left").join(stored_rates, key, "left")
    per_key = Window.partitionBy(*key)
    is_delete, is_create, is_patch = F.col("op") == "delete", F.col("op") == "create", F.col("op") == "patch"
    o = F.struct(*[F.col(c) for c in ORDER])
    ev = ev.withColumn("_o", o)
    ev = ev.withColumn("_del", F.min(F.when(is_delete & F.col("stored_id").isNotNull(), F.col("_o"))).over(per_key))
    stored_alive = F.col("stored_id").isNotNull() & (F.col("_del").isNull() | (F.col("_o") < F.col("_del")))
    # The first create while no row is live at the key.
    can_create = is_create & ~stored_alive
    ev = ev.withColumn("_birth", F.min(F.when(can_create, F.col("_o"))).over(per_key))
    ev = ev.withColumn("_alive0", stored_alive)

    # Patch folding over the live stored row, in log order.
    patch_w = Window.partitionBy(*key).orderBy(*_order()).rowsBetween(Window.unboundedPreceding, -1)
    applied = is_patch & F.col("_alive0")
    changed_any = F.lit(False)
    new_vals = {}
    for f in ind_fields + rate_fields:
        raw = F.col(f"v_{f}")
        new = _trunc(raw).cast("double") if f == "population" else raw
        new_vals[f] = new
    ev = ev.withColumns({f"_n_{f}": F.when(applied, new_vals[f]) for f in new_vals})
    for f in ind_fields + rate_fields:
        before = F.coalesce(F.last(F.col(f"_n_{f}"), ignorenulls=True).over(patch_w), F.col(f"s_{f}").cast("double"))
        eligible = F.lit(True) if f in ind_fields else F.coalesce(F.col("has_rates"), F.lit(False))
        changed_any = changed_any | (eligible & _null_safe_changed(F.col(f"_n_{f}"), before))
    ev = ev.withColumn("_changed", changed_any)
    status = (
        F.when(is_create, F.when(F.col("_o") == F.col("_birth"), "created").otherwise("duplicate"))
        .when(is_delete, F.when(F.col("_o") == F.col("_del"), "deleted").otherwise("not_found"))
        .when(is_patch, F.when(~F.col("_alive0"), "not_found").when(F.col("_changed"), "updated").otherwise("unchanged"))
    )
    ev = ev.withColumn("status", status)

    # Ids of created rows, in log order after the largest stored id.
    if next_fact_id is None:
        next_fact_id = (facts.agg(F.max("id")).first()[0] or 0) + 1
    born = assign_ids(ev.where(F.col("status") == "created").select("change_id", "received_at", *key), _order(), next_fact_id, "new_id")
    born_ids = born.select(*key, F.col("new_id"))
    ev = ev.join(born_ids, key, "left")
    record_id = (
        F.when(is_create & (F.col("status") == "created"), F.col("new_id"))
        .when(is_create & F.col("_alive0"), F.col("stored_id"))
        .when(is_create, F.col("new_id"))
        .otherwise(F.col("record_id"))
    )
    ev = ev.withColumn("out_record_id", record_id)
    ev = cut_events(ev)

    statuses = (
        ev.select("change_id", "op", "status", F.col("out_record_id").alias("record_id"))
        .unionByName(unresolved.select("change_id", "op", F.lit("not_found").alias("status"), "record_id"))
        .unionByName(
            checked.where(~F.col("is_valid")).select(
                "change_id", "op", F.lit("invalid").alias("status"), F.when(F.col("op") != "create", F.col("record_id")).alias("record_id")
            )
        )
    )

    # New indicators table.
    key_state = ev.groupBy(*key).agg(F.max(F.col("_del").isNotNull().cast("int")).alias("_deleted"))
    last_patch = ev.where((F.col("status").isin("updated", "unchanged"))).groupBy(*key).agg(
        *[F.max_by(F.col(f"_n_{f}"), F.when(F.col(f"_n_{f}").isNotNull(), F.col("_o"))).alias(f"p_{f}") for f in ind_fields + rate_fields]
    )
    kept = facts.join(key_state.where(F.col("_deleted") == 1).select(*key), key, "left_anti")
    kept = kept.join(last_patch, key, "left")
    kept = kept.withColumns(
        {f: (F.coalesce(F.col(f"p_{f}").cast("bigint"), F.col(f)) if f == "population" else F.coalesce(F.col(f"p_{f}"), F.col(f))) for f in ind_fields}
    )
    created_rows = ev.where(F.col("status") == "created")
    new_facts = created_rows.select(
        F.col("new_id").alias("id"),
        *key,
        _trunc(F.col("v_population")).alias("population"),
        *[F.col(f"v_{f}").alias(f) for f in schemas.MEASURES],
    )
    fact_cols = [f.name for f in schemas.INDICATOR_FACTS.fields]
    out_facts = kept.select(*fact_cols).unionByName(new_facts.select(*fact_cols))

    # New rates table: drop rows of deleted keys, patch live ones, upsert created rates.
    rates_kept = rates.join(key_state.where(F.col("_deleted") == 1).select(*key), key, "left_anti").join(
        last_patch.select(*key, "p_ama_exchange_rate", "p_imf_exchange_rate"), key, "left"
    )
    rates_kept = rates_kept.withColumns(
        {
            "ama_exchange_rate": F.coalesce(F.col("p_ama_exchange_rate"), F.col("ama_exchange_rate")),
            "imf_based_exchange_rate": F.coalesce(F.col("p_imf_exchange_rate"), F.col("imf_based_exchange_rate")),
        }
    ).select("id", *key, "ama_exchange_rate", "imf_based_exchange_rate")
    rate_given = created_rows.where(F.col("v_ama_exchange_rate").isNotNull() | F.col("v_imf_exchange_rate").isNotNull()).select(
        *key, F.col("v_ama_exchange_rate").alias("ama_exchange_rate"), F.col("v_imf_exchange_rate").alias("imf_based_exchange_rate"), "received_at", "change_id"
    )
    replaced = rates_kept.join(rate_given.select(*key, F.col("ama_exchange_rate").alias("_a"), F.col("imf_based_exchange_rate").alias("_i")), key, "left")
    replaced = replaced.select(
        "id",
        *key,
        F.when(F.col("_i").isNotNull() | F.col("_a").isNotNull(), F.col("_a")).otherwise(F.col("ama_exchange_rate")).alias("ama_exchange_rate"),
        F.when(F.col("_i").isNotNull() | F.col("_a").isNotNull(), F.col("_i")).otherwise(F.col("imf_based_exchange_rate")).alias("imf_based_exchange_rate"),
    )
    fresh_rates = rate_given.join(rates_kept.select(*key), key, "left_anti")
    if next_rate_id is None:
        next_rate_id = (rates.agg(F.max("id")).first()[0] or 0) + 1
    fresh_rates = assign_ids(fresh_rates, _order(), next_rate_id, "id").select("id", *key, "ama_exchange_rate", "imf_based_exchange_rate")
    out_rates = replaced.unionByName(fresh_rates)

    new_econ = resolved.where("is_new").select("country_id", F.col("name").alias("country_name"), "currency")
    out_econ = economies.unionByName(new_econ)
    return SqlResult(statuses, out_econ, out_facts, out_rates)


def cut_events(ev: DataFrame) -> DataFrame:
    """Materialise the per-change table once; statuses and snapshots both read it."""
    return cut_lineage(ev)


@dataclass
class DocResult:
    statuses: DataFrame
    documents: DataFrame


def new_doc_id(change_id: Column) -> Column:
    """A 24-hex-digit id for a created document, derived from its change id (stable on replay)."""
    return F.substring(F.sha2(F.concat(F.lit("created-document:"), change_id.cast("string")), 256), 1, 24)


def _created_documents(creates: DataFrame) -> DataFrame:
    groups = []
    for g, fields in schemas.DOC_GROUPS.items():
        parts = []
        for f in fields:
            source = "imf_exchange_rate" if f == "imf_based_exchange_rate" else f
            value = F.col(f"v_{source}")
            parts.append((_trunc(value) if f == "population" else value).alias(f))
        groups.append(F.struct(*parts).alias(g))
    trade_type = schemas.DOC_RECORDS["trade"].dataType.simpleString()
    return creates.select(
        new_doc_id(F.col("change_id")).alias("doc_id"),
        F.lit(None).cast("bigint").alias("country_id"),
        F.col("name").alias("country_name"),
        F.coalesce(F.col("currency_given"), F.lit(schemas.DEFAULT_CURRENCY)).alias("currency"),
        F.col("year_value").alias("year"),
        *groups,
        F.lit(None).cast(trade_type).alias("trade"),
    )


def apply_document_changes(changes: DataFrame, docs: DataFrame) -> DocResult:
    """Apply the document changes of a change log to a collection.

    Creates append a document without a duplicate check. Per doc_id, the
    first delete of a stored document removes it; later patches and deletes
    of it are 'not_found'. A patch sets each non-NULL field at its nested path
    (a NULL group becomes a group); it is 'updated' when some value differs
    from the value before it, that is the last earlier patch value of the
    field or else the stored one.
    """
    checked = cut_lineage(validate_changes(changes.where(F.col("store") == "doc")))
    valid = checked.where("is_valid")
    creates = valid.where(F.col("op") == "create")
    targeted = valid.where(F.col("op").isin("patch", "delete"))

    stored = docs.select(
        "doc_id",
        F.lit(True).alias("_stored"),
        *[F.col(g).getField(f).cast("double").alias(f"s_{name}") for name, (g, f) in DOC_PATCH_PATHS.items()],
    )
    ev = targeted.join(stored, "doc_id", "left").withColumn("_o", F.struct(*[F.col(c) for c in ORDER]))
    per_doc = Window.partitionBy("doc_id")
    is_delete, is_patch = F.col("op") == "delete", F.col("op") == "patch"
    ev = ev.withColumn("_del", F.min(F.when(is_delete & F.col("_stored").isNotNull(), F.col("_o"))).over(per_doc))
    alive = F.col("_stored").isNotNull() & (F.col("_del").isNull() | (F.col("_o") < F.col("_del")))
    ev = ev.withColumn("_alive", alive)
    applied = is_patch & F.col("_alive")
    ev = ev.withColumns(
        {f"_n_{f}": F.when(applied, _trunc(F.col(f"v_{f}")).cast("double") if f == "population" else F.col(f"v_{f}")) for f in DOC_PATCH_PATHS}
    )
    before_w = Window.partitionBy("doc_id").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, -1)
    changed = F.lit(False)
    for f in DOC_PATCH_PATHS:
        before = F.coalesce(F.last(F.col(f"_n_{f}"), ignorenulls=True).over(before_w), F.col(f"s_{f}"))
        changed = changed | _null_safe_changed(F.col(f"_n_{f}"), before)
    status = F.when(is_delete, F.when(F.col("_o") == F.col("_del"), "deleted").otherwise("not_found")).otherwise(
        F.when(~F.col("_alive"), "not_found").when(changed, "updated").otherwise("unchanged")
    )
    ev = cut_lineage(ev.withColumn("status", status))

    statuses = (
        ev.select("change_id", "op", "status", "doc_id")
        .unionByName(creates.select("change_id", "op", F.lit("created").alias("status"), new_doc_id(F.col("change_id")).alias("doc_id")))
        .unionByName(checked.where(~F.col("is_valid")).select("change_id", "op", F.lit("invalid").alias("status"), F.when(F.col("op") != "create", F.col("doc_id")).alias("doc_id")))
    )

    deleted = ev.where(F.col("status") == "deleted").select("doc_id")
    patched = ev.where(F.col("status").isin("updated", "unchanged")).groupBy("doc_id").agg(
        *[F.max_by(F.col(f"_n_{f}"), F.when(F.col(f"_n_{f}").isNotNull(), F.col("_o"))).alias(f"p_{f}") for f in DOC_PATCH_PATHS]
    )
    kept = docs.join(deleted, "doc_id", "left_anti").join(patched, "doc_id", "left")
    by_group: dict[str, dict[str, str]] = {}
    for name, (g, f) in DOC_PATCH_PATHS.items():
        by_group.setdefault(g, {})[f] = name
    rebuilt = {}
    for g, fields in schemas.DOC_GROUPS.items():
        patched_here = by_group.get(g, {})
        if not patched_here:
            continue
        any_patch = F.lit(False)
        parts = []
        for f in fields:
            dtype = "bigint" if f == "population" else "double"
            old = F.col(g).getField(f)
            if f in patched_here:
                p = F.col(f"p_{patched_here[f]}")
                any_patch = any_patch | p.isNotNull()
                parts.append(F.coalesce(p.cast(dtype), old).alias(f))
            else:
                parts.append(old.alias(f))
        rebuilt[g] = F.when(F.col(g).isNotNull() | any_patch, F.struct(*parts))
    kept = kept.withColumns(rebuilt).select(*docs.columns)
    created = _created_documents(creates).select(*docs.columns)
    return DocResult(statuses, kept.unionByName(created))

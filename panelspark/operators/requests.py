"""Answer whole logs of read requests against either store.

A request names a country; a record matches when its stored name,
lower-cased, equals the request's stripped and lower-cased text, so regex
characters are literal and accents count. Requests are joined to records on
(store, match key). The record side is reduced to one row per key first, with
the key's records as a sorted array where more than one may be asked for, so
the large, skewed request log passes one join and each request takes its slice.
The record side is broadcast when its size is checked small. Otherwise the
requests for a key that many ask for are dealt to several tasks, each with its
own copy of that key's records: a request is small, but its answer is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import iso_date_year, name_key, nan_to_null, strip_ws
from panelspark.operators.documents import flatten_documents
from panelspark.operators.relational import record_view
from panelspark.session import cut_lineage, is_small, spread

RECORD_COLS = schemas.RECORD_NAMES + ["record_key"]
# How many requests for one key are answered together, at about 50 records each.
SHARE_REQUESTS = 20_000


def store_records(facts: DataFrame, countries: DataFrame, rates: DataFrame, docs: DataFrame) -> DataFrame:
    """Flat records of both stores with ``store``, ``match_key`` and ``record_key`` columns."""
    sql = record_view(facts, countries, rates).select(
        F.lit("sql").alias("store"), *schemas.RECORD_NAMES, F.col("record_id").cast("string").alias("record_key")
    )
    doc = flatten_documents(docs).select(F.lit("doc").alias("store"), *schemas.RECORD_NAMES, F.col("id").alias("record_key"))
    return sql.unionByName(doc).withColumn("match_key", F.lower(F.col("Country")))


REQUEST_COLS = ["request_id", "store", "kind", "country", "start_date", "end_date"]


def distinct_requests(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per request_id, with its stripped text and match key.

    Rows sharing a request_id are exact copies, so the kind filter and the
    column pruning go first and copies collapse in a hash aggregate with a
    map-side partial step, instead of a sort-based "first row per id".
    """
    reqs = requests
    if kind is not None:
        reqs = reqs.where(F.col("kind") == kind)
    reqs = reqs.select(*REQUEST_COLS).distinct()
    return reqs.withColumns({"request_country": strip_ws("country"), "match_key": name_key("country")})


def _small(records: DataFrame, small: bool | None) -> bool:
    return is_small(records) if small is None else small


def record_series(records: DataFrame, undated_last: bool = True) -> DataFrame:
    """One row per (store, match_key) with ``records``, its records in the order of (Year, record_key).

    Each is a struct of all other columns. Records without a year come last, or first.
    """
    others = [c for c in records.columns if c not in ("store", "match_key", "Year", "record_key")]
    behind = (F.col("Year").isNull() == F.lit(undated_last)).alias("_behind")
    return records.groupBy("store", "match_key").agg(
        F.sort_array(F.collect_list(F.struct(behind, "Year", "record_key", *others))).alias("records")
    )


def _with_series(requests: DataFrame, series: DataFrame, small: bool) -> DataFrame:
    """Requests beside the records of their key.

    With a broadcast of the records, the requests are first spread over all
    cores by request_id, since each may be answered with many rows. Without it
    they are spread by key and share, over more tasks the more requests there are.
    """
    if small:
        return spread(requests, "request_id").join(F.broadcast(series), ["store", "match_key"], "left")
    keys = ["store", "match_key"]
    asked = cut_lineage(requests.groupBy(*keys).agg(F.count("*").alias("_asked")))
    total = asked.agg(F.sum("_asked")).first()[0] or 0
    shares = asked.select(*keys, F.ceil(F.col("_asked") / SHARE_REQUESTS).cast("int").alias("_shares")).where("_shares > 1")
    # At most one row for every SHARE_REQUESTS requests.
    n_shares, shares = F.coalesce("_shares", F.lit(1)), F.broadcast(shares)
    dealt = requests.join(shares, keys, "left").withColumn("_share", F.pmod(F.xxhash64("request_id"), n_shares).cast("int")).drop("_shares")
    copied = series.join(shares, keys, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), n_shares - 1))).drop("_shares")
    dealt = spread(dealt, *keys, "_share", least=total // SHARE_REQUESTS)
    return dealt.join(copied, [*keys, "_share"], "left").drop("_share")


def _one_row_each(answers: DataFrame, status: Column, *echoed: str) -> DataFrame:
    """A row for each of a request's ``records`` with their count and its position, or one row without record fields."""
    n = F.size("records")
    rows = answers.select("request_id", "store", status.alias("status"), *echoed, F.when(n > 0, n.cast("bigint")).alias("count"), F.posexplode_outer("records"))
    position = F.coalesce(F.col("pos") + 1, F.lit(0)).alias("position")
    return rows.select("request_id", "store", "status", *echoed, "count", position, *[F.col(f"col.{c}").alias(c) for c in RECORD_COLS])


def _any_record() -> Column:
    return F.coalesce(F.size("records") > 0, F.lit(False))


def _between(records: Column, start: Column, end: Column) -> Column:
    return F.filter(records, lambda r: (r["Year"] >= start) & (r["Year"] <= end))


def answer_history(requests: DataFrame, records: DataFrame, small: bool | None = None) -> DataFrame:
    """Every matching record of each history request, numbered by (Year, record_key).

    ``small`` says whether the records fit a broadcast; when None it is
    checked by counting them.
    """
    series = record_series(records.select("store", "match_key", *RECORD_COLS))
    answers = _with_series(distinct_requests(requests, "history"), series, _small(records, small))
    return _one_row_each(answers, F.when(_any_record(), "ok").otherwise("not_found"), "request_country")


def latest_records(records: DataFrame) -> DataFrame:
    """The record with the largest Year, then the smallest record_key, of each (store, match_key)."""
    w = Window.partitionBy("store", "match_key").orderBy(F.col("Year").desc_nulls_last(), F.col("record_key").asc())
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def answer_latest(requests: DataFrame, records: DataFrame, small: bool | None = None) -> DataFrame:
    """The latest matching record (largest Year, then smallest record_key) of each latest request."""
    reqs = distinct_requests(requests, "latest")
    latest = latest_records(records)
    right = F.broadcast(latest) if _small(latest, small) else latest
    joined = reqs.select("request_id", "store", "match_key").join(right, ["store", "match_key"], "left")
    found = F.col("record_key").isNotNull()
    return joined.select("request_id", "store", F.when(found, "ok").otherwise("not_found").alias("status"), *RECORD_COLS)


def _range_bounds(reqs: DataFrame) -> DataFrame:
    start, end = iso_date_year("start_date"), iso_date_year("end_date")
    valid = start.isNotNull() & end.isNotNull() & (end >= start)
    return reqs.withColumns({"_start": start, "_end": end, "_valid": F.coalesce(valid, F.lit(False))})


def _range_status() -> Column:
    return F.when(~F.col("_valid"), "invalid").when(_any_record(), "ok").otherwise("not_found")


def answer_range(requests: DataFrame, records: DataFrame, small: bool | None = None) -> DataFrame:
    """Records of each range request whose Year lies within the request's years.

    Dates must both be strict YYYY-MM-DD with the end year not before the
    start year, else the request is 'invalid'; only years are compared.
    """
    series = record_series(records.select("store", "match_key", *RECORD_COLS))
    answers = _with_series(_range_bounds(distinct_requests(requests, "range")), series, _small(records, small))
    answers = answers.withColumn("records", F.when(F.col("_valid"), _between(F.col("records"), F.col("_start"), F.col("_end"))))
    return _one_row_each(answers, _range_status(), "request_country", "start_date", "end_date")


def _json(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def record_bodies(records: DataFrame) -> DataFrame:
    """Every record as the JSON object its store's view shows, in ``body``; missing numbers are null.

    Records are encoded once here, however many requests ask for them.
    """
    doubles = {name for name, kind in records.dtypes if kind == "double"}
    shown = [nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in schemas.RECORD_NAMES]
    stored, document = _json(*shown, F.col("record_key").cast("bigint").alias("record_id")), _json(*shown, F.col("record_key").alias("id"))
    body = F.when(F.col("store") == "sql", stored).otherwise(document)
    return records.select("store", "match_key", "Year", "record_key", body.alias("body"))


def answer_requests(requests: DataFrame, records: DataFrame, small: bool | None = None) -> DataFrame:
    """The API's complete response to every request of any kind: request_id, store, kind, status and ``response``, a JSON object.

    An answered request echoes what was sent. Beside it stand the newest record
    (latest), or the number of matching records and their list by (Year,
    record_key), undated ones first (history, range). Other responses hold only
    a ``detail`` that says why. A NULL country counts as empty in that text.
    """
    series = record_series(record_bodies(records), undated_last=False)
    asked = _range_bounds(distinct_requests(requests))
    answers = _with_series(asked, series, _small(records, small))
    kind, found = F.col("kind"), F.col("records")
    newest = F.array_max(F.transform(found, lambda r: r["Year"]))
    latest = F.slice(F.filter(found, lambda r: r["Year"].eqNullSafe(newest)), 1, 1)
    ranged = F.when(F.col("_valid"), _between(found, F.col("_start"), F.col("_end")))
    answers = answers.withColumn("records", F.when(kind == "latest", latest).when(kind == "range", ranged).otherwise(found))
    status = F.when(kind == "range", _range_status()).when(_any_record(), "ok").otherwise("not_found")

    bodies = F.array_join(F.transform("records", lambda r: r["body"]), ",")
    count, listed = F.size("records").alias("count"), F.concat(F.lit("["), bodies, F.lit("]"))
    with_data = lambda head, data: F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"data":'), data, F.lit("}"))
    answer = (
        F.when(kind == "latest", with_data(_json("country"), bodies))
        .when(kind == "range", with_data(_json("country", "start_date", "end_date", count), listed))
        .otherwise(with_data(_json("country", count), listed))
    )
    both_dates = F.col("_start").isNotNull() & F.col("_end").isNotNull()
    detail = (
        F.when(F.col("status") == "invalid", F.when(both_dates, "end_date must be after start_date").otherwise("Invalid date format. Use YYYY-MM-DD"))
        .when(kind == "range", "No records in the specified date range")
        .otherwise(F.concat(F.lit("No records found for country: "), F.coalesce("country", F.lit(""))))
    )
    response = F.when(F.col("status") == "ok", answer).otherwise(_json(detail.alias("detail")))
    return answers.withColumn("status", status).select("request_id", "store", "kind", "status", response.alias("response"))


def request_outcomes(requests: DataFrame, records: DataFrame, small: bool | None = None) -> DataFrame:
    """Number of distinct requests per (store, kind, answer status).

    Matching needs only each key's set of record years, a table with one
    row per key, so no request is ever expanded into its records.
    """
    reqs = _range_bounds(distinct_requests(requests))
    keys = records.groupBy("store", "match_key").agg(F.collect_set("Year").alias("_years"))
    right = F.broadcast(keys) if _small(keys, small) else keys
    joined = reqs.join(right, ["store", "match_key"], "left")
    in_range = F.exists(F.col("_years"), lambda y: (y >= F.col("_start")) & (y <= F.col("_end")))
    matched = F.col("_years").isNotNull()
    status = (
        F.when(F.col("kind") != "range", F.when(matched, "ok").otherwise("not_found"))
        .when(~F.col("_valid"), "invalid")
        .when(matched & F.coalesce(in_range, F.lit(False)), "ok")
        .otherwise("not_found")
    )
    return joined.withColumn("status", status).groupBy("store", "kind", "status").agg(F.count(F.lit(1)).alias("requests"))


def result_envelope(answers: DataFrame, keys=("request_id",), country: str = "request_country", order=("position",)) -> DataFrame:
    """Pack each answer as {country, count, data}: one row per request with its records as a sorted array.

    A request's records are bounded by one economy's records, so the array
    stays small; requests without records get an empty ``data``.
    """
    fields = [c for c in RECORD_COLS]
    rec = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields])
    packed = answers.groupBy(*keys).agg(
        F.first(country).alias("country"),
        F.count(F.col("record_key")).alias("count"),
        F.sort_array(F.collect_list(F.when(F.col("record_key").isNotNull(), rec))).alias("data"),
    )
    return packed.withColumn("data", F.transform("data", lambda r: r.dropFields(*order)))

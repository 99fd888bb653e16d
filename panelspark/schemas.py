"""Column names and explicit schemas of the panel tables.

Only this module (and the report plans) knows the economic column names;
operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 economic measures, in landed-file order.
MEASURES = [
    "per_capita_gni",
    "gdp",
    "gni_usd",
    "exports",
    "imports",
    "final_consumption_expenditure",
    "government_consumption",
    "household_consumption",
    "gross_capital_formation",
    "gross_fixed_capital_formation",
    "changes_in_inventories",
    "agriculture",
    "manufacturing",
    "mining_manufacturing_utilities",
    "construction",
    "transport_storage_communication",
    "wholesale_retail",
    "other_activities",
    "total_value_added",
]

RATES = ["ama_exchange_rate", "imf_based_exchange_rate"]

# The 22 numeric columns of a landed line: two rates, population, measures.
PANEL_NUMERIC = RATES + ["population"] + MEASURES

# Measures stored in the indicators table, after population.
INDICATOR_MEASURES = MEASURES

# Nested document groups and their fields, in stored order.
DOC_GROUPS = {
    "exchange_rates": ["ama_exchange_rate", "imf_based_exchange_rate"],
    "demographics": ["population", "per_capita_gni"],
    "economic_indicators": [
        "gdp",
        "gni_usd",
        "exports",
        "imports",
        "final_consumption_expenditure",
        "government_consumption",
        "household_consumption",
        "gross_capital_formation",
        "gross_fixed_capital_formation",
        "changes_in_inventories",
    ],
    "sector_breakdown": [
        "agriculture",
        "manufacturing",
        "construction",
        "wholesale_retail",
        "transport_storage_communication",
        "other_activities",
        "mining_manufacturing_utilities",
        "total_value_added",
    ],
}
TRADE_FIELDS = ["ama_exchange_rate", "imf_exchange_rate"]

# Fields of the flat API record, in response order, with their source column.
RECORD_FIELDS = [
    ("Country", "country_name"),
    ("Year", "year"),
    ("Date", None),
    ("Population", "population"),
    ("Per_capita_GNI", "per_capita_gni"),
    ("GDP", "gdp"),
    ("GNI_USD", "gni_usd"),
    ("Exports", "exports"),
    ("Imports", "imports"),
    ("Final_consumption_expenditure", "final_consumption_expenditure"),
    ("AMA_exchange_rate", "ama_exchange_rate"),
    ("IMF_exchange_rate", "imf_based_exchange_rate"),
]
RECORD_NAMES = [name for name, _ in RECORD_FIELDS]

# Fields a patch may carry, and the create payload's optional numbers.
PATCH_INDICATOR_FIELDS = [
    "population",
    "per_capita_gni",
    "gdp",
    "gni_usd",
    "exports",
    "imports",
    "final_consumption_expenditure",
    "government_consumption",
    "household_consumption",
    "gross_capital_formation",
    "gross_fixed_capital_formation",
]
PATCH_RATE_FIELDS = ["ama_exchange_rate", "imf_exchange_rate"]
PATCH_FIELDS = PATCH_INDICATOR_FIELDS + PATCH_RATE_FIELDS
CREATE_NUMBER_FIELDS = ["population"] + MEASURES + PATCH_RATE_FIELDS

DEFAULT_CURRENCY = "US Dollar"
MAX_NAME_LENGTH = 100


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


PANEL_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + _doubles(RATES)
    + [T.StructField("population", T.DoubleType())]
    + _doubles(MEASURES)
)

ECONOMIES = T.StructType(
    [
        T.StructField("country_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

INDICATOR_FACTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("population", T.LongType()),
    ]
    + _doubles(MEASURES)
)

SUBMITTED_INDICATORS = T.StructType([T.StructField("submission_id", T.LongType()), *INDICATOR_FACTS.fields[1:]])

RATE_FACTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
    ]
    + _doubles(RATES)
)


def _group_type(group):
    fields = []
    for name in DOC_GROUPS[group]:
        dtype = T.LongType() if name == "population" else T.DoubleType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


DOC_RECORDS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(g, _group_type(g)) for g in DOC_GROUPS]
    + [T.StructField("trade", T.StructType(_doubles(TRADE_FIELDS)))]
)

RECORD_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("store", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("store", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)

SCORE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Landed lines that a load did not accept.
REJECTED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "panel_rows": PANEL_ROWS,
    "economies": ECONOMIES,
    "indicator_facts": INDICATOR_FACTS,
    "rate_facts": RATE_FACTS,
    "doc_records": DOC_RECORDS,
    "record_changes": RECORD_CHANGES,
    "api_requests": API_REQUESTS,
    "score_payloads": SCORE_PAYLOADS,
    "later_requests": API_REQUESTS,
    "complete_payloads": SCORE_PAYLOADS,
    "created_documents": DOC_RECORDS,
    "submitted_indicators": SUBMITTED_INDICATORS,
    "rejected_lines": REJECTED_LINES,
}

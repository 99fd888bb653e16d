"""Read delivered panel CSV files: headed, in any column order, with quoted commas and line breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schemas
from panelspark.functions import decimal_text, strip_ws
from panelspark.session import broadcast_if_small, cut_lineage

# Header text of the landed indicator CSV (after stripping) and the column each one feeds.
CSV_HEADERS = {
    "CountryID": "country_id",
    "Country": "country_name",
    "Currency": "currency",
    "Year": "year",
    "AMA exchange rate": "ama_exchange_rate",
    "IMF based exchange rate": "imf_based_exchange_rate",
    "Population": "population",
    "Per capita GNI": "per_capita_gni",
    "Gross Domestic Product (GDP)": "gdp",
    "Gross National Income(GNI) in USD": "gni_usd",
    "Exports of goods and services": "exports",
    "Imports of goods and services": "imports",
    "Final consumption expenditure": "final_consumption_expenditure",
    "General government final consumption expenditure": "government_consumption",
    "Household consumption expenditure (including Non-profit institutions serving households)": "household_consumption",
    "Gross capital formation": "gross_capital_formation",
    "Gross fixed capital formation (including Acquisitions less disposals of valuables)": "gross_fixed_capital_formation",
    "Changes in inventories": "changes_in_inventories",
    "Agriculture, hunting, forestry, fishing (ISIC A-B)": "agriculture",
    "Manufacturing (ISIC D)": "manufacturing",
    "Mining, Manufacturing, Utilities (ISIC C-E)": "mining_manufacturing_utilities",
    "Construction (ISIC F)": "construction",
    "Transport, storage and communication (ISIC I)": "transport_storage_communication",
    "Wholesale, retail trade, restaurants and hotels (ISIC G-H)": "wholesale_retail",
    "Other Activities (ISIC J-P)": "other_activities",
    "Total Value Added": "total_value_added",
}


# Cells that a record may have; more are ignored.
MAX_CELLS = 64


def _typed(text: Column, kind: T.DataType) -> Column:
    """A cell as its column's type: text stays as it is, text that is no number is missing."""
    if isinstance(kind, T.StringType):
        return F.when(text != "", text)
    return decimal_text(text) if isinstance(kind, T.DoubleType) else strip_ws(text).try_cast(kind)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The records of all CSV files under ``path``, with the columns of ``schema`` (by default those of landed lines).

    Each file has its own header, and columns are found by its names, with
    white space around them ignored and the names of CSV_HEADERS translated.
    Columns that a file lacks are NULL. Blank cells are missing; all other text
    is kept, quoted commas, quotes, line breaks and spaces included.

    ``file_name`` is the file's name, or what a folder ``file_name=...`` above it
    says. ``line_no`` counts the file's records, the header being number 1. A
    quoted line break does not end a record, so Spark reads each file in one
    task, in order; the numbers rest on that, and files are parsed only once.
    """
    target = schema or schemas.PANEL_ROWS
    cells = [f"_c{i}" for i in range(MAX_CELLS)]
    reader = spark.read.options(header=False, multiLine=True, escape='"', enforceSchema=True)
    raw = reader.schema(", ".join(f"{c} string" for c in [*cells, "file_name"])).csv(path)
    records = cut_lineage(
        raw.select(
            F.coalesce("file_name", "_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("_path"),
            F.monotonically_increasing_id().alias("_place"),
            F.array(*cells).alias("_cells"),
        )
    )
    first = records.groupBy("_path").agg(F.min("_place").alias("_header"), F.min_by("_cells", "_place").alias("_names"))
    known = F.create_map(*[F.lit(text) for pair in CSV_HEADERS.items() for text in pair])
    names = F.transform("_names", lambda n: F.coalesce(F.element_at(known, strip_ws(n)), strip_ws(n)))
    # Place of each wanted column in the file's records, 0 where it has none.
    places = F.struct(*[F.coalesce(F.array_position(names, F.lit(f.name)), F.lit(0)).cast("int").alias(f.name) for f in target.fields])
    rows = records.join(broadcast_if_small(first.select("_path", "_header", places.alias("_at"))), "_path").where("_place > _header")
    own = {"file_name": F.col("file_name"), "line_no": F.col("_place") - F.col("_header") + 1}
    cell = lambda f: _typed(F.get("_cells", F.col("_at")[f.name] - 1), f.dataType)
    return rows.select(*[(own[f.name] if f.name in own else cell(f)).alias(f.name) for f in target.fields])

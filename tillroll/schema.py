"""Invoice line schemas and column name normalization."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LINE_SCHEMA = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)
LINE_COLUMNS = tuple(LINE_SCHEMA.fieldNames())

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *LINE_SCHEMA,
    ]
)

# The header of the shop's CSV export, in file order.
HEADER_NAMES = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)
# Customer ID column name for tools that do not allow spaces in names.
COMPACT_CUSTOMER_NAME = "CustomerID"

# Ingestion metadata columns in bronze tables; not part of the business data.
ARRIVAL_COLUMNS = ("feed_id", "delivery_id", "received_at", "file_name")

# Gold column display names used by dashboards and other external systems.
GOLD_DISPLAY_NAMES = {
    "customer_id": "CustomerID",
    "recency": "Recency",
    "frequency": "Frequency",
    "monetary": "Monetary",
    "recency_scaled": "Recency_Scaled",
    "frequency_scaled": "Frequency_Scaled",
    "monetary_scaled": "Monetary_Scaled",
    "customer_segment": "Customer_Segment",
    "invoice_date": "InvoiceDate",
    "country": "Country",
    "revenue": "Revenue",
    "sales_volume": "SalesVolume",
    "order_count": "OrderCount",
    "customer_count": "CustomerCount",
    "year": "Year",
    "quarter": "Quarter",
    "month": "Month",
    "day_of_week": "DayOfWeek",
    "aov": "AOV",
    "stock_code": "StockCode",
    "description": "Description",
}


def normalize_column_name(
    name: str, canonical_names: Iterable[str] = LINE_COLUMNS
) -> str:
    """Return the canonical name, ignoring case, spaces and underscores, or ``name`` if unknown."""
    match_key = name.lower().replace(" ", "").replace("_", "")
    return next(
        (
            canonical
            for canonical in canonical_names
            if canonical.replace("_", "") == match_key
        ),
        name,
    )


def normalize_column_names(
    df: DataFrame, canonical_names: Iterable[str] = LINE_COLUMNS
) -> DataFrame:
    """Rename columns using ``normalize_column_name``, leaving unknown columns unchanged."""
    return df.toDF(
        *(normalize_column_name(name, canonical_names) for name in df.columns)
    )


def select_business_columns(bronze: DataFrame) -> DataFrame:
    """Normalize column names and drop ``ARRIVAL_COLUMNS`` so duplicate rows compare equal."""
    return normalize_column_names(bronze).drop(*ARRIVAL_COLUMNS)


def normalize_gold_columns(df: DataFrame) -> DataFrame:
    """Normalize a gold table's column names, regardless of which system wrote it."""
    return normalize_column_names(df, GOLD_DISPLAY_NAMES)


def match_column_naming(df: DataFrame, source: DataFrame) -> DataFrame:
    """Rename columns using ``GOLD_DISPLAY_NAMES`` if ``source`` uses any display names."""
    uses_display_names = not set(source.columns).isdisjoint(GOLD_DISPLAY_NAMES.values())
    return df.withColumnsRenamed(GOLD_DISPLAY_NAMES) if uses_display_names else df

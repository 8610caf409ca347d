"""Bronze-to-silver cleaning queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.profiling import find_conversion_failures
from tillroll.plans.silver import build_silver, build_silver_with_rejects
from tillroll.queries.shared_sql import (
    LINE_COLUMNS_SQL,
    SILVER,
    parse_number_sql,
    parse_quantity_sql,
    parse_timestamp_sql,
)
from tillroll.sources import landed
from tillroll.sources.scratch import create_scratch_location

_TEXT_SALES = f"""(SELECT DISTINCT * FROM invoice_text
    WHERE invoice IS NOT NULL AND NOT isnan(customer_id) AND {parse_quantity_sql("quantity")} > 0)"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze invoice lines and write them to a silver table."""
    bronze_uri = landed.get_table_uri(data_dir, "invoice_lines")
    return build_silver(spark, bronze_uri, create_scratch_location(spark, "silver"))


SILVER_CLEAN_SQL = f"SELECT * FROM {SILVER}"


def silver_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the string-typed bronze table and cast its quantities, dates and prices."""
    bronze_uri = landed.get_table_uri(data_dir, "invoice_text")
    return build_silver(spark, bronze_uri, create_scratch_location(spark, "silver"))


SILVER_CLEAN_TEXT_SQL = f"""
SELECT * REPLACE (trim(description, ' ') AS description, {parse_quantity_sql("quantity")} AS quantity,
    {parse_timestamp_sql("invoice_date")} AS invoice_date, {parse_number_sql("price")} AS price)
FROM {_TEXT_SALES}
"""


def silver_clean_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean string-typed bronze, keep raw quantity and price, and rename the ID to CustomerID."""
    bronze_uri = landed.get_table_uri(data_dir, "invoice_text")
    return build_silver(
        spark, bronze_uri, create_scratch_location(spark, "silver"), as_landed=True
    )


SILVER_CLEAN_RENAMED_SQL = f"""
SELECT invoice, stock_code, trim(description, ' ') AS description, quantity,
    {parse_timestamp_sql("invoice_date")} AS invoice_date, price, customer_id AS CustomerID, country
FROM {_TEXT_SALES}
"""


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze and record every rejected row with its rejection reason for auditing."""
    bronze_uri = landed.get_table_uri(data_dir, "invoice_lines")
    silver_uri, rejects_uri = (
        create_scratch_location(spark, name) for name in ("silver", "rejects")
    )
    return build_silver_with_rejects(spark, bronze_uri, silver_uri, rejects_uri)


SILVER_REJECTS_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY {LINE_COLUMNS_SQL}) > 1 THEN 'duplicate'
    WHEN invoice IS NULL THEN 'missing_invoice'
    WHEN customer_id IS NULL THEN 'missing_customer'
    WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' END AS reason
FROM invoice_lines QUALIFY reason IS NOT NULL
"""


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string patterns that fail to cast and become null during cleaning."""
    return find_conversion_failures(landed.invoice_text(spark, data_dir))


CAST_FAILURE_PROFILE_SQL = f"""
SELECT column_name, regexp_replace(v, '[0-9]', '9', 'g') AS shape, count(*) AS failures,
    min(v) AS example
FROM invoice_text UNPIVOT (v FOR column_name IN (quantity, invoice_date, price))
WHERE CASE column_name WHEN 'quantity' THEN {parse_quantity_sql("v")} IS NULL
    WHEN 'price' THEN {parse_number_sql("v")} IS NULL ELSE {parse_timestamp_sql("v")} IS NULL END
GROUP BY ALL
"""

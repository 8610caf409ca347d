"""Individual cleaning steps as queries, for debugging why a line was changed or rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_amount
from tillroll.operators.cleaning import has_keys, reject_reason, typed
from tillroll.operators.rows import count_copies, distinct_rows
from tillroll.queries.shared_sql import (
    parse_number_sql,
    parse_quantity_sql,
    parse_timestamp_sql,
)
from tillroll.schema import COMPACT_CUSTOMER_NAME, normalize_column_names
from tillroll.sources import landed


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze lines with exact duplicates removed."""
    return distinct_rows(landed.invoice_lines(spark, data_dir))


DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"


def line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bronze line with its occurrence count."""
    return count_copies(landed.invoice_lines(spark, data_dir))


LINE_COPIES_SQL = "SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL"


def products_entered_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on multiple lines of the same invoice."""
    invoice_products = landed.invoice_lines(spark, data_dir).select(
        "invoice", "stock_code"
    )
    return count_copies(invoice_products, "line_count").filter("line_count > 1")


PRODUCTS_ENTERED_AGAIN_SQL = """
SELECT invoice, stock_code, count(*) AS line_count FROM invoice_lines
GROUP BY ALL HAVING line_count > 1
"""


def stripped_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's description before and after trimming, which removes only plain spaces."""
    lines = landed.invoice_lines(spark, data_dir)
    return lines.select(
        "invoice", "description", F.trim("description").alias("stripped")
    )


STRIPPED_DESCRIPTIONS_SQL = """
SELECT invoice, description, trim(description, ' ') AS stripped FROM invoice_lines
"""


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text bronze lines with an invoice and customer ID, treating a NaN ID as missing."""
    lines = landed.invoice_text(spark, data_dir)
    return lines.filter(has_keys(lines))


KEYED_LINES_SQL = (
    "SELECT * FROM invoice_text WHERE invoice IS NOT NULL AND NOT isnan(customer_id)"
)


def guest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze lines with a null customer ID."""
    return landed.invoice_lines(spark, data_dir).filter(F.isnull("customer_id"))


GUEST_LINES_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NULL"


def outgoing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze lines with a positive quantity, including guest purchases."""
    return landed.invoice_lines(spark, data_dir).filter(F.col("quantity") > 0)


OUTGOING_LINES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string alongside its parsed timestamp."""
    lines = landed.invoice_text(spark, data_dir)
    return lines.select(
        "invoice", "invoice_date", typed(lines, "invoice_date").alias("parsed")
    )


PARSED_DATES_SQL = f"""
SELECT invoice, invoice_date, {parse_timestamp_sql("invoice_date")} AS parsed FROM invoice_text
"""


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw quantity and price strings alongside their parsed numeric values."""
    lines = landed.invoice_text(spark, data_dir)
    parsed_cols = [
        typed(lines, name).alias(f"parsed_{name}") for name in ("quantity", "price")
    ]
    return lines.select("invoice", "quantity", "price", *parsed_cols)


PARSED_NUMBERS_SQL = f"""
SELECT invoice, quantity, price, {parse_quantity_sql("quantity")} AS parsed_quantity,
    {parse_number_sql("price")} AS parsed_price FROM invoice_text
"""


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bronze line as a sale or with the first validation rule it fails."""
    lines = landed.invoice_lines(spark, data_dir)
    return lines.withColumn("verdict", F.coalesce(reject_reason(lines), F.lit("sale")))


LINE_VERDICTS_SQL = """
SELECT *, CASE WHEN invoice IS NULL THEN 'missing_invoice'
    WHEN customer_id IS NULL THEN 'missing_customer'
    WHEN quantity > 0 THEN 'sale' ELSE 'bad_quantity' END AS verdict
FROM invoice_lines
"""


def tidied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze lines with trimmed descriptions and an added ``amount`` column."""
    column_exprs = {"description": F.trim("description"), "amount": line_amount()}
    return landed.invoice_lines(spark, data_dir).withColumns(column_exprs)


TIDIED_LINES_SQL = """
SELECT * REPLACE (trim(description, ' ') AS description), quantity * price AS amount
FROM invoice_lines
"""


def lines_with_compact_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze lines with any spelling of the customer column renamed to ``CustomerID``."""
    lines = normalize_column_names(landed.invoice_lines(spark, data_dir))
    return lines.withColumnRenamed("customer_id", COMPACT_CUSTOMER_NAME)


LINES_WITH_COMPACT_CUSTOMER_SQL = (
    "SELECT * RENAME (customer_id AS CustomerID) FROM invoice_lines"
)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the timestamp, product and quantity of each bronze line, excluding customer data."""
    return landed.invoice_lines(spark, data_dir).select(
        "invoice_date", "stock_code", "quantity"
    )


STOCK_MOVEMENTS_SQL = "SELECT invoice_date, stock_code, quantity FROM invoice_lines"

"""Individual data quality checks, for use when a full audit is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit
from tillroll.operators.sales import performance
from tillroll.queries.inputs import load_silver
from tillroll.queries.shared_sql import PERFORMANCE
from tillroll.sources import landed

_ROW_OCCURRENCES = "(SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL)"


def _run_single_check(df: DataFrame, check: audit.Check) -> DataFrame:
    return audit.run_checks(df, [check]).select("metric", "value")


def bronze_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the bronze table."""
    return _run_single_check(landed.invoice_lines(spark, data_dir), audit.row_count())


BRONZE_ROW_COUNT_SQL = (
    "SELECT 'row_count' AS metric, count(*) AS value FROM invoice_lines"
)


def bronze_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze column."""
    lines = landed.invoice_lines(spark, data_dir)
    return audit.run_checks(lines, audit.null_count_checks(lines)).select(
        "column_name", "value"
    )


BRONZE_NULL_COUNTS_SQL = """
SELECT name AS column_name, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM invoice_lines) ON COLUMNS(*))
"""


def bronze_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct bronze rows that occur more than once."""
    return _run_single_check(
        landed.invoice_lines(spark, data_dir), audit.duplicate_groups()
    )


BRONZE_DUPLICATE_GROUPS_SQL = f"""
SELECT 'duplicate_groups' AS metric, count(*) AS value FROM {_ROW_OCCURRENCES} WHERE copies > 1
"""


def bronze_duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that deduplication would remove."""
    return _run_single_check(
        landed.invoice_lines(spark, data_dir), audit.duplicate_surplus()
    )


BRONZE_DUPLICATE_SURPLUS_SQL = f"""
SELECT 'duplicate_surplus' AS metric, coalesce(sum(copies - 1), 0)::BIGINT AS value FROM {_ROW_OCCURRENCES}
"""


def bronze_null_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows with a null customer ID."""
    return _run_single_check(
        landed.invoice_lines(spark, data_dir), audit.null_customers()
    )


BRONZE_NULL_CUSTOMERS_SQL = """
SELECT 'null_customers' AS metric, count(*) AS value FROM invoice_lines WHERE customer_id IS NULL
"""


def bronze_negative_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows with a negative quantity (returns or write-offs)."""
    return _run_single_check(
        landed.invoice_lines(spark, data_dir), audit.negative_quantities()
    )


BRONZE_NEGATIVE_QUANTITIES_SQL = """
SELECT 'negative_quantities' AS metric, count(*) AS value FROM invoice_lines WHERE quantity < 0
"""


def nonpositive_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales table rows with a zero or negative average order value."""
    return _run_single_check(
        performance(load_silver(spark, data_dir)), audit.nonpositive_aov()
    )


NONPOSITIVE_ORDER_VALUES_SQL = f"""
SELECT 'nonpositive_aov' AS metric, count(*) AS value FROM {PERFORMANCE} WHERE aov <= 0
"""

"""Bronze-to-silver cleaning jobs. Failures propagate so downstream jobs don't use stale data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import (
    clean_lines_as_landed,
    clean_stored_lines,
    conform_silver,
    split_lines,
)
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_table, replace_table


def read_silver(spark: SparkSession, silver_uri: str) -> DataFrame:
    """Read a standard or as-landed silver table and conform it to the standard schema."""
    return conform_silver(read_table(spark, silver_uri))


def build_silver(
    spark: SparkSession, bronze_uri: str, silver_uri: str, as_landed: bool = False
) -> DataFrame:
    """Overwrite the silver table with the cleaned bronze lines and return it.

    With ``as_landed``, quantity and price keep their source types and the customer column is
    named ``CustomerID``.
    """
    clean_fn = clean_lines_as_landed if as_landed else clean_stored_lines
    return replace_table(clean_fn(read_table(spark, bronze_uri)), silver_uri)


def build_silver_with_rejects(
    spark: SparkSession, bronze_uri: str, silver_uri: str, rejects_uri: str
) -> DataFrame:
    """Overwrite the silver and rejects tables, and return all rows removed during cleaning."""
    silver, rejects = split_lines(read_table(spark, bronze_uri))
    _, stored_rejects = run_concurrently(
        spark,
        [
            lambda: replace_table(silver, silver_uri),
            lambda: replace_table(rejects, rejects_uri),
        ],
    )
    return stored_rejects

"""Readers for the raw invoice line sources in a data folder, each stored as a Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import LINE_COLUMNS
from tillroll.sources import files


def get_table_uri(data_dir: str, name: str) -> str:
    """Return the URI of the table ``name`` in ``data_dir``."""
    return files.join_uri(data_dir, f"{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table of raw invoice lines."""
    return spark.read.parquet(get_table_uri(data_dir, "invoice_lines"))


def invoice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table that stores quantities, dates and prices as strings."""
    return spark.read.parquet(get_table_uri(data_dir, "invoice_text"))


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines delivered after the bronze load, with their delivery and arrival time."""
    return spark.read.parquet(get_table_uri(data_dir, "invoice_feed"))


def invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line archive of the system's CSV export."""
    return spark.read.parquet(get_table_uri(data_dir, "invoice_csv"))


def invoice_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line archive of manually created CSV files."""
    return spark.read.parquet(get_table_uri(data_dir, "invoice_uploads"))


def read_lines_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the bronze table and all feed lines."""
    feed_df = invoice_feed(spark, data_dir).select(*LINE_COLUMNS)
    return invoice_lines(spark, data_dir).unionByName(feed_df)

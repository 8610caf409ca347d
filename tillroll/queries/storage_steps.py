"""Queries for individual table read and overwrite operations."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.scaling import Scaling
from tillroll.operators.cleaning import extract_sale_lines
from tillroll.operators.customers import compute_rfm
from tillroll.operators.products import catalog
from tillroll.plans.audits import MARKER_ROWS, write_marker
from tillroll.plans.gold import publish
from tillroll.plans.lake import Lake
from tillroll.queries.inputs import prepare_export_files, load_sales, load_silver
from tillroll.queries.shared_sql import (
    ALL_LINES,
    FEATURES,
    PERFORMANCE,
    catalog_sql,
    silver_sql,
)
from tillroll.schema import normalize_column_names
from tillroll.sources import landed
from tillroll.sources.csv_export import read_inferred
from tillroll.sources.scratch import create_scratch_folder, create_scratch_location
from tillroll.sources.tables import GoldTable, replace_table


def export_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export with headers and schema inference."""
    return normalize_column_names(
        read_inferred(spark, prepare_export_files(spark, data_dir))
    )


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table."""
    return landed.invoice_lines(spark, data_dir)


BRONZE_LINES_SQL = "SELECT * FROM invoice_lines"


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary bronze rows; the scan stops once the limit is reached."""
    return landed.invoice_lines(spark, data_dir).limit(MARKER_ROWS)


def ingest_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a marker table containing ten arbitrary bronze rows."""
    return write_marker(
        landed.invoice_lines(spark, data_dir), create_scratch_location(spark, "marker")
    )


def bronze_replaced_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze table, then overwrite it with the union of bronze and the feed."""
    uri = create_scratch_location(spark, "bronze")
    replace_table(landed.invoice_lines(spark, data_dir), uri)
    return replace_table(landed.read_lines_with_feed(spark, data_dir), uri)


BRONZE_REPLACED_WITH_FEED_SQL = f"SELECT * FROM {ALL_LINES}"


def performance_from_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold sales table as ORC and read it back from the lake by name."""
    lake = Lake(spark, create_scratch_folder(spark), gold_format="orc")
    publish(
        "business_performance",
        load_silver(spark, data_dir),
        lake.gold_uri,
        lake.gold_format,
    )
    return lake.read("business_performance")


PERFORMANCE_FROM_ORC_SQL = f"SELECT * FROM {PERFORMANCE}"


def catalog_replaced_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, then overwrite it to include the feed, keeping the existing schema."""
    table = GoldTable(spark, create_scratch_location(spark, "catalog"))
    table.replace(catalog(load_sales(spark, data_dir)))
    return table.replace_rows(
        catalog(extract_sale_lines(landed.read_lines_with_feed(spark, data_dir)))
    )


CATALOG_REPLACED_WITH_FEED_SQL = f"SELECT * FROM {catalog_sql(silver_sql(ALL_LINES))}"


def measures_widened_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the RFM metrics, then overwrite the data and schema to add z-score columns."""
    table = GoldTable(spark, create_scratch_location(spark, "customers"))
    rfm = table.replace(compute_rfm(load_silver(spark, data_dir)))
    return table.replace(Scaling.fit(rfm).apply(rfm))


MEASURES_WIDENED_WITH_SCORES_SQL = f"SELECT * FROM {FEATURES}"

"""Input tables shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.segments import STANDARD_MODEL
from tillroll.operators.cleaning import clean_lines, extract_sale_lines
from tillroll.operators.customers import compute_rfm, compute_rfm_before_and_after
from tillroll.operators.products import catalog
from tillroll.plans.gold import publish
from tillroll.plans.silver import build_silver
from tillroll.sources import landed
from tillroll.sources.line_archive import unpack_export
from tillroll.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_location,
)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the invoice lines in ``data_dir``."""
    return clean_lines(landed.invoice_lines(spark, data_dir))


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned invoice lines without deduplication, for queries unaffected by duplicates."""
    return extract_sale_lines(landed.invoice_lines(spark, data_dir))


def load_rfm_before_and_after_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return customer RFM metrics before and after the feed is ingested."""
    lines = landed.invoice_lines(spark, data_dir)
    feed = landed.invoice_feed(spark, data_dir)
    return compute_rfm_before_and_after(lines, feed)


def materialise_silver(spark: SparkSession, data_dir: str) -> str:
    """Build a new silver table from ``data_dir`` and return its URI."""
    uri = create_scratch_location(spark, "silver")
    build_silver(spark, landed.get_table_uri(data_dir, "invoice_lines"), uri)
    return uri


def load_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold customer features table."""
    return publish(
        "customer_features", load_silver(spark, data_dir), create_scratch_folder(spark)
    )


def load_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and return the product catalog."""
    return materialize(catalog(load_sales(spark, data_dir)))


def load_stored_segments(silver: DataFrame) -> DataFrame:
    """Assign customer segments with the standard model and materialise the result."""
    return materialize(STANDARD_MODEL.assign(compute_rfm(silver)))


def prepare_export_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the CSV export in ``data_dir`` to a scratch location and return its URI."""
    uri = create_scratch_location(spark, "export")
    unpack_export(landed.invoice_csv(spark, data_dir), uri)
    return uri

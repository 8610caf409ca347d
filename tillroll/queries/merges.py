"""Incremental merges of the feed into existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.changes import diff_catalog
from tillroll.plans.increments import FIRST_INCREMENT, MONTH, IncrementalSilver
from tillroll.plans.upkeep import performance_table, upsert_catalog
from tillroll.queries.shared_sql import (
    ALL_LINES,
    CATALOG,
    FEED_LINES,
    IS_SALE,
    MONTH_START,
    catalog_sql,
    performance_sql,
    silver_sql,
)
from tillroll.sources import landed
from tillroll.sources.feed import split_by_arrival_time
from tillroll.sources.scratch import materialize, create_scratch_location
from tillroll.sources.tables import GoldTable


def performance_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the performance table from the feed, overwriting only the affected months."""
    silver = IncrementalSilver(spark, create_scratch_location(spark, "silver"))
    table = performance_table(silver, create_scratch_location(spark, "performance"))
    for lines in (
        landed.invoice_lines(spark, data_dir),
        landed.invoice_feed(spark, data_dir),
    ):
        silver.merge(lines)
        table.catch_up()
    is_replaced = F.col("increment") > FIRST_INCREMENT
    return (
        table.stored()
        .withColumn("month_replaced", is_replaced)
        .drop("increment", MONTH)
    )


PERFORMANCE_LATE_BACKFILL_SQL = f"""
WITH gained AS (
    SELECT DISTINCT {MONTH_START} AS month_start, true AS replaced
    FROM ({FEED_LINES} EXCEPT FROM invoice_lines) WHERE {IS_SALE})
SELECT figures.*, coalesce(replaced, false) AS month_replaced
FROM {performance_sql(silver_sql(ALL_LINES))} figures
LEFT JOIN gained ON month_start IS NOT DISTINCT FROM {MONTH_START}
"""


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new products and preferred names from the feed into the catalog and return the diff."""
    table = GoldTable(spark, create_scratch_location(spark, "catalog"))
    catalog_before = materialize(
        upsert_catalog(landed.invoice_lines(spark, data_dir), table)
    )
    for increment in split_by_arrival_time(landed.invoice_feed(spark, data_dir), 2):
        upsert_catalog(increment, table)
    return diff_catalog(catalog_before, table.read())


PRODUCT_CATALOG_UPSERT_SQL = f"""
SELECT a.stock_code, a.description, b.description AS previous_description,
    CASE WHEN b.known IS NULL THEN 'inserted'
        WHEN a.description IS DISTINCT FROM b.description THEN 'updated' ELSE 'kept' END AS change
FROM {catalog_sql(silver_sql(ALL_LINES))} a LEFT JOIN (SELECT *, true AS known FROM {CATALOG}) b
    ON a.stock_code IS NOT DISTINCT FROM b.stock_code
"""

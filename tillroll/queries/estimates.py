"""Low-cost approximate aggregations using sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sketches
from tillroll.operators.customers import MEASURES, compute_rfm
from tillroll.queries.inputs import load_silver
from tillroll.sources import landed
from tillroll.sources.scratch import create_scratch_location
from tillroll.sources.tables import replace_table


def approx_distinct_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use only those to estimate distinct orders and customers per period."""
    daily_sketches = sketches.build_daily_sketches(load_silver(spark, data_dir))
    return sketches.estimate_distinct_by_period(
        replace_table(daily_sketches, create_scratch_location(spark, "summaries"))
    )


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of recency, frequency and monetary value across all customers."""
    rfm = compute_rfm(load_silver(spark, data_dir))
    percentiles = sketches.estimate_percentiles(rfm, MEASURES, [20, 40, 50, 60, 80, 99])
    return percentiles.withColumnRenamed("count", "customers")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: invoices, products, customers and countries in at least 1% of bronze rows."""
    keys = ["invoice", "stock_code", "customer_id", "country"]
    return sketches.heavy_values(landed.invoice_lines(spark, data_dir), keys)


def approx_bronze_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bronze column per month."""
    return sketches.estimate_monthly_cardinality(landed.invoice_lines(spark, data_dir))

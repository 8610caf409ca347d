"""Queries that build the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.audit import union_table_results
from tillroll.operators.reconciliation import compute_table_totals
from tillroll.plans.gold import build_gold, publish
from tillroll.queries.inputs import (
    load_sales,
    load_silver,
    load_customer_features,
    materialise_silver,
)
from tillroll.queries.shared_sql import CATALOG, FEATURES, PERFORMANCE, RFM
from tillroll.sources.scratch import create_scratch_folder


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's recency, frequency and monetary value with their z-scores."""
    return load_customer_features(spark, data_dir)


CUSTOMER_FEATURES_SQL = f"SELECT * FROM {FEATURES}"


def business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue, units, orders, customers and order value per invoice timestamp and country."""
    return publish(
        "business_performance",
        load_silver(spark, data_dir),
        create_scratch_folder(spark),
    )


BUSINESS_PERFORMANCE_SQL = f"SELECT * FROM {PERFORMANCE}"


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each stock code with its longest description."""
    return publish(
        "product_catalog", load_sales(spark, data_dir), create_scratch_folder(spark)
    )


PRODUCT_CATALOG_SQL = f"SELECT * FROM {CATALOG}"


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three gold tables from materialised silver and return the totals for each."""
    tables = build_gold(
        spark, materialise_silver(spark, data_dir), create_scratch_folder(spark)
    )
    return union_table_results(
        {name: compute_table_totals(table) for name, table in tables.items()}
    )


GOLD_LAYER_BUILD_SQL = f"""
SELECT 'customer_features' AS table_name, count(*) AS row_count, 7 AS column_count,
    sum(monetary) AS amount FROM {RFM}
UNION ALL SELECT 'business_performance', count(*), 11, sum(revenue) FROM {PERFORMANCE}
UNION ALL SELECT 'product_catalog', count(*), 2, NULL FROM {CATALOG}
"""

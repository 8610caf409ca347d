"""Jobs that build the gold tables for analysts and dashboards from the silver layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.kmeans import SEED
from tillroll.models.scaling import scaled_customers
from tillroll.models.segments import SegmentModel, cluster_customers, train_model
from tillroll.operators.cleaning import conform_silver
from tillroll.operators.products import catalog, rank_product_names
from tillroll.operators.sales import performance
from tillroll.operators.segment_reports import build_reporting_facts
from tillroll.plans.silver import read_silver
from tillroll.schema import normalize_gold_columns, match_column_naming
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import shared_folder
from tillroll.sources.tables import GoldTable, replace_table

# The transform and write method of each gold table. The customer table feeds the segment model,
# so its schema must not change silently; the reporting tables accept any schema the job produces.
_TABLE_BUILDERS = {
    "customer_features": (scaled_customers, GoldTable.replace_rows),
    "business_performance": (performance, GoldTable.replace),
    "product_catalog": (catalog, GoldTable.replace),
}
GOLD_TABLES = tuple(_TABLE_BUILDERS)


def publish(
    name: str,
    silver: DataFrame,
    gold_uri: str,
    file_format: str = "parquet",
    replace_schema: bool = False,
) -> DataFrame:
    """Rebuild one of the ``GOLD_TABLES`` from either silver schema and return the stored table."""
    transform, write = _TABLE_BUILDERS[name]
    table = GoldTable(silver.sparkSession, files.join_uri(gold_uri, name), file_format)
    gold_df = transform(conform_silver(silver))
    return table.replace(gold_df) if replace_schema else write(table, gold_df)


def build_gold(
    spark: SparkSession,
    silver_uri: str,
    gold_uri: str,
    file_format: str = "parquet",
    replace_schema: bool = False,
) -> dict[str, DataFrame]:
    """Rebuild the customer, performance and catalog tables from silver and return them by name.

    The customer table keeps its schema unless ``replace_schema`` is set.
    """
    shared_folder(spark)
    silver = read_silver(spark, silver_uri)
    jobs = (
        partial(publish, name, silver, gold_uri, file_format, replace_schema)
        for name in GOLD_TABLES
    )
    return dict(zip(GOLD_TABLES, run_concurrently(spark, jobs)))


def read_gold(
    spark: SparkSession,
    gold_uri: str,
    file_format: str = "parquet",
    names: Sequence[str] = GOLD_TABLES,
) -> dict[str, DataFrame]:
    """Read the gold tables and return them keyed by name."""
    return {
        name: GoldTable(spark, files.join_uri(gold_uri, name), file_format).read()
        for name in names
    }


def read_lookups(
    spark: SparkSession, gold_uri: str, file_format: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Read the product catalog and customer segment lookup tables."""
    tables = read_gold(
        spark, gold_uri, file_format, ["product_catalog", "customer_segments"]
    )
    return normalize_gold_columns(tables["product_catalog"]), normalize_gold_columns(
        tables["customer_segments"]
    )


def build_segments(
    spark: SparkSession,
    features_uri: str,
    segments_uri: str,
    file_format: str = "parquet",
    seed: int = SEED,
    rank_by_value: bool = True,
    replace_schema: bool = False,
) -> DataFrame:
    """Cluster the gold customer table, then overwrite and return the segment table.

    The customer table may come from another system; the segment table follows its column naming.
    """
    features = GoldTable(spark, features_uri, file_format).read()
    labelled_df = cluster_customers(
        normalize_gold_columns(features), seed=seed, rank_by_value=rank_by_value
    )
    segments = match_column_naming(labelled_df, features)
    table = GoldTable(spark, segments_uri, file_format)
    return table.replace(segments) if replace_schema else table.replace_rows(segments)


def build_segment_model(
    spark: SparkSession,
    features_uri: str,
    model_uri: str,
    file_format: str = "parquet",
    seed: int = SEED,
) -> DataFrame:
    """Train a segment model on the customer table, save it, and summarise the saved model."""
    features = normalize_gold_columns(
        GoldTable(spark, features_uri, file_format).read()
    )
    train_model(features, seed=seed).save(spark, model_uri)
    return SegmentModel.load(spark, model_uri).describe(features)


def assign_segments(
    spark: SparkSession,
    customers_uri: str,
    model_uri: str,
    segments_uri: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Label a stored customer table with a saved model and overwrite the segment table."""
    customers = GoldTable(spark, customers_uri, file_format).read()
    labelled_df = SegmentModel.load(spark, model_uri).assign(
        normalize_gold_columns(customers)
    )
    segments = match_column_naming(labelled_df.drop("cluster", "distance"), customers)
    return GoldTable(spark, segments_uri, file_format).replace_rows(segments)


def build_fact_export(
    spark: SparkSession,
    silver_uri: str,
    gold_uri: str,
    export_uri: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Export silver for dashboards, enriched with product names and customer segments from gold."""
    product_names, segments = read_lookups(spark, gold_uri, file_format)
    return export_facts(
        read_silver(spark, silver_uri), product_names, segments, export_uri
    )


def export_facts(
    silver: DataFrame, product_names: DataFrame, segments: DataFrame, uri: str
) -> DataFrame:
    """Overwrite the denormalized dashboard table, partitioned by year and month for pruning."""
    return replace_table(
        build_reporting_facts(silver, product_names, segments), uri, ["year", "month"]
    )


def export_names(silver: DataFrame, uri: str) -> DataFrame:
    """Export all product names for review, sorted by ``position`` when read in filename order."""
    return replace_table(rank_product_names(silver).orderBy("position"), uri)

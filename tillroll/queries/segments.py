"""Queries for training, evaluating and reporting on customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.segments import (
    STANDARD_MODEL,
    SegmentModel,
    compare_segment_counts,
    compute_label_stability,
    refit_centres,
)
from tillroll.operators import segment_reports
from tillroll.operators.customers import compute_rfm
from tillroll.operators.products import catalog
from tillroll.plans.gold import (
    build_segment_model,
    build_segments,
    export_facts,
    publish,
)
from tillroll.queries.inputs import (
    load_rfm_before_and_after_feed,
    load_sales,
    load_silver,
    load_stored_catalog,
    load_customer_features,
    load_stored_segments,
)
from tillroll.queries.shared_sql import (
    ALL_LINES,
    CATALOG,
    SILVER_WITH_STOCK_CODE,
    SILVER_WITH_DATE,
    KPI_AGGREGATES,
    MONTH_START,
    SILVER,
    STANDARD_SEGMENTS,
    segments_sql,
    silver_sql,
)
from tillroll.sources import files
from tillroll.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_location,
)


def _get_features_uri(spark: SparkSession, data_dir: str) -> str:
    gold_uri = create_scratch_folder(spark)
    publish("customer_features", load_silver(spark, data_dir), gold_uri)
    return files.join_uri(gold_uri, "customer_features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four named segments and store the result for reporting."""
    segments_uri = create_scratch_location(spark, "segments")
    return build_segments(spark, _get_features_uri(spark, data_dir), segments_uri)


def segment_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the segment model, then reload it and summarize each segment."""
    model_uri = create_scratch_location(spark, "segments.json")
    return build_segment_model(spark, _get_features_uri(spark, data_dir), model_uri)


def segment_refit_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start training from the standard model's centroids to keep cluster IDs stable."""
    return refit_centres(
        load_customer_features(spark, data_dir), STANDARD_MODEL.centres
    )


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and silhouette score for k from 2 to 8 to validate the choice of k=4."""
    return compare_segment_counts(load_customer_features(spark, data_dir))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each customer's segment across random initializations."""
    return compute_label_stability(load_customer_features(spark, data_dir))


def segment_assign_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customer segments from a saved copy of the standard model, without retraining."""
    model_uri = create_scratch_location(spark, "segments.json")
    STANDARD_MODEL.save(spark, model_uri)
    return SegmentModel.load(spark, model_uri).assign(
        compute_rfm(load_silver(spark, data_dir))
    )


SEGMENT_ASSIGN_STORED_SQL = f"SELECT * FROM {STANDARD_SEGMENTS}"


def segment_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales KPIs by customer segment."""
    silver = materialize(load_silver(spark, data_dir).drop("description", "country"))
    return segment_reports.compute_monthly_segment_metrics(
        silver, load_stored_segments(silver)
    )


SEGMENT_MONTHLY_KPIS_SQL = f"""
SELECT *, revenue / order_count AS aov,
    CASE WHEN sum(revenue) OVER same_month > 0 THEN revenue / sum(revenue) OVER same_month END
        AS revenue_share
FROM (SELECT customer_segment, {MONTH_START} AS month_start, {KPI_AGGREGATES}
    FROM {SILVER_WITH_DATE} JOIN {STANDARD_SEGMENTS} USING (customer_id) GROUP BY ALL)
WINDOW same_month AS (PARTITION BY month_start)
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions after ingesting the feed, with the model held fixed."""
    before, after = map(
        STANDARD_MODEL.assign, load_rfm_before_and_after_feed(spark, data_dir)
    )
    return segment_reports.compute_segment_migration(before, after)


SEGMENT_MIGRATION_SQL = f"""
SELECT *, customers / sum(customers) OVER (PARTITION BY segment_before) AS share FROM (
    SELECT if(b.customer_id IS NULL, 'New', coalesce(b.customer_segment, 'Unscored'))
            AS segment_before,
        coalesce(a.customer_segment, 'Unscored') AS segment_after, count(*) AS customers
    FROM {segments_sql(silver_sql(ALL_LINES))} a
    LEFT JOIN {STANDARD_SEGMENTS} b ON a.customer_id = b.customer_id GROUP BY ALL)
"""


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top 20 products by buyer count, with their reach and lift."""
    sales = load_sales(spark, data_dir)
    segments = load_stored_segments(load_silver(spark, data_dir))
    return segment_reports.find_top_products_by_segment(
        sales, catalog(sales), segments, size=20
    )


SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH purchases AS (
    SELECT DISTINCT customer_segment, customer_id, stock_code
    FROM {SILVER_WITH_STOCK_CODE} JOIN {STANDARD_SEGMENTS} USING (customer_id) WHERE customer_segment IS NOT NULL),
counted AS (
    SELECT DISTINCT customer_segment, stock_code,
        count(*) OVER (PARTITION BY customer_segment, stock_code) AS buyers,
        buyers / count(DISTINCT customer_id) OVER (PARTITION BY customer_segment) AS reach,
        count(*) OVER (PARTITION BY stock_code) / count(DISTINCT customer_id) OVER () AS overall
    FROM purchases)
SELECT customer_segment, (row_number() OVER (
        PARTITION BY customer_segment ORDER BY buyers DESC, stock_code))::INT AS rank,
    stock_code, description, buyers, reach, reach / overall AS lift
FROM counted JOIN {CATALOG} USING (stock_code) QUALIFY rank <= 20
"""


def reporting_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver lines with product names and segments as a fact table for dashboards."""
    silver = materialize(load_silver(spark, data_dir).drop("description"))
    products = load_stored_catalog(spark, data_dir)
    segments = load_stored_segments(silver)
    return export_facts(
        silver, products, segments, create_scratch_location(spark, "facts")
    )


REPORTING_FACT_EXPORT_SQL = f"""
SELECT invoice, stock_code, names.description AS product_name, invoice_date, customer_id,
    customer_segment, country, quantity, quantity * price AS amount,
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month
FROM {SILVER} LEFT JOIN {CATALOG} names USING (stock_code)
LEFT JOIN {STANDARD_SEGMENTS} USING (customer_id)
"""

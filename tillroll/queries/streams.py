"""Streaming jobs that replay the archived export and feed, restarting between input batches."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.increments import IncrementalSilver
from tillroll.plans.upkeep import hourly_table, performance_table, session_table
from tillroll.queries.inputs import (
    load_silver,
    load_stored_catalog,
    load_stored_segments,
)
from tillroll.queries.shared_sql import (
    CATALOG,
    EXPORT_RECORDS,
    FEED_LINES,
    IS_SALE,
    LINE_COLUMNS_SQL,
    STANDARD_SEGMENTS,
    customers_sql,
    performance_sql,
    silver_sql,
)
from tillroll.schema import normalize_column_names
from tillroll.sources import landed
from tillroll.sources.scratch import create_scratch_location
from tillroll.sources.tables import GoldTable
from tillroll.streaming import sales
from tillroll.streaming.audit import keep_arrival_audit
from tillroll.streaming.replay import replay_export, replay_feed

_FEED_SILVER = silver_sql(FEED_LINES)
_IS_LATE = "received_at > invoice_date + INTERVAL 48 HOURS"
_ON_TIME = silver_sql(
    f"(SELECT {LINE_COLUMNS_SQL} FROM invoice_feed WHERE NOT {_IS_LATE})"
)


def _create_incremental_silver(spark: SparkSession) -> IncrementalSilver:
    return IncrementalSilver(spark, create_scratch_location(spark, "silver"))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new export files into bronze with exactly-once semantics across restarts."""
    archive = landed.invoice_csv(spark, data_dir)
    bronze_uri = create_scratch_location(spark, "bronze")
    return normalize_column_names(replay_export(archive, bronze_uri))


STREAM_BRONZE_INGEST_SQL = f"SELECT * FROM {EXPORT_RECORDS}"


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming lines and write them to silver, deduplicating redelivered records."""
    silver = _create_incremental_silver(spark)
    replay_feed(
        landed.invoice_feed(spark, data_dir),
        lambda feed: sales.keep_silver(feed, silver),
    )
    return silver.read()


STREAM_SILVER_CLEAN_SQL = f"SELECT * FROM {_FEED_SILVER}"


def stream_business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold sales table incrementally, correcting past rows for late-arriving data."""
    table = performance_table(
        _create_incremental_silver(spark), create_scratch_location(spark, "performance")
    )
    archive = landed.invoice_feed(spark, data_dir)
    replay_feed(archive, lambda feed: sales.maintain_monthly_table(feed, table))
    return table.read()


STREAM_BUSINESS_PERFORMANCE_SQL = f"SELECT * FROM {performance_sql(_FEED_SILVER)}"


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain every customer's recency, frequency and monetary value as lines arrive."""
    silver = _create_incremental_silver(spark)
    table = GoldTable(spark, create_scratch_location(spark, "customers"))
    archive = landed.invoice_feed(spark, data_dir)
    replay_feed(archive, lambda feed: sales.keep_customers(feed, silver, table))
    return table.read().drop("first_increment", "increment")


STREAM_CUSTOMER_RFM_SQL = f"SELECT * FROM {customers_sql(_FEED_SILVER)}"


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sales by country, quarantining lines that arrive over 48 hours late."""
    table = hourly_table(
        _create_incremental_silver(spark), create_scratch_location(spark, "hourly")
    )
    archive = landed.invoice_feed(spark, data_dir)
    late_uri = create_scratch_location(spark, "late")
    replay_feed(archive, lambda feed: sales.keep_live_tables(feed, [table], late_uri))
    return table.read()


STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', invoice_date) AS hour_start, country, count(*) AS line_count,
    sum(quantity)::BIGINT AS sales_volume, sum(quantity * price) AS revenue
FROM {_ON_TIME} GROUP BY ALL
"""


def stream_buying_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's invoices by inactivity gap, so split orders form one session."""
    table = session_table(
        _create_incremental_silver(spark), create_scratch_location(spark, "sessions")
    )
    archive = landed.invoice_feed(spark, data_dir)
    replay_feed(archive, lambda feed: sales.keep_live_tables(feed, [table]))
    return table.read()


STREAM_BUYING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, invoice_date > INTERVAL 30 MINUTES
        + lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS after_gap
    FROM {_ON_TIME}),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY invoice_date)
        AS session_no FROM marked)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
    count(*) AS line_count, count(DISTINCT invoice) AS order_count, sum(quantity * price) AS revenue
FROM numbered GROUP BY customer_id, session_no
"""


def stream_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed continuously, counting data quality issues by arrival date."""
    table = GoldTable(spark, create_scratch_location(spark, "arrival_audit"))
    replay_feed(
        landed.invoice_feed(spark, data_dir),
        lambda feed: keep_arrival_audit(feed, table),
    )
    return table.read()


STREAM_QUALITY_AUDIT_SQL = f"""
SELECT received_at::DATE AS received_day, count(*) AS row_count,
    count(*) - count(invoice) AS null_invoices, count(*) - count(customer_id) AS null_customers,
    count(*) - count(invoice_date) AS null_dates, count(*) - count(price) AS null_prices,
    count(*) FILTER (quantity < 0) AS negative_quantities,
    count(*) FILTER ({_IS_LATE}) AS late_rows,
    max(epoch_us(received_at) - epoch_us(invoice_date)) // 1000000 AS max_delay_seconds
FROM invoice_feed GROUP BY ALL
"""


def stream_line_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming sales with stored product names and segments, flagging unmatched keys."""
    products = load_stored_catalog(spark, data_dir)
    segments = load_stored_segments(load_silver(spark, data_dir))
    archive = landed.invoice_feed(spark, data_dir)
    uri = create_scratch_location(spark, "enriched")
    replay_feed(archive, lambda feed: sales.enrich_sales(feed, products, segments, uri))
    return spark.read.parquet(uri).select(*sales.ENRICHED_COLUMNS)


STREAM_LINE_ENRICHMENT_SQL = f"""
SELECT feed_id, invoice, sales.stock_code, sales.customer_id, quantity * price AS amount,
    names.stock_code IS NOT NULL AS known_product, names.description AS product_name,
    segments.customer_id IS NOT NULL AS known_customer, customer_segment
FROM (FROM invoice_feed WHERE {IS_SALE}) sales
LEFT JOIN {CATALOG} names ON sales.stock_code = names.stock_code
LEFT JOIN {STANDARD_SEGMENTS} segments ON sales.customer_id = segments.customer_id
"""

"""Audit and profiling queries for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.deliveries import compute_weekly_delays
from tillroll.operators.profiling import (
    profile_columns,
    find_conflicting_invoices,
    compute_volume_alerts,
)
from tillroll.operators.reconciliation import compute_revenue_coverage
from tillroll.operators.rows import find_duplicate_rows
from tillroll.plans.audits import (
    audit_bronze,
    audit_gold,
    audit_lines,
    audit_silver,
    reconcile_layers,
)
from tillroll.plans.gold import build_gold, publish
from tillroll.plans.silver import read_silver
from tillroll.queries.inputs import materialise_silver
from tillroll.queries.shared_sql import (
    CATALOG,
    FEATURES,
    IS_SALE,
    MONTH_START,
    PERFORMANCE,
    SILVER,
)
from tillroll.sources import files, landed
from tillroll.sources.reports import read_report
from tillroll.sources.scratch import create_scratch_folder, create_scratch_location


def _bronze_uri(data_dir: str) -> str:
    return landed.get_table_uri(data_dir, "invoice_lines")


def _run_gold_audit(spark: SparkSession, data_dir: str, report_uri: str) -> DataFrame:
    gold_uri = create_scratch_folder(spark)
    build_gold(spark, materialise_silver(spark, data_dir), gold_uri)
    return audit_gold(spark, gold_uri, report_uri)


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the bronze load: its schema, row count and marker table row count."""
    return audit_bronze(
        spark, _bronze_uri(data_dir), create_scratch_location(spark, "marker")
    )


BRONZE_AUDIT_SQL = """
SELECT column_name, (row_number() OVER ())::INT AS position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM invoice_lines) AS row_count,
    (SELECT least(count(*), 10) FROM invoice_lines) AS marker_rows
FROM (DESCRIBE SELECT * FROM invoice_lines)
"""


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates, null customers and negative quantities in bronze and silver."""
    table_uris = {
        "bronze": _bronze_uri(data_dir),
        "silver": materialise_silver(spark, data_dir),
    }
    return audit_lines(
        spark, table_uris, create_scratch_location(spark, "line_audit.txt")
    )


SILVER_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, metric, value FROM (UNPIVOT (
        SELECT count(*) AS row_count,
            (SELECT count(*) FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) WHERE n > 1)
                AS duplicate_groups,
            count(*) FILTER (customer_id IS NULL) AS null_customers,
            count(*) FILTER (quantity < 0) AS negative_quantities
        FROM {table}) ON COLUMNS(*) INTO NAME metric VALUE value)"""
    for name, table in {"bronze": "invoice_lines", "silver": SILVER}.items()
)


def silver_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver audit as a text report and return one row per report line."""
    report_uri = create_scratch_location(spark, "silver_audit.txt")
    audit_silver(spark, materialise_silver(spark, data_dir), report_uri)
    return read_report(spark, report_uri)


SILVER_AUDIT_REPORT_SQL = f"""
SELECT generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT map(list(metric), list(value)) AS found, [
        'SILVER LAYER AUDIT REPORT', repeat('=', 25), 'Total Rows: ' || found['row_count'],
        'Duplicate Rows: ' || found['duplicate_groups'],
        'Null Rows (Customer ID): ' || found['null_customers'],
        'Negative Quantity Rows: ' || found['negative_quantities']] AS lines
    FROM ({SILVER_AUDIT_SQL}) WHERE table_name = 'silver')
"""


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, duplicates and non-positive order values in the three gold tables."""
    return _run_gold_audit(
        spark, data_dir, create_scratch_location(spark, "gold_audit.txt")
    )


_GOLD_NAMES = ("customer_features", "business_performance", "product_catalog")
_TABLE_FINDINGS = " UNION ALL ".join(
    f"""SELECT {section} AS section, '{name}' AS table_name, * FROM (
        SELECT 1 AS place, 'row_count' AS metric, NULL AS column_name, count(*) AS value FROM {name}
        UNION ALL SELECT 2 + row_number() OVER (), 'null_count', name, value
            FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {name}) ON COLUMNS(*))
        UNION ALL SELECT 50, 'duplicate_surplus', NULL,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) FROM {name})"""
    for section, name in enumerate(_GOLD_NAMES)
)
_GOLD_FINDINGS = f"""(
WITH customer_features AS {FEATURES}, business_performance AS {PERFORMANCE},
product_catalog AS {CATALOG}
{_TABLE_FINDINGS}
UNION ALL SELECT 1, 'business_performance', 51, 'nonpositive_aov', NULL, count(*)
    FROM business_performance WHERE aov <= 0)"""

GOLD_AUDIT_SQL = f"SELECT table_name, metric, column_name, value FROM {_GOLD_FINDINGS}"


def gold_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold audit as a text report and return one row per report line."""
    report_uri = create_scratch_location(spark, "gold_audit.txt")
    _run_gold_audit(spark, data_dir, report_uri)
    return read_report(spark, report_uri)


GOLD_AUDIT_REPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY section, place))::INT AS line_no, line FROM (
    SELECT section, place, CASE metric WHEN 'row_count' THEN 'Row count'
        WHEN 'duplicate_surplus' THEN 'Duplicate rows' WHEN 'nonpositive_aov' THEN 'AOV <= 0 rows'
        ELSE column_name END || ': ' || value AS line
    FROM {_GOLD_FINDINGS}
    UNION ALL VALUES (0, 0, '=== GOLD CUSTOMERS AI ==='), (0, 2, 'Null values:'), (0, 99, ''),
        (1, 0, '=== GOLD BUSINESS PERFORMANCE ==='), (1, 2, 'Null values:'), (1, 99, ''),
        (2, 0, '=== GOLD PRODUCT CATALOG ==='), (2, 2, 'Null values:'))
"""


def duplicate_row_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate bronze lines with their occurrence counts."""
    return find_duplicate_rows(landed.invoice_lines(spark, data_dir))


DUPLICATE_ROW_LISTING_SQL = """
SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING copies > 1
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column for nulls, distinct values, skew, padding and length."""
    return profile_columns(landed.invoice_lines(spark, data_dir))


_TEXT_PROFILE = """coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT AS blank_count,
    coalesce(sum(n) FILTER (v <> trim(v, ' ')), 0)::BIGINT AS padded_count,
    max(length(v))::INT AS max_length"""
BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(max(n) FILTER (v IS NULL), 0) AS null_count,
        count(v) AS distinct_count, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_rows,
        {text_profile}
    FROM (SELECT {name} AS v, count(*) AS n FROM invoice_lines GROUP BY ALL)"""
    for text_profile, names in {
        _TEXT_PROFILE: ("invoice", "stock_code", "description", "country"),
        "NULL, NULL, NULL": ("quantity", "invoice_date", "price", "customer_id"),
    }.items()
    for name in names
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze-to-silver row counts and silver-to-gold units and revenue by month."""
    silver_uri = materialise_silver(spark, data_dir)
    gold_uri = create_scratch_folder(spark)
    publish("business_performance", read_silver(spark, silver_uri), gold_uri)
    return reconcile_layers(
        spark,
        _bronze_uri(data_dir),
        silver_uri,
        files.join_uri(gold_uri, "business_performance"),
        create_scratch_location(spark, "reconciliation.txt"),
    )


LAYER_RECONCILIATION_SQL = f"""
SELECT {MONTH_START} AS month_start, sum(n)::BIGINT AS bronze_rows,
    sum(n - 1)::BIGINT AS duplicate_rows,
    count(*) FILTER (invoice IS NULL OR customer_id IS NULL) AS missing_key_rows,
    count(*) FILTER (invoice IS NOT NULL AND customer_id IS NOT NULL AND coalesce(quantity, 0) <= 0)
        AS bad_quantity_rows,
    count(*) FILTER ({IS_SALE}) AS silver_rows,
    coalesce(sum(quantity) FILTER ({IS_SALE}), 0)::BIGINT AS silver_units,
    silver_units AS gold_units,
    coalesce(sum(quantity * price) FILTER ({IS_SALE}), 0) AS silver_revenue,
    silver_revenue AS gold_revenue
FROM (SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL) GROUP BY month_start
"""


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, countries or dates."""
    return find_conflicting_invoices(landed.invoice_lines(spark, data_dir))


INVOICE_CONFLICTS_SQL = """
SELECT invoice, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT country) AS country_count, count(DISTINCT invoice_date::DATE) AS day_count,
    min(invoice_date) AS first_time, max(invoice_date) AS last_time
FROM invoice_lines WHERE invoice IS NOT NULL GROUP BY invoice
HAVING customer_count > 1 OR country_count > 1 OR day_count > 1
"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with missing bronze data or unusually low or high row counts."""
    return compute_volume_alerts(landed.invoice_lines(spark, data_dir))


DAILY_VOLUME_ALERTS_SQL = """
WITH lines AS (SELECT invoice_date::DATE AS day FROM invoice_lines),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM lines),
counts AS (
    SELECT calendar.day, count(lines.day) AS n FROM calendar LEFT JOIN lines USING (day) GROUP BY 1)
SELECT day, n AS line_count,
    (lag(n, 7) OVER w + lag(n, 14) OVER w + lag(n, 21) OVER w + lag(n, 28) OVER w) / 4 AS baseline,
    CASE WHEN n = 0 THEN 'missing' WHEN n > 2 * baseline THEN 'high'
        WHEN n < baseline / 2 THEN 'low' ELSE 'ok' END AS status
FROM counts WINDOW w AS (ORDER BY day)
"""


def revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly amounts excluded from gold revenue: guest purchases and all returns."""
    return compute_revenue_coverage(landed.invoice_lines(spark, data_dir))


REVENUE_COVERAGE_SQL = f"""
SELECT {MONTH_START} AS month_start,
    round(sum(if({IS_SALE}, amount, 0)), 4) AS reported_revenue,
    round(sum(if(customer_id IS NULL AND quantity > 0, amount, 0)), 4) AS guest_revenue,
    round(sum(if(quantity < 0, -amount, 0)), 4) AS returned_value,
    round(reported_revenue + guest_revenue - returned_value, 4) AS net_takings
FROM (SELECT DISTINCT *, coalesce(quantity * price, 0) AS amount FROM invoice_lines)
WHERE invoice IS NOT NULL GROUP BY month_start
"""


def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feed delay percentiles to validate the lateness threshold of live reports."""
    return compute_weekly_delays(landed.invoice_feed(spark, data_dir))


FEED_DELAY_PERCENTILES_SQL = """
SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS dated_rows,
    avg(delay) AS mean_hours, quantile_cont(delay, 0.5) AS p50_hours,
    quantile_cont(delay, 0.9) AS p90_hours, quantile_cont(delay, 0.99) AS p99_hours
FROM (SELECT *, (epoch_us(received_at) - epoch_us(invoice_date)) // 1000000 / 3600 AS delay
      FROM invoice_feed)
WHERE delay IS NOT NULL GROUP BY week_start
"""

"""Sales metrics by order, calendar period and country."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales
from tillroll.queries.inputs import load_silver
from tillroll.queries.shared_sql import (
    SILVER_WITH_DATE,
    KPI_AGGREGATES,
    MONTH_START,
    SILVER,
    rollup_sql,
)

_COALESCED_TOTALS = (
    "coalesce(revenue, 0) AS revenue, coalesce(sales_volume, 0) AS sales_volume"
)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver invoice lines to one row per invoice."""
    return sales.aggregate_invoices(load_silver(spark, data_dir))


INVOICE_TOTALS_SQL = f"""
SELECT invoice, min(customer_id) AS customer_id, min(invoice_date) AS invoice_date,
    count(*) AS line_count, count(DISTINCT stock_code) AS product_count,
    sum(quantity)::BIGINT AS sales_volume, sum(quantity * price) AS revenue,
    count(*) - count(price) AS unpriced_lines
FROM {SILVER} GROUP BY invoice
"""


def kpi_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales KPIs by day, month, quarter, year and overall, with exact distinct counts."""
    return sales.build_calendar_rollup(load_silver(spark, data_dir))


KPI_CALENDAR_ROLLUP_SQL = f"""
SELECT grain, period_start, all_countries, country, {KPI_AGGREGATES}, revenue / order_count AS aov
FROM {rollup_sql("'day', 'month', 'quarter', 'year', 'all'")} GROUP BY 1, 2, 3, 4
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs by day of week and hour."""
    return sales.compute_hour_of_week_metrics(load_silver(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT * REPLACE ({_COALESCED_TOTALS}), coalesce(revenue, 0) / nullif(order_count, 0) AS aov FROM (
    SELECT (cell // 24 + 1)::INT AS day_of_week, (cell % 24)::INT AS hour, {KPI_AGGREGATES}
    FROM range(168) cells(cell)
    LEFT JOIN {SILVER_WITH_DATE} ON cell = dayofweek(invoice_date) * 24 + hour(invoice_date) GROUP BY cell)
"""


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of each country's monthly revenue."""
    return sales.compute_monthly_growth(load_silver(spark, data_dir))


COUNTRY_MONTHLY_GROWTH_SQL = f"""
WITH lines AS (
    SELECT country, {MONTH_START} AS month_start, quantity * price AS amount FROM {SILVER_WITH_DATE}),
calendar AS (
    SELECT country, unnest((SELECT generate_series(min(month_start), max(month_start),
        INTERVAL 1 MONTH) FROM lines))::DATE, 0 FROM (SELECT DISTINCT country FROM lines)),
months AS (
    SELECT country, month_start, round(sum(amount), 4) AS revenue
    FROM (FROM lines UNION ALL FROM calendar) GROUP BY ALL)
SELECT *,
    sum(revenue) OVER (PARTITION BY country, year(month_start) ORDER BY month_start)
        AS year_to_date,
    revenue / lag(CASE WHEN revenue > 0 THEN revenue END, 1) OVER history AS month_ratio,
    revenue / lag(CASE WHEN revenue > 0 THEN revenue END, 12) OVER history AS year_ratio
FROM months WINDOW history AS (PARTITION BY country ORDER BY month_start)
"""


def rolling_30_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders and active customers over a trailing 30-day window for each day."""
    return sales.compute_trailing_metrics(load_silver(spark, data_dir), days=30)


ROLLING_30_DAY_KPIS_SQL = f"""
WITH lines AS (SELECT *, invoice_date::DATE AS sold FROM {SILVER_WITH_DATE}),
calendar AS (
    SELECT unnest(generate_series(min(sold), max(sold), INTERVAL 1 DAY))::DATE AS day FROM lines)
SELECT * REPLACE ({_COALESCED_TOTALS}) FROM (
    SELECT day, {KPI_AGGREGATES}
    FROM calendar LEFT JOIN lines ON sold BETWEEN day - 29 AND day GROUP BY day)
"""


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles per country, since the mean alone hides the distribution."""
    return sales.compute_order_value_distribution(load_silver(spark, data_dir))


ORDER_VALUE_PERCENTILES_SQL = f"""
SELECT country, count(*) AS order_count, avg(worth) AS mean_value,
    quantile_cont(worth, 0.25) AS p25, quantile_cont(worth, 0.5) AS p50,
    quantile_cont(worth, 0.9) AS p90, quantile_cont(worth, 0.99) AS p99
FROM (SELECT country, sum(quantity * price) AS worth FROM {SILVER} GROUP BY country, invoice)
WHERE worth IS NOT NULL GROUP BY country
"""

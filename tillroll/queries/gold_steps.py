"""Intermediate steps of the gold tables, for tracing a metric back to its invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import average_order_value, line_amount
from tillroll.functions.calendar import calendar_parts
from tillroll.operators.customers import aggregate_purchases
from tillroll.operators.rows import max_subquery, deduplicate_by_key, top_n_per_group
from tillroll.operators.sales import (
    compute_order_metrics,
    aggregate_orders,
    revenue_and_volume,
)
from tillroll.queries.inputs import load_sales, load_silver
from tillroll.queries.shared_sql import CALENDAR_PARTS, CATALOG, KPI_AGGREGATES, SILVER

_NAMES = f"(SELECT DISTINCT stock_code, description FROM {SILVER})"


def latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time of the latest sale, from which recency is measured."""
    return load_sales(spark, data_dir).agg(F.max("invoice_date").alias("latest_sale"))


LATEST_SALE_SQL = f"SELECT max(invoice_date) AS latest_sale FROM {SILVER}"


def last_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase timestamp."""
    return aggregate_purchases(load_sales(spark, data_dir)).select(
        "customer_id", "last_purchase"
    )


LAST_PURCHASES_SQL = f"""
SELECT customer_id, max(invoice_date) AS last_purchase FROM {SILVER} GROUP BY customer_id
"""


def last_and_latest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase timestamp with the overall latest sale timestamp."""
    customers = last_purchases(spark, data_dir)
    return customers.withColumn("latest_sale", max_subquery(customers, "last_purchase"))


LAST_AND_LATEST_PURCHASES_SQL = f"""
SELECT *, max(last_purchase) OVER () AS latest_sale FROM ({LAST_PURCHASES_SQL})
"""


def customer_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar days between each customer's first and last purchase (23:59 to 00:01 is 1)."""
    tenure_days = F.datediff(F.max("invoice_date"), F.min("invoice_date"))
    return (
        load_sales(spark, data_dir)
        .groupBy("customer_id")
        .agg(tenure_days.alias("tenure_days"))
    )


CUSTOMER_TENURES_SQL = f"""
SELECT customer_id, (max(invoice_date)::DATE - min(invoice_date)::DATE)::INT AS tenure_days
FROM {SILVER} GROUP BY customer_id
"""


def customer_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines, non-null dates and non-null prices per customer."""
    columns_by_alias = {
        "lines": "invoice",
        "dated_lines": "invoice_date",
        "priced_lines": "price",
    }
    counts = [
        F.count(column).alias(alias) for alias, column in columns_by_alias.items()
    ]
    return load_silver(spark, data_dir).groupBy("customer_id").agg(*counts)


CUSTOMER_LINE_COUNTS_SQL = f"""
SELECT customer_id, count(invoice) AS lines, count(invoice_date) AS dated_lines,
    count(price) AS priced_lines
FROM {SILVER} GROUP BY customer_id
"""


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount (quantity * price) of each silver invoice line."""
    lines = load_silver(spark, data_dir).select(
        "invoice", "stock_code", "quantity", "price"
    )
    return lines.withColumn("amount", line_amount())


LINE_AMOUNTS_SQL = f"""
SELECT invoice, stock_code, quantity, price, quantity * price AS amount FROM {SILVER}
"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and sales volume by country."""
    return load_silver(spark, data_dir).groupBy("country").agg(*revenue_and_volume())


_COUNTRY_METRICS = f"(SELECT country, {KPI_AGGREGATES} FROM {SILVER} GROUP BY country)"
COUNTRY_REVENUE_SQL = f"SELECT country, revenue, sales_volume FROM {_COUNTRY_METRICS}"


def country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct order and customer counts per country."""
    metrics = compute_order_metrics(
        aggregate_orders(load_sales(spark, data_dir), ["country"]), ["country"]
    )
    return metrics.select("country", "order_count", "customer_count")


COUNTRY_REACH_SQL = (
    f"SELECT country, order_count, customer_count FROM {_COUNTRY_METRICS}"
)


def country_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per country."""
    metrics = compute_order_metrics(
        aggregate_orders(load_silver(spark, data_dir), ["country"]), ["country"]
    )
    return metrics.select(
        "country", "revenue", "order_count", average_order_value().alias("aov")
    )


COUNTRY_ORDER_VALUES_SQL = f"""
SELECT country, revenue, order_count, revenue / order_count AS aov FROM {_COUNTRY_METRICS}
"""


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sale timestamps with their date parts."""
    return (
        load_sales(spark, data_dir)
        .select("invoice_date")
        .distinct()
        .withColumns(calendar_parts())
    )


SALES_CALENDAR_SQL = f"SELECT DISTINCT invoice_date, {CALENDAR_PARTS} FROM {SILVER}"


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and sales volume by day of week (1 = Sunday, 7 = Saturday)."""
    lines = load_silver(spark, data_dir).withColumns(calendar_parts())
    return lines.groupBy("day_of_week").agg(*revenue_and_volume())


WEEKDAY_REVENUE_SQL = f"""
SELECT (dayofweek(invoice_date) + 1)::INT AS day_of_week, sum(quantity * price) AS revenue,
    sum(quantity)::BIGINT AS sales_volume
FROM {SILVER} GROUP BY ALL
"""


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stock code and description pairs in the sales data."""
    return load_sales(spark, data_dir).select("stock_code", "description").distinct()


PRODUCT_NAMES_SQL = f"SELECT * FROM {_NAMES}"


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name with its length in Unicode code points."""
    return product_names(spark, data_dir).withColumn(
        "name_length", F.length("description")
    )


NAME_LENGTHS_SQL = f"SELECT *, length(description)::INT AS name_length FROM {_NAMES}"


def names_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort product names by stock code, then by descending length."""
    return name_lengths(spark, data_dir).orderBy(
        "stock_code", F.desc("name_length"), "description"
    )


NAMES_BY_PREFERENCE_SQL = f"""
{NAME_LENGTHS_SQL} ORDER BY stock_code NULLS FIRST, name_length DESC NULLS LAST, description
"""


def longest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's longest name and its length, to help spot notes pasted into names."""
    order_by = [F.desc("name_length"), "description"]
    return top_n_per_group(
        name_lengths(spark, data_dir), ["stock_code"], order_by, 1
    ).drop("rank")


LONGEST_NAMES_SQL = f"SELECT *, length(description)::INT AS name_length FROM {CATALOG}"


def one_name_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate product names by stock code and count each code's distinct names."""
    return deduplicate_by_key(
        product_names(spark, data_dir), ["stock_code"], "name_count"
    )


ONE_NAME_PER_PRODUCT_SQL = f"""
SELECT stock_code, max(description) AS description, count(*) AS name_count
FROM {_NAMES} GROUP BY stock_code
"""

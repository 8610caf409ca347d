"""Product names, prices, rankings, market basket analysis and returns."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, products, returns
from tillroll.plans.gold import export_names
from tillroll.queries.inputs import load_sales, load_silver
from tillroll.queries.shared_sql import (
    CATALOG,
    SILVER_WITH_STOCK_CODE,
    MONTH_START,
    SILVER,
    validity_periods_sql,
)
from tillroll.sources import landed
from tillroll.sources.scratch import create_scratch_location

_BASKET_ITEMS = f"(SELECT DISTINCT invoice, stock_code FROM {SILVER_WITH_STOCK_CODE})"
_CUSTOMER_LINES = """(SELECT DISTINCT * FROM invoice_lines
    WHERE invoice IS NOT NULL AND customer_id IS NOT NULL AND quantity <> 0)"""


def product_names_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all descriptions for each stock code, globally sorted, for catalog validation."""
    return export_names(
        load_silver(spark, data_dir), create_scratch_location(spark, "names")
    )


PRODUCT_NAMES_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY stock_code NULLS FIRST, length(description) DESC NULLS LAST,
        description) AS position,
    stock_code, description, length(description)::INT AS description_length, count(*) AS line_count
FROM {SILVER} GROUP BY stock_code, description
"""


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per country and month, with their catalog names."""
    catalog = products.catalog(load_sales(spark, data_dir))
    return products.find_best_sellers(load_silver(spark, data_dir), catalog, size=10)


TOP_PRODUCTS_BY_COUNTRY_MONTH_SQL = f"""
SELECT country, month_start, (row_number() OVER (
        PARTITION BY country, month_start ORDER BY revenue DESC, stock_code))::INT AS rank,
    stock_code, description, revenue, sales_volume
FROM (SELECT country, {MONTH_START} AS month_start, stock_code,
        round(coalesce(sum(quantity * price), 0), 4) AS revenue,
        sum(quantity)::BIGINT AS sales_volume
    FROM {SILVER_WITH_STOCK_CODE} WHERE invoice_date IS NOT NULL GROUP BY ALL)
JOIN {CATALOG} USING (stock_code) QUALIFY rank <= 10
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return products.assign_abc_classes(load_silver(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
SELECT stock_code, earned::DOUBLE AS revenue, row_number() OVER best AS rank,
    sum(earned) OVER best / sum(earned) OVER () AS cumulative_share,
    CASE WHEN sum(earned) OVER best - earned < 0.8 * sum(earned) OVER () THEN 'A'
        WHEN sum(earned) OVER best - earned < 0.95 * sum(earned) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (SELECT stock_code, sum(quantity * price)::DECIMAL(28, 4) AS earned FROM {SILVER_WITH_STOCK_CODE} GROUP BY ALL)
WHERE earned > 0 WINDOW best AS (ORDER BY earned DESC, stock_code)
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each product's prevailing price as validity periods."""
    return products.build_price_history(load_silver(spark, data_dir))


_PRICED_LINES = (
    f"(FROM {SILVER_WITH_STOCK_CODE} WHERE invoice_date IS NOT NULL AND price > 0)"
)
PRODUCT_PRICE_HISTORY_SQL = validity_periods_sql(
    _PRICED_LINES, "stock_code", "price", "selling_days"
)


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each product's median, since cleaning does not validate prices."""
    return products.find_price_outliers(load_silver(spark, data_dir))


PRICE_OUTLIER_LINES_SQL = f"""
SELECT invoice, stock_code, customer_id, invoice_date, quantity, price, usual_price,
    if(price > usual_price, 'high', 'low') AS direction
FROM {SILVER_WITH_STOCK_CODE} JOIN (
    SELECT stock_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM {SILVER_WITH_STOCK_CODE} WHERE price > 0 GROUP BY stock_code) USING (stock_code)
WHERE price > 0 AND (price > 10 * usual_price OR price * 10 < usual_price)
"""


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes connected by shared descriptions to identify duplicate catalog entries."""
    return products.find_alias_groups(load_sales(spark, data_dir))


PRODUCT_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT stock_code, nullif(trim(regexp_replace(translate(description,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        ' +', ' ', 'g'), ' '), '') AS name
    FROM {SILVER_WITH_STOCK_CODE}),
reach(stock_code, other) AS (
    SELECT stock_code, stock_code FROM names
    UNION SELECT reach.stock_code, b.stock_code
    FROM reach JOIN names a ON a.stock_code = reach.other JOIN names b ON b.name = a.name)
SELECT stock_code, min(other) AS group_code, count(DISTINCT other) AS group_size
FROM reach GROUP BY stock_code
"""


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are ordered together, with confidence and lift."""
    return baskets.compute_pair_affinity(load_sales(spark, data_dir))


PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS orders FROM {_BASKET_ITEMS})
SELECT *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT invoice) FROM items) / (orders_a * orders_b) AS lift
FROM (SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY ALL)
WHERE pair_orders >= 5
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets across orders as candidates for product bundles."""
    return baskets.find_frequent_itemsets(load_sales(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT invoice) OVER () AS baskets FROM {_BASKET_ITEMS}
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= greatest(10, baskets / 200)),
found(stock_codes, invoice, baskets) AS (
    SELECT [stock_code], invoice, baskets FROM items
    UNION ALL SELECT list_append(stock_codes, stock_code), items.invoice, items.baskets
    FROM found JOIN items ON items.invoice = found.invoice AND stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code)
        >= greatest(10, items.baskets / 200))
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS order_count,
    count(*) / baskets AS support
FROM found GROUP BY stock_codes, baskets
"""


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of returns per product from raw lines, since cleaning drops returns."""
    return returns.net_revenue(landed.invoice_lines(spark, data_dir))


NET_REVENUE_AFTER_RETURNS_SQL = f"""
SELECT stock_code, sum(greatest(quantity, 0))::BIGINT AS units_sold,
    (-sum(least(quantity, 0)))::BIGINT AS units_returned,
    round(sum(greatest(quantity, 0) * coalesce(price, 0)), 4) AS gross_revenue,
    round(-sum(least(quantity, 0) * coalesce(price, 0)), 4) AS returned_value,
    round(gross_revenue - returned_value, 4) AS net_revenue,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM {_CUSTOMER_LINES} GROUP BY stock_code
"""


def return_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return time."""
    return returns.match_returns(landed.invoice_lines(spark, data_dir))


RETURN_SALE_MATCHING_SQL = f"""
WITH lines AS (FROM {_CUSTOMER_LINES} WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL)
SELECT r.invoice, r.customer_id, r.stock_code, r.invoice_date, r.quantity, sale_invoice, sale_date,
    (r.invoice_date::DATE - sale_date::DATE)::INT AS days_to_return
FROM (FROM lines WHERE quantity < 0) r ASOF LEFT JOIN (
    SELECT customer_id, stock_code, invoice_date AS sale_date, max(invoice) AS sale_invoice
    FROM lines WHERE quantity > 0 GROUP BY ALL) s
ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.invoice_date >= s.sale_date
"""

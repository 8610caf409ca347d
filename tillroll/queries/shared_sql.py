"""SQL fragments shared across queries."""

from tillroll.operators.customers import MEASURES
from tillroll.schema import LINE_COLUMNS

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
IS_SALE = "invoice IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0"
FEED_LINES = f"(SELECT {LINE_COLUMNS_SQL} FROM invoice_feed)"
ALL_LINES = f"(SELECT {LINE_COLUMNS_SQL} FROM invoice_lines UNION ALL {FEED_LINES})"
MONTH_START = "date_trunc('month', invoice_date)::DATE"
KPI_AGGREGATES = """sum(quantity * price) AS revenue, sum(quantity)::BIGINT AS sales_volume,
    count(DISTINCT invoice) AS order_count, count(DISTINCT customer_id) AS customer_count"""
CALENDAR_PARTS = """year(invoice_date)::INT AS year, quarter(invoice_date)::INT AS quarter,
    month(invoice_date)::INT AS month, (dayofweek(invoice_date) + 1)::INT AS day_of_week"""


def silver_sql(lines: str) -> str:
    """Build SQL that deduplicates invoice lines, keeps valid sales and trims descriptions."""
    return f"""(SELECT * REPLACE (trim(description, ' ') AS description)
        FROM (SELECT DISTINCT * FROM {lines}) WHERE {IS_SALE})"""


def customers_sql(silver: str) -> str:
    """Build SQL for each customer's last purchase timestamp and RFM metrics."""
    return f"""(SELECT customer_id, max(invoice_date) AS last_purchase,
        (max(max(invoice_date)::DATE) OVER () - max(invoice_date)::DATE)::INT AS recency,
        count(*) AS frequency, sum(quantity * price) AS monetary
        FROM {silver} GROUP BY customer_id)"""


def scaled_sql(customers: str, training_data: str) -> str:
    """Build SQL that adds RFM z-scores using the statistics of ``training_data``."""
    z_scores = ", ".join(
        f"""CASE WHEN {name} IS NOT NULL THEN coalesce(({name} - (SELECT avg({name}) FROM fit))
            / nullif((SELECT stddev_samp({name}) FROM fit), 0), 0) END AS {name}_scaled"""
        for name in MEASURES
    )
    return f"""(WITH fit AS {training_data}
        SELECT customer_id, recency, frequency, monetary, {z_scores} FROM {customers})"""


def segments_sql(silver: str) -> str:
    """Build SQL for each customer's RFM metrics and nearest centroid in the standard model."""
    return f"""(
    SELECT * EXCLUDE (last_purchase, distances),
        (list_position(distances, list_min(distances)) - 1)::INT AS cluster,
        list_min(distances) AS distance,
        ['VIP', 'Loyal', 'Potential', 'At Risk'][cluster + 1] AS customer_segment
    FROM (SELECT *, CASE WHEN recency + monetary IS NOT NULL THEN
        [sqrt(((recency - 200) / 200 - c[1]) ** 2 + ((frequency - 60) / 100 - c[2]) ** 2
              + ((monetary - 2000) / 4000 - c[3]) ** 2)
         FOR c IN [[-0.9, 3.1, 3.3], [-0.7, 0.8, 0.7], [-0.5, -0.2, -0.23], [1.3, -0.3, -0.31]]]
        END AS distances FROM {customers_sql(silver)}))"""


def performance_sql(silver: str) -> str:
    """Build SQL for the gold sales table."""
    return f"""(SELECT invoice_date, country, {KPI_AGGREGATES}, {CALENDAR_PARTS},
        revenue / order_count AS aov FROM {silver} GROUP BY invoice_date, country)"""


def catalog_sql(silver: str) -> str:
    """Build SQL for the product catalog, keeping the longest description per stock code."""
    return f"""(SELECT stock_code, description FROM {silver} QUALIFY row_number() OVER (
        PARTITION BY stock_code ORDER BY length(description) DESC NULLS LAST, description) = 1)"""


def parse_integer_sql(expr: str, integer_type: str = "INT") -> str:
    """Build SQL that parses a string as an integer, or returns null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+')
        THEN try_cast({expr} AS {integer_type}) END"""


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string as a double, or returns null if it is invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_quantity_sql(expr: str) -> str:
    """Build SQL that parses a numeric string as an integer, truncating toward zero."""
    return f"try_cast(trunc({parse_number_sql(expr)}) AS INT)"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a timestamp, accepting only strings that round-trip exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def split_fields_sql(archive: str) -> str:
    """Build SQL that splits archived CSV lines into a list ``f`` (null for malformed quoting)."""
    pattern = '("(?:[^"]|"")*"|[^",]*)'
    return f"""(SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({pattern},)+') THEN
        [nullif(CASE WHEN v[1] = '"' THEN replace(v[2:-2], '""', '"') ELSE v END, '')
         FOR v IN regexp_extract_all(raw_line || ',', '{pattern},', 1)] END AS f FROM {archive})"""


def validity_periods_sql(
    lines: str, key: str, column: str, day_count_alias: str
) -> str:
    """Build SQL for the validity periods of each key's daily mode of ``column``."""
    return f"""
    WITH usual AS (
        SELECT {key}, invoice_date::DATE AS day, {column} FROM {lines} GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY {key}, day ORDER BY count(*) DESC, {column}) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY day)
            - row_number() OVER (PARTITION BY {key}, {column} ORDER BY day) AS run FROM usual)
    SELECT {key}, min(day) AS valid_from,
        lead(min(day)) OVER (PARTITION BY {key} ORDER BY min(day)) AS valid_to,
        {column}, count(*) AS {day_count_alias}
    FROM runs GROUP BY {key}, {column}, run"""


def rollup_sql(grains: str) -> str:
    """Build SQL that explodes dated silver lines by time grain and per-country/global level."""
    return f"""(SELECT * EXCLUDE (country), CASE WHEN NOT all_countries THEN country END AS country,
        date_trunc(nullif(grain, 'all'), invoice_date)::DATE AS period_start
        FROM (SELECT *, unnest([false, true]) AS all_countries
              FROM (SELECT *, unnest([{grains}]) AS grain FROM {SILVER_WITH_DATE})))"""


SILVER = silver_sql("invoice_lines")
SILVER_WITH_DATE = f"(SELECT * FROM {SILVER} WHERE invoice_date IS NOT NULL)"
SILVER_WITH_STOCK_CODE = f"(SELECT * FROM {SILVER} WHERE stock_code IS NOT NULL)"
RFM = f"(SELECT * EXCLUDE (last_purchase) FROM {customers_sql(SILVER)})"
FEATURES = scaled_sql(RFM, RFM)
PERFORMANCE = performance_sql(SILVER)
CATALOG = catalog_sql(SILVER)
STANDARD_SEGMENTS = segments_sql(SILVER)

EXPORT_RECORDS = f"""(
SELECT file_name, f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
    {parse_integer_sql("f[4]")} AS quantity, {parse_timestamp_sql("f[5]")} AS invoice_date,
    if(f[6] = 'NaN', 'NaN'::DOUBLE, {parse_number_sql("f[6]")}) AS price,
    if(f[7] = 'NaN', 'NaN'::DOUBLE, {parse_number_sql("f[7]")}) AS customer_id, f[8] AS country
FROM {split_fields_sql("invoice_csv")} WHERE line_no <> 1 AND trim(raw_line, ' ') <> '')"""

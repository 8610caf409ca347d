"""Customer RFM metrics, feature scaling and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.scaling import Scaling, compute_feature_statistics
from tillroll.operators import customers, retention
from tillroll.queries.inputs import (
    load_rfm_before_and_after_feed,
    load_sales,
    load_silver,
)
from tillroll.queries.shared_sql import (
    ALL_LINES,
    SILVER_WITH_DATE,
    MONTH_START,
    RFM,
    customers_sql,
    validity_periods_sql,
    scaled_sql,
    silver_sql,
)
from tillroll.sources.scratch import create_scratch_location
from tillroll.sources.tables import replace_table

# Monthly purchase totals per customer, from their first purchase month through the last month in
# the table, including months with no purchases.
_CUSTOMER_MONTHS = f"""(
WITH bought AS (
    SELECT customer_id, {MONTH_START} AS month_start, max(invoice_date)::DATE AS last_day,
        count(*) AS lines, sum(quantity * price) AS amount FROM {SILVER_WITH_DATE} GROUP BY ALL),
calendar AS (
    SELECT customer_id, cohort_month, unnest(generate_series(
        cohort_month, (SELECT max(month_start) FROM bought), INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT customer_id, min(month_start) AS cohort_month FROM bought GROUP BY ALL))
SELECT * FROM calendar LEFT JOIN bought USING (customer_id, month_start))"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return customers.compute_rfm(load_silver(spark, data_dir))


CUSTOMER_RFM_SQL = f"SELECT * FROM {RFM}"


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the means and standard deviations used to standardise RFM features."""
    statistics = compute_feature_statistics(customer_rfm(spark, data_dir))
    return replace_table(statistics, create_scratch_location(spark, "scaler"))


SCALER_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count({name}) AS customers, avg({name}) AS mean,
        stddev_samp({name}) AS std_dev FROM {RFM}""" for name in customers.MEASURES
)


def scaler_apply_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale post-feed RFM features with pre-feed statistics so that scores stay comparable."""
    rfm_before, rfm_after = load_rfm_before_and_after_feed(spark, data_dir)
    statistics = replace_table(
        compute_feature_statistics(rfm_before), create_scratch_location(spark, "scaler")
    )
    return Scaling.from_statistics(statistics).apply(rfm_after)


SCALER_APPLY_STORED_SQL = (
    f"SELECT * FROM {scaled_sql(customers_sql(silver_sql(ALL_LINES)), RFM)}"
)


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a rank-based quintile score (1 to 5) for each RFM metric."""
    return customers.with_quintile_scores(customer_rfm(spark, data_dir))


_QUINTILES = ", ".join(
    f"""CASE WHEN {name} IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY {name} {direction} NULLS LAST)
        - 1) // count({name}) OVER () END::INT AS {name[0]}_score"""
    for name, direction in {
        "recency": "DESC",
        "frequency": "ASC",
        "monetary": "ASC",
    }.items()
)
RFM_QUINTILE_SCORES_SQL = f"""
SELECT *, {_QUINTILES} FROM (SELECT * REPLACE (round(monetary, 4) AS monetary) FROM {RFM})
"""


def rfm_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time RFM snapshots for each customer at every month end."""
    return customers.build_month_end_snapshots(load_silver(spark, data_dir))


RFM_MONTH_END_SNAPSHOTS_SQL = f"""
SELECT customer_id, last_day(month_start) AS month_end,
    (month_end - max(last_day) OVER so_far)::INT AS recency,
    (sum(lines) OVER so_far)::BIGINT AS frequency, sum(amount) OVER so_far AS monetary
FROM {_CUSTOMER_MONTHS} WINDOW so_far AS (PARTITION BY customer_id ORDER BY month_start)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return retention.compute_cohort_retention(load_silver(spark, data_dir))


COHORT_RETENTION_SQL = f"""
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
    count(*) AS cohort_size, count(lines) AS active_customers, count(lines) / count(*) AS retention,
    coalesce(sum(amount), 0) AS revenue
FROM {_CUSTOMER_MONTHS} GROUP BY ALL
"""


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month."""
    return retention.compute_customer_flow(load_silver(spark, data_dir))


MONTHLY_CUSTOMER_FLOW_SQL = f"""
SELECT month_start, count(*) FILTER (was_active IS NULL) AS new_customers,
    count(*) FILTER (active AND was_active) AS retained_customers,
    count(*) FILTER (active AND NOT was_active) AS won_back_customers,
    count(*) FILTER (was_active AND NOT active) AS lapsed_customers,
    coalesce(sum(amount) FILTER (was_active IS NULL), 0) AS new_revenue,
    coalesce(sum(amount) FILTER (was_active IS NOT NULL), 0) AS returning_revenue
FROM (SELECT *, lines IS NOT NULL AS active,
    lag(lines IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY month_start) AS was_active
    FROM {_CUSTOMER_MONTHS})
GROUP BY month_start
"""


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days between purchases and flag customers whose recency exceeds their longest gap."""
    return retention.compute_repurchase_gaps(load_sales(spark, data_dir))


REPURCHASE_GAPS_SQL = f"""
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
    max(gap)::INT AS max_gap, (max(max(day)) OVER () - max(day))::INT AS recency,
    recency > max_gap AS overdue
FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM {SILVER_WITH_DATE}))
GROUP BY customer_id
"""


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's country history as validity periods, since customers can relocate."""
    return customers.build_country_history(load_silver(spark, data_dir))


_LOCATED = f"(FROM {SILVER_WITH_DATE} WHERE country IS NOT NULL)"
CUSTOMER_COUNTRY_HISTORY_SQL = validity_periods_sql(
    _LOCATED, "customer_id", "country", "purchase_days"
)


def rfm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure RFM distribution drift caused by the feed, to help decide when to retrain models."""
    return customers.compute_quintile_drift(
        *load_rfm_before_and_after_feed(spark, data_dir)
    )


_SCORING_MEASURES = """unnest(['recency', 'frequency', 'monetary']) AS feature,
    unnest([-recency, frequency, round(monetary, 4)]) AS merit"""
RFM_DRIFT_SQL = f"""
WITH earlier AS (
    SELECT {_SCORING_MEASURES}, unnest([r_score, f_score, m_score]) AS score
    FROM ({RFM_QUINTILE_SCORES_SQL})),
later AS (
    SELECT *, (SELECT coalesce(max(score), 1) FROM earlier
               WHERE earlier.feature = own.feature AND earlier.merit <= own.merit) AS score
    FROM (SELECT {_SCORING_MEASURES} FROM {customers_sql(silver_sql(ALL_LINES))}) own),
counts AS (
    SELECT feature, score, sum(1 - is_later) AS was, sum(is_later) AS now
    FROM (SELECT *, 0 AS is_later FROM earlier UNION ALL SELECT *, 1 FROM later)
    WHERE merit IS NOT NULL GROUP BY ALL)
SELECT feature, score, was / nullif(sum(was) OVER (PARTITION BY feature), 0) AS share_before,
    now / sum(now) OVER (PARTITION BY feature) AS share_after,
    (share_after - share_before) * ln(nullif(share_after, 0) / nullif(share_before, 0)) AS drift
FROM counts
"""

"""Feed monitoring: data quality checks per delivery and arrival latency metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.calendar import day_of
from tillroll.operators.quantiles import summarise_distribution
from tillroll.operators.rows import count_copies
from tillroll.schema import LINE_COLUMNS

ALLOWED_DELAY = timedelta(hours=48)


def _arrival_delay() -> Column:
    return F.col("received_at") - F.col("invoice_date")


def is_late(max_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether a row arrived more than ``max_delay`` after its invoice date; null if undated.

    Unlike a watermark, this uses only the row's own two timestamps, so replays are deterministic.
    """
    return _arrival_delay() > F.make_dt_interval(secs=F.lit(max_delay.total_seconds()))


def delivery_verdicts(
    feed: DataFrame, max_duplicate_percent: int = 25, max_incomplete_percent: int = 10
) -> DataFrame:
    """Count duplicate and incomplete rows per delivery, and flag whether it ``passed`` both checks."""
    copies = F.col("copies")
    row_count = F.col("row_count")
    is_incomplete = (
        F.isnull("invoice")
        | F.isnull("quantity")
        | F.isnull("invoice_date")
        | F.isnull("price")
    )
    duplicate_rate_ok = (
        F.col("duplicate_surplus") * 100 <= row_count * max_duplicate_percent
    )
    incomplete_rate_ok = (
        F.col("incomplete_rows") * 100 <= row_count * max_incomplete_percent
    )
    return (
        count_copies(feed.select(*LINE_COLUMNS, "delivery_id"))
        .groupBy("delivery_id")
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(copies - 1).alias("duplicate_surplus"),
            sum_or_zero(F.when(is_incomplete, copies)).alias("incomplete_rows"),
        )
        .withColumn("passed", duplicate_rate_ok & incomplete_rate_ok)
    )


def compute_weekly_delays(feed: DataFrame) -> DataFrame:
    """Compute exact percentiles of invoice-to-arrival hours per arrival week, starting on Monday."""
    week_start = F.trunc(day_of("received_at"), "week").alias("week_start")
    delays = feed.select(
        week_start, (_arrival_delay().cast("bigint") / 3600).alias("hours")
    )
    percentiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    delay_stats = summarise_distribution(delays, ["week_start"], "hours", percentiles)
    return delay_stats.withColumnsRenamed({"count": "dated_rows", "mean": "mean_hours"})


def count_defects_by_arrival_day(feed: DataFrame) -> DataFrame:
    """Count defects per arrival day. In a streaming query, the state is one row per calendar day."""
    return feed.groupBy(day_of("received_at").alias("received_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("invoice")).alias("null_invoices"),
        F.count_if(F.isnull("customer_id")).alias("null_customers"),
        F.count_if(F.isnull("invoice_date")).alias("null_dates"),
        F.count_if(F.isnull("price")).alias("null_prices"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
        F.count_if(is_late()).alias("late_rows"),
        F.max(_arrival_delay()).cast("bigint").alias("max_delay_seconds"),
    )

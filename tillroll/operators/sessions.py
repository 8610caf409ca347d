"""Sessionization: group a customer's closely spaced invoices into one buying session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_amount
from tillroll.functions.calendar import epoch_minutes
from tillroll.operators.cleaning import filter_dated_lines

SESSION_GAP_MINUTES = 30


def buying_sessions(
    silver: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per customer session; a gap longer than ``gap_minutes`` starts a new one.

    ``session_window`` would sort all of a customer's lines in one task. Lines in the same time
    bucket of width ``gap_minutes`` always share a session, so they are pre-aggregated and only
    buckets are sorted. An invoice that spans buckets counts once per session, in its first bucket.
    """
    bucket = F.col("slot")
    start = F.col("session_start")
    end = F.col("session_end")
    session_aggs = [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.sum("line_count").alias("line_count"),
    ]
    revenue = F.sum("revenue").alias("revenue")
    orders = (
        filter_dated_lines(silver)
        .groupBy(
            "customer_id",
            "invoice",
            F.floor(epoch_minutes() / gap_minutes).alias("slot"),
        )
        .agg(
            F.min("invoice_date").alias("session_start"),
            F.max("invoice_date").alias("session_end"),
            F.count("*").alias("line_count"),
            F.sum(line_amount()).alias("revenue"),
        )
    )
    invoice_window = Window.partitionBy("customer_id", "invoice").orderBy(bucket)
    buckets = (
        orders.withColumn("seen_in_slot", F.lag(bucket).over(invoice_window))
        .groupBy("customer_id", "slot", "seen_in_slot")
        .agg(*session_aggs, F.count("*").alias("orders"), revenue)
    )

    customer_window = Window.partitionBy("customer_id").orderBy(bucket)
    previous_end = F.max(end).over(
        customer_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    current_start = F.min(start).over(customer_window.rangeBetween(0, 0))
    is_same_session = current_start - previous_end <= F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    is_new = F.col("seen_in_slot").isNull() | (
        F.col("seen_in_slot") < F.col("first_slot")
    )
    return (
        buckets.withColumn("opens", ~is_same_session.eqNullSafe(True))
        .withColumn(
            "first_slot", F.max(F.when(F.col("opens"), bucket)).over(customer_window)
        )
        .groupBy("customer_id", "first_slot")
        .agg(
            *session_aggs,
            F.sum(F.when(is_new, F.col("orders"))).alias("order_count"),
            revenue
        )
        .drop("first_slot")
    )

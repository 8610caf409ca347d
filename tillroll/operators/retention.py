"""Customer retention and repeat purchase metrics.

Lines are first aggregated to one row per customer and month or day, so window partition sizes are
bounded by the date range, however skewed the data is by customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.calendar import day_of, month_diff
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.customers import aggregate_monthly_purchases, with_recency
from tillroll.operators.periods import fill_missing_periods
from tillroll.sources.scratch import materialize


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, including inactive months."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    activity = materialize(
        aggregate_monthly_purchases(silver)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("active_customers"), F.sum("monetary").alias("revenue"))
    )
    months = fill_missing_periods(activity, "month_start", "month", ["cohort_month"])
    # The whole cohort is active in its first month, so the maximum active count is its size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return months.filter(F.col("month_start") >= F.col("cohort_month")).select(
        "cohort_month",
        month_diff(F.col("cohort_month"), F.col("month_start")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_customer_flow(silver: DataFrame) -> DataFrame:
    """Compute monthly counts of new, retained, won-back and lapsed customers, and revenue."""
    month = F.col("month_start")
    monetary = F.col("monetary")
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    activity = aggregate_monthly_purchases(silver).withColumns(
        {
            "months_away": month_diff(F.lag(month).over(customer_window), month),
            "stays": month_diff(month, F.lead(month).over(customer_window)).eqNullSafe(
                1
            ),
        }
    )
    is_new = F.col("months_away").isNull()
    monthly = materialize(
        activity.groupBy("month_start").agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(F.col("months_away") == 1).alias("retained_customers"),
            F.count_if(F.col("months_away") > 1).alias("won_back_customers"),
            F.count_if(~F.col("stays")).alias("leaving"),
            sum_or_zero(F.when(is_new, monetary)).alias("new_revenue"),
            sum_or_zero(F.when(~is_new, monetary)).alias("returning_revenue"),
        )
    )
    lapsed = monthly.filter(month < monthly.agg(F.max(month)).scalar()).select(
        F.add_months(month, 1).alias("month_start"),
        F.col("leaving").alias("lapsed_customers"),
    )
    customer_flow = monthly.drop("leaving").unionByName(
        lapsed, allowMissingColumns=True
    )
    return fill_missing_periods(customer_flow, "month_start", "month").select(
        "month_start",
        "new_customers",
        "retained_customers",
        "won_back_customers",
        "lapsed_customers",
        "new_revenue",
        "returning_revenue",
    )


def compute_repurchase_gaps(sales: DataFrame) -> DataFrame:
    """Summarise gaps between purchase days and flag customers whose recency exceeds their max."""
    days = (
        filter_dated_lines(sales)
        .select("customer_id", day_of().alias("day"))
        .distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap_stats = (
        days.withColumn("gap", F.datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("day").alias("last_purchase"),
        )
    )
    is_overdue = F.col("recency") > F.col("max_gap")
    return (
        with_recency(gap_stats).withColumn("overdue", is_overdue).drop("last_purchase")
    )

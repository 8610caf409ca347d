"""Sales metrics: revenue, units, and exact distinct counts of orders and customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import (
    average_order_value,
    line_amount,
    safe_ratio,
    round_money,
)
from tillroll.functions.calendar import (
    GRAINS,
    calendar_parts,
    dates_between,
    day_of,
    truncate_to_hour,
    truncate_to_month,
    period_start,
)
from tillroll.functions.columns import explode_records
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.periods import fill_missing_periods
from tillroll.operators.quantiles import summarise_distribution
from tillroll.sources.scratch import materialize

DISTINCT_COUNTS = ("order_count", "customer_count")
SALES_METRICS = ("revenue", "sales_volume", *DISTINCT_COUNTS)
ROLLUP_KEYS = ("grain", "period_start", "all_countries", "country")
ORDER_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def revenue_and_volume() -> list[Column]:
    """Return aggregates for ``revenue`` (null if no line has a price) and ``sales_volume``."""
    return [
        F.sum(line_amount()).alias("revenue"),
        F.sum("quantity").alias("sales_volume"),
    ]


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def aggregate_orders(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate lines to one row per key, invoice and customer.

    Two distinct counts make Spark shuffle three copies of the input. Pre-aggregating lines to
    orders divides that volume by the average number of lines per invoice.
    """
    return lines.groupBy(*keys, "invoice", "customer_id").agg(*revenue_and_volume())


def compute_order_metrics(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``SALES_METRICS`` per key from the output of ``aggregate_orders``."""
    return orders.groupBy(*keys).agg(
        *_sums("revenue", "sales_volume"),
        F.count_distinct("invoice").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def performance(silver: DataFrame) -> DataFrame:
    """Build the gold sales table: metrics per invoice time and country, with date parts and AOV.

    Few orders share a key, so ``compute_order_metrics`` would shuffle each up to seven times.
    Instead, separate narrow scans deduplicate invoices and customers, which are counted together.
    """
    keys = ["invoice_date", "country"]
    invoices = silver.groupBy(*keys, "invoice").agg(*revenue_and_volume())
    customers = silver.select(*keys, "customer_id").distinct()
    combined = invoices.unionByName(customers, allowMissingColumns=True)
    metrics = combined.groupBy(*keys).agg(
        *_sums("revenue", "sales_volume"),
        F.count("invoice").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
    )
    return metrics.withColumns({**calendar_parts(), "aov": average_order_value()})


def hourly_totals(silver: DataFrame) -> DataFrame:
    """Compute line count, units and revenue per hour and country."""
    revenue, volume = revenue_and_volume()
    by_hour = filter_dated_lines(silver).groupBy(
        truncate_to_hour().alias("hour_start"), "country"
    )
    return by_hour.agg(F.count("*").alias("line_count"), volume, revenue)


def aggregate_invoices(silver: DataFrame) -> DataFrame:
    """Return one row per invoice, using the minimum customer ID and timestamp of its lines."""
    invoice_products = silver.groupBy("invoice", "stock_code").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
        *revenue_and_volume(),
    )
    return invoice_products.groupBy("invoice").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.sum("line_count").alias("line_count"),
        F.count("stock_code").alias("product_count"),
        *_sums("sales_volume", "revenue", "unpriced_lines"),
    )


def compute_hour_of_week_metrics(silver: DataFrame) -> DataFrame:
    """Compute metrics for each of the 168 hours of the week, aggregated across all weeks."""
    keys = ["day_of_week", "hour"]
    lines = filter_dated_lines(silver).withColumns(
        {"day_of_week": F.dayofweek("invoice_date"), "hour": F.hour("invoice_date")}
    )
    hour_grid = silver.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    metrics = hour_grid.join(
        compute_order_metrics(aggregate_orders(lines, keys), keys), keys, "left"
    )
    return metrics.fillna(0, subset=SALES_METRICS).withColumn(
        "aov", average_order_value()
    )


def _daily_occurrences(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per invoice and one per customer for each ``day`` and key they occur in.

    Distinct counts are not additive, but first occurrences are: an invoice or customer is new to
    a date range exactly when it has no earlier occurrence in that range. One pass can therefore
    serve any number of overlapping ranges. ``SALES_METRICS`` hold a row's contribution when new.
    """
    daily_keys = ["day", *keys]
    orders = aggregate_orders(
        filter_dated_lines(silver).withColumn("day", day_of()), daily_keys
    )
    occurrences = orders.groupingSets(
        [[*daily_keys, "invoice"], [*daily_keys, "customer_id"]],
        *daily_keys,
        "invoice",
        "customer_id",
    ).agg(*_sums("revenue", "sales_volume"))
    is_order = F.col("invoice").isNotNull()
    return occurrences.withColumns(
        {
            "revenue": F.when(is_order, F.col("revenue")),
            "sales_volume": F.when(is_order, F.col("sales_volume")),
            "order_count": is_order.cast("int"),
            "customer_count": (~is_order).cast("int"),
        }
    )


def _previous_occurrence_day(*keys: str) -> Column:
    return F.lag("day").over(
        Window.partitionBy("invoice", "customer_id", *keys).orderBy("day")
    )


def expand_rollup_cells(daily: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Explode each row into the ``ROLLUP_KEYS`` groups for its ``day`` and ``country``."""
    cells = explode_records(
        {
            "grain": grain,
            "period_start": period_start(grain, "day"),
            "all_countries": all_countries,
        }
        for grain in grains
        for all_countries in (False, True)
    )
    country = F.when(~F.col("all_countries"), F.col("country"))
    return daily.select("*", cells).withColumn("country", country)


def build_calendar_rollup(
    silver: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute metrics per period at each grain, by country and across all countries."""
    occurrences = (
        _daily_occurrences(silver, ["country"])
        .withColumn("seen_anywhere", _previous_occurrence_day())
        .withColumn("seen_in_country", _previous_occurrence_day("country"))
    )
    last_seen = F.when(F.col("all_countries"), F.col("seen_anywhere")).otherwise(
        F.col("seen_in_country")
    )
    is_new = last_seen.isNull() | (last_seen < F.col("period_start"))
    counts = [
        F.sum(F.when(is_new, F.col(name))).alias(name) for name in DISTINCT_COUNTS
    ]
    grouped = expand_rollup_cells(occurrences, grains).groupBy(*ROLLUP_KEYS)
    metrics = grouped.agg(*_sums("revenue", "sales_volume"), *counts)
    return metrics.withColumn("aov", average_order_value())


def compute_trailing_metrics(silver: DataFrame, days: int = 30) -> DataFrame:
    """Compute metrics over a trailing window of ``days`` days ending on each calendar day."""
    day, window_end = F.col("day"), F.col("span_end")
    new_from = F.greatest(day, F.date_add(_previous_occurrence_day(), days))
    daily = materialize(
        _daily_occurrences(silver, [])
        .withColumn("new_from", new_from)
        .groupBy("day", "new_from")
        .agg(*_sums(*SALES_METRICS))
    )
    window_ends = F.explode(dates_between(day, F.date_add(day, days - 1), "day"))
    windows = daily.withColumn("span_end", window_ends).filter(
        window_end <= daily.agg(F.max(day)).scalar()
    )
    is_new = window_end >= F.col("new_from")
    counts = [F.when(is_new, F.col(name)).alias(name) for name in DISTINCT_COUNTS]
    contributions = windows.select(
        window_end.alias("day"), "revenue", "sales_volume", *counts
    )
    return fill_missing_periods(contributions, "day", "day")


def compute_monthly_growth(silver: DataFrame) -> DataFrame:
    """Compute monthly revenue per country, with year-to-date totals and MoM and YoY ratios."""
    monthly = materialize(
        filter_dated_lines(silver)
        .groupBy("country", truncate_to_month().alias("month_start"))
        .agg(round_money(F.sum(line_amount())).alias("revenue"))
    )
    revenue = F.col("revenue")
    country_window = Window.partitionBy("country").orderBy("month_start")
    ytd_window = Window.partitionBy("country", F.year("month_start")).orderBy(
        "month_start"
    )
    return fill_missing_periods(
        monthly, "month_start", "month", ["country"]
    ).withColumns(
        {
            "year_to_date": F.sum(revenue).over(ytd_window),
            "month_ratio": safe_ratio(revenue, F.lag(revenue, 1).over(country_window)),
            "year_ratio": safe_ratio(revenue, F.lag(revenue, 12).over(country_window)),
        }
    )


def compute_order_value_distribution(silver: DataFrame) -> DataFrame:
    """Compute the count, mean and exact ``ORDER_PERCENTILES`` of priced orders per country."""
    orders = silver.groupBy("country", "invoice").agg(
        F.sum(line_amount()).alias("value")
    )
    stats = summarise_distribution(
        materialize(orders), ["country"], "value", ORDER_PERCENTILES
    )
    return stats.withColumnsRenamed({"count": "order_count", "mean": "mean_value"})

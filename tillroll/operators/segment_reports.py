"""Sales reports by customer segment.

``segments`` is a materialized table with ``customer_id`` and ``customer_segment``, and ``catalog``
a materialized product catalog. Both grow with the business, so they are joined with ``lookup``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import average_order_value, line_amount, safe_ratio
from tillroll.functions.calendar import truncate_to_month
from tillroll.operators.cleaning import filter_product_lines, filter_dated_lines
from tillroll.operators.lookup import Dimension, lookup, lookup_all
from tillroll.operators.rows import top_n_per_group
from tillroll.operators.sales import compute_order_metrics, aggregate_orders
from tillroll.sources.scratch import materialize


def _select_segment_labels(segments: DataFrame) -> DataFrame:
    return segments.select("customer_id", "customer_segment")


def sales_dimensions(catalog: DataFrame, segments: DataFrame) -> list[Dimension]:
    """Build the product and customer dimensions used by ``enrich``."""
    match_flag = F.lit(True)
    products = catalog.select(
        "stock_code",
        match_flag.alias("known_product"),
        F.col("description").alias("product_name"),
    )
    customers = segments.select(
        "customer_id", match_flag.alias("known_customer"), "customer_segment"
    )
    return [
        Dimension.measure(products, ["stock_code"]),
        Dimension.measure(customers, ["customer_id"]),
    ]


def enrich(sales: DataFrame, dimensions: list[Dimension]) -> DataFrame:
    """Add each line's amount, product name, segment, and product and customer match flags."""
    enriched = lookup_all(sales.withColumn("amount", line_amount()), dimensions)
    return enriched.fillna({"known_product": False, "known_customer": False})


def build_reporting_facts(
    silver: DataFrame, catalog: DataFrame, segments: DataFrame
) -> DataFrame:
    """Denormalize silver lines for dashboards, adding year and month partition columns."""
    products, customers = sales_dimensions(catalog, segments)
    # Join products last, because the product name is the widest column.
    return enrich(silver, [customers, products]).select(
        "invoice",
        "stock_code",
        "product_name",
        "invoice_date",
        "customer_id",
        "customer_segment",
        "country",
        "quantity",
        "amount",
        F.year("invoice_date").alias("year"),
        F.month("invoice_date").alias("month"),
    )


def compute_monthly_segment_metrics(
    silver: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute sales metrics per segment and month, including the share of monthly revenue."""
    orders = aggregate_orders(
        filter_dated_lines(silver).withColumn("month_start", truncate_to_month()),
        ["month_start"],
    )
    segmented = lookup(
        materialize(orders), _select_segment_labels(segments), ["customer_id"]
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    return compute_order_metrics(
        segmented, ["customer_segment", "month_start"]
    ).withColumns(
        {
            "aov": average_order_value(),
            "revenue_share": safe_ratio(F.col("revenue"), month_total),
        }
    )


def compute_segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the customers in ``after`` by previous and current segment."""
    label = F.coalesce("customer_segment", F.lit("Unscored"))
    previous = before.select("customer_id", label.alias("segment_before"))
    current = after.select("customer_id", label.alias("segment_after"))
    previous_segment_total = F.sum("customers").over(
        Window.partitionBy("segment_before")
    )
    return (
        current.join(previous, "customer_id", "left")
        .fillna({"segment_before": "New"})
        .groupBy("segment_before", "segment_after")
        .agg(F.count("*").alias("customers"))
        .withColumn("share", F.col("customers") / previous_segment_total)
    )


def find_top_products_by_segment(
    sales: DataFrame, catalog: DataFrame, segments: DataFrame, size: int = 20
) -> DataFrame:
    """Return each segment's top products by buyer count, with their reach and lift."""
    scored = _select_segment_labels(segments).filter(
        F.col("customer_segment").isNotNull()
    )
    lines = filter_product_lines(sales).select("customer_id", "stock_code")
    purchases = materialize(lookup(lines, scored, ["customer_id"], "inner").distinct())
    segment_sizes = purchases.groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("members")
    )
    buyer_counts = (
        purchases.groupBy("customer_segment", "stock_code")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "all_buyers", F.sum("buyers").over(Window.partitionBy("stock_code"))
        )
    )
    top_products = top_n_per_group(
        buyer_counts, ["customer_segment"], [F.desc("buyers"), "stock_code"], size
    )
    reach = F.col("buyers") / F.col("members")
    overall_reach = F.col("all_buyers") / segment_sizes.agg(F.sum("members")).scalar()
    return (
        top_products.join(segment_sizes, "customer_segment")
        .join(catalog, "stock_code", "left")
        .select(
            "customer_segment",
            "rank",
            "stock_code",
            "description",
            "buyers",
            reach.alias("reach"),
            (reach / overall_reach).alias("lift"),
        )
    )

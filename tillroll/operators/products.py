"""Product catalog, pricing and sales performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import (
    MONEY_DECIMALS,
    line_amount,
    round_money,
    sum_or_zero,
)
from tillroll.functions.calendar import truncate_to_month
from tillroll.functions.text import normalise_product_name
from tillroll.operators.cleaning import filter_product_lines, filter_dated_lines
from tillroll.operators.components import find_component_roots
from tillroll.operators.lookup import lookup
from tillroll.operators.periods import build_validity_periods
from tillroll.operators.quantiles import lower_median
from tillroll.operators.rows import top_n_per_group
from tillroll.operators.running import number_rows, running_sums
from tillroll.sources.scratch import materialize


def catalog(named_lines: DataFrame) -> DataFrame:
    """Select the longest description per stock code, breaking ties by code point order.

    Short descriptions tend to be ad hoc notes. The selection is a min aggregate, so catalogs from
    separate deliveries can be merged by applying this function to their union.
    """
    description = F.col("description")
    sort_key = F.when(
        description.isNotNull(), F.struct(-F.length(description), description)
    )
    # A min over structs uses a sort aggregate; hash-based deduplication first shrinks its input.
    descriptions = named_lines.select("stock_code", "description").distinct()
    return descriptions.groupBy("stock_code").agg(
        F.min_by(description, sort_key).alias("description")
    )


def rank_product_names(silver: DataFrame) -> DataFrame:
    """Number all product descriptions, ordered by stock code and then by the ``catalog`` sort key."""
    descriptions = silver.groupBy("stock_code", "description").agg(
        F.length("description").alias("description_length"),
        F.count("*").alias("line_count"),
    )
    order_by = [F.asc("stock_code"), F.desc("description_length"), F.asc("description")]
    return number_rows(descriptions, [], order_by, "position").select(
        "position", *descriptions.columns
    )


def find_best_sellers(
    silver: DataFrame, product_catalog: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top products by revenue per country and month, joined to a materialized catalog."""
    monthly_sales = (
        filter_product_lines(filter_dated_lines(silver))
        .groupBy("country", truncate_to_month().alias("month_start"), "stock_code")
        .agg(
            round_money(sum_or_zero(line_amount())).alias("revenue"),
            F.sum("quantity").alias("sales_volume"),
        )
    )
    order_by = [F.desc("revenue"), "stock_code"]
    top_products = top_n_per_group(
        monthly_sales, ["country", "month_start"], order_by, size
    )
    return top_products.join(product_catalog, "stock_code", "left").select(
        "country",
        "month_start",
        "rank",
        "stock_code",
        "description",
        "revenue",
        "sales_volume",
    )


def assign_abc_classes(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above it."""
    product_revenue = materialize(
        filter_product_lines(silver)
        .groupBy("stock_code")
        .agg(round_money(F.sum(line_amount())).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    # Scale revenue to whole numbers so that sums are exact, which matters at class boundaries.
    scaled_revenue = product_revenue.withColumns(
        {"units": F.round(F.col("revenue") * 10**MONEY_DECIMALS), "products": F.lit(1)}
    )
    ranked = running_sums(
        scaled_revenue, [], [F.desc("revenue"), "stock_code"], ["units", "products"]
    )
    running_total = F.col("units_so_far")
    total = F.col("units_total")

    def is_preceding_share_below(percent: int) -> Column:
        return (running_total - F.col("units")) * 100 < total * percent

    return ranked.select(
        "stock_code",
        "revenue",
        F.col("products_so_far").alias("rank"),
        (running_total / total).alias("cumulative_share"),
        F.when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def _filter_priced_lines(silver: DataFrame) -> DataFrame:
    return filter_product_lines(silver).filter(F.col("price") > 0)


def build_price_history(silver: DataFrame) -> DataFrame:
    """Build validity periods for each product's daily modal price, with ``selling_days`` per period."""
    return build_validity_periods(
        filter_dated_lines(_filter_priced_lines(silver)),
        "stock_code",
        "price",
        "selling_days",
    )


def find_price_outliers(silver: DataFrame, factor: float = 10) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's median price."""
    lines = materialize(
        _filter_priced_lines(silver).select(
            "invoice", "stock_code", "customer_id", "invoice_date", "quantity", "price"
        )
    )
    median_prices = materialize(
        lower_median(lines, ["stock_code"], "price", "usual_price")
    )
    price = F.col("price")
    median_price = F.col("usual_price")
    direction = F.when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    return (
        lookup(lines, median_prices, ["stock_code"], "inner")
        .select(*lines.columns, "usual_price", direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def find_alias_groups(sales: DataFrame) -> DataFrame:
    """Group stock codes that are connected by shared product names, directly or transitively.

    Each code is linked only to the minimum code for each of its names. This gives the same
    connected components as linking all pairs, with one edge per use of a name.
    """
    descriptions = (
        filter_product_lines(sales).select("stock_code", "description").distinct()
    )
    normalized_name = normalise_product_name(F.col("description")).alias("name")
    product_names = materialize(descriptions.select("stock_code", normalized_name))
    shared_names = materialize(
        product_names.filter(F.col("name") != "")
        .groupBy("name")
        .agg(
            F.min("stock_code").alias("first_code"),
            F.max("stock_code").alias("last_code"),
        )
        .filter(F.col("first_code") != F.col("last_code"))
        .select("name", "first_code")
    )
    edges = lookup(product_names, shared_names, ["name"], "inner")
    roots = find_component_roots(edges, "stock_code", "first_code").toDF(
        "stock_code", "group_code"
    )
    group_sizes = materialize(
        roots.groupBy("group_code").agg((F.count("*") + 1).alias("group_size"))
    )
    members = (
        product_names.select("stock_code", F.col("stock_code").alias("group_code"))
        .unionByName(roots)
        .groupBy("stock_code")
        .agg(F.min("group_code").alias("group_code"))
    )
    members_with_size = lookup(members, group_sizes, ["group_code"]).fillna(
        {"group_size": 1}
    )
    return members_with_size.select("stock_code", "group_code", "group_size")

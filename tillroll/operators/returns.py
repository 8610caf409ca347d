"""Reconcile returns with sales. Uses bronze, because cleaning drops returns from silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import safe_ratio, round_money, sum_or_zero
from tillroll.operators.cleaning import (
    filter_product_lines,
    filter_dated_lines,
    has_keys,
)
from tillroll.operators.lookup import lookup
from tillroll.operators.rows import distinct_rows
from tillroll.operators.running import running_max
from tillroll.schema import normalize_column_names
from tillroll.sources.scratch import materialize


def _customer_lines(bronze: DataFrame) -> DataFrame:
    lines = normalize_column_names(bronze)
    return lines.filter(has_keys(lines) & (F.col("quantity") != 0))


def net_revenue(bronze: DataFrame) -> DataFrame:
    """Compute gross, returned and net totals per product. Negative quantities are returns."""
    units = F.abs(F.col("quantity").cast("bigint"))
    sold = F.when(F.col("quantity") > 0, units)
    returned = F.when(F.col("quantity") < 0, units)
    product_totals = (
        distinct_rows(_customer_lines(bronze))
        .groupBy("stock_code")
        .agg(
            sum_or_zero(sold).alias("units_sold"),
            sum_or_zero(returned).alias("units_returned"),
            round_money(sum_or_zero(sold * F.col("price"))).alias("gross_revenue"),
            round_money(sum_or_zero(returned * F.col("price"))).alias("returned_value"),
        )
    )
    return product_totals.withColumns(
        {
            "net_revenue": round_money(
                F.col("gross_revenue") - F.col("returned_value")
            ),
            "return_rate": safe_ratio(F.col("units_returned"), F.col("units_sold")),
        }
    )


def match_returns(bronze: DataFrame) -> DataFrame:
    """Match each returned line to the customer's latest sale of that product at or before it.

    This as-of join unions sales and returns, then forward-fills the latest sale. That avoids
    joining a return to every sale of its product, and splits long histories across partitions.
    """
    keys = ["customer_id", "stock_code"]
    lines = filter_product_lines(filter_dated_lines(_customer_lines(bronze)))
    return_lines = distinct_rows(lines.filter(F.col("quantity") < 0))
    tie_break = F.xxhash64("*").alias("tie_break")
    returns = materialize(
        return_lines.select(*keys, "invoice_date", "invoice", "quantity", tie_break)
    )
    sales = lines.filter(F.col("quantity") > 0).select(*keys, "invoice_date", "invoice")
    candidate_sales = (
        lookup(sales, returns.select(*keys).distinct(), keys, "semi")
        .groupBy(*keys, "invoice_date")
        .agg(F.struct("invoice_date", F.max("invoice").alias("invoice")).alias("sale"))
    )
    events = candidate_sales.unionByName(returns, allowMissingColumns=True)
    # Sales have a null tie_break, so they sort before returns with the same timestamp.
    order_by = ["invoice_date", F.asc_nulls_first("tie_break")]
    matched = running_max(events, keys, order_by, "sale").filter(
        F.col("quantity").isNotNull()
    )
    return matched.select(
        "invoice",
        *keys,
        "invoice_date",
        "quantity",
        F.col("sale_so_far.invoice").alias("sale_invoice"),
        F.col("sale_so_far.invoice_date").alias("sale_date"),
        F.datediff("invoice_date", "sale_so_far.invoice_date").alias("days_to_return"),
    )

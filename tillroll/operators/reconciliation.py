"""Reconcile row counts, units and revenue across the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_amount, round_money, sum_or_zero
from tillroll.functions.calendar import truncate_to_month
from tillroll.operators.cleaning import conform_silver, has_keys, is_sale, reject_reason
from tillroll.operators.rows import count_stored_copies, distinct_rows
from tillroll.schema import (
    normalize_gold_columns,
    select_business_columns,
    normalize_column_names,
)

# Floating-point sums vary slightly with summation order.
_RELATIVE_TOLERANCE = 1e-9
_ABSOLUTE_TOLERANCE = 1e-6
_OUTCOMES = ("duplicate_rows", "missing_key_rows", "bad_quantity_rows", "silver_rows")


def reconcile_by_month(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compute monthly bronze row counts by outcome, plus silver and gold units and revenue.

    Each layer is aggregated from its own table, so a stale or corrupt one shows up as a mismatch.
    """
    month = truncate_to_month().alias("month_start")
    lines = select_business_columns(bronze)
    bronze_totals = (
        count_stored_copies(lines)
        .groupBy(month)
        .agg(
            F.sum("copies").alias("bronze_rows"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
            F.count_if(~has_keys(lines)).alias("missing_key_rows"),
            F.count_if(reject_reason(lines) == "bad_quantity").alias(
                "bad_quantity_rows"
            ),
        )
    )
    silver_totals = (
        conform_silver(silver)
        .groupBy(month)
        .agg(
            F.count("*").alias("silver_rows"),
            F.sum("quantity").alias("silver_units"),
            F.sum(line_amount()).alias("silver_revenue"),
        )
    )
    gold_totals = (
        normalize_gold_columns(gold)
        .groupBy(month)
        .agg(
            F.sum("sales_volume").alias("gold_units"),
            F.sum("revenue").alias("gold_revenue"),
        )
    )
    layer_totals = bronze_totals.unionByName(
        silver_totals, allowMissingColumns=True
    ).unionByName(gold_totals, allowMissingColumns=True)
    measure_cols = ("silver_units", "gold_units", "silver_revenue", "gold_revenue")
    return layer_totals.groupBy("month_start").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("bronze_rows", *_OUTCOMES, *measure_cols)
        )
    )


def find_unreconciled_months(monthly_totals: DataFrame) -> DataFrame:
    """Return the ``reconcile_by_month`` rows whose totals don't match across layers."""
    tolerance = F.abs("silver_revenue") * _RELATIVE_TOLERANCE + _ABSOLUTE_TOLERANCE
    return monthly_totals.filter(
        (F.col("bronze_rows") != sum(map(F.col, _OUTCOMES)))
        | (F.col("silver_units") != F.col("gold_units"))
        | (F.abs(F.col("silver_revenue") - F.col("gold_revenue")) > tolerance)
    )


def compute_revenue_coverage(bronze: DataFrame) -> DataFrame:
    """Compute the monthly revenue reported in gold and the amounts excluded by cleaning.

    Returns and guest purchases never reach silver, so gold revenue differs from actual net revenue.
    """
    lines = distinct_rows(
        select_business_columns(bronze).filter(F.col("invoice").isNotNull())
    )
    is_guest_purchase = ~has_keys(lines) & (F.col("quantity") > 0)
    revenue_exprs = {
        "reported_revenue": F.when(is_sale(lines), line_amount()),
        "guest_revenue": F.when(is_guest_purchase, line_amount()),
        "returned_value": F.when(F.col("quantity") < 0, -line_amount()),
        "net_takings": line_amount(),
    }
    lines_by_month = lines.groupBy(truncate_to_month().alias("month_start"))
    return lines_by_month.agg(
        *(
            round_money(sum_or_zero(amount)).alias(name)
            for name, amount in revenue_exprs.items()
        )
    )


def compute_table_totals(df: DataFrame, with_amount: bool = True) -> DataFrame:
    """Return one row with a table's ``row_count``, ``column_count`` and total monetary ``amount``.

    The amount sums line amounts, monetary value or revenue, and is null if the table has none.
    """
    normalized_df = normalize_gold_columns(normalize_column_names(df))
    amount_exprs = {
        "price": line_amount(),
        "monetary": F.col("monetary"),
        "revenue": F.col("revenue"),
    }
    available_amounts = [
        amount
        for name, amount in amount_exprs.items()
        if with_amount and name in normalized_df.columns
    ]
    return normalized_df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(normalized_df.columns)).alias("column_count"),
        F.sum(
            available_amounts[0] if available_amounts else F.lit(None).cast("double")
        ).alias("amount"),
    )

"""Bronze-to-silver cleaning: filter invoice lines to valid sales and assign rejection reasons."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tillroll.functions.columns import explode_records
from tillroll.functions.parsing import parse_number, parse_quantity, parse_timestamp
from tillroll.operators.rows import (
    count_stored_copies,
    distinct_rows,
    distinct_stored_rows,
    expand_copies,
)
from tillroll.schema import (
    COMPACT_CUSTOMER_NAME,
    LINE_SCHEMA,
    select_business_columns,
    normalize_column_names,
)
from tillroll.sources.scratch import materialize

# Parsers for columns that may have been ingested as strings.
TEXT_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "quantity": parse_quantity,
    "invoice_date": parse_timestamp,
    "price": parse_number,
}


def typed(lines: DataFrame, col_name: str) -> Column:
    """Parse or cast a ``TEXT_CONVERSIONS`` column from its source type to its silver type."""
    source_type = lines.schema[col_name].dataType
    target_type = LINE_SCHEMA[col_name].dataType
    if isinstance(source_type, StringType):
        return TEXT_CONVERSIONS[col_name](F.col(col_name))
    return (
        F.col(col_name)
        if source_type == target_type
        else F.col(col_name).try_cast(target_type)
    )


def is_present(lines: DataFrame, col_name: str) -> Column:
    """Check that a column is neither null nor NaN, which marks a missing floating-point key."""
    is_not_null = F.col(col_name).isNotNull()
    if isinstance(lines.schema[col_name].dataType, (FloatType, DoubleType)):
        return is_not_null & ~F.isnan(col_name)
    return is_not_null


def has_keys(lines: DataFrame) -> Column:
    """Check that a line has both an invoice number and a customer ID."""
    return is_present(lines, "invoice") & is_present(lines, "customer_id")


def is_sale(lines: DataFrame) -> Column:
    """Check that a line is valid for silver. Returns fail; prices and dates are not validated."""
    return has_keys(lines) & (typed(lines, "quantity") > 0)


def reject_reason(lines: DataFrame) -> Column:
    """Return the first ``is_sale`` rule that a line fails, or null for a valid sale."""
    return (
        F.when(is_sale(lines), F.lit(None).cast("string"))
        .when(~is_present(lines, "invoice"), "missing_invoice")
        .when(~is_present(lines, "customer_id"), "missing_customer")
        .otherwise("bad_quantity")
    )


def extract_sale_lines(bronze: DataFrame) -> DataFrame:
    """Filter bronze to sales, cast to silver types and trim descriptions, keeping duplicates.

    Use this instead of ``clean_lines`` when duplicates don't affect the result: it avoids a shuffle.
    """
    lines = normalize_column_names(bronze)
    typed_cols = {name: typed(lines, name) for name in TEXT_CONVERSIONS}
    sales = lines.filter(is_sale(lines))
    return sales.withColumns({**typed_cols, "description": F.trim("description")})


def clean_lines(bronze: DataFrame) -> DataFrame:
    """Build silver from the sales in a bronze table, removing exact duplicates.

    Deduplication compares raw values across all files and deliveries. Two lines that match only
    after trimming or casting were entered separately, so both are kept. The optimizer pushes the
    filter below the deduplication, so only sales are shuffled.
    """
    return extract_sale_lines(distinct_rows(select_business_columns(bronze)))


def clean_stored_lines(bronze: DataFrame) -> DataFrame:
    """Clean a materialized table like ``clean_lines``, shuffling only possibly duplicated sales."""
    lines = select_business_columns(bronze)
    return extract_sale_lines(distinct_stored_rows(lines.filter(is_sale(lines))))


def clean_lines_as_landed(bronze: DataFrame) -> DataFrame:
    """Return the ``clean_lines`` rows with raw quantity and price, and a ``CustomerID`` column."""
    lines = distinct_rows(select_business_columns(bronze))
    cleaned_cols = {
        "description": F.trim("description"),
        "invoice_date": typed(lines, "invoice_date"),
    }
    sales = lines.filter(is_sale(lines)).withColumns(cleaned_cols)
    return sales.withColumnRenamed("customer_id", COMPACT_CUSTOMER_NAME)


def conform_silver(silver: DataFrame) -> DataFrame:
    """Conform either stored silver schema to the standard column names and types."""
    lines = normalize_column_names(silver)
    return lines.withColumns({name: typed(lines, name) for name in TEXT_CONVERSIONS})


def split_lines(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze into silver and unmodified rejected rows with a ``reason``, deduplicating once.

    One occurrence of each row is validated by ``reject_reason``; the rest are marked ``duplicate``.
    """
    lines = select_business_columns(bronze)
    line_counts = materialize(count_stored_copies(lines))
    outcomes = explode_records(
        [
            {"reason": "duplicate", "rows": F.col("copies") - 1},
            {"reason": reject_reason(lines), "rows": 1},
        ]
    )
    rejected = line_counts.select(*lines.columns, outcomes).filter(
        F.col("reason").isNotNull()
    )
    return extract_sale_lines(line_counts.drop("copies")), expand_copies(
        rejected, "rows"
    ).drop("rows")


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``invoice_date``."""
    return lines.filter(F.col("invoice_date").isNotNull())


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``stock_code``."""
    return lines.filter(F.col("stock_code").isNotNull())

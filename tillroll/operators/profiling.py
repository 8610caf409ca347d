"""Profile bronze data for quality issues that the audit counts don't reveal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.calendar import day_of
from tillroll.functions.columns import explode_records, create_literal_df, named
from tillroll.functions.text import mask_digits, is_blank, is_padded
from tillroll.operators.cleaning import TEXT_CONVERSIONS, filter_dated_lines, typed
from tillroll.operators.periods import fill_missing_periods
from tillroll.schema import normalize_column_names
from tillroll.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and string stats.

    All columns are profiled in one scan. Values are unpivoted into one field per data type, which
    is cheaper than casting numbers and timestamps to strings.
    """
    fields_by_type = {
        dtype: f"slot_{index}" for index, dtype in enumerate(dict(df.dtypes).values())
    }
    fields_by_type["string"] = "text"
    unpivot_expr = explode_records(
        {
            "position": position,
            **{
                field: (
                    named(name) if field_type == dtype else F.lit(None).cast(field_type)
                )
                for field_type, field in fields_by_type.items()
            },
            "is_null": named(name).isNull(),
        }
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    value_counts = (
        df.select(unpivot_expr)
        .groupBy("position", "is_null", *fields_by_type.values())
        .count()
    )
    row_count = F.col("count")
    text = F.col("text")
    is_null = F.col("is_null")
    string_flags = [
        (position, dtype == "string") for position, (_, dtype) in enumerate(df.dtypes)
    ]
    column_metadata = create_literal_df(
        df.sparkSession, string_flags, "position int, is_text boolean"
    )
    # The union ensures every column gets a row, even if the input is empty.
    profile = value_counts.unionByName(
        column_metadata, allowMissingColumns=True
    ).groupBy("position")
    is_text = F.bool_or("is_text")
    return profile.agg(
        F.element_at(F.lit(df.columns), F.col("position") + 1).alias("column_name"),
        sum_or_zero(F.when(is_null, row_count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(~is_null, row_count).otherwise(0)).alias("top_value_rows"),
        F.when(is_text, sum_or_zero(F.when(is_blank(text), row_count))).alias(
            "blank_count"
        ),
        F.when(is_text, sum_or_zero(F.when(is_padded(text), row_count))).alias(
            "padded_count"
        ),
        F.max(F.length(text)).alias("max_length"),
    ).drop("position")


def find_conversion_failures(bronze: DataFrame) -> DataFrame:
    """Group unparseable strings by column and digit-masked pattern, with a count and an example."""
    lines = normalize_column_names(bronze)

    def get_unparseable_text(col_name: str) -> Column:
        if dict(lines.dtypes)[col_name] != "string":
            return F.lit(None).cast("string")
        return F.when(typed(lines, col_name).isNull(), F.col(col_name))

    failures = explode_records(
        {"column_name": n, "text": get_unparseable_text(n)} for n in TEXT_CONVERSIONS
    )
    return (
        lines.select(failures)
        .filter(F.col("text").isNotNull())
        .groupBy("column_name", mask_digits(F.col("text")).alias("shape"))
        .agg(F.count("*").alias("failures"), F.min("text").alias("example"))
    )


def find_conflicting_invoices(bronze: DataFrame) -> DataFrame:
    """Return invoices with more than one distinct customer, country or day, ignoring nulls."""
    variants = (
        normalize_column_names(bronze)
        .filter(F.col("invoice").isNotNull())
        .groupBy("invoice", "customer_id", "country", day_of().alias("day"))
        .agg(
            F.count("*").alias("lines"),
            F.min("invoice_date").alias("first_time"),
            F.max("invoice_date").alias("last_time"),
        )
    )
    invoices = variants.groupBy("invoice").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("country").alias("country_count"),
        F.count_distinct("day").alias("day_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return invoices.filter(
        F.greatest("customer_count", "country_count", "day_count") > 1
    )


def compute_volume_alerts(
    bronze: DataFrame, lookback_weeks: int = 4, factor: float = 2
) -> DataFrame:
    """Compare each day's line count with the same-weekday mean over the prior ``lookback_weeks``."""
    lines_by_day = filter_dated_lines(normalize_column_names(bronze)).groupBy(
        day_of().alias("day")
    )
    daily_counts = materialize(lines_by_day.agg(F.count("*").alias("line_count")))
    baseline_window = (
        Window.partitionBy(F.dayofweek("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    line_count = F.col("line_count")
    baseline = F.col("baseline")
    status = (
        F.when(line_count == 0, "missing")
        .when(line_count > baseline * factor, "high")
        .when(line_count < baseline / factor, "low")
        .otherwise("ok")
    )
    has_history = F.count("*").over(baseline_window) == lookback_weeks
    return (
        fill_missing_periods(daily_counts, "day", "day")
        .withColumn(
            "baseline", F.when(has_history, F.avg(line_count).over(baseline_window))
        )
        .withColumn("status", status)
    )

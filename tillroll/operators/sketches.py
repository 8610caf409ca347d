"""Approximate aggregates from bounded-size sketches, for when exactness isn't worth a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of, truncate_to_month
from tillroll.functions.columns import explode_records, named
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.sales import ROLLUP_KEYS, expand_rollup_cells

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# The quantile rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
# With this many counters, a frequent value's count error is below 0.03% of the row count.
TRACKED_VALUES = 10_000
_MERGE_GROUPS = 256


def _distinct_sketch(name: str) -> Column:
    # Hash first to support any data type, as well as empty strings, which the sketch would skip.
    value = named(name)
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Build line counts and mergeable HLL sketches of orders and customers per day and country."""
    return (
        filter_dated_lines(silver)
        .groupBy(day_of().alias("day"), "country")
        .agg(
            F.count("*").alias("line_count"),
            _distinct_sketch("invoice").alias("orders"),
            _distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_distinct_by_period(
    daily_sketches: DataFrame,
    grains: Sequence[str] = ("month", "quarter", "year", "all"),
) -> DataFrame:
    """Merge ``build_daily_sketches`` into distinct counts per period, by country and overall."""
    return (
        expand_rollup_cells(daily_sketches, grains)
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
    )


def estimate_monthly_cardinality(
    table: DataFrame, time_col: str = "invoice_date"
) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per month and column."""
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(named(name).isNull()).alias("null_count"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in table.columns
    ]
    by_month = table.groupBy(truncate_to_month(time_col).alias("month_start"))
    return by_month.agg(F.array(*stats).alias("columns")).select(
        "month_start", F.inline("columns")
    )


def estimate_percentiles(
    table: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate value and non-null ``count`` for each feature and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.count(name).alias("count"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("cuts"),
        ).alias(name)
        for name in features
    ]
    return table.agg(*summaries).select(
        explode_records(
            {
                "feature": name,
                "percentile": percentile,
                "count": F.col(name)["count"],
                "value": F.col(name)["cuts"][index].cast("double"),
            }
            for name in features
            for index, percentile in enumerate(percentiles)
        )
    )


def heavy_values(
    table: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters (values in at least ``min_share`` of rows) in one scan.

    Counts are approximate, so the threshold is lowered by 25% to avoid false negatives; values
    just under ``min_share`` may also be returned. Per-partition sketches are merged in two stages,
    so no single task has to read all of them.
    """
    threshold = 0.75 * min_share
    string_values = table.select(
        *(named(name).cast("string").alias(name) for name in columns)
    )
    max_tracked = F.lit(TRACKED_VALUES)
    partial_sketches = string_values.groupBy(
        F.spark_partition_id() % _MERGE_GROUPS
    ).agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function("approx_top_k_accumulate", named(name), max_tracked).alias(
                name
            )
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        sketch = F.call_function("approx_top_k_combine", named(name), max_tracked)
        return F.call_function(
            "approx_top_k_estimate", sketch, F.lit(int(1 / threshold) + 1)
        )

    # Group by a constant so an empty table yields no rows instead of an unreadable sketch.
    top_k = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("total_rows"),
        *(estimate_top_k(name).alias(name) for name in columns),
    )
    return (
        top_k.select(
            "total_rows",
            explode_records({"column_name": n, "top": named(n)} for n in columns),
        )
        .select(
            "column_name", F.inline("top").alias("value", "row_estimate"), "total_rows"
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("row_estimate") >= F.col("total_rows") * threshold)
        )
    )

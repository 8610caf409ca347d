"""Exact order statistics for groups of any size.

Spark's ``percentile`` and ``median`` hold all of a group's values in one task's memory. These
operators build a histogram and locate the target ranks with a distributed running sum.
Nulls are ignored, and groups containing only nulls are omitted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.running import running_sums


def _rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each value (``ties``), with running (``ties_so_far``) and group (``ties_total``) totals."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    histogram = non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    return running_sums(histogram, keys, [value_col], ["ties"])


def _value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate expression that selects the value at a zero-based ascending ``rank``."""
    return F.min(F.when(F.col("ties_so_far") > rank, F.col(value_col)))


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median, taking the lower middle value when the count is even."""
    median_rank = F.floor((F.col("ties_total") - 1) / 2)
    ranked = _rank_values(df, keys, value_col)
    return ranked.groupBy(*keys).agg(
        _value_at_rank(value_col, median_rank).alias(output_col)
    )


def summarise_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and named percentiles, using linear interpolation."""

    def interpolate_percentile(fraction: float) -> Column:
        rank = fraction * (F.col("ties_total") - 1)
        lower = _value_at_rank(value_col, F.floor(rank))
        upper = _value_at_rank(value_col, F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    ranked = _rank_values(df, keys, value_col)
    return ranked.groupBy(*keys).agg(
        F.sum("ties").alias("count"),
        (F.sum(F.col(value_col) * F.col("ties")) / F.sum("ties")).alias("mean"),
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in percentiles.items()
        ),
    )


def compute_tile_boundaries(
    df: DataFrame, keys: Sequence[str], value_col: str, tiles: int
) -> DataFrame:
    """Compute ``starts`` for each group: the lower bounds of tiles 2, 3, and so on.

    A value is in tile ``t + 1`` or higher if at least ``t / tiles`` of the values are strictly
    smaller, so tied values always share a tile. A boundary is null if no value qualifies.
    """
    preceding_count = F.col("ties_so_far") - F.col("ties")
    boundaries = [
        F.min(
            F.when(
                preceding_count * tiles >= F.col("ties_total") * tile, F.col(value_col)
            )
        )
        for tile in range(1, tiles)
    ]
    return (
        _rank_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.array(*boundaries).alias("starts"))
    )

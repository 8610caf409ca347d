"""Time series gap filling and validity periods (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.calendar import dates_between, day_of


def fill_missing_periods(
    totals: DataFrame, period_col: str, unit: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and ``day`` or ``month`` across the table's full date range.

    All other columns are summed per key and period, defaulting to 0 where there are no values.
    ``totals`` is scanned several times, so it should be a materialized aggregate.
    """
    min_period = F.min(period_col).alias("first")
    max_period = F.max(period_col).alias("last")
    if keys:
        bounds = {
            "first": totals.agg(min_period).scalar(),
            "last": totals.agg(max_period).scalar(),
        }
        date_ranges = totals.select(*keys).distinct().withColumns(bounds)
    else:
        date_ranges = totals.agg(min_period, max_period)
    dates = F.explode(dates_between(F.col("first"), F.col("last"), unit))
    date_spine = date_ranges.select(*keys, dates.alias(period_col))
    measures = [name for name in totals.columns if name not in (*keys, period_col)]
    return (
        totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, period_col)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )


def build_validity_periods(
    dated_lines: DataFrame, key: str, value_col: str, day_count_col: str
) -> DataFrame:
    """Build ``[valid_from, valid_to)`` periods from each key's daily mode of ``value_col``.

    The mode is the value on the most lines, with ties going to the smallest. Days without lines
    don't end a period, the last period is open-ended, and ``day_count_col`` counts the days with
    lines. The windows process one row per day, however many lines a key has.
    """
    daily_modes = (
        dated_lines.groupBy(key, day_of().alias("day"), value_col)
        .agg(F.count("*").alias("lines"))
        .groupBy(key, "day")
        .agg(F.min(F.struct(-F.col("lines"), value_col))[value_col].alias(value_col))
    )
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy("day")
    changes = daily_modes.withColumns(
        {
            "unchanged": F.col(value_col).eqNullSafe(
                F.lag(value_col).over(ordered_window)
            ),
            "days_left": F.count("*").over(key_window)
            - F.row_number().over(ordered_window)
            + 1,
        }
    ).filter(~F.col("unchanged"))
    return changes.select(
        key,
        F.col("day").alias("valid_from"),
        F.lead("day").over(ordered_window).alias("valid_to"),
        value_col,
        (F.col("days_left") - F.lead("days_left", 1, 0).over(ordered_window)).alias(
            day_count_col
        ),
    )

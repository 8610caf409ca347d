"""Forecast daily revenue per country from a level, yearly seasonality and a weekday pattern.

All three components are estimated from the full history, with older weeks weighted less.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_amount, safe_ratio, sum_or_zero
from tillroll.functions.calendar import day_of
from tillroll.operators.cleaning import filter_dated_lines

HORIZON_DAYS = 28
# Exponential decay half-lives, in weeks, for the level and the weekday pattern.
LEVEL_HALF_LIFE = 4.0
PATTERN_HALF_LIFE = 26.0
_WEEKS_PER_YEAR = 52
_SMOOTHING_WINDOW_WEEKS = 5
# Weighted percentiles require integer weights; this value represents a weight of 1.
_FULL_WEIGHT = 10**12


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate revenue by country and day, excluding null countries."""
    lines_df = filter_dated_lines(silver).filter(F.col("country").isNotNull())
    grouped = lines_df.groupBy("country", day_of().alias("day"))
    return grouped.agg(sum_or_zero(line_amount()).alias("revenue"))


def forecast(
    daily: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    level_half_life: float = LEVEL_HALF_LIFE,
    pattern_half_life: float = PATTERN_HALF_LIFE,
) -> DataFrame:
    """Return daily ``forecast_revenue`` for ``horizon_days`` days per country seen by ``cutoff``.

    The level is the probability that a country has sales in a week, times the median revenue of
    its active weeks, which is robust to a single bulk order or peak day. Yearly seasonality is
    shared by all countries.
    """
    weeks_before_cutoff = F.floor(F.datediff(F.lit(cutoff), "day") / 7)
    week_lag = F.col("back")
    history_df = daily.filter(F.col("day") <= cutoff).withColumns(
        {
            "back": weeks_before_cutoff,
            "earned": F.greatest(F.nanvl("revenue", F.lit(0.0)), F.lit(0.0)),
        }
    )
    seasonal_factors = F.lit(
        _estimate_yearly_seasonality(
            dict(history_df.groupBy("back").sum("earned").collect())
        )
    )

    def get_seasonal_factor(week: Column) -> Column:
        return seasonal_factors[F.pmod(week, F.lit(_WEEKS_PER_YEAR)).cast("int")]

    weekday_totals = [
        sum_or_zero(F.when(F.weekday("day") == day, F.col("earned")))
        for day in range(7)
    ]
    weekly_df = history_df.groupBy("country", "back").agg(
        F.sum("earned").alias("earned"), F.array(*weekday_totals).alias("weekdays")
    )
    decay = 0.5 ** (1 / level_half_life)
    pattern_weight = 0.5 ** (week_lag / pattern_half_life)
    deseasonalised = F.when(
        F.col("earned") > 0, F.col("earned") / get_seasonal_factor(week_lag)
    )
    level_weight = F.greatest(F.ceil(decay**week_lag * _FULL_WEIGHT), F.lit(1))
    total_weight = (1 - decay ** (F.max(week_lag) + 1)) / (1 - decay)
    purchase_probability = F.round(
        F.sum(F.when(deseasonalised.isNotNull(), decay**week_lag)) / total_weight, 12
    )
    country_stats_df = weekly_df.groupBy("country").agg(
        (purchase_probability * F.percentile(deseasonalised, 0.5, level_weight)).alias(
            "level"
        ),
        F.array(
            *(F.sum(F.col("weekdays")[day] * pattern_weight) for day in range(7))
        ).alias("weekdays"),
        F.sum(F.col("earned") * pattern_weight).alias("all_days"),
    )
    weekday_share = safe_ratio(F.col("weekdays")[F.weekday("day")], F.col("all_days"))
    prediction = F.coalesce(
        F.col("level") * get_seasonal_factor(weeks_before_cutoff) * weekday_share,
        F.lit(0.0),
    )
    forecast_dates = [
        cutoff + timedelta(offset) for offset in range(1, horizon_days + 1)
    ]
    return country_stats_df.withColumn("day", F.explode(F.lit(forecast_dates))).select(
        "country", "day", prediction.alias("forecast_revenue")
    )


def _estimate_yearly_seasonality(weekly_revenue: dict[int, float]) -> list[float]:
    """Estimate a seasonal factor per week of the year from revenue keyed by weeks before cutoff.

    The series is first detrended using year-over-year growth. Factors are then shrunk towards 1,
    more strongly the less consecutive years correlate. Until half a year has been observed twice,
    seasonality cannot be separated from trend, and every factor is 1.
    """
    log_revenue = {
        week: np.log(total)
        for week, total in weekly_revenue.items()
        if 0 < total < np.inf
    }
    paired_weeks = [
        week for week in log_revenue if week + _WEEKS_PER_YEAR in log_revenue
    ]
    if len(paired_weeks) < _WEEKS_PER_YEAR // 2:
        return [1.0] * _WEEKS_PER_YEAR
    weekly_growth = (
        np.median(
            [
                log_revenue[week] - log_revenue[week + _WEEKS_PER_YEAR]
                for week in paired_weeks
            ]
        )
        / _WEEKS_PER_YEAR
    )
    detrended = {
        week: value + weekly_growth * week for week, value in log_revenue.items()
    }
    baseline = np.median(list(detrended.values()))

    def get_smoothed_deviation(week: int) -> float:
        window = (
            week + offset - _SMOOTHING_WINDOW_WEEKS // 2
            for offset in range(_SMOOTHING_WINDOW_WEEKS)
        )
        return np.median([detrended[w] for w in window if w in detrended]) - baseline

    yoy_pairs = np.array(
        [
            (
                get_smoothed_deviation(week),
                get_smoothed_deviation(week + _WEEKS_PER_YEAR),
            )
            for week in paired_weeks
        ]
    )
    mean_square = np.mean(yoy_pairs**2)
    seasonal_weight = (
        np.clip(np.mean(yoy_pairs[:, 0] * yoy_pairs[:, 1]) / mean_square, 0, 1)
        if mean_square
        else 0
    )
    deviations_by_week = [
        [get_smoothed_deviation(w) for w in detrended if w % _WEEKS_PER_YEAR == week]
        or [0]
        for week in range(_WEEKS_PER_YEAR)
    ]
    return [
        float(np.exp(seasonal_weight * np.median(deviations)))
        for deviations in deviations_by_week
    ]


def backtest_forecast(
    daily: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Join the ``forecast`` with each day's ``actual_revenue``."""
    joined_df = forecast(daily, cutoff, horizon_days).join(
        daily, ["country", "day"], "left"
    )
    actual = F.coalesce("revenue", F.lit(0.0)).alias("actual_revenue")
    return joined_df.select("country", "day", actual, "forecast_revenue")

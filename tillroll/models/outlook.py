"""Churn and spend predictions for each customer over the next 90 days.

The models are trained on historical snapshots. A snapshot holds each customer's features as of a
given date, with labels from the following 90 days. Consecutive snapshots cover the full history
to avoid seasonal bias, and the latest label window ends on the cutoff date.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_amount, safe_ratio, round_money, sum_or_zero
from tillroll.functions.calendar import day_of
from tillroll.models.vectors import as_vector
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.sources import files
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 90
# Half-life of the exponential time decay applied to the two "fading" features.
HALF_LIFE_DAYS = 90
FEATURES = ("recency", "frequency", "monetary", "fading_visits", "fading_spend")
_REGULARISATION = 1e-3
_LARGEST_EXPONENT = 700.0


def aggregate_daily_purchases(silver: DataFrame) -> DataFrame:
    """Aggregate silver to line count and spend per customer and day, the models' only input."""
    grouped = filter_dated_lines(silver).groupBy("customer_id", day_of().alias("day"))
    return grouped.agg(
        F.count("*").alias("lines"), sum_or_zero(line_amount()).alias("spend")
    )


def build_snapshots(
    daily: DataFrame, dates: Sequence[date], days: int = HORIZON_DAYS
) -> DataFrame:
    """Build ``FEATURES`` and labels for the next ``days`` per ``as_of`` date and known customer."""
    age = F.datediff("as_of", "day")
    is_past, is_future = age >= 0, age < 0
    decay = F.when(is_past, F.pow(F.lit(0.5), age / HALF_LIFE_DAYS))
    return (
        daily.withColumn("as_of", F.explode(F.lit(list(dates)).cast("array<date>")))
        .filter(age >= -days)
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(F.when(is_past, age)).alias("recency"),
            F.sum(F.when(is_past, F.col("lines"))).alias("frequency"),
            round_money(F.sum(F.when(is_past, F.col("spend")))).alias("monetary"),
            F.sum(decay).alias("fading_visits"),
            F.sum(decay * F.col("spend")).alias("fading_spend"),
            (~F.bool_or(is_future)).alias("churned"),
            round_money(sum_or_zero(F.when(is_future, F.col("spend")))).alias(
                "next_spend"
            ),
        )
        .filter(F.col("recency").isNotNull())
    )


def _log_transform(feature: str) -> Column:
    """Log-transform a feature so that a single large account cannot dominate the fit."""
    return F.log1p(F.greatest(F.col(feature), F.lit(0.0)))


@dataclass(frozen=True)
class LogLinear:
    """A model of a positive target whose log is linear in the log-transformed ``FEATURES``."""

    intercept: float
    weights: Mapping[str, float]
    trained: bool = True

    @classmethod
    def fit(
        cls, estimator: Estimator, labelled: DataFrame, prior: "LogLinear"
    ) -> "LogLinear":
        """Fit to the snapshots' ``label``, or return ``prior`` if no two labels differ."""
        if not labelled.agg(F.min("label") < F.max("label")).first()[0]:
            log.warning(
                "No two outcomes differ, so the model is the untrained rule %s", prior
            )
            return prior
        vector = as_vector([_log_transform(feature) for feature in FEATURES])
        fitted = estimator.fit(labelled.withColumn("features", vector))
        return cls(
            fitted.intercept, dict(zip(FEATURES, map(float, fitted.coefficients)))
        )

    def value(self) -> Column:
        """Return the prediction for a snapshot row, capped to stay finite."""
        terms = (
            _log_transform(feature) * weight for feature, weight in self.weights.items()
        )
        return F.exp(
            F.least(sum(terms, F.lit(self.intercept)), F.lit(_LARGEST_EXPONENT))
        )


# Fallback heuristics for training data with fewer than two distinct labels: churn probability is
# 50% after about 90 inactive days, and retained customers keep spending at their recent rate.
CHURN_PRIOR = LogLinear(-4.5, {"recency": 1.0}, trained=False)
SPEND_PRIOR = LogLinear(0.0, {"fading_spend": 1.0}, trained=False)


@dataclass(frozen=True)
class OutlookModel:
    """A model of churn odds (no purchase within ``label_days``) and of spend if still active.

    If ``label_days`` is shorter than the horizon, predictions are extrapolated to cover it.
    """

    churn_odds: LogLinear
    spend_if_active: LogLinear = SPEND_PRIOR
    label_days: int = HORIZON_DAYS

    def churn_probability(self) -> Column:
        """Return the churn probability for a snapshot row."""
        periods = HORIZON_DAYS / self.label_days if self.churn_odds.trained else 1
        return (1 - 1 / (1 + self.churn_odds.value())) ** periods

    def expected_spend(self, days: int = HORIZON_DAYS) -> Column:
        """Return the churn-adjusted expected spend for a snapshot row."""
        return (
            self.spend_if_active.value()
            / (1 + self.churn_odds.value())
            * days
            / self.label_days
        )

    def save(self, spark: SparkSession, uri: str) -> None:
        """Save the model as a single human-readable JSON file."""
        files.write_json(spark, uri, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> "OutlookModel":
        """Load a model written by ``save``."""
        payload = files.read_json(spark, uri)
        days = payload.pop("label_days", HORIZON_DAYS)
        return cls(
            **{name: LogLinear(**params) for name, params in payload.items()},
            label_days=days
        )


@dataclass(frozen=True)
class TrainingExamples:
    """Materialized snapshots, labelled with the outcomes of the following ``label_days``."""

    rows: DataFrame
    label_days: int


def build_training_examples(daily: DataFrame, cutoff: date) -> TrainingExamples:
    """Build snapshots across the full history whose label windows end by ``cutoff``.

    A history shorter than two horizons is split in half, into a feature window and a label window.
    """
    first_day = (
        daily.filter(F.col("day") <= cutoff).agg(F.min("day")).first()[0] or cutoff
    )
    history_days = (cutoff - first_day).days
    days = min(HORIZON_DAYS, (history_days + 1) // 2) or HORIZON_DAYS
    dates = [
        cutoff - timedelta(offset) for offset in range(days, history_days + 1, days)
    ]
    return TrainingExamples(materialize(build_snapshots(daily, dates, days)), days)


def train_churn_model(examples: TrainingExamples) -> OutlookModel:
    """Fit churn odds with logistic regression."""
    labelled = examples.rows.withColumn("label", F.col("churned").cast("double"))
    odds = LogLinear.fit(
        LogisticRegression(regParam=_REGULARISATION), labelled, CHURN_PRIOR
    )
    return OutlookModel(odds, label_days=examples.label_days)


def train_spend_model(examples: TrainingExamples) -> OutlookModel:
    """Fit the churn model and a linear regression on the log spend of active customers.

    Larger accounts get higher sample weights. Fitting in log space underestimates the mean, so
    predictions are then calibrated to match the total actual spend of the training examples.
    """
    spenders = examples.rows.filter(F.col("next_spend") > 0).withColumns(
        {
            "label": F.log("next_spend"),
            "weight": F.exp(_log_transform("fading_spend") / 2),
        }
    )
    estimator = LinearRegression(regParam=_REGULARISATION, weightCol="weight")
    spend = LogLinear.fit(estimator, spenders, SPEND_PRIOR)
    model = replace(train_churn_model(examples), spend_if_active=spend)
    actual = F.sum(F.greatest("next_spend", F.lit(0.0)))
    predicted = F.sum(model.expected_spend(examples.label_days))
    correction = (
        examples.rows.agg(F.log(safe_ratio(actual, predicted))).first()[0] or 0.0
    )
    return replace(
        model, spend_if_active=replace(spend, intercept=spend.intercept + correction)
    )


def predict(daily: DataFrame, as_of: date, model: OutlookModel) -> DataFrame:
    """Predict each customer's churn probability and spend for the horizon after ``as_of``."""
    return build_snapshots(daily, [as_of]).select(
        "customer_id",
        "as_of",
        model.churn_probability().alias("churn_probability"),
        model.expected_spend().alias("expected_spend"),
    )


def backtest_churn(daily: DataFrame, cutoff: date, model: OutlookModel) -> DataFrame:
    """Return each customer's churn probability as of ``cutoff`` with the actual outcome."""
    return build_snapshots(daily, [cutoff]).select(
        "customer_id",
        "recency",
        "churned",
        model.churn_probability().alias("churn_probability"),
    )


def backtest_spend(daily: DataFrame, cutoff: date, model: OutlookModel) -> DataFrame:
    """Return each customer's predicted spend as of ``cutoff`` with the actual spend."""
    return build_snapshots(daily, [cutoff]).select(
        "customer_id",
        F.col("monetary").alias("past_spend"),
        F.col("next_spend").alias("actual_spend"),
        model.expected_spend().alias("predicted_spend"),
    )

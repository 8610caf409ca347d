"""Jobs that train on the full silver history and publish predictions beyond its latest date."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import forecast, outlook, recommendations
from tillroll.models.backtest import get_training_cutoff
from tillroll.operators.cleaning import filter_product_lines
from tillroll.plans.silver import read_silver
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import GoldTable


def build_outlook(
    spark: SparkSession,
    silver_uri: str,
    model_uri: str,
    outlook_uri: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Predict each customer's churn and spend for the next 90 days, and save the model."""
    daily_df = materialize(
        outlook.aggregate_daily_purchases(read_silver(spark, silver_uri))
    )
    cutoff = get_training_cutoff(daily_df, days=0)
    model = outlook.train_spend_model(outlook.build_training_examples(daily_df, cutoff))
    model.save(spark, model_uri)
    return GoldTable(spark, outlook_uri, file_format).replace(
        outlook.predict(daily_df, cutoff, model)
    )


def build_forecast(
    spark: SparkSession,
    silver_uri: str,
    forecast_uri: str,
    days: int = forecast.HORIZON_DAYS,
    file_format: str = "parquet",
    level_half_life: float = forecast.LEVEL_HALF_LIFE,
    pattern_half_life: float = forecast.PATTERN_HALF_LIFE,
) -> DataFrame:
    """Forecast daily revenue per country over a horizon of ``days``.

    The half-lives, in weeks, set the exponential decay for the level and the weekday seasonality.
    """
    daily_df = materialize(forecast.daily_revenue(read_silver(spark, silver_uri)))
    cutoff = get_training_cutoff(daily_df, days=0)
    forecast_df = forecast.forecast(
        daily_df, cutoff, days, level_half_life, pattern_half_life
    )
    return GoldTable(spark, forecast_uri, file_format).replace(forecast_df)


def build_recommendations(
    spark: SparkSession,
    silver_uri: str,
    recommendations_uri: str,
    size: int = 10,
    file_format: str = "parquet",
    taste_groups: int = recommendations.PREFERENCE_CLUSTERS,
    iterations: int = recommendations.ITERATIONS,
) -> DataFrame:
    """Recommend products that each customer has not purchased yet.

    Customers are grouped into ``taste_groups`` clusters using ``iterations`` rounds of k-means.
    """
    purchases = filter_product_lines(read_silver(spark, silver_uri)).select(
        "customer_id", "stock_code"
    )
    interactions_df = materialize(purchases.distinct())
    recommendations_df = recommendations.recommend(
        interactions_df, size, taste_groups, iterations
    )
    return GoldTable(spark, recommendations_uri, file_format).replace(
        recommendations_df
    )

"""Prediction queries, mostly backtests that compare predictions at a past cutoff with actuals."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import forecast, outlook, recommendations
from tillroll.models.backtest import area_under_roc, get_training_cutoff
from tillroll.plans.predictions import build_outlook
from tillroll.queries.inputs import load_sales, load_silver, materialise_silver
from tillroll.sources.scratch import materialize, create_scratch_location


def customer_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model, then backtest it on the last 90 days."""
    daily_purchases = materialize(
        outlook.aggregate_daily_purchases(load_silver(spark, data_dir))
    )
    cutoff = get_training_cutoff(daily_purchases, outlook.HORIZON_DAYS)
    model_uri = create_scratch_location(spark, "churn.json")
    outlook.train_churn_model(
        outlook.build_training_examples(daily_purchases, cutoff)
    ).save(spark, model_uri)
    return outlook.backtest_churn(
        daily_purchases, cutoff, outlook.OutlookModel.load(spark, model_uri)
    )


def churn_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn model's ROC AUC on the last 90 days with a recency-only baseline."""
    backtest = customer_churn_prediction(spark, data_dir)
    return area_under_roc(backtest, ["churn_probability", "recency"], "churned")


def customer_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's churn probability and expected spend for the next 90 days."""
    model_uri, outlook_uri = (
        create_scratch_location(spark, name) for name in ("model.json", "outlook")
    )
    return build_outlook(
        spark, materialise_silver(spark, data_dir), model_uri, outlook_uri
    )


def customer_spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 90-day customer spend model, then backtest it on the last 90 days."""
    daily_purchases = materialize(
        outlook.aggregate_daily_purchases(load_silver(spark, data_dir))
    )
    cutoff = get_training_cutoff(daily_purchases, outlook.HORIZON_DAYS)
    model_uri = create_scratch_location(spark, "spend.json")
    outlook.train_spend_model(
        outlook.build_training_examples(daily_purchases, cutoff)
    ).save(spark, model_uri)
    return outlook.backtest_spend(
        daily_purchases, cutoff, outlook.OutlookModel.load(spark, model_uri)
    )


def country_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of daily revenue per country on the last four weeks."""
    daily_revenue = materialize(forecast.daily_revenue(load_silver(spark, data_dir)))
    return forecast.backtest_forecast(
        daily_revenue, get_training_cutoff(daily_revenue, forecast.HORIZON_DAYS)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not bought and backtest on the last 90 days."""
    purchases = materialize(
        recommendations.aggregate_product_purchases(load_sales(spark, data_dir))
    )
    cutoff = get_training_cutoff(purchases, recommendations.HORIZON_DAYS, "last_day")
    return recommendations.backtest_recommendations(purchases, cutoff, size=10)

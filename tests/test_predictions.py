"""Backtest predictions on a holdout period against simple baselines they should match or beat."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    collect_multiset,
    line,
    get_sample_folder,
    fetch_sql_rows,
    table,
    write_parquet,
)
from tillroll.models import backtest, forecast, outlook
from tillroll.models.recommendations import _cluster_by_preference, recommend
from tillroll.plans.predictions import (
    build_forecast,
    build_outlook,
    build_recommendations,
)
from tillroll.queries import predictions
from tillroll.queries.inputs import load_silver
from tillroll.queries.shared_sql import SILVER_WITH_DATE

PURCHASE_SCHEMA = "customer_id bigint, day date, lines bigint, spend double"
REVENUE_SCHEMA = "country string, day date, revenue double"


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.01")


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_beats_recency_baseline(spark, folder):
    result = predictions.customer_churn_prediction(spark, folder).toPandas()
    expected_rows = fetch_sql_rows(
        f"""SELECT customer_id, min(age) FILTER (age >= 0) AS recency, min(age) >= 0
        FROM (SELECT *, max(invoice_date::DATE) OVER () - 90 - invoice_date::DATE AS age
              FROM {SILVER_WITH_DATE})
        GROUP BY customer_id HAVING recency IS NOT NULL""",
        folder,
    )
    assert sorted(row[:3] for row in result.itertuples(index=False)) == sorted(
        expected_rows
    )
    assert result.churn_probability.between(0, 1).all()
    baseline_auc = area_under_roc(result.recency, result.churned)
    assert area_under_roc(result.churn_probability, result.churned) > baseline_auc


def test_area_under_roc_equals_fraction_of_concordant_pairs(cluster):
    rows = [(n % 37, 1, n % 37 > 25 or n % 5 == 0) for n in range(300)]
    scores = {
        label: [row[0] for row in rows if row[2] == label] for label in (True, False)
    }
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    ]
    scored_df = table(cluster, rows, "score int, constant int, outcome boolean")
    auc_df = backtest.area_under_roc(scored_df, ["score", "constant"], "outcome")
    assert dict(
        auc_df.select("predictor", "area_under_roc").collect()
    ) == pytest.approx({"score": sum(pair_scores) / len(pair_scores), "constant": 0.5})


def test_published_predictions_start_after_last_invoice_date(spark, tmp_path):
    # Customer n buys weekly for 5 * n weeks, so only the last customer is still active at the end.
    mondays = [at("2023-01-02") + timedelta(weeks=week) for week in range(60)]
    rows = [
        line(customer_id=n, stock_code=f"P{n % 2}", invoice_date=monday)
        for n in range(1, 13)
        for monday in mondays[: 5 * n]
    ]
    silver_uri = write_parquet(tmp_path / "silver", rows)
    last_day = rows[-1]["invoice_date"].date()
    outlook_df = build_outlook(
        spark, silver_uri, str(tmp_path / "model.json"), str(tmp_path / "outlook")
    )
    churned, *_, active = outlook_df.orderBy("customer_id").collect()
    assert (
        active.as_of == last_day
        and active.churn_probability < 0.5 < churned.churn_probability
    )
    assert active.expected_spend > 10 * churned.expected_spend

    forecast_df = build_forecast(spark, silver_uri, str(tmp_path / "forecast"), days=7)
    assert collect_multiset(forecast_df.where("forecast_revenue > 0")) == {
        ("UK", last_day + timedelta(7), 2.5): 1
    }
    recommendations_df = build_recommendations(
        spark, silver_uri, str(tmp_path / "suggested")
    )
    assert collect_multiset(recommendations_df) == {
        (n, 1, f"P{1 - n % 2}"): 1 for n in range(1, 13)
    }


def test_spend_model_beats_past_spend_baseline_and_approximates_total(spark, folder):
    result = predictions.customer_spend_prediction(spark, folder).toPandas()
    expected_rows = fetch_sql_rows(
        f"""SELECT customer_id, coalesce(sum(quantity * price) FILTER (known), 0),
            coalesce(sum(quantity * price) FILTER (NOT known), 0)
        FROM (SELECT *, invoice_date::DATE <= max(invoice_date::DATE) OVER () - 90 AS known
              FROM {SILVER_WITH_DATE})
        GROUP BY customer_id HAVING bool_or(known) ORDER BY customer_id""",
        folder,
    )
    rows = sorted(row[:3] for row in result.itertuples(index=False))
    assert rows == [pytest.approx(expected, abs=1e-4) for expected in expected_rows]
    rank_correlation = result.rank().corr()["actual_spend"]
    assert rank_correlation["predicted_spend"] > rank_correlation["past_spend"]
    assert (result.predicted_spend >= 0).all()
    assert 0.5 < result.predicted_spend.sum() / result.actual_spend.sum() < 2


def test_data_after_cutoff_does_not_leak_into_features_or_labels(spark):
    daily_df = outlook.aggregate_daily_purchases(
        load_silver(spark, get_sample_folder("sf0.001"))
    )
    cutoff = date(2023, 11, 1)

    def collect_model_inputs(purchases_df):
        scoring_df = outlook.build_snapshots(purchases_df, [cutoff]).drop(
            "churned", "next_spend"
        )
        training_df = outlook.build_training_examples(purchases_df, cutoff).rows
        inputs_df = training_df.unionByName(scoring_df, allowMissingColumns=True)
        return collect_multiset(
            inputs_df.withColumns({name: F.round(name, 5) for name in outlook.FEATURES})
        )

    assert collect_model_inputs(daily_df) == collect_model_inputs(
        daily_df.where(F.col("day") <= cutoff)
    )


def test_170_days_of_history_is_enough_to_fit_coefficients(spark, folder):
    daily_df = outlook.aggregate_daily_purchases(load_silver(spark, folder))
    daily_df = daily_df.where(
        F.col("day") > backtest.get_training_cutoff(daily_df, 170)
    )
    cutoff = backtest.get_training_cutoff(daily_df, 90)
    model = outlook.train_spend_model(outlook.build_training_examples(daily_df, cutoff))
    for submodel in (model.churn_odds, model.spend_if_active):
        assert submodel.trained and tuple(submodel.weights) == outlook.FEATURES
    churn = outlook.backtest_churn(daily_df, cutoff, model).toPandas()
    baseline_auc = area_under_roc(churn.recency, churn.churned)
    assert area_under_roc(churn.churn_probability, churn.churned) > baseline_auc


def test_first_year_labels_affect_spend_model_fit(spark):
    cutoff = date(2024, 1, 1)
    days = [cutoff - timedelta(days_ago) for days_ago in range(0, 800, 9)]
    rows = [(n, day, 1, 5.0 * n) for n in (1, 2, 3) for day in days]
    examples = outlook.build_training_examples(
        table(spark, rows, PURCHASE_SCHEMA), cutoff
    )
    assert examples.rows.agg(F.min("as_of")).first()[0] == cutoff - timedelta(720)
    doubled = F.when(F.year("as_of") == 2022, 2).otherwise(1) * F.col("next_spend")
    modified = outlook.TrainingExamples(
        examples.rows.withColumn("next_spend", doubled), examples.label_days
    )
    before, after = (
        outlook.train_spend_model(dataset).spend_if_active
        for dataset in (examples, modified)
    )
    assert abs(before.intercept - after.intercept) > 0.01


def test_model_without_labels_falls_back_to_priors_and_reports_untrained(
    spark, tmp_path, caplog
):
    daily_df = table(
        spark,
        [(1, date(2024, 1, 1), 1, -5.0), (2, date(2024, 3, 1), 1, 9.0)],
        PURCHASE_SCHEMA,
    )
    cutoff = date(2024, 3, 1)
    uri = str(tmp_path / "model.json")
    outlook.train_spend_model(outlook.build_training_examples(daily_df, cutoff)).save(
        spark, uri
    )
    model = outlook.OutlookModel.load(spark, uri)
    assert (model.churn_odds, model.spend_if_active) == (
        outlook.CHURN_PRIOR,
        outlook.SPEND_PRIOR,
    )
    assert not model.churn_odds.trained and "untrained" in caplog.text
    inactive, active = (
        outlook.backtest_churn(daily_df, cutoff, model).orderBy("customer_id").collect()
    )
    assert 1 > inactive.churn_probability > active.churn_probability > 0


def test_forecast_beats_four_week_seasonal_naive_baseline(spark, folder):
    rows = predictions.country_revenue_forecast(spark, folder).collect()
    daily_revenue = defaultdict(float)
    sql = f"SELECT country, invoice_date::DATE, sum(quantity * price) FROM {SILVER_WITH_DATE} GROUP BY ALL"
    daily_revenue.update(
        {
            (country, day): total or 0
            for country, day, total in fetch_sql_rows(sql, folder)
        }
    )
    actuals = [daily_revenue[row.country, row.day] for row in rows]
    assert [row.actual_revenue for row in rows] == pytest.approx(actuals)
    assert set(Counter(row.country for row in rows).values()) == {28}
    forecast_error = sum(abs(row.actual_revenue - row.forecast_revenue) for row in rows)
    baseline = [daily_revenue[row.country, row.day - timedelta(28)] for row in rows]
    assert forecast_error < sum(
        abs(actual - predicted) for actual, predicted in zip(actuals, baseline)
    )
    assert 0.5 < sum(row.forecast_revenue for row in rows) / sum(actuals) < 2


def test_forecast_repeats_weekly_pattern_and_ignores_data_after_cutoff(spark):
    cutoff = date(2024, 3, 31)
    days = [cutoff - timedelta(days_ago) for days_ago in range(70)]
    rows = [("UK", day, 10.0 * day.weekday()) for day in days] + [
        ("refunds", cutoff, -5.0)
    ]
    rows += [
        ("UK", cutoff + timedelta(1), 1e9),
        ("newcomer", cutoff + timedelta(1), 1.0),
    ]
    daily_df = table(spark, rows, REVENUE_SCHEMA)
    result = forecast.forecast(daily_df, cutoff).collect()
    assert Counter(row.country for row in result) == {"UK": 28, "refunds": 28}
    for country, day, revenue in result:
        assert revenue == pytest.approx(10.0 * day.weekday() if country == "UK" else 0)


def test_forecast_captures_yearly_seasonality_and_intermittent_demand(spark):
    cutoff = date(2024, 9, 15)
    days = [cutoff - timedelta(days_ago) for days_ago in range(1000)]
    rows = [("UK", day, 300.0 if day.month in (10, 11) else 100.0) for day in days]
    rows += [("rare", day, 70.0) for day in days[10::35]]
    result = forecast.forecast(table(spark, rows, REVENUE_SCHEMA), cutoff).collect()
    predicted = {(country, day): revenue for country, day, revenue in result}
    assert predicted["UK", date(2024, 9, 17)] == pytest.approx(100, rel=0.15)
    assert predicted["UK", date(2024, 10, 8)] == pytest.approx(300, rel=0.15)
    assert (
        20 < sum(revenue for country, _, revenue in result if country == "rare") < 200
    )


def test_recommendations_exclude_past_purchases_and_meet_popularity_baseline(
    spark, folder
):
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommended = defaultdict(dict)
    purchases_sql = f"""SELECT DISTINCT customer_id, stock_code,
        invoice_date::DATE <= max(invoice_date::DATE) OVER () - 90
        FROM {SILVER_WITH_DATE} WHERE stock_code IS NOT NULL"""
    for customer, code, is_training in fetch_sql_rows(purchases_sql, folder):
        (past_purchases if is_training else holdout_purchases)[customer].add(code)
    buyer_counts = Counter(code for codes in past_purchases.values() for code in codes)
    codes_by_popularity = sorted(
        buyer_counts, key=lambda code: (-buyer_counts[code], code)
    )

    rows = predictions.product_recommendations(spark, folder).collect()
    for customer, rank, code, bought_later in rows:
        recommended[customer][rank] = code
        assert bought_later == (code in holdout_purchases[customer])
    baseline_hits = 0
    for customer, codes in past_purchases.items():
        eligible = [code for code in codes_by_popularity if code not in codes]
        assert sorted(recommended[customer]) == list(range(1, len(eligible[:10]) + 1))
        assert len(set(recommended[customer].values()) & set(eligible)) == len(
            eligible[:10]
        )
        baseline_hits += len(holdout_purchases[customer].intersection(eligible[:10]))
    assert recommended.keys() == past_purchases.keys()
    assert sum(row.bought_later for row in rows) >= baseline_hits


def test_recommendations_reflect_customer_preferences(spark):
    rows = [(n, code) for n in range(30) for code in ("cup", "pot", "tray")]
    rows += [(n, code) for n in range(30, 62) for code in ("ball", "kite", "top")]
    rows += [(n, f"own {n}") for n in range(62)]
    rows += [(100, "cup"), (100, "pot"), (101, "ball"), (101, "kite")]
    result_df = recommend(
        table(spark, rows, "customer_id bigint, stock_code string"), size=1
    )
    assert collect_multiset(result_df.where("customer_id >= 100")) == {
        (100, 1, "tray"): 1,
        (101, 1, "top"): 1,
    }


def test_clustering_separates_customers_with_large_disjoint_product_sets(spark):
    purchases_df = spark.range(6 * 40_000).selectExpr(
        "id % 6 AS customer_id",
        "concat(if(id % 6 < 3, 'a', 'b'), id div 6) AS stock_code",
    )
    clusters = dict(
        _cluster_by_preference(purchases_df, 6, 2)
        .select("customer_id", "taste")
        .collect()
    )
    assert (
        clusters[0]
        == clusters[1]
        == clusters[2]
        != clusters[3]
        == clusters[4]
        == clusters[5]
    )


def test_no_recommendations_for_customers_who_bought_every_product(spark):
    purchases_df = table(
        spark, [(n, "cup") for n in range(20)], "customer_id bigint, stock_code string"
    )
    assert recommend(purchases_df).isEmpty()

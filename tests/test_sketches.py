"""Compare sketch estimates with exact results on data large enough to force approximation."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    line,
    get_sample_folder,
    fetch_sql_rows,
    table,
)
from tillroll.operators import sketches
from tillroll.queries import estimates
from tillroll.queries.shared_sql import MONTH_START, RFM, rollup_sql
from tillroll.schema import LINE_COLUMNS


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.1")


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_orders_and_customers_per_period(spark, folder):
    exact_rows = fetch_sql_rows(
        f"""SELECT grain, period_start, all_countries, country, count(*), count(DISTINCT invoice),
            count(DISTINCT customer_id)
        FROM {rollup_sql("'month', 'quarter', 'year', 'all'")} GROUP BY ALL""",
        folder,
    )
    rows = estimates.approx_distinct_kpi_rollup(spark, folder).collect()
    assert len(rows) == len(exact_rows)
    assert {row[:4]: row[4:] for row in rows} == {
        row[:4]: (row[4], about(row[5]), about(row[6])) for row in exact_rows
    }


def test_monthly_cardinality(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"""SELECT {MONTH_START}, '{name}', count(*), count(*) - count({name}),
        count(DISTINCT {name}) FROM invoice_lines GROUP BY ALL"""
        for name in LINE_COLUMNS
    )
    rows = estimates.approx_bronze_cardinality(spark, folder).collect()
    assert {row[:4]: row[4] for row in rows} == {
        row[:4]: about(row[4]) for row in fetch_sql_rows(exact_sql, folder)
    }


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    cardinality_df = sketches.estimate_monthly_cardinality(
        table(spark, [line(description="", country=None)])
    )
    distinct_counts = dict(
        cardinality_df.select("column_name", "distinct_estimate").collect()
    )
    assert (distinct_counts["description"], distinct_counts["country"]) == (1, 0)


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    columns = zip(
        *fetch_sql_rows(f"SELECT recency, frequency, monetary FROM {RFM}", folder)
    )
    sorted_values = {
        name: sorted(value for value in column if value is not None)
        for name, column in zip(["recency", "frequency", "monetary"], columns)
    }
    rows = estimates.approx_rfm_quantiles(spark, folder).collect()
    assert len(rows) == 18
    for feature, percentile, count, value in rows:
        assert count == len(sorted_values[feature])
        rank = percentile * count / 100
        tolerance = 0.001 * count + 1
        candidates = sorted_values[feature][
            math.ceil(rank - tolerance) - 1 : math.floor(rank + tolerance)
        ]
        assert pytest.approx(value) in candidates


def test_bronze_heavy_hitters_are_detected_within_tolerance(spark, folder):
    counts_sql = """SELECT name, value, count(*), (SELECT count(*) FROM invoice_lines)
        FROM (UNPIVOT (SELECT invoice, stock_code, customer_id::VARCHAR AS customer_id, country
                       FROM invoice_lines) ON COLUMNS(*))
        GROUP BY name, value"""
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(counts_sql, folder)
        if row[2] >= 0.005 * row[3]
    }
    estimated = {
        row[:2]: row[2:] for row in estimates.approx_heavy_keys(spark, folder).collect()
    }
    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, counts in estimated.items():
        count, total = exact[key]
        assert counts == (pytest.approx(count, abs=0.001 * total), total)


def test_heavy_hitter_at_one_percent_threshold_is_detected_among_unique_values(spark):
    key = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    heavy_hitters_df = sketches.heavy_values(
        spark.range(400_000).select(key.alias("key")), ["key"]
    )
    ((_, value, estimate, total),) = collect_multiset(heavy_hitters_df)
    assert (value, estimate, total) == ("-1", pytest.approx(4000, abs=400), 400_000)

"""Test the physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest

from tests.support import get_sample_folder, fetch_sql_rows
from tillroll.queries import all_queries, get_query_sql


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a function that returns a query's full physical plan, with reused exchanges marked."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        all_queries()[name](session, get_sample_folder("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "customer_rfm",
        "segment_assign_stored",
        "rfm_month_end_snapshots",
        "repurchase_gaps",
        "kpi_calendar_rollup",
        "weekday_hour_profile",
        "bronze_column_profile",
        "csv_schema_inference",
        "approx_heavy_keys",
        "approx_rfm_quantiles",
        "measure_spread",
        "measure_vectors",
    ],
)
def test_source_is_scanned_once_without_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan.*/invoice_\w+\.parquet", plan)) <= 1
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_cleaning_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan_of("customer_rfm"))
    for predicate in (
        "IsNotNull(invoice)",
        "IsNotNull(customer_id)",
        "GreaterThan(quantity,0)",
    ):
        assert predicate in pushed_filters


def test_description_column_is_pruned_when_deduplication_is_not_needed(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of("repurchase_gaps"))
    assert "description" not in read_schema


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of("top_products_by_country_month")
    )


def test_null_counts_avoid_hash_partitioning(plan_of):
    assert "hashpartitioning" not in plan_of("bronze_null_counts")


def test_preview_limits_rows_without_sorting(spark, plan_of):
    assert re.search("CollectLimit 10", plan_of("bronze_preview"))
    assert (
        all_queries()["bronze_preview"](spark, get_sample_folder("sf0.001")).count()
        == 10
    )


def test_names_by_preference_matches_sql_row_order(cluster):
    query = all_queries()["names_by_preference"]
    folder = get_sample_folder("sf0.001")
    assert query(cluster, folder).collect() == fetch_sql_rows(
        get_query_sql(query), folder
    )

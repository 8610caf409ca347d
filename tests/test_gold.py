import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from tests.support import (
    assert_same_frames,
    at,
    collect_multiset,
    list_data_files,
    line,
    table,
)
from tillroll.models.scaling import SCALED_MEASURES, Scaling, scaled_customers
from tillroll.models.segments import STANDARD_MODEL
from tillroll.models.vectors import vector_to_columns
from tillroll.operators.cleaning import clean_lines, clean_lines_as_landed
from tillroll.operators.customers import MEASURES, compute_rfm
from tillroll.operators.products import catalog
from tillroll.operators.sales import performance
from tillroll.plans.gold import build_gold, export_facts, export_names, publish
from tillroll.sources.tables import SchemaMismatch


@pytest.fixture(scope="module")
def silver(small_bronze):
    return clean_lines(small_bronze)


def test_customer_features(silver):
    rows = scaled_customers(silver).orderBy("customer_id").collect()
    expected = [
        (1.0, 85, 2, 10.0, 0.865995, 0.866025, -0.288675),
        (2.0, 85, 2, 18.0, 0.865995, 0.866025, 0.481125),
        (3.0, 1, 1, 24.0, -0.855747, -0.866025, 1.058475),
        (4.0, 0, 1, 0.0, -0.876244, -0.866025, -1.250926),
    ]
    assert list(map(tuple, rows)) == [pytest.approx(row, abs=1e-6) for row in expected]


def test_scaled_features_match_mllib_standard_scaler(silver):
    vectors_df = VectorAssembler(inputCols=list(MEASURES), outputCol="raw").transform(
        compute_rfm(silver)
    )
    scaler = StandardScaler(inputCol="raw", outputCol="scores", withMean=True)
    expected_df = scaler.fit(vectors_df).transform(vectors_df)
    assert_same_frames(
        scaled_customers(silver).select(*SCALED_MEASURES),
        expected_df.select(*vector_to_columns("scores", SCALED_MEASURES)),
    )


def test_scaling_handles_constant_single_value_and_all_null_columns(spark):
    rows = [(0.1, None, None)] * 20 + [(0.1, 7.0, None)]
    features_df = table(
        spark, rows, "constant double, lone double, missing double"
    ).repartition(7)
    scaled_df = (
        Scaling.fit(features_df, features_df.columns)
        .apply(features_df)
        .drop(*features_df.columns)
    )
    assert collect_multiset(scaled_df) == {(0.0, None, None): 20, (0.0, 0.0, None): 1}


def test_performance_groups_by_full_timestamp(silver):
    assert set(collect_multiset(performance(silver))) == {
        (at("2024-01-07 09:00"), "UK", 20.0, 8, 2, 2, 2024, 1, 1, 1, 10.0),
        (at("2024-01-07 15:00"), "UK", 8.0, 1, 1, 1, 2024, 1, 1, 1, 8.0),
        (at("2024-03-31 23:59"), "France", 24.0, 3, 1, 1, 2024, 1, 3, 1, 24.0),
        (at("2024-04-01 00:01"), "France", 0.0, 5, 1, 1, 2024, 2, 4, 2, 0.0),
    }


def test_catalog_selects_longest_description_and_breaks_ties_by_sort_order(
    spark, silver
):
    assert dict(catalog(silver).collect()) == {
        "A1": "MUG, RED",
        "B2": "TEA BOX",
        "C3": None,
    }
    rows = [("a", ""), ("a", None), (None, "\U0001f381"), (None, "Ａ")]
    edge_cases_df = table(spark, rows, "stock_code string, description string")
    assert dict(catalog(edge_cases_df).collect()) == {"a": "", None: "Ａ"}


def test_both_silver_variants_produce_same_gold_tables(spark, small_bronze, tmp_path):
    uri, results = str(tmp_path / "silver"), []
    for clean in (clean_lines, clean_lines_as_landed):
        clean(small_bronze).write.mode("overwrite").parquet(uri)
        tables = build_gold(spark, uri, str(tmp_path / "gold"))
        results.append({name: collect_multiset(df) for name, df in tables.items()})
    assert results[0] == results[1]


def test_customer_schema_change_requires_replace_schema(silver, tmp_path):
    publish("customer_features", silver, str(tmp_path))
    cast_df = silver.withColumn("customer_id", F.col("customer_id").cast("bigint"))
    with pytest.raises(SchemaMismatch, match="customer_id"):
        publish("customer_features", cast_df, str(tmp_path))
    published_df = publish(
        "customer_features", cast_df, str(tmp_path), replace_schema=True
    )
    assert published_df.dtypes[0] == ("customer_id", "bigint")


def test_fact_export_is_partitioned_by_month(silver, tmp_path):
    facts_df = export_facts(
        silver,
        catalog(silver),
        STANDARD_MODEL.assign(compute_rfm(silver)),
        str(tmp_path),
    )
    partition_dirs = sorted(
        str(path.parent.relative_to(tmp_path)) for path in list_data_files(tmp_path)
    )
    assert partition_dirs == [f"year=2024/month={month}" for month in (1, 3, 4)]
    assert facts_df.count() == 6


def test_name_export_files_are_sorted_by_position(cluster, tmp_path):
    rows = [
        line(stock_code=f"P{n % 40}", description="x" * (n % 7)) for n in range(200)
    ]
    export_names(table(cluster, rows), str(tmp_path))
    parts = [
        cluster.read.parquet(str(path)).collect()
        for path in sorted(list_data_files(tmp_path))
    ]
    assert len(parts) > 1
    assert [row.position for part in parts for row in part] == list(range(1, 201))

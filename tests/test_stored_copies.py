"""Test that jobs on large stored tables compare full rows only for candidate duplicates."""

import pytest

from tests.support import collect_multiset, with_read_counter, line, table
from tillroll.operators import rows as row_operators
from tillroll.operators.cleaning import clean_stored_lines
from tillroll.operators.reconciliation import reconcile_by_month
from tillroll.plans.gold import publish
from tillroll.plans.increments import IncrementalSilver
from tillroll.plans.silver import build_silver, build_silver_with_rejects
from tillroll.schema import LINE_SCHEMA

LINE_COUNT = 120_000


@pytest.fixture(scope="module")
def bronze_uri(spark, tmp_path_factory):
    """Write unique synthetic sales lines plus two duplicates of each of the first three; return the URI."""
    ids_df = spark.range(LINE_COUNT, numPartitions=2).union(
        spark.range(6).selectExpr("id % 3")
    )
    lines_df = ids_df.selectExpr(
        "string(id DIV 10) AS invoice",
        "string(id % 10) AS stock_code",
        "if(id % 2 = 0, 'MUG', NULL) AS description",
        "2 AS quantity",
        "TIMESTAMP_NTZ'2024-01-07 09:00:00' AS invoice_date",
        "2.5D AS price",
        "id DIV 100 AS customer_id",
        "'UK' AS country",
    )
    uri = str(tmp_path_factory.mktemp("lake") / "bronze")
    lines_df.to(LINE_SCHEMA).write.parquet(uri)
    return uri


@pytest.fixture
def compared(monkeypatch):
    """Record the number of full rows shuffled by each deduplication."""
    counts = []
    per_distinct_row = row_operators._per_distinct_row

    def per_distinct_row_spy(df, *args):
        if "description" in df.columns:
            counts.append(df.count())
        return per_distinct_row(df, *args)

    monkeypatch.setattr(row_operators, "_per_distinct_row", per_distinct_row_spy)
    return counts


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # Hashing skips nulls, so (n, NULL) and (NULL, n) collide.
    column_exprs = [
        "if(id % 2 = 0, id DIV 2, NULL) AS one",
        "if(id % 2 = 1, id DIV 2, NULL) AS other",
    ]
    df = (
        spark.range(LINE_COUNT)
        .union(spark.range(2))
        .selectExpr("string(NULL) AS invoice", *column_exprs)
    )
    counts_df = row_operators.count_stored_copies(df)
    assert counts_df.count() == LINE_COUNT
    assert collect_multiset(counts_df.filter("copies > 1")) == {
        (None, 0, None, 2): 1,
        (None, None, 0, 2): 1,
    }


def test_cleaning_scans_bronze_at_most_four_times_and_materializes_only_hashes(
    spark, bronze_uri, monkeypatch
):
    materialized_columns = []
    materialize = row_operators.materialize

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(row_operators, "materialize", materialize_spy)
    bronze_df, rows_read = with_read_counter(spark.read.parquet(bronze_uri))
    assert clean_stored_lines(bronze_df).count() == LINE_COUNT
    assert rows_read.value <= 4 * (LINE_COUNT + 6)
    assert materialized_columns == ["_hash"]


@pytest.mark.parametrize("copies", [0, 2])
def test_small_table_is_scanned_at_most_twice(spark, copies):
    edge_case_rows = [
        line(),
        line(invoice=None),
        line(description=""),
        dict.fromkeys(line()),
    ]
    df, rows_read = with_read_counter(table(spark, edge_case_rows * copies))
    actual = collect_multiset(row_operators.count_stored_copies(df))
    assert actual == {(*row.values(), copies): 1 for row in edge_case_rows * copies}
    assert rows_read.value <= 2 * len(edge_case_rows) * copies


def test_duplicates_with_skewed_invoice_key_are_spread_across_partitions(cluster):
    ids_df = cluster.range(2 * LINE_COUNT, numPartitions=2)
    df = ids_df.selectExpr("string(NULL) AS invoice", "id DIV 2 AS item")
    counts_df = row_operators.count_stored_copies(df)
    by_partition = counts_df.selectExpr(
        "spark_partition_id() AS task", "copies"
    ).groupBy("task", "copies")
    partition_sizes = by_partition.count().collect()
    assert sum(size for _, _, size in partition_sizes) == LINE_COUNT
    assert all(
        copies == 2 and size < LINE_COUNT / 4 for _, copies, size in partition_sizes
    )


def test_build_silver_shuffles_few_full_rows(spark, bronze_uri, compared, tmp_path):
    silver_df = build_silver(spark, bronze_uri, str(tmp_path / "silver"))
    assert silver_df.count() == silver_df.distinct().count() == LINE_COUNT
    assert max(compared) < 500


def test_build_silver_with_rejects_shuffles_few_full_rows(
    spark, bronze_uri, compared, tmp_path
):
    uris = str(tmp_path / "silver"), str(tmp_path / "rejects")
    rejects_df = build_silver_with_rejects(spark, bronze_uri, *uris)
    assert collect_multiset(rejects_df.select("stock_code", "reason")) == {
        (code, "duplicate"): 2 for code in "012"
    }
    assert max(compared) < 500


def test_reconciliation_shuffles_few_full_rows(spark, bronze_uri, compared, tmp_path):
    bronze_df = spark.read.parquet(bronze_uri)
    performance_df = publish(
        "business_performance", bronze_df.distinct(), str(tmp_path)
    )
    (month,) = reconcile_by_month(
        bronze_df, bronze_df.distinct(), performance_df
    ).collect()
    assert (month.bronze_rows, month.duplicate_rows, month.silver_rows) == (
        LINE_COUNT + 6,
        6,
        LINE_COUNT,
    )
    assert max(compared) < 500


def test_initial_merge_shuffles_few_full_rows(spark, bronze_uri, compared, tmp_path):
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    silver.merge(spark.read.parquet(bronze_uri))
    assert silver.read().count() == silver.read().distinct().count() == LINE_COUNT
    assert max(compared) < 500

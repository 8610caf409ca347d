"""Tests for full-row comparisons: exact counts and partition sizes independent of session config."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset
from tillroll.operators import rows as row_operators


def generate_lines(spark, num_rows, invoice_expr="id DIV 10"):
    lines_df = spark.range(num_rows, numPartitions=4)
    return lines_df.selectExpr(f"string({invoice_expr}) AS invoice", "id AS item")


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("name", ["distinct_rows", "count_copies", "mark_new"])
def test_partition_count_scales_with_row_count(spark, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    lines_df = generate_lines(session, 250_000)
    args = [lines_df.limit(0), lines_df] if name == "mark_new" else [lines_df]
    partition_sizes = count_rows_per_partition(getattr(row_operators, name)(*args))
    assert sum(partition_sizes) == 250_000 and max(partition_sizes) < 100_000


def test_skewed_invoice_is_spread_across_partitions_and_duplicates_are_counted(cluster):
    lines_df = generate_lines(cluster, 200_000, "if(id < 150000, NULL, id)")
    counts_df = row_operators.count_copies(
        lines_df.union(lines_df.filter("item IN (7, 199999)"))
    )
    partition_sizes = count_rows_per_partition(counts_df)
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000
    assert collect_multiset(counts_df.filter("copies > 1")) == {
        (None, 7, 2): 1,
        ("199999", 199_999, 2): 1,
    }

"""Test that a full refresh shuffles few rows per order and stores its tables compactly."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import assert_same_frames, list_data_files, line, table
from tillroll.operators.sales import performance
from tillroll.sources.tables import replace_table

ORDER_COUNT = 4000


def generate_sales(spark):
    """Generate synthetic five-line orders, each with its own timestamp, customer and products."""
    return spark.range(5 * ORDER_COUNT, numPartitions=2).selectExpr(
        "string(id DIV 5) AS invoice",
        "concat('MUG ', hash(id)) AS description",
        "2 AS quantity",
        "timestampadd(MINUTE, id DIV 5, TIMESTAMP_NTZ'2024-01-07 09:00:00') AS invoice_date",
        "2.5D AS price",
        "id DIV 5 AS customer_id",
        "'UK' AS country",
    )


def count_shuffled_rows(plan):
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def get_stored_bytes(folder):
    return sum(path.stat().st_size for path in list_data_files(folder))


def test_performance_shuffles_at_most_four_rows_per_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    metrics_df = performance(generate_sales(session))
    assert len(metrics_df.collect()) == ORDER_COUNT
    assert (
        ORDER_COUNT
        <= count_shuffled_rows(metrics_df._jdf.queryExecution().executedPlan())
        <= 4 * ORDER_COUNT
    )


def test_performance_counts_are_exact_with_shared_and_null_keys(cluster):
    order_keys = [
        ("1", 1),
        ("1", 1),
        ("1", 2),
        ("2", 2),
        ("3", None),
        (None, 1),
        (None, None),
    ]
    variants = [{}, {"country": None}, {"invoice_date": None, "price": None}]
    rows = [
        line(invoice=i, customer_id=c, **overrides)
        for i, c in order_keys
        for overrides in variants
    ]
    lines_df = table(
        cluster, [*rows, line(invoice=None, customer_id=None, country="France")]
    )
    expected_df = lines_df.groupBy("invoice_date", "country").agg(
        F.expr("sum(quantity * price) AS revenue"),
        F.expr("sum(quantity) AS sales_volume"),
        F.expr("count(DISTINCT invoice) AS order_count"),
        F.expr("count(DISTINCT customer_id) AS customer_count"),
    )
    assert_same_frames(performance(lines_df).select(expected_df.columns), expected_df)


def test_high_cardinality_table_is_smaller_than_default_parquet_write(spark, tmp_path):
    sales_df = generate_sales(spark)
    sales_df.write.parquet(str(tmp_path / "plain"))
    assert_same_frames(replace_table(sales_df, str(tmp_path / "table")), sales_df)
    assert get_stored_bytes(tmp_path / "table") < 0.8 * get_stored_bytes(
        tmp_path / "plain"
    )


def test_replace_table_respects_session_compression_codec(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    replace_table(session.range(10, numPartitions=1), str(tmp_path / "table"))
    (path,) = list_data_files(tmp_path / "table")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"

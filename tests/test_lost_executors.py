"""Tests that query results are unaffected by repeated executor loss."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from tests.support import assert_matches_sql, get_sample_folder
from tillroll.queries import all_queries, get_query_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark, seconds_apart=1.5):
    stop_event = Event()

    def inject_failures():
        while not stop_event.wait(seconds_apart):
            simulate_executor_loss(spark)

    injector_thread = Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "product_abc_classes",
        "price_outlier_lines",
        "gold_layer_build",
        "silver_rejects",
    ],
)
def test_results_are_correct_after_executor_loss(cluster, name):
    query = all_queries()[name]
    folder = get_sample_folder("sf0.001")
    with losing_executors(cluster):
        result_df = query(cluster, folder)
    simulate_executor_loss(cluster)
    assert_matches_sql(result_df, get_query_sql(query), folder)

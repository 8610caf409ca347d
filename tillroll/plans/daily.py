"""Daily pipeline that validates new deliveries and updates silver, gold and customer segments."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.scaling import Scaling
from tillroll.models.segments import SegmentModel
from tillroll.operators.audit import union_table_results
from tillroll.operators.customers import MEASURES
from tillroll.operators.deliveries import delivery_verdicts
from tillroll.operators.reconciliation import compute_table_totals
from tillroll.plans.audits import report_gold, report_lines
from tillroll.plans.bronze import publish_or_quarantine_deliveries
from tillroll.plans.increments import IncrementalSilver
from tillroll.plans.lake import Lake
from tillroll.plans.upkeep import merge_into_lake, merged_performance, rebuild_followers
from tillroll.schema import LINE_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import list_partition_values


def run_deliveries(spark: SparkSession, feed_uri: str, root: str) -> DataFrame:
    """Validate complete deliveries, merge those that pass into the lake, and return the verdicts.

    The first run bootstraps from the lake's bronze table, if it exists. Customers are labelled with
    the model stored at ``models/segments.json``. A failed stage aborts the run. Replaying
    deliveries or batching them differently gives the same result. A delivery that is resent with
    different contents replaces its previous version, including in silver and gold.
    """
    lake = Lake(spark, root)
    model = SegmentModel.load(spark, lake.uri("segment_model"))
    feed = spark.read.parquet(feed_uri)
    last_history_increment = _merge_bronze_history(lake)
    validation_df = materialize(delivery_verdicts(feed))
    passed_by_id = dict(validation_df.select("delivery_id", "passed").collect())
    passed_ids = [
        delivery_id for delivery_id in passed_by_id if passed_by_id[delivery_id]
    ]
    _delete_replaced_lines(
        lake, feed, passed_by_id.keys(), passed_ids, after=last_history_increment
    )
    verdicts = publish_or_quarantine_deliveries(
        feed, lake.uri("published"), lake.uri("quarantine"), validation_df
    )
    merge_into_lake(_select_delivery_lines(lake.read("published"), passed_ids), lake)
    score_merged_customers(lake, model)

    tables = read_merged_tables(lake)
    silver = tables.pop("silver")
    _ = tables.pop("segments")
    audits = [
        partial(report_lines, {"silver": silver}, lake.uri("silver_report")),
        partial(report_gold, tables, lake.uri("gold_report")),
    ]
    run_concurrently(spark, audits)
    return verdicts


def score_merged_customers(lake: Lake, model: SegmentModel) -> None:
    """Recompute and overwrite the z-scores and segments from the merged customer measures."""
    measures = lake.read("merged_customers").select("customer_id", *MEASURES)
    jobs = [
        lambda: lake.table("merged_features").replace_rows(
            Scaling.fit(measures).apply(measures)
        ),
        lambda: lake.table("merged_segments").replace_rows(model.assign(measures)),
    ]
    run_concurrently(lake.spark, jobs)


def read_merged_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read the tables maintained by the daily run, in the same form a full refresh produces."""
    return {
        "silver": lake.read("merged_silver"),
        "customer_features": lake.read("merged_features"),
        "business_performance": merged_performance(lake).read(),
        "product_catalog": lake.read("merged_catalog"),
        "segments": lake.read("merged_segments"),
    }


def compute_delivery_totals(lake: Lake) -> DataFrame:
    """Return the row count and total amount of the published, quarantine and merged tables."""
    tables = {
        name: lake.read(name) for name in ("published", "quarantine")
    } | read_merged_tables(lake)
    totals = {name: compute_table_totals(df) for name, df in tables.items()}
    return union_table_results(totals).drop("column_count")


def _select_delivery_lines(feed: DataFrame, delivery_ids: Collection[int]) -> DataFrame:
    return feed.filter(F.col("delivery_id").isin(list(delivery_ids))).select(
        *LINE_COLUMNS
    )


def _merge_bronze_history(lake: Lake) -> int:
    """Merge each version of the bronze table once and return the last historical increment."""
    checkpoint_uri = files.join_uri(lake.root, "_runs", "history.json")
    checkpoint = files.read_progress(lake.spark, checkpoint_uri)
    version = files.fingerprint(lake.spark, lake.uri("bronze"))
    if not checkpoint or checkpoint["version"] != version:
        if version:
            merge_into_lake(lake.read("bronze"), lake)
        silver = IncrementalSilver(lake.spark, lake.uri("merged_silver"))
        checkpoint = {"version": version, "increment": silver.last_increment()}
        files.write_json(lake.spark, checkpoint_uri, checkpoint)
    return checkpoint["increment"]


def _delete_replaced_lines(
    lake: Lake,
    feed: DataFrame,
    incoming_ids: Collection[int],
    passed_ids: Collection[int],
    after: int,
) -> None:
    """Delete from silver the delivered lines that will no longer be published after this run.

    This runs before publishing, so a retry after a failure here still finds the previous versions.
    """
    published_ids = set(
        map(
            int, list_partition_values(lake.spark, lake.uri("published"), "delivery_id")
        )
    )
    resent_ids = published_ids.intersection(incoming_ids)
    if not resent_ids:
        return
    published_df = lake.read("published")
    stale_df = materialize(
        _select_delivery_lines(published_df, resent_ids).subtract(
            _select_delivery_lines(feed, passed_ids)
        )
    )
    if not stale_df.isEmpty():
        deletes_df = materialize(
            stale_df.subtract(
                _select_delivery_lines(published_df, published_ids - resent_ids)
            )
        )
        IncrementalSilver(lake.spark, lake.uri("merged_silver")).remove(
            deletes_df, after
        )
        rebuild_followers(lake)

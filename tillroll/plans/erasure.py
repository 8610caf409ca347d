"""Jobs that erase customers from every layer of a lake, on request or when retention expires."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.segments import SegmentModel
from tillroll.operators.audit import union_table_results
from tillroll.operators.cleaning import conform_silver, is_present
from tillroll.operators.lookup import Dimension, lookup_all
from tillroll.operators.reconciliation import compute_table_totals
from tillroll.operators.rows import max_subquery
from tillroll.plans.audits import write_marker
from tillroll.plans.daily import score_merged_customers
from tillroll.plans.gold import GOLD_TABLES, build_segments, publish
from tillroll.plans.increments import MONTH, IncrementalSilver
from tillroll.plans.lake import Lake
from tillroll.plans.upkeep import rebuild_followers
from tillroll.schema import normalize_column_name
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import (
    purge_previous_version,
    read_table,
    replace_partitions,
)

# Raw and cleaned invoice line tables, mapped to their partition columns.
_LINE_TABLES = {
    "bronze": None,
    "silver": None,
    "published": "delivery_id",
    "quarantine": "delivery_id",
    "late_lines": "batch",
    "merged_silver": MONTH,
    "on_time_silver": MONTH,
}
# Staging directories in which a killed job may have left data.
_WORK_FOLDERS = "{_temporary,.spark-staging-*,_merging-*,_compacting-*}"


class ErasureIncomplete(RuntimeError):
    """Raised when the lake may still contain rows of a customer who should have been erased."""


def lapsed_customers(lines: DataFrame, days: int) -> DataFrame:
    """Return customers whose latest line is more than ``days`` older than the latest overall."""
    latest_df = lines.groupBy("customer_id").agg(F.max("invoice_date").alias("latest"))
    has_lapsed = F.datediff(max_subquery(latest_df, "latest"), "latest") > days
    return latest_df.filter(is_present(lines, "customer_id") & has_lapsed).select(
        "customer_id"
    )


def erase_listed(
    spark: SparkSession, root: str, customers_uri: str, file_format: str = "parquet"
) -> DataFrame:
    """Erase the customers in a Parquet table's ``customer_id`` column from every lake layer."""
    return erase_customers(
        Lake(spark, root, file_format), read_table(spark, customers_uri)
    )


def erase_lapsed(
    spark: SparkSession, root: str, days: int = 365, file_format: str = "parquet"
) -> DataFrame:
    """Erase customers who have been inactive for more than ``days`` from every lake layer."""
    lake = Lake(spark, root, file_format)
    activity_by_table = {
        name: conform_silver(lake.read(name)).select("customer_id", "invoice_date")
        for name in lake.tables()
        if name in _LINE_TABLES and name != "silver"
    }
    return erase_customers(
        lake, lapsed_customers(union_table_results(activity_by_table), days)
    )


def erase_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    """Delete the given customers' rows, rebuild the derived tables, and verify the erasure.

    Retained previous table versions are purged too. Returns each table's ``rows_before``,
    ``rows_after`` and ``amount_after``. A failed erasure is safe to retry.
    """
    erasure_ids = Dimension.measure(
        materialize(
            customers.select(F.col("customer_id").alias("_listed")).dropna().distinct()
        ),
        ["_listed"],
    )
    table_names = lake.tables()
    counts_before = run_concurrently(
        lake.spark, [lambda name=name: lake.read(name).count() for name in table_names]
    )
    line_tables = [name for name in table_names if name in _LINE_TABLES]
    run_concurrently(
        lake.spark,
        [partial(_remove_rows, lake, name, erasure_ids) for name in line_tables],
    )
    _rebuild_derived(lake, table_names)
    derived_tables = [name for name in table_names if name not in line_tables]
    run_concurrently(
        lake.spark,
        [partial(_remove_rows, lake, name, erasure_ids) for name in derived_tables],
    )
    run_concurrently(
        lake.spark,
        [partial(_verify_erasure, lake, name, erasure_ids) for name in table_names],
    )

    def summarise_table(name: str, rows_before: int) -> DataFrame:
        return compute_table_totals(lake.read(name)).select(
            F.lit(rows_before).cast("long").alias("rows_before"),
            F.col("row_count").alias("rows_after"),
            F.col("amount").alias("amount_after"),
        )

    return union_table_results(
        {
            name: summarise_table(name, count)
            for name, count in zip(table_names, counts_before)
        }
    )


def _join_on_customer(df: DataFrame, listed: Dimension, how: str) -> DataFrame | None:
    """Semi or anti join on the column that normalizes to ``customer_id``; return None if absent."""
    join_key = next(
        (name for name in df.columns if normalize_column_name(name) == "customer_id"),
        None,
    )
    if join_key is None:
        return None
    return lookup_all(df.withColumn("_listed", df[join_key]), [listed], how).drop(
        "_listed"
    )


def _remove_rows(lake: Lake, name: str, listed: Dimension) -> None:
    """Delete the listed customers' rows by rewriting the table or only its affected partitions."""
    partition_col = _LINE_TABLES.get(name)
    if partition_col == MONTH:
        df = IncrementalSilver(lake.spark, lake.uri(name)).stored()
    else:
        df = lake.read(name)
    matched_df = _join_on_customer(df, listed, "semi")
    if matched_df is None or matched_df.isEmpty():
        return
    if files.exists(lake.spark, files.join_uri(lake.uri(name), "_spark_metadata")):
        raise ErasureIncomplete(
            f"{lake.uri(name)} belongs to a stream, whose log names its files"
        )
    if partition_col is None:
        lake.table(name).replace(_join_on_customer(df, listed, "anti"))
        return
    affected_partitions = [
        value for (value,) in matched_df.select(partition_col).distinct().collect()
    ]
    retained_df = _join_on_customer(
        df.filter(F.col(partition_col).isin(affected_partitions)), listed, "anti"
    )
    replace_partitions(
        retained_df.hint("rebalance", partition_col),
        lake.uri(name),
        partition_col,
        affected_partitions,
    )


def _rebuild_derived(lake: Lake, table_names: list[str]) -> None:
    """Rebuild the derived tables, using the saved segment model or retraining if there is none."""
    spark, get_uri = lake.spark, lake.uri
    jobs = [
        partial(publish, name, lake.read("silver"), lake.gold_uri, lake.gold_format)
        for name in GOLD_TABLES
        if name in table_names
    ]
    if "marker" in table_names:
        jobs.append(partial(write_marker, lake.read("bronze"), get_uri("marker")))
    run_concurrently(spark, [*jobs, partial(rebuild_followers, lake)])

    has_model = files.exists(spark, get_uri("segment_model"))
    model = SegmentModel.load(spark, get_uri("segment_model")) if has_model else None
    if "customer_segments" in table_names and model:
        segments_table = lake.table("customer_segments")
        labelled_df = model.assign(lake.read("customer_features"))
        segments_table.replace_rows(labelled_df.select(*segments_table.read().columns))
    elif "customer_segments" in table_names:
        build_segments(
            spark,
            get_uri("customer_features"),
            get_uri("customer_segments"),
            lake.gold_format,
        )
    if "merged_segments" in table_names and model:
        score_merged_customers(lake, model)


def _verify_erasure(lake: Lake, name: str, listed: Dimension) -> None:
    table = lake.table(name)
    purge_previous_version(lake.read(name), table.uri, table.file_format)
    matched_df = _join_on_customer(lake.read(name), listed, "semi")
    if matched_df is not None and not matched_df.isEmpty():
        raise ErasureIncomplete(f"{table.uri} still names a listed customer")
    if orphaned_dirs := files.glob_uris(
        lake.spark, files.join_uri(table.uri, _WORK_FOLDERS)
    ):
        raise ErasureIncomplete(
            f"A killed job left rows in {orphaned_dirs}; remove them and run again"
        )

"""Incremental updates to silver and gold from a stream of feed rows.

Duplicate or late lines can arrive months after their invoice. Any watermark would either drop
lines or let duplicates through, so these jobs keep no per-line state in memory. Each micro-batch
is merged into an ``IncrementalSilver``, which deduplicates against only the affected months, and
the gold tables are then refreshed from it. The merge is idempotent, so a batch that Spark retries
after a failure adds no duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import filter_dated_lines, is_sale
from tillroll.operators.deliveries import is_late
from tillroll.operators.segment_reports import enrich, sales_dimensions
from tillroll.plans.increments import IncrementalSilver
from tillroll.plans.upkeep import LiveTable, MonthlyTable, upsert_customers
from tillroll.sources import files
from tillroll.sources.tables import GoldTable
from tillroll.streaming.job import StreamJob

ENRICHED_COLUMNS = (
    "feed_id",
    "invoice",
    "stock_code",
    "customer_id",
    "amount",
    "known_product",
    "product_name",
    "known_customer",
    "customer_segment",
)


def keep_silver(
    feed: DataFrame, silver: IncrementalSilver, *afterwards: Callable[[], object]
) -> StreamJob:
    """Build a job that cleans and merges each batch into silver, then calls ``afterwards``."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        silver.merge(batch_df)
        for callback in afterwards:
            callback()

    return StreamJob.for_each_batch(feed, merge_batch)


def maintain_monthly_table(feed: DataFrame, table: MonthlyTable) -> StreamJob:
    """Build a job that maintains a monthly table, correcting past months when late lines arrive."""
    return keep_silver(feed, table.silver, table.catch_up)


def keep_customers(
    feed: DataFrame, silver: IncrementalSilver, table: GoldTable
) -> StreamJob:
    """Build a job that upserts each customer's recency, frequency and monetary value (RFM)."""
    return keep_silver(feed, silver, lambda: upsert_customers(silver, table))


def keep_live_tables(
    feed: DataFrame, tables: Sequence[LiveTable], late_uri: str | None = None
) -> StreamJob:
    """Build a job that maintains tables of dated sales that arrive on time.

    Late sales are written to ``late_uri`` if it is set. The tables must share a dedicated silver
    table, which holds only on-time lines.
    """
    (silver,) = {table.silver for table in tables}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if late_uri:
            _store_batch(batch_df.filter(is_late()), late_uri, batch_id)
        silver.merge(batch_df.filter(~is_late()))
        for table in tables:
            table.catch_up()

    return StreamJob.for_each_batch(
        filter_dated_lines(feed).filter(is_sale(feed)), merge_batch
    )


def enrich_sales(
    feed: DataFrame, names: DataFrame, segments: DataFrame, uri: str
) -> StreamJob:
    """Build a job that appends sales to a table, enriched from stored name and segment lookups."""
    dimensions = sales_dimensions(names, segments)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _store_batch(
            enrich(batch_df, dimensions).select(*ENRICHED_COLUMNS), uri, batch_id
        )

    return StreamJob.for_each_batch(feed.filter(is_sale(feed)), append_batch)


def _store_batch(batch_df: DataFrame, uri: str, batch_id: int) -> None:
    """Write a batch to its own partition, overwriting it so that retries are idempotent."""
    batch_df.write.mode("overwrite").parquet(files.join_uri(uri, f"batch={batch_id}"))

"""Entry points that run the streaming jobs from source and sink URIs.

Each job processes the files added to a folder since its last checkpoint and then stops, or keeps
polling at the trigger interval ``every``. Each job and output needs its own checkpoint.
"""

from pyspark.sql import SparkSession

from tillroll.plans.gold import read_lookups
from tillroll.plans.lake import Lake
from tillroll.plans.upkeep import live_tables, merge_into_lake
from tillroll.sources.feed import stream_feed
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import GoldTable
from tillroll.streaming.audit import keep_arrival_audit
from tillroll.streaming.bronze import ingest_export_files
from tillroll.streaming.job import StreamJob
from tillroll.streaming.sales import enrich_sales, keep_live_tables


def follow_export(
    spark: SparkSession,
    csv_uri: str,
    bronze_uri: str,
    checkpoint_uri: str,
    every: str | None = None,
) -> None:
    """Ingest new CSV files from a folder into bronze, each exactly once."""
    ingest_export_files(spark, csv_uri, bronze_uri).run(checkpoint_uri, every)


def follow_feed(
    spark: SparkSession,
    feed_uri: str,
    root: str,
    checkpoint_uri: str,
    every: str | None = None,
) -> None:
    """Merge new feed files from a folder into a lake's merged silver and gold tables."""
    feed = stream_feed(spark, feed_uri)
    lake = Lake(spark, root)
    job = StreamJob.for_each_batch(
        feed, lambda batch_df, _: merge_into_lake(batch_df, lake)
    )
    job.run(checkpoint_uri, every)


def follow_live_sales(
    spark: SparkSession,
    feed_uri: str,
    root: str,
    checkpoint_uri: str,
    every: str | None = None,
) -> None:
    """Update a lake's hourly sales and buying sessions, routing late lines to a separate table."""
    lake = Lake(spark, root)
    job = keep_live_tables(
        stream_feed(spark, feed_uri), live_tables(lake), lake.uri("late_lines")
    )
    job.run(checkpoint_uri, every)


def follow_enrichment(
    spark: SparkSession,
    feed_uri: str,
    gold_uri: str,
    enriched_uri: str,
    checkpoint_uri: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Append new sales to a table, enriched with names and segments from gold as of startup."""
    # Snapshot the lookups, because a refresh can replace the gold files while the stream runs.
    names, segments = map(materialize, read_lookups(spark, gold_uri, file_format))
    job = enrich_sales(stream_feed(spark, feed_uri), names, segments, enriched_uri)
    job.run(checkpoint_uri, every)


def follow_audit(
    spark: SparkSession,
    feed_uri: str,
    audit_uri: str,
    checkpoint_uri: str,
    every: str | None = None,
) -> None:
    """Maintain a table of defect counts per arrival day."""
    job = keep_arrival_audit(stream_feed(spark, feed_uri), GoldTable(spark, audit_uri))
    job.run(checkpoint_uri, every)

"""Backfilling streaming jobs from archives.

The archive is written to a scratch landing folder in batches. The job stops after each batch and
resumes from its checkpoint, just as a scheduled job does.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.sources.csv_export import stream_export
from tillroll.sources.feed import split_by_arrival_time, stream_feed
from tillroll.sources.line_archive import (
    split_into_batches,
    unpack_export,
    decode_archived_file_name,
)
from tillroll.sources.scratch import create_scratch_location
from tillroll.streaming.bronze import ingest_export_files
from tillroll.streaming.job import StreamJob


def replay_feed(
    feed: DataFrame, build_job: Callable[[DataFrame], StreamJob], num_batches: int = 3
) -> None:
    """Replay an archived feed through a streaming job in arrival order."""
    spark = feed.sparkSession
    landing_uri = create_scratch_location(spark, "landing")
    checkpoint_uri = create_scratch_location(spark, "checkpoint")
    for batch_df in split_by_arrival_time(feed, num_batches):
        batch_df.write.mode("append").parquet(landing_uri)
        build_job(stream_feed(spark, landing_uri)).run(checkpoint_uri)


def replay_export(
    archive: DataFrame, bronze_uri: str, num_batches: int = 2
) -> DataFrame:
    """Stream archived export files into a new bronze table, and return the table."""
    spark = archive.sparkSession
    landing_uri = create_scratch_location(spark, "landing")
    checkpoint_uri = create_scratch_location(spark, "checkpoint")
    for batch_df in split_into_batches(archive, num_batches):
        unpack_export(batch_df, landing_uri)
        ingest_export_files(
            spark, landing_uri, bronze_uri, decode_archived_file_name()
        ).run(checkpoint_uri)
    return spark.read.schema(stream_export(spark, landing_uri).schema).parquet(
        bronze_uri
    )

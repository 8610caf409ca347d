"""The feed: invoice lines that arrive as Parquet files in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import timestamp_ntz_literal
from tillroll.schema import FEED_SCHEMA

# Limit the bytes per trigger so that a backlog doesn't become one oversized micro-batch.
BATCH_BYTES = 256 * 1024**3


def stream_feed(
    spark: SparkSession, uri: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a landing folder using ``FEED_SCHEMA``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(uri)


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed into roughly equal batches by arrival time, preserving all rows."""
    received_at = F.col("received_at")
    percentiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        feed.agg(F.percentile_approx(received_at, percentiles)).first()[0] or []
    )
    batch_index = sum(
        (
            (received_at > timestamp_ntz_literal(boundary)).cast("int")
            for boundary in boundaries[1:]
        ),
        F.lit(0),
    )
    return [feed.filter(batch_index == i) for i in range(num_batches)]

"""Streaming data quality audit of the feed."""

from pyspark.sql import DataFrame

from tillroll.operators.deliveries import count_defects_by_arrival_day
from tillroll.sources.tables import GoldTable
from tillroll.streaming.job import StreamJob

_STATE_PARTITIONS = 4


def keep_arrival_audit(feed: DataFrame, table: GoldTable) -> StreamJob:
    """Build a job that maintains a table of defect counts per arrival day.

    The counts are held in Spark's state store. With one row per calendar day, rewriting the whole
    table after every micro-batch is cheaper than detecting changed rows.
    """

    def write_batch(daily_counts_df: DataFrame, _: int) -> None:
        table.replace(daily_counts_df)

    writer = (
        count_defects_by_arrival_day(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    return StreamJob(feed.sparkSession, writer, _STATE_PARTITIONS)

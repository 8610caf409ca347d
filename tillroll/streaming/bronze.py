"""Streaming ingestion of CSV export files into bronze."""

from pyspark.sql import Column, SparkSession

from tillroll.sources.csv_export import stream_export
from tillroll.streaming.job import StreamJob


def ingest_export_files(
    spark: SparkSession, csv_uri: str, bronze_uri: str, file_name: Column | None = None
) -> StreamJob:
    """Build a job that appends each new file's records, with its ``file_name``, to bronze.

    The checkpoint tracks processed input files and the sink's log tracks output files, so every
    file is ingested exactly once across restarts.
    """
    records_df = stream_export(spark, csv_uri, file_name)
    return StreamJob(
        spark, records_df.writeStream.format("parquet").option("path", bronze_uri)
    )

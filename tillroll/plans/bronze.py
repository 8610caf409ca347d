"""Jobs that ingest raw invoice lines into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.operators.deliveries import delivery_verdicts
from tillroll.operators.uploads import validate_lines, parse_valid_lines
from tillroll.session import run_concurrently
from tillroll.sources import compaction
from tillroll.sources.csv_export import read_by_header, read_export, read_inferred
from tillroll.sources.line_archive import archive_files
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import (
    list_partition_values,
    replace_partitions,
    replace_table,
)


def ingest_export(
    spark: SparkSession,
    csv_uri: str,
    bronze_uri: str,
    infer_types: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Overwrite the bronze table with all records of a CSV export, keeping its column names.

    No cleaning is applied. Fields are mapped by position, or by each file's header if ``by_header``
    is set. The source and target may be on different file systems.
    """
    if infer_types and by_header:
        raise ValueError("Types can be inferred only for files that share one header")
    read_csv = (
        read_inferred if infer_types else read_by_header if by_header else read_export
    )
    return replace_table(read_csv(spark, csv_uri), bronze_uri)


def ingest_uploads(
    archive_df: DataFrame, bronze_uri: str, quarantine_uri: str
) -> DataFrame:
    """Write valid uploaded lines to bronze and quarantine invalid ones with a rejection reason.

    Overwrites both tables and returns the validation status of every line.
    """
    validated_df = materialize(validate_lines(archive_df))
    status = F.col("status")
    valid_df = parse_valid_lines(validated_df.filter(status == "ok"))
    invalid_df = validated_df.filter(~status.isin("ok", "blank")).withColumnRenamed(
        "status", "reason"
    )
    run_concurrently(
        archive_df.sparkSession,
        [
            lambda: replace_table(valid_df, bronze_uri),
            lambda: replace_table(invalid_df, quarantine_uri),
        ],
    )
    return validated_df


def ingest_upload_files(
    spark: SparkSession, uploads_uri: str, bronze_uri: str, quarantine_uri: str
) -> DataFrame:
    """Ingest a directory of manually created CSV files, quarantining invalid lines.

    Returns the line count per status.
    """
    validated_df = ingest_uploads(
        archive_files(spark, uploads_uri), bronze_uri, quarantine_uri
    )
    return validated_df.groupBy("status").agg(F.count("*").alias("lines"))


def gate_feed(
    spark: SparkSession, feed_uri: str, published_uri: str, quarantine_uri: str
) -> DataFrame:
    """Audit each delivery of a stored feed; publish those that pass and quarantine the rest."""
    return publish_or_quarantine_deliveries(
        spark.read.parquet(feed_uri), published_uri, quarantine_uri
    )


def publish_or_quarantine_deliveries(
    feed: DataFrame,
    published_uri: str,
    quarantine_uri: str,
    verdicts: DataFrame | None = None,
) -> DataFrame:
    """Publish each delivery that passes its audit, in full and unchanged, and quarantine the rest.

    Each delivery is one partition, so a rerun overwrites it without creating duplicates and other
    deliveries are preserved. If a delivery's verdict changes, its partition in the previous table
    is cleared. Pass ``verdicts`` to reuse already materialized ``delivery_verdicts`` for the feed.
    Returns the verdicts with a ``published_rows`` count read back from the published table.
    """
    spark = feed.sparkSession
    if verdicts is None:
        verdicts = materialize(delivery_verdicts(feed))
    passed_by_id = dict(verdicts.select("delivery_id", "passed").collect())

    def write_deliveries(passed: bool, uri: str) -> None:
        selected_ids = {
            delivery_id
            for delivery_id in passed_by_id
            if passed_by_id[delivery_id] == passed
        }
        existing_ids = set(map(int, list_partition_values(spark, uri, "delivery_id")))
        selected_df = feed.filter(F.col("delivery_id").isin(selected_ids)).hint(
            "rebalance", "delivery_id"
        )
        replace_partitions(
            selected_df,
            uri,
            "delivery_id",
            existing_ids & passed_by_id.keys() - selected_ids,
        )

    run_concurrently(
        spark,
        [
            lambda: write_deliveries(True, published_uri),
            lambda: write_deliveries(False, quarantine_uri),
        ],
    )
    published_df = spark.read.schema(feed.schema).parquet(published_uri)
    current_run_df = published_df.filter(F.col("delivery_id").isin(list(passed_by_id)))
    counts_df = current_run_df.groupBy("delivery_id").agg(
        F.count("*").alias("published_rows")
    )
    return verdicts.join(counts_df, "delivery_id", "left").fillna({"published_rows": 0})


def compact_table(
    spark: SparkSession,
    table_uri: str,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files of a Parquet table partitioned by a single column.

    Only partitions with more files than their size requires are rewritten; the data is unchanged.
    Returns each ``partition`` with its ``files_before``, ``bytes_before`` and ``files_after``.
    """
    partition_col = compaction.detect_partition_column(spark, table_uri)
    compaction.recover_partitions(spark, table_uri, partition_col)
    stats_before = compaction.get_partition_file_stats(spark, table_uri, partition_col)
    target_counts = {
        value: stats.files_needed(target_bytes) for value, stats in stats_before.items()
    }
    to_compact = {
        value: count
        for value, count in target_counts.items()
        if stats_before[value].files > count
    }
    compaction.compact_partitions(spark, table_uri, partition_col, to_compact)
    stats_after = compaction.get_partition_file_stats(spark, table_uri, partition_col)
    return create_literal_df(
        spark,
        [
            (value, *stats, stats_after[value].files)
            for value, stats in stats_before.items()
        ],
        "partition string, files_before bigint, bytes_before bigint, files_after bigint",
    )

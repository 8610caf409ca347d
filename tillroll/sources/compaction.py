"""Small-file compaction for partitioned Parquet tables, leaving the data unchanged."""

import logging
import math
from collections.abc import Collection, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import decode_file_name
from tillroll.sources import files
from tillroll.sources.tables import list_partition_values, replace_partitions

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2
_COPY_PREFIX = "_compacting"


class PartitionFileStats(NamedTuple):
    """Data file count and total size in bytes for one partition."""

    files: int
    size: int

    def files_needed(self, target_bytes: int) -> int:
        """Return the number of files needed at the target file size (at least one)."""
        return max(math.ceil(self.size / target_bytes), 1)


def detect_partition_column(spark: SparkSession, uri: str) -> str:
    """Return the table's single partition column, or an empty string if it has no data files."""
    if files.exists(spark, files.join_uri(uri, "_spark_metadata")):
        raise ValueError(
            f"{uri} belongs to a stream, whose log names each of its files"
        )
    for root_uri in [uri, *_copies(spark, uri)]:
        if name := files.find_data_file(spark, root_uri):
            child_name = (
                files.find_data_file(spark, files.join_uri(root_uri, name)) or ""
            )
            if "=" not in name or "=" in child_name:
                raise ValueError(f"{uri} is not partitioned by exactly one column")
            return name.partition("=")[0]
    return ""


def get_partition_file_stats(
    spark: SparkSession, uri: str, column: str, values: Collection[object] | None = None
) -> dict[str, PartitionFileStats]:
    """Return file stats by partition value for all or selected partitions. Reads only metadata."""
    partition_values = (
        list_partition_values(spark, uri, column) if values is None else values
    )
    if not (partition_uris := _build_partition_uris(uri, column, partition_values)):
        return {}
    grouped_files = spark.read.load(partition_uris, "binaryFile").groupBy(
        _extract_partition_value(column)
    )
    totals = grouped_files.agg(F.count("*"), F.sum("length")).collect()
    return {value: PartitionFileStats(count, size) for value, count, size in totals}


def compact_partitions(
    spark: SparkSession, uri: str, column: str, file_counts: Mapping[str, int]
) -> None:
    """Rewrite only the partitions in ``file_counts``, each into at most its given number of files.

    Spark overwrites a partition by deleting the old directory and renaming the new one. The rows
    are backed up first, so a failure between those two steps does not lose data.
    """
    if not file_counts:
        return

    def read_with_task_ids(table_uri: str) -> DataFrame:
        existing_values = file_counts.keys() & list_partition_values(
            spark, table_uri, column
        )
        df = spark.read.parquet(
            *_build_partition_uris(table_uri, column, existing_values), mergeSchema=True
        )
        # Hashing the row position spreads duplicates evenly and is deterministic on task retries.
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        partition = _extract_partition_value(column)
        task_id = _build_literal_map(task_offsets)[partition] + F.pmod(
            position_hash, _build_literal_map(file_counts)[partition]
        )
        return df.withColumns(
            {"_task": task_id.cast("int"), column: decode_file_name(partition)}
        )

    task_offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    backup = files.ManagedFolder(spark, uri, _COPY_PREFIX)
    try:
        read_with_task_ids(uri).drop("_task").write.parquet(
            backup.uri, "append", column
        )
        files.write_json(spark, _note_uri(backup.uri), {"needed": True})
        if list_partition_values(spark, backup.uri, column):
            repartitioned = read_with_task_ids(backup.uri).repartitionById(
                sum(file_counts.values()), "_task"
            )
            replace_partitions(repartitioned.drop("_task"), uri, column, file_counts)
    finally:
        _restore(spark, backup.uri, uri, column)
        backup.remove()


def recover_partitions(spark: SparkSession, uri: str, column: str) -> None:
    """Restore missing partitions from the backups left by an interrupted compaction."""
    for copy_uri in _copies(spark, uri):
        _restore(spark, copy_uri, uri, column)
        log.warning("A compaction left %s behind; it is no longer needed", copy_uri)


def needs_recovery(spark: SparkSession, uri: str, column: str) -> bool:
    """Return whether any partition currently exists only in a compaction backup."""
    return any(
        _find_missing_partitions(spark, copy_uri, uri, column)
        for copy_uri in _copies(spark, uri)
    )


def _copies(spark: SparkSession, uri: str) -> list[str]:
    return files.glob_uris(spark, files.join_uri(uri, f"{_COPY_PREFIX}-*"))


def _find_missing_partitions(
    spark: SparkSession, copy_uri: str, uri: str, column: str
) -> set[str]:
    if not files.read_progress(spark, _note_uri(copy_uri)).get("needed"):
        return set()
    return {*list_partition_values(spark, copy_uri, column)} - {
        *list_partition_values(spark, uri, column)
    }


def _restore(spark: SparkSession, copy_uri: str, uri: str, column: str) -> None:
    for value in _find_missing_partitions(spark, copy_uri, uri, column):
        partition_dir = f"{column}={value}"
        files.rename(
            spark,
            files.join_uri(copy_uri, partition_dir),
            files.join_uri(uri, partition_dir),
        )
    files.write_json(spark, _note_uri(copy_uri), {"needed": False})


def _note_uri(copy_uri: str) -> str:
    return files.join_uri(copy_uri, "_note.json")


def _build_partition_uris(
    uri: str, column: str, values: Collection[object]
) -> list[str]:
    return [files.join_uri(uri, f"{column}={value}") for value in values]


def _extract_partition_value(column: str) -> Column:
    path_suffix = F.substring_index("_metadata.file_path", f"/{column}=", -1)
    return decode_file_name(F.substring_index(path_suffix, "/", 1))


def _build_literal_map(mapping: Mapping[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))

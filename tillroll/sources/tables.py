"""Reading and safely overwriting path-based tables.

A plain overwrite clears the folder before computing any rows, so one bad record could destroy the
table. A table ``t`` is therefore staged in the hidden sibling ``.t.standby``, and the two folders
are then swapped. The standby retains the previous version until the next write overwrites it.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions.columns import named
from tillroll.sources import files

_PARQUET_CODEC = "spark.sql.parquet.compression.codec"


class SchemaMismatch(ValueError):
    """Raised when the incoming schema doesn't match the stored table's schema."""


def _get_swap_uris(uri: str) -> tuple[str, str]:
    """Return the standby URI and the temporary backup URI that holds the table during a swap."""
    parent, separator, name = uri.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.standby", f"{parent}{separator}.{name}.aside"


def _overwrite(
    rows: DataFrame, uri: str, file_format: str, partition_by: Sequence[str]
) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if file_format == "parquet":
        # Product names dominate file size as cardinality grows, and Snappy compresses them poorly.
        codec = rows.sparkSession.conf.get(_PARQUET_CODEC, None) or "zstd"
        writer = writer.option("compression", codec)
    writer.partitionBy(*partition_by).save(uri, file_format)


def _finalize_swap(spark: SparkSession, uri: str) -> None:
    """Move any backup to the standby if the swap succeeded; otherwise restore it to ``uri``."""
    standby_uri, backup_uri = _get_swap_uris(uri)
    if files.exists(spark, backup_uri):
        files.rename(
            spark, backup_uri, standby_uri if files.exists(spark, uri) else uri
        )


def resolve_table_location(spark: SparkSession, uri: str) -> str:
    """Return ``uri``, or the backup URI if an interrupted swap left the table there."""
    _, backup_uri = _get_swap_uris(uri)
    return (
        backup_uri
        if not files.exists(spark, uri) and files.exists(spark, backup_uri)
        else uri
    )


def read_table(spark: SparkSession, uri: str) -> DataFrame:
    """Read the latest complete version of a Parquet table."""
    return spark.read.parquet(resolve_table_location(spark, uri))


def replace_table(
    rows: DataFrame,
    uri: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Replace the table at ``uri`` with ``rows`` and return the stored table.

    The previous version stays readable after any failure, and ``rows`` may be derived from it.
    Partitioned tables are rebalanced first, so each partition gets a few large files instead of
    one per task, and partitions too large for a single task are split.
    """
    spark, (standby_uri, backup_uri) = rows.sparkSession, _get_swap_uris(uri)
    if files.exists(spark, uri):
        _finalize_swap(spark, uri)
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    _overwrite(output_df, standby_uri, file_format, partition_by)
    try:
        if files.exists(spark, uri):
            files.rename(spark, uri, backup_uri)
        files.rename(spark, standby_uri, uri)
    finally:
        _finalize_swap(spark, uri)
    return spark.read.load(uri, file_format, rows.schema).select(
        *map(named, rows.columns)
    )


def purge_previous_version(
    table_df: DataFrame, uri: str, file_format: str = "parquet"
) -> None:
    """Purge a table's previous version by overwriting its standby with an empty table."""
    standby_uri, _ = _get_swap_uris(uri)
    _finalize_swap(table_df.sparkSession, uri)
    if files.exists(table_df.sparkSession, standby_uri):
        _overwrite(table_df.limit(0), standby_uri, file_format, ())


def replace_partitions(
    rows: DataFrame,
    uri: str,
    partition_column: str,
    expected_values: Iterable[str | int] = (),
    file_format: str = "parquet",
) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    Spark stages the new files and swaps the folders only after every task has succeeded, so a
    failed job changes nothing, and ``rows`` may be derived from the table itself. Partitions in
    ``expected_values`` that receive no rows are emptied; Spark would otherwise keep stale data.
    """
    spark = rows.sparkSession
    partition_uris = [
        files.join_uri(uri, f"{partition_column}={value}") for value in expected_values
    ]
    old_files = {
        partition_uri: files.find_data_file(spark, partition_uri)
        for partition_uri in partition_uris
    }
    writer = (
        rows.write.format(file_format).mode("overwrite").partitionBy(partition_column)
    )
    writer.option("partitionOverwriteMode", "dynamic").save(uri)
    for partition_uri, old_file in old_files.items():
        # File names are unique per job, so an unchanged name means the partition wasn't rewritten.
        if files.find_data_file(spark, partition_uri) == old_file:
            rows.drop(partition_column).limit(0).write.format(file_format).mode(
                "overwrite"
            ).save(partition_uri)


def list_partition_values(
    spark: SparkSession, uri: str, partition_column: str
) -> list[str]:
    """Return sorted partition values from folder names, or ``[]`` if the table doesn't exist."""
    parsed_names = (name.partition("=") for name in files.iter_data_files(spark, uri))
    return sorted(value for key, _, value in parsed_names if key == partition_column)


def check_schema(incoming_schema: StructType, stored_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` unless both have the same column names and types, in any order."""
    incoming_types = {
        field.name: field.dataType.simpleString() for field in incoming_schema
    }
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    errors = [
        f"column '{name}' is not in the stored table"
        for name in incoming_types
        if name not in stored_types
    ]
    for name, stored_type in stored_types.items():
        if name not in incoming_types:
            errors.append(f"column '{name}' is missing")
        elif incoming_types[name] != stored_type:
            errors.append(
                f"column '{name}' is {incoming_types[name]} but is stored as {stored_type}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))


@dataclass(frozen=True)
class GoldTable:
    """A published table that is overwritten in full and left unchanged if a write fails.

    Plain file formats use ``replace_table``; ``delta`` uses Delta Lake's own transactions.
    """

    spark: SparkSession
    uri: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table exists, ignoring temporary files left by a failed job."""
        location = resolve_table_location(self.spark, self.uri)
        return (
            files.find_data_file(self.spark, location) is not None or self._is_delta()
        )

    def _is_delta(self) -> bool:
        return files.exists(self.spark, files.join_uri(self.uri, "_delta_log"))

    def read(self) -> DataFrame:
        """Read the current version of the table, regardless of which tool wrote it."""
        return self.spark.read.load(
            resolve_table_location(self.spark, self.uri), self.file_format
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the data and schema, and return the stored table."""
        if self.file_format == "delta":
            rows.write.save(self.uri, "delta", "overwrite", overwriteSchema=True)
            return self.read()
        if self._is_delta():
            raise FileExistsError(
                f"{self.uri} is a Delta table, whose history would be lost"
            )
        return replace_table(rows, self.uri, file_format=self.file_format)

    def replace_rows(self, rows: DataFrame) -> DataFrame:
        """Overwrite the data, enforcing the stored schema and matching columns by name.

        Raises ``SchemaMismatch`` before anything is written if the schemas don't match.
        """
        if not self.exists():
            return self.replace(rows)
        stored_schema = self.read().schema
        check_schema(rows.schema, stored_schema)
        return self.replace(rows.select(*map(named, stored_schema.fieldNames())))

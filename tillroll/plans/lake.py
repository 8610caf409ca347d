"""Storage layout and table access for a data lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.increments import IncrementalSilver
from tillroll.schema import FEED_SCHEMA
from tillroll.sources import files
from tillroll.sources.tables import GoldTable, read_table

_LINE_TABLES = {
    "bronze": "bronze/invoice_lines",
    "marker": "bronze/ingest_marker",
    "late_lines": "bronze/late_lines",
    "silver": "silver/invoice_lines",
}
_DELIVERY_TABLES = {
    "published": "bronze/deliveries",
    "quarantine": "bronze/quarantined_deliveries",
}
_INCREMENTAL_TABLES = {
    "merged_silver": "silver/merged_lines",
    "on_time_silver": "silver/on_time_lines",
}
_FILES = {
    "bronze_report": "reports/bronze_audit.txt",
    "silver_report": "reports/silver_audit.txt",
    "gold_report": "reports/gold_audit.txt",
    "segment_model": "models/segments.json",
}
_NON_GOLD_TABLES = {**_LINE_TABLES, **_DELIVERY_TABLES, **_INCREMENTAL_TABLES}
# Incrementally maintained gold tables are always Parquet, regardless of the lake's gold format.
_INCREMENTAL_GOLD_PREFIXES = ("merged_", "hourly_sales", "sessions")


@dataclass(frozen=True)
class Lake:
    """A data lake with ``bronze/``, ``silver/``, ``gold/``, reports and models under one root."""

    spark: SparkSession
    root: str
    gold_format: str = "parquet"

    @property
    def gold_uri(self) -> str:
        """The directory that contains the gold tables."""
        return files.join_uri(self.root, "gold")

    def uri(self, name: str) -> str:
        """Return the URI of a line table, report or model; other names resolve to gold tables."""
        relative_path = {**_NON_GOLD_TABLES, **_FILES}.get(name)
        return (
            files.join_uri(self.root, relative_path)
            if relative_path
            else files.join_uri(self.gold_uri, name)
        )

    def table(self, name: str) -> GoldTable:
        """Return a table handle with the appropriate file format, for full overwrites."""
        is_parquet = name in _NON_GOLD_TABLES or name.startswith(
            _INCREMENTAL_GOLD_PREFIXES
        )
        return GoldTable(
            self.spark, self.uri(name), "parquet" if is_parquet else self.gold_format
        )

    def tables(self) -> list[str]:
        """List the names of all existing tables."""
        names = [
            *_NON_GOLD_TABLES,
            *sorted(files.iter_data_files(self.spark, self.gold_uri)),
        ]
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        if name in _LINE_TABLES:
            return read_table(self.spark, self.uri(name))
        if name in _DELIVERY_TABLES:
            return self.spark.read.schema(FEED_SCHEMA).parquet(self.uri(name))
        if name in _INCREMENTAL_TABLES:
            return IncrementalSilver(self.spark, self.uri(name)).read()
        return self.table(name).read()

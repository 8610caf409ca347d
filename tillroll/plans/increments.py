"""A silver table that is loaded incrementally instead of being rebuilt."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions.calendar import day_of, timestamp_ntz_literal
from tillroll.functions.columns import create_literal_df
from tillroll.operators.cleaning import is_sale
from tillroll.operators.membership import build_membership_filter
from tillroll.operators.rows import distinct_stored_rows, mark_new, row_struct
from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA, normalize_column_names
from tillroll.session import get_broadcast_threshold
from tillroll.sources import compaction, files
from tillroll.sources.scratch import materialize, release_materialized
from tillroll.sources.tables import (
    check_schema,
    list_partition_values,
    replace_partitions,
)

MONTH = "invoice_month"
UNDATED_PARTITION = 0
FIRST_INCREMENT = 1
_BYTES_PER_BROADCAST_KEY = 16
_STORED_SCHEMA = StructType(
    [
        *LINE_SCHEMA,
        StructField("padded_description", StringType()),
        StructField("increment", IntegerType()),
        StructField(MONTH, IntegerType()),
    ]
)


def month_key(time_col: str = "invoice_date") -> Column:
    """Return a row's month partition key, such as 202402, or ``UNDATED_PARTITION`` if undated."""
    return F.coalesce(
        F.year(time_col) * 100 + F.month(time_col), F.lit(UNDATED_PARTITION)
    )


def month_key_of(moment: date | None) -> int:
    """Return the ``month_key`` of a Python date or datetime."""
    return moment.year * 100 + moment.month if moment else UNDATED_PARTITION


def since_filter(moment: datetime, time_col: str = "invoice_date") -> Column:
    """Build a filter for rows at or after ``moment`` that also prunes earlier month partitions."""
    return (F.col(MONTH) >= month_key_of(moment)) & (
        F.col(time_col) >= timestamp_ntz_literal(moment)
    )


def count_lines_per_day(lines: DataFrame) -> dict[date | None, int]:
    """Return the line count per day, with undated lines under the key None."""
    return dict(lines.groupBy(day_of()).count().collect())


def on_days(days: Collection[date | None], time_col: str = "invoice_date") -> Column:
    """Build a filter for the given days, using one range per month to allow row group skipping."""
    predicates = [f"{time_col} IS NULL" if None in days else "false"]
    for _, month_group in groupby(sorted(filter(None, days)), month_key_of):
        month_days = list(month_group)
        time_range = f"TIMESTAMP_NTZ'{month_days[0]}' AND TIMESTAMP_NTZ'{month_days[-1]} 23:59:59.999999'"
        day_numbers = ", ".join(str(day.day) for day in month_days)
        predicates.append(
            f"{time_col} BETWEEN {time_range} AND day({time_col}) IN ({day_numbers})"
        )
    return F.expr(" OR ".join(predicates))


@dataclass(frozen=True)
class IncrementalSilver:
    """A single-writer table of silver lines, partitioned by ``invoice_month``.

    Each merge appends files whose rows are tagged with the next ``increment``. Downstream tables
    checkpoint the last increment they have processed, which gives exactly-once processing. An
    interrupted merge may have written all, some or none of its lines; a retry adds the rest. A
    partition is compacted once it exceeds twice its target file count plus ``spare_files``, so the
    cost of a merge doesn't grow with the number of previous merges.

    Lines are deduplicated on their untrimmed descriptions, so the raw value of a description with
    leading or trailing spaces is preserved in ``padded_description``.
    """

    spark: SparkSession
    uri: str
    spare_files: int = 32

    def last_increment(self) -> int:
        """Return the latest increment number, or 0 before the first merge."""
        return self._progress()[0]

    def months(self) -> dict[int, int]:
        """Map each month with data to the latest increment that added lines to it."""
        return self._progress()[1]

    def no_lines(self) -> DataFrame:
        """Return an empty DataFrame with the same schema as ``stored``."""
        return create_literal_df(self.spark, [], _STORED_SCHEMA.toDDL())

    def stored(
        self, months: Collection[int] | None = None, after: int = 0
    ) -> DataFrame:
        """Read rows with their metadata columns, for ``months`` and increments above ``after``.

        File listing is skipped for partitions that are not requested or have no newer increments.
        """
        updated_months = {
            month for month, increment in self.months().items() if increment > after
        }
        df = self._rows_of(
            updated_months if months is None else updated_months & set(months)
        )
        return df.filter(F.col("increment") > after) if after else df

    def on_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the stored rows for the given days."""
        return self.stored(set(map(month_key_of, days))).filter(on_days(days))

    def read(self) -> DataFrame:
        """Read the silver table, equivalent to running ``clean_lines`` on all merged lines."""
        return self.stored().select(*LINE_COLUMNS)

    def merge(self, lines: DataFrame) -> None:
        """Append the sales in raw ``lines``, deduplicated against all previous increments.

        A resent line is ignored however late it arrives, so replays are idempotent.
        """
        compaction.recover_partitions(self.spark, self.uri, MONTH)
        sales, (last_increment, increment_by_month) = (
            _to_stored_schema(lines),
            self._progress(),
        )
        existing_df = self._possible_copies(sales) if increment_by_month else None
        if existing_df is None:
            new_df = distinct_stored_rows(sales)
        else:
            new_df = mark_new(existing_df, sales).filter("is_new").drop("is_new")
        increment_df = new_df.withColumns(
            {"increment": F.lit(last_increment + 1), MONTH: month_key()}
        )
        sorted_df = increment_df.hint("rebalance", MONTH).sortWithinPartitions(
            MONTH, "invoice_date"
        )

        # Appending in place would also commit leftover task output from a previously killed job.
        staging = files.ManagedFolder(self.spark, self.uri, "_merging")
        try:
            sorted_df.write.parquet(staging.uri, "append", MONTH)
            updated_months = list(
                map(int, list_partition_values(self.spark, staging.uri, MONTH))
            )
            files.write_json(self.spark, self._note_uri, {"last": last_increment})
            for month in updated_months:
                self._move_in(staging.uri, f"{MONTH}={month}")
        finally:
            staging.remove()
            if existing_df is not None:
                release_materialized(existing_df)
        self._compact(
            [month for month in updated_months if month in increment_by_month]
        )
        increment_by_month |= dict.fromkeys(updated_months, last_increment + 1)
        files.write_json(
            self.spark,
            self._note_uri,
            {"last": last_increment + 1, "months": increment_by_month},
        )

    def remove(self, lines: DataFrame, after: int = 0) -> None:
        """Delete rows that match raw ``lines`` and were added by an increment above ``after``.

        Deletes do not propagate to downstream tables, which must be rebuilt.
        """
        sales = _to_stored_schema(lines)
        affected_months = self.months().keys() & set(
            map(month_key_of, count_lines_per_day(sales))
        )
        deletes_df = sales.select(row_struct(sales).alias("gone"))
        should_delete = (row_struct(sales) == F.col("gone")) & (
            F.col("increment") > after
        )
        retained_df = self.stored(affected_months).join(
            deletes_df, should_delete, "anti"
        )
        replace_partitions(
            retained_df.hint("rebalance", MONTH), self.uri, MONTH, affected_months
        )

    @property
    def _note_uri(self) -> str:
        return files.join_uri(self.uri, "_increments.json")

    def _progress(self) -> tuple[int, dict[int, int]]:
        """Read progress from the checkpoint, falling back to a table scan if it is incomplete."""
        checkpoint = files.read_progress(self.spark, self._note_uri)
        if "months" in checkpoint:
            return checkpoint["last"], {
                int(month): increment
                for month, increment in checkpoint["months"].items()
            }
        if compaction.needs_recovery(self.spark, self.uri, MONTH):
            raise OSError(
                f"{self.uri} is in the middle of a compaction, which a merge will finish"
            )
        partitions = list_partition_values(self.spark, self.uri, MONTH)
        increment_by_month = dict(
            partitions
            and self._rows_of(partitions).groupBy(MONTH).max("increment").collect()
        )
        return (
            max([checkpoint.get("last", 0), *increment_by_month.values()]),
            increment_by_month,
        )

    def _rows_of(self, months: Collection[int | str]) -> DataFrame:
        if not months:
            return self.no_lines()
        reader = self.spark.read.schema(_STORED_SCHEMA).option("basePath", self.uri)
        return reader.parquet(
            *(files.join_uri(self.uri, f"{MONTH}={month}") for month in months)
        )

    def _possible_copies(self, sales: DataFrame) -> DataFrame:
        """Filter the history to duplicate candidates (same day and invoice) before the shuffle.

        Scans ``sales`` and the stored rows for its days once each. The caller must release the
        materialized result.
        """
        invoice_hash = F.xxhash64("invoice").alias("invoice_hash")
        keys_df = materialize(
            sales.select(day_of().alias("invoice_date"), invoice_hash).distinct()
        )
        keys_per_day = count_lines_per_day(keys_df)
        history_df = self.on_days(keys_per_day).select(*sales.columns, invoice_hash)
        if sum(
            keys_per_day.values()
        ) * _BYTES_PER_BROADCAST_KEY > get_broadcast_threshold(self.spark):
            candidates_df = history_df.filter(
                build_membership_filter(keys_df, "invoice_hash")
            )
        else:
            candidates_df = history_df.join(
                F.broadcast(keys_df), "invoice_hash", "semi"
            )
        materialized_df = materialize(candidates_df.drop("invoice_hash"))
        release_materialized(keys_df)
        return materialized_df

    def _move_in(self, staging_uri: str, partition_dir: str) -> None:
        source = files.join_uri(staging_uri, partition_dir)
        target = files.join_uri(self.uri, partition_dir)
        if not files.exists(self.spark, target):
            files.rename(self.spark, source, target)
        for name in list(files.iter_data_files(self.spark, source)):
            files.rename(
                self.spark, files.join_uri(source, name), files.join_uri(target, name)
            )

    def _compact(self, months: Collection[int]) -> None:
        stats = compaction.get_partition_file_stats(self.spark, self.uri, MONTH, months)
        target_counts = {
            month: stats[month].files_needed(compaction.TARGET_FILE_BYTES)
            for month in stats
        }
        to_compact = {
            month: count
            for month, count in target_counts.items()
            if stats[month].files > 2 * count + self.spare_files
        }
        compaction.compact_partitions(self.spark, self.uri, MONTH, to_compact)


def _to_stored_schema(lines: DataFrame) -> DataFrame:
    """Filter raw lines to sales and trim descriptions, keeping the originals for deduplication."""
    raw_df = normalize_column_names(lines).select(*LINE_COLUMNS)
    sales = raw_df.filter(is_sale(raw_df))
    if isinstance(sales.schema["customer_id"].dataType, DoubleType):
        # The CSV export writes customer IDs as floats, such as 710123.0.
        integer_id = F.col("customer_id").try_cast("bigint")
        cast_error = F.raise_error("A customer_id is not a whole number")
        validated_id = F.when(integer_id == F.col("customer_id"), integer_id).otherwise(
            cast_error
        )
        sales = sales.withColumn("customer_id", validated_id)
    check_schema(sales.schema, LINE_SCHEMA)
    description = F.col("description")
    trimmed = F.trim("description")
    padded = F.when(description != trimmed, description)
    return sales.withColumns({"description": trimmed, "padded_description": padded})

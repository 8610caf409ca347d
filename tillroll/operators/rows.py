"""Schema-agnostic operators for counting, deduplicating, ranking and replicating rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.operators.membership import build_membership_filter
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import materialize

COPIES_PER_TASK = 100_000
_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 2_000_000
# Above this many partitions, Spark sorts the shuffled rows and may spill them to disk.
_UNSORTED_SHUFFLE_TASKS = 200
# Keys are counted in this many hash buckets, which bounds the size of the collected result.
_SLOTS = 4096
_SHORT_HASH = 2**24 - 1


def row_struct(rows: DataFrame) -> Column:
    """Pack all columns into one struct, which compares field by field with null-safe equality.

    Grouping by the struct is faster than grouping by the columns: Spark skips its small first-level
    hash map, where mostly unique rows would incur the cost of hashing their strings only to miss.
    """
    return F.struct(*map(named, rows.columns))


def tasks_for(row_count: int) -> int:
    """Return the shuffle partition count for rows that each task must hold in memory."""
    preferred = min(math.ceil(row_count / _ROWS_PER_TASK), _UNSORTED_SHUFFLE_TASKS)
    # After a shuffle to one partition, Spark would run all downstream steps in a single task.
    return max(preferred, math.ceil(row_count / _MOST_ROWS_PER_TASK), 2)


def row_hash(rows: DataFrame) -> Column:
    """Return a hash of each row, excluding map columns, which Spark cannot hash."""
    return F.xxhash64(
        row_struct(rows.drop(*(name for name, dtype in rows.dtypes if "map<" in dtype)))
    )


def _hash_bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_SLOTS))


@dataclass(frozen=True)
class Census:
    """Single-scan table statistics: row counts per hash bucket of a key, and optional ``sums``."""

    sizes: Mapping[int, int]
    sums: Sequence[int]

    @classmethod
    def take(
        cls, rows: DataFrame, key: Column, weights: Sequence[Column] = ()
    ) -> "Census":
        """Count rows per ``key`` bucket to size a shuffle, and sum the integer ``weights``."""
        buckets = (
            rows.groupBy(_hash_bucket(key))
            .agg(F.count("*"), *map(F.sum, weights))
            .collect()
        )
        sums = [
            sum(bucket[2 + index] or 0 for bucket in buckets)
            for index in range(len(weights))
        ]
        return cls({bucket_id: size for bucket_id, size, *_ in buckets}, sums)

    @property
    def row_count(self) -> int:
        """Total row count across all buckets."""
        return sum(self.sizes.values())


def _per_distinct_row(
    rows: DataFrame,
    columns: Sequence[str],
    aggregate: Column,
    census: Census | None = None,
) -> DataFrame:
    """Compute ``aggregate`` for each distinct combination of ``columns``.

    Full rows are mostly unique, so map-side aggregation would buffer and then spill a task's entire
    input. Instead, rows are repartitioned by their first column, with a partition count based on
    the row count. This co-locates the lines of an invoice, which shrinks this shuffle, the next one
    and the output files. A ``census`` of that column identifies skewed keys, whose rows are
    pre-aggregated and shuffled by all columns.
    """
    first_col = named(columns[0])
    row = F.struct(*map(named, columns)).alias("_row")
    census = census or Census.take(rows, first_col)
    total_rows = census.row_count
    num_partitions = tasks_for(total_rows)
    skew_threshold = total_rows / _SLOTS + max(
        total_rows / num_partitions, _ROWS_PER_TASK
    )
    is_skewed = _hash_bucket(first_col).isin(
        [bucket_id for bucket_id, size in census.sizes.items() if size > skew_threshold]
    )

    repartitioned = rows.filter(~is_skewed).repartition(num_partitions, first_col)
    non_skewed = (
        repartitioned.groupBy(first_col.alias("_lead"), row)
        .agg(aggregate)
        .drop("_lead")
    )
    skewed = rows.filter(is_skewed).groupBy(row).agg(aggregate)
    return non_skewed.union(skewed).select("_row.*", named(skewed.columns[-1]))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Remove exact duplicate rows."""
    return count_copies(rows, "_copies").drop("_copies")


def count_copies(
    rows: DataFrame, name: str = "copies", census: Census | None = None
) -> DataFrame:
    """Return each distinct row with its occurrence count.

    Pass a precomputed ``census`` of the first column to avoid an extra scan.
    """
    return _per_distinct_row(rows, rows.columns, F.count("*").alias(name), census)


def count_stored_copies(rows: DataFrame, name: str = "copies") -> DataFrame:
    """Like ``count_copies``, but rescan a materialized table to reduce shuffle volume.

    Unless the table fits in one task, rows are first counted by a truncated row hash and a hash of
    the first column. The lines of an invoice share the latter, so the pair compresses to a few
    bytes. A row with a unique hash pair has no duplicates and is not shuffled. The same census
    sizes both the shuffle of the hashes and that of the candidate duplicates.
    """
    first_col_hash = F.xxhash64(named(rows.columns[0]))
    census = Census.take(rows, first_col_hash)
    if census.row_count <= _ROWS_PER_TASK:
        return count_copies(rows, name, census)
    short_hash = F.xxhash64(*map(named, rows.columns)).bitwiseAND(_SHORT_HASH)
    hash_counts = count_copies(
        rows.select(first_col_hash.alias("lead"), short_hash.alias("mark")),
        census=census,
    )
    key = F.col("lead").bitwiseXOR(F.col("mark")).alias("_hash")
    is_candidate = build_membership_filter(
        materialize(hash_counts.filter("copies > 1").select(key)), "_hash"
    )
    hashed = rows.withColumn("_hash", first_col_hash.bitwiseXOR(short_hash))
    unique = (
        hashed.filter(~is_candidate)
        .drop("_hash")
        .select("*", F.lit(1).cast("long").alias(name))
    )
    candidates = hashed.filter(is_candidate).select(
        first_col_hash.alias("_hash"), *map(named, rows.columns)
    )
    return unique.union(count_copies(candidates, name, census).drop("_hash"))


def distinct_stored_rows(rows: DataFrame) -> DataFrame:
    """Remove exact duplicate rows from a materialized table using ``count_stored_copies``."""
    return count_stored_copies(rows, "_copies").drop("_copies")


def mark_new(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct rows of both tables, flagging those only in ``incoming`` as ``is_new``.

    A single aggregation replaces two deduplications and an anti-join.
    """
    existing_flagged = existing.select(
        *map(named, incoming.columns), F.lit(False).alias("is_new")
    )
    combined = existing_flagged.union(incoming.select("*", F.lit(True)))
    return _per_distinct_row(
        combined, incoming.columns, F.bool_and("is_new").alias("is_new")
    )


def find_duplicate_rows(
    rows: DataFrame, name: str = "copies", census: Census | None = None
) -> DataFrame:
    """Return the duplicated rows of a materialized table, with occurrence counts in ``name``.

    Unless the table fits in one task, hashes are counted first, so only rows with a repeated hash
    are shuffled and compared. Pass a precomputed ``census`` of ``row_hash`` to avoid an extra scan.
    """
    is_duplicate = named(name) > 1
    census = census or Census.take(rows, row_hash(rows))
    if census.row_count <= _ROWS_PER_TASK:
        # Skew is harmless at this size, so it doesn't matter which key the census used.
        return count_copies(rows, name, census).filter(is_duplicate)
    hashed = rows.withColumn("_hash", row_hash(rows))
    hash_counts = _per_distinct_row(hashed, ["_hash"], F.count("*").alias(name), census)
    is_candidate = build_membership_filter(
        materialize(hash_counts.filter(is_duplicate)), "_hash"
    )
    candidates = materialize(hashed.filter(is_candidate).drop("_hash"))
    return count_copies(candidates, name).filter(is_duplicate)


def expand_copies(
    counted_rows: DataFrame, name: str = "copies", batch: int = COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row by the count in column ``name``, replacing it with a 1-based copy index.

    Rows with large counts are expanded across multiple tasks, ``batch`` copies at a time.
    """
    copies = F.col(name)
    batches = counted_rows.filter(copies > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), copies, F.lit(batch)))
    )
    copy_indices = F.sequence("_first", F.least(F.col("_first") + (batch - 1), copies))
    # Set the partition count explicitly: the size before the explode understates the work.
    repartitioned = batches.repartition(
        get_shuffle_partitions(counted_rows.sparkSession), *map(named, batches.columns)
    )
    return repartitioned.withColumn(name, F.explode(copy_indices)).drop("_first")


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], name: str = "row_count"
) -> DataFrame:
    """Return one full row per key, along with the key's row count.

    Keeps the maximum row so the result is deterministic. ``dropDuplicates`` would keep whichever
    row came first, which can change when a task is retried.
    """
    value_cols = [named(column) for column in rows.columns if column not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*value_cols)).alias("_row"), F.count("*").alias(name)
    )
    return deduplicated.select(*keys, "_row.*", name)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the top ``size`` rows per group with their ``rank``; ``order_by`` must break all ties.

    Spark applies the window group limit both before and after the shuffle, so large groups are
    pruned before they reach a single task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= size)


def max_subquery(rows: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery for use on the same ``rows``.

    Taking the maximum over full rows prevents column pruning in the subquery, so Spark reuses the
    shuffle exchange behind ``rows`` instead of recomputing them from the source.
    """
    other_cols = [named(name) for name in rows.columns if name != column]
    return rows.agg(F.max(F.struct(column, *other_cols))[column]).scalar()

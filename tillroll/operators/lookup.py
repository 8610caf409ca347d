"""Skew-aware joins between a large fact table and keyed dimension tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.operators.sketches import heavy_values
from tillroll.session import get_broadcast_threshold, get_shuffle_partitions

_FIELD_OVERHEAD_BYTES = 16
# Maximum size of a dimension partition held by one task, as a multiple of the broadcast threshold.
_BROADCASTS_PER_TASK = 4
# Caps the number of hot keys at a few hundred. Milder skew is left to adaptive query execution.
_SMALLEST_HOT_SHARE = 0.002


def _uncompressed_bytes(rows: DataFrame) -> int:
    """Estimate the uncompressed size of ``rows``, since file sizes understate string data."""
    row_bytes = sum(
        F.coalesce(F.octet_length(named(name).cast("string")), F.lit(0))
        + _FIELD_OVERHEAD_BYTES
        for name in rows.columns
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the uncompressed size of ``rows`` is within the broadcast threshold."""
    return _uncompressed_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


@dataclass(frozen=True)
class Dimension:
    """A materialized table with one or a few rows per key, sized once and reused across joins."""

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool
    fits_tasks: bool = False

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Dimension":
        """Determine whether ``rows`` can be broadcast and whether its partitions fit in task memory."""
        size_bytes = _uncompressed_bytes(rows)
        threshold = get_broadcast_threshold(rows.sparkSession)
        partition_bytes = size_bytes / get_shuffle_partitions(rows.sparkSession)
        return cls(
            rows,
            keys,
            size_bytes <= threshold,
            partition_bytes <= threshold * _BROADCASTS_PER_TASK,
        )

    def renamed(self, **names: str) -> "Dimension":
        """Return a copy with the given columns renamed, for use as a role-playing dimension."""
        keys = [names.get(key, key) for key in self.keys]
        return replace(self, rows=self.rows.withColumnsRenamed(names), keys=keys)


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Call ``lookup_all`` for a single dimension that is joined only once."""
    return lookup_all(facts, [Dimension.measure(dimension, keys)], how)


def lookup_all(
    facts: DataFrame,
    dimensions: Sequence[Dimension],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to each dimension on key columns of ``facts``. Null keys never match.

    Small dimensions are broadcast. Otherwise both sides are shuffled, and hot keys are salted to
    spread their rows across tasks. One extra scan detects the hot keys for all joins, so ``facts``
    should be materialized or cheap to compute. If it isn't, pass such a table with the same keys
    as ``key_source``. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    shuffle_join_keys = [
        dimension.keys for dimension in dimensions if not dimension.is_small
    ]
    scan_df = facts if key_source is None else key_source
    salt_counts = iter(
        _salts_per_key(scan_df, shuffle_join_keys) if shuffle_join_keys else []
    )
    for dimension in dimensions:
        if dimension.is_small:
            facts = facts.join(F.broadcast(dimension.rows), list(dimension.keys), how)
        else:
            facts = _salted_join(facts, dimension, next(salt_counts), how)
    return facts


def lookup_with_key_counts(
    facts: DataFrame, dimension: Dimension, counts: DataFrame, how: str = "left"
) -> DataFrame:
    """Run a shuffled ``lookup`` using precomputed key counts instead of scanning for hot keys.

    ``counts`` is a materialized table of the dimension's first key and its ``count`` in ``facts``.
    """
    key = dimension.keys[0]
    total_rows = counts.agg(F.sum("count")).scalar()
    rows_per_salt = total_rows * max(
        0.5 / get_shuffle_partitions(facts.sparkSession), _SMALLEST_HOT_SHARE
    )
    hot_keys = counts.dropna().filter(F.col("count") > rows_per_salt)
    salt_counts = dict(
        hot_keys.select(key, F.ceil(F.col("count") / rows_per_salt)).collect()
    )
    num_salts = F.lit(1)
    if salt_counts:
        salt_count_map = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )
        num_salts = F.coalesce(F.try_element_at(salt_count_map, F.col(key)), num_salts)
    return _salted_join(facts, dimension, num_salts, how)


def _salted_join(
    facts: DataFrame, dimension: Dimension, num_salts: Column | None, how: str
) -> DataFrame:
    # Without a hint, Spark would broadcast a large table whose files are small.
    # A hash join streams the facts, whereas a sort-merge join has to sort them and may spill.
    dimension_df = dimension.rows.hint(
        "shuffle_hash" if dimension.fits_tasks else "merge"
    )
    if num_salts is None:
        return facts.join(dimension_df, list(dimension.keys), how)
    # Salt by partition ID: unlike a random number, it routes rows the same way on task retry.
    # Unlike a row hash, it also spreads a hot key whose rows are all duplicates.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_dimension = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(
        replicated_dimension, [*dimension.keys, "_salt"], how
    ).drop("_salt")


def _salts_per_key(
    facts: DataFrame, key_lists: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Compute salt counts per key so that no salt bucket exceeds half an average partition.

    Returns one expression per key list, or None for a key list with no hot keys.
    """
    max_bucket_fraction = 0.5 / get_shuffle_partitions(facts.sparkSession)
    # Hashes depend on the data type, which may differ between the two sides of a join.
    hashes = {
        f"key_{index}": F.xxhash64(
            *(F.col(k).try_cast(facts.schema[k].dataType) for k in keys)
        )
        for index, keys in enumerate(key_lists)
    }
    hashed = facts.select(*(key_hash.alias(name) for name, key_hash in hashes.items()))
    hot_keys = heavy_values(
        hashed, list(hashes), max(max_bucket_fraction, _SMALLEST_HOT_SHARE)
    ).collect()

    def build_salt_count(name: str) -> Column | None:
        salt_counts = {
            int(key.value): math.ceil(
                key.row_estimate / key.total_rows / max_bucket_fraction
            )
            for key in hot_keys
            if key.column_name == name
        }
        if not salt_counts:
            return None
        salt_count_map = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )
        return F.when(
            hashes[name].isin(list(salt_counts)), salt_count_map[hashes[name]]
        ).otherwise(1)

    return list(map(build_salt_count, hashes))

"""Conversions between MLlib vectors and the flat columns used by tables and dashboards."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_TRAINING_TASKS = 8
_TRAINING_ROWS_PER_TASK = 500_000


def as_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble non-null numeric columns into a dense vector."""
    return array_to_vector(F.array(*columns).cast("array<double>"))


def vector_to_columns(vector_col: str, names: Sequence[str]) -> list[Column]:
    """Split a vector column into named columns without a Python UDF."""
    elements = vector_to_array(F.col(vector_col))
    return [elements[index].alias(name) for index, name in enumerate(names)]


def prepare_clustering_input(vectors: DataFrame, key: str) -> DataFrame | None:
    """Return the ``features`` of materialized rows, partitioned and sorted by their unique key.

    MLlib generates random numbers per partition, so a seed is only reproducible with identical
    partitioning. This partitioning is independent of input order, file layout and cluster size.
    Return None for empty input, which MLlib cannot handle.
    """
    row_count = vectors.count()
    if not row_count:
        return None
    num_partitions = max(
        _MIN_TRAINING_TASKS, math.ceil(row_count / _TRAINING_ROWS_PER_TASK)
    )
    return (
        vectors.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .select("features")
    )

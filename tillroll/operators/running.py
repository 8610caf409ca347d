"""Running sums, maxima and row numbers over groups of any size, including the whole table.

A window function processes each group in a single task. These operators instead range-partition
rows into ordered blocks, scan each block in its own task, and propagate only one total per group
and block to later blocks.

``order_by`` must be unique within a group: aggregate ties first, or add tie-breaker columns.
Materialize floating-point sums before ordering by them. A retried task may sum in a different
order, and a rounding difference could send a row to two blocks, or to none.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

Order = Sequence[Column | str]


def running_sums(
    rows: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and the group total ``<column>_total``.

    The summed columns must not contain nulls.
    """
    return _prefix_scan(
        rows,
        keys,
        order_by,
        columns,
        F.sum,
        lambda acc, value: F.coalesce(acc + value, value),
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], order_by: Order, column: str
) -> DataFrame:
    """Add ``<column>_so_far``, the maximum non-null value up to and including each row."""
    return _prefix_scan(rows, keys, order_by, [column], F.max, F.greatest).drop(
        f"{column}_total"
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers within each group."""
    with_ones = rows.withColumn("_row", F.lit(1))
    numbered = running_sums(with_ones, keys, order_by, ["_row"])
    return numbered.withColumnRenamed("_row_so_far", name).drop("_row", "_row_total")


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Struct equality is null-safe in joins, so null keys form groups like any other key.
    group_key = F.struct(*keys) if keys else F.lit(0)
    # Every job resamples the range boundaries, so materialize to keep block assignments stable.
    blocks = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": group_key, "_block": F.spark_partition_id()}
        )
    )
    block_totals = blocks.groupBy("_group", "_block").agg(
        *(aggregate(column).alias(column) for column in columns)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefixes = block_totals.select(
        "_group",
        "_block",
        *(
            aggregate(column).over(preceding_window).alias(f"{column}_so_far")
            for column in columns
        ),
        *(
            aggregate(column).over(group_window).alias(f"{column}_total")
            for column in columns
        ),
    )
    block_window = (
        Window.partitionBy("_group", "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"{column}_so_far": combine(
            F.col(f"{column}_so_far"), aggregate(column).over(block_window)
        )
        for column in columns
    }
    return (
        blocks.join(prefixes, ["_group", "_block"])
        .withColumns(running_cols)
        .drop("_group", "_block")
    )

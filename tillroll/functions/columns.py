"""Helpers for DataFrames with dynamic schemas."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that explodes each input row into one row per record.

    All records must have the same keys, which become column names. Values are columns or literals.
    """
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
                for record in records
            )
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, without starting a Python worker."""
    fields = DataType.fromDDL(schema).fields
    records = [
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(fields, row)
        }
        for row in rows or [[None] * len(fields)]
    ]
    return spark.range(1 if rows else 0, numPartitions=1).select(
        explode_records(records)
    )

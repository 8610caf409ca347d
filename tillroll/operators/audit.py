"""Data-quality checks that report counts without failing the job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.columns import explode_records, named
from tillroll.operators.rows import Census, find_duplicate_rows, row_hash
from tillroll.schema import select_business_columns

_COPIES = "_copies"


@dataclass(frozen=True)
class Check:
    """A count metric over a table. ``weight`` is each distinct row's contribution to the count."""

    metric: str
    weight: Column
    needs: str | None = None
    column_name: str | None = None
    compares_rows: bool = False


def _row_count_where(condition: Column) -> Column:
    return F.when(condition, F.col(_COPIES))


def row_count() -> Check:
    """Count all rows."""
    return Check("row_count", F.col(_COPIES))


def duplicate_groups() -> Check:
    """Count distinct rows that occur more than once. Three identical rows count as 1."""
    return Check("duplicate_groups", F.when(F.col(_COPIES) > 1, 1), compares_rows=True)


def duplicate_surplus() -> Check:
    """Count total rows minus distinct rows. Three identical rows count as 2."""
    return Check("duplicate_surplus", F.col(_COPIES) - 1, compares_rows=True)


def null_count_checks(df: DataFrame) -> list[Check]:
    """Build a null count check per column. NaN and empty strings do not count as null."""
    return [
        Check("null_count", _row_count_where(named(name).isNull()), column_name=name)
        for name in df.columns
    ]


def null_customers() -> Check:
    """Count lines with a null customer ID."""
    return Check(
        "null_customers", _row_count_where(F.isnull("customer_id")), needs="customer_id"
    )


def negative_quantities() -> Check:
    """Count lines with a negative quantity, including quantities stored as strings."""
    is_negative = F.col("quantity").try_cast("double") < 0
    return Check("negative_quantities", _row_count_where(is_negative), needs="quantity")


def nonpositive_aov() -> Check:
    """Count performance rows whose average order value is zero or negative."""
    return Check("nonpositive_aov", _row_count_where(F.col("aov") <= 0), needs="aov")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one ``(position, metric, column_name, value)`` row per check.

    Checks that compare rows run on the output of ``find_duplicate_rows``. All others share a single
    scan, which also collects statistics to size the duplicate search. A check whose required column
    is missing returns null, since 0 would imply that it passed.
    """
    available = {None, *map(str.lower, df.columns)}

    def build_metric(check: Check) -> Column:
        return sum_or_zero(check.weight) if check.needs in available else F.lit(None)

    weighted = df.withColumn(_COPIES, F.lit(1))
    values = list(map(build_metric, checks))
    if any(check.compares_rows for check in checks):
        scan_indices = [
            n
            for n, c in enumerate(checks)
            if c.needs in available and not c.compares_rows
        ]
        stats = Census.take(
            weighted, row_hash(df), [checks[index].weight for index in scan_indices]
        )
        for index, total in zip(scan_indices, stats.sums):
            values[index] = F.lit(total)
        weighted = find_duplicate_rows(df, _COPIES, stats)
    return weighted.agg(F.array(*values).cast("array<bigint>").alias("values")).select(
        explode_records(
            {
                "position": index + 1,
                "metric": check.metric,
                "column_name": F.lit(check.column_name).cast("string"),
                "value": F.col("values")[index],
            }
            for index, check in enumerate(checks)
        )
    )


def line_findings(lines: DataFrame) -> DataFrame:
    """Audit a bronze or silver table, accepting any supported column name aliases."""
    checks = [row_count(), duplicate_groups(), null_customers(), negative_quantities()]
    return run_checks(select_business_columns(lines), checks)


def audit_gold_table(df: DataFrame) -> DataFrame:
    """Audit any gold table using its own column names, checking ``aov`` if present."""
    aov_checks = [nonpositive_aov()] if "aov" in map(str.lower, df.columns) else []
    return run_checks(
        df, [row_count(), *null_count_checks(df), duplicate_surplus(), *aov_checks]
    )


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results that share a schema, adding a ``table_name`` column."""
    labelled = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def summarise_schema(df: DataFrame) -> DataFrame:
    """Return each column's name, position and type, with the table's ``row_count`` on every row."""
    columns = explode_records(
        {
            "column_name": field.name,
            "position": pos,
            "data_type": field.dataType.simpleString(),
        }
        for pos, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.count("*").alias("row_count")).select(columns, "row_count")

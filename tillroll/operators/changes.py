"""Change detection for gold tables after a refresh or merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_performance(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the performance rows that were ``added`` or whose sales volume ``changed``."""

    def select_metrics(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            F.struct("invoice_date", "country").alias("key"),
            F.col("sales_volume").alias(f"volume_{suffix}"),
            F.col("revenue").alias(f"revenue_{suffix}"),
        )

    joined = select_metrics(after, "after").join(
        select_metrics(before, "before"), "key", "left"
    )
    return joined.filter(
        ~F.col("volume_after").eqNullSafe(F.col("volume_before"))
    ).select(
        "key.*",
        F.when(F.isnull("volume_before"), "added").otherwise("changed").alias("change"),
        "volume_before",
        "volume_after",
        "revenue_before",
        "revenue_after",
    )


def diff_catalog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each catalog entry in ``after`` as ``inserted``, ``updated`` or ``kept``."""
    previous = before.select(
        F.struct("stock_code").alias("key"),
        F.col("description").alias("previous_description"),
    )
    change_type = (
        F.when(F.isnull("key"), "inserted")
        .when(F.col("description").eqNullSafe(F.col("previous_description")), "kept")
        .otherwise("updated")
    )
    joined = after.join(previous, F.struct("stock_code") == F.col("key"), "left")
    return joined.withColumn("change", change_type).drop("key")


def classify_customer_changes(customers: DataFrame, since: int) -> DataFrame:
    """Classify upserted customers as inserted, updated or kept by increments after ``since``."""
    change_type = (
        F.when(F.col("first_increment") > since, "inserted")
        .when(F.col("increment") > since, "updated")
        .otherwise("kept")
    )
    return customers.withColumn("change", change_type).drop(
        "first_increment", "increment"
    )

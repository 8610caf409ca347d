"""Jobs that incrementally update gold tables from an ``IncrementalSilver``.

Each job is idempotent: reruns and retries after a failure still count every line exactly once.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import timestamp_ntz_literal
from tillroll.operators.cleaning import extract_sale_lines
from tillroll.operators.customers import (
    merge_totals_aggregates,
    aggregate_purchases,
    with_recency,
)
from tillroll.operators.products import catalog
from tillroll.operators.sales import hourly_totals, performance
from tillroll.operators.sessions import SESSION_GAP_MINUTES, buying_sessions
from tillroll.plans.increments import (
    MONTH,
    IncrementalSilver,
    count_lines_per_day,
    month_key,
    month_key_of,
    on_days,
    since_filter,
)
from tillroll.plans.lake import Lake
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.tables import GoldTable, list_partition_values, replace_partitions


def upsert_customers(silver: IncrementalSilver, table: GoldTable) -> None:
    """Merge unprocessed increments into the stored customer metrics.

    Each row records the ``increment`` that last updated it, so the high-water mark is committed in
    the same write as the totals. Only new lines are read, but every customer row is rewritten
    because any later purchase changes the recency of all customers.
    """
    existing = table.read() if table.exists() else None
    last_applied = (
        0 if existing is None else existing.agg(F.max("increment")).first()[0] or 0
    )
    if existing is not None and last_applied >= max(
        silver.months().values(), default=0
    ):
        return
    table.replace(_merge_customer_totals(existing, silver.stored(after=last_applied)))


def _merge_customer_totals(existing: DataFrame | None, lines: DataFrame) -> DataFrame:
    subtotals = aggregate_purchases(lines, "increment").withColumn(
        "first_increment", F.col("increment")
    )
    if existing is not None:
        subtotals = subtotals.unionByName(existing.drop("recency"))
    totals = subtotals.groupBy("customer_id").agg(
        *merge_totals_aggregates(),
        F.min("first_increment").alias("first_increment"),
        F.max("increment").alias("increment"),
    )
    return with_recency(totals)


def upsert_catalog(lines: DataFrame, table: GoldTable) -> DataFrame:
    """Upsert new products and better descriptions from raw lines into the stored catalog.

    Selecting the best description is order-independent and idempotent, so this job doesn't need
    to track increments.
    """
    products = extract_sale_lines(lines).select("stock_code", "description")
    return table.replace(
        catalog(products.unionByName(table.read()) if table.exists() else products)
    )


@dataclass(frozen=True)
class MonthlyTable:
    """The result of applying ``derive`` to silver, partitioned by month of the ``time`` column."""

    silver: IncrementalSilver
    uri: str
    derive: Callable[[DataFrame], DataFrame]
    time: str

    def stored(self) -> DataFrame:
        """Read the stored rows with their month partition and its ``increment`` at write time."""
        spark = self.silver.spark
        empty_df = self._stamped(self.derive(self.silver.no_lines()), 0)
        if not files.exists(spark, self.uri):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(self.uri)

    def read(self) -> DataFrame:
        """Read the table, equivalent to ``derive`` on all of silver as of the last ``catch_up``."""
        return self.stored().drop("increment", MONTH)

    def catch_up(self) -> list[int]:
        """Apply unprocessed increments and return the months that received new lines."""
        checkpoint = files.read_progress(self.silver.spark, self._note_uri)
        last_applied = checkpoint.get("increment", 0)
        changed_months = {
            month: latest
            for month, latest in self.silver.months().items()
            if latest > last_applied
        }
        if changed_months:
            increment = max(changed_months.values())
            dirty_months = checkpoint.get("rewriting", [])
            if last_applied and not dirty_months:
                self._update(last_applied, increment)
            else:
                self._recount({*changed_months, *dirty_months}, increment)
            self._note_applied(increment)
        return sorted(changed_months)

    def rebuild(self) -> None:
        """Recompute every month partition. Required after lines are deleted from silver."""
        increment = self.silver.last_increment()
        self._recount({*self.silver.months(), *self._stored_months()}, increment)
        self._note_applied(increment)

    @property
    def _note_uri(self) -> str:
        return files.join_uri(self.uri, "_applied.json")

    def _note_applied(self, increment: int, rewriting: Collection[int] = ()) -> None:
        """Write the checkpoint. Months in ``rewriting`` must be recomputed if the update fails."""
        checkpoint = {"increment": increment, "rewriting": list(rewriting)}
        files.write_json(self.silver.spark, self._note_uri, checkpoint)

    def _stored_months(self) -> list[int]:
        return list(map(int, list_partition_values(self.silver.spark, self.uri, MONTH)))

    def _stamped(self, rows: DataFrame, increment: int) -> DataFrame:
        return rows.withColumns(
            {"increment": F.lit(increment), MONTH: month_key(self.time)}
        )

    def _replace(
        self, rows: DataFrame, increment: int, drop_if_empty: Collection[int] = ()
    ) -> None:
        rebalanced = self._stamped(rows, increment).hint("rebalance", MONTH)
        replace_partitions(rebalanced, self.uri, MONTH, drop_if_empty)

    def _recount(self, months: Collection[int], increment: int) -> None:
        existing_months = [month for month in self._stored_months() if month in months]
        self._replace(
            self.derive(self.silver.stored(months)), increment, existing_months
        )

    def _update(self, last_applied: int, increment: int) -> None:
        """Recompute days with new lines, preserving the other days in their month partitions."""
        days = count_lines_per_day(self.silver.stored(after=last_applied))
        months = set(map(month_key_of, days))
        recomputed = self.derive(self.silver.on_days(days))
        is_unchanged = F.col(MONTH).isin(months) & ~on_days(days, self.time).eqNullSafe(
            True
        )
        unchanged = self.stored().filter(is_unchanged).select(*recomputed.columns)
        self._note_applied(last_applied, rewriting=months)
        self._replace(unchanged.union(recomputed), increment)


@dataclass(frozen=True)
class LiveTable(MonthlyTable):
    """A monthly table of windows from ``start`` to ``time``, for lines arriving roughly in order.

    A line can't affect a window that ended more than ``reach_minutes`` before it. Only windows
    within that lookback of the earliest new line are recomputed, rather than entire months.
    """

    start: str
    reach_minutes: int

    def _recount(self, months: Collection[int], increment: int) -> None:
        """Recompute the whole table, because windows can cross month boundaries."""
        self._replace(
            self.derive(self.silver.stored()), increment, self._stored_months()
        )

    def _update(self, last_applied: int, increment: int) -> None:
        earliest = _min_timestamp(
            self.silver.stored(after=last_applied), "invoice_date"
        )
        if earliest is None:
            return
        windows = self.stored()
        cutoff = earliest - timedelta(minutes=self.reach_minutes)
        reopened_from = (
            _min_timestamp(windows.filter(since_filter(cutoff, self.time)), self.start)
            or earliest
        )
        recomputed = self.derive(self._lines_since(min(reopened_from, earliest)))

        is_open = F.col(self.time) >= timestamp_ntz_literal(cutoff)
        first_month = month_key_of(cutoff)
        closed = windows.filter((F.col(MONTH) == first_month) & ~is_open).select(
            *recomputed.columns
        )
        # An extended window may now end in a later month, leaving its old partition empty.
        affected_months = [
            month for month in self._stored_months() if month >= first_month
        ]
        self._note_applied(last_applied, rewriting=[first_month, *affected_months])
        self._replace(
            closed.unionByName(recomputed.filter(is_open)), increment, affected_months
        )

    def _lines_since(self, start_time: datetime) -> DataFrame:
        months = [
            month for month in self.silver.months() if month >= month_key_of(start_time)
        ]
        return self.silver.stored(months).filter(since_filter(start_time))


def _min_timestamp(rows: DataFrame, time_col: str) -> datetime | None:
    return rows.agg(F.min(time_col)).first()[0]


def performance_table(silver: IncrementalSilver, uri: str) -> MonthlyTable:
    """Return the gold sales table. Distinct counts aren't additive, so changes are recomputed."""
    return MonthlyTable(silver, uri, performance, "invoice_date")


def hourly_table(silver: IncrementalSilver, uri: str) -> LiveTable:
    """Return the table of hourly sales by country."""
    return LiveTable(
        silver, uri, hourly_totals, "hour_start", "hour_start", reach_minutes=60
    )


def session_table(silver: IncrementalSilver, uri: str) -> LiveTable:
    """Return the buying sessions table, including sessions merged by out-of-order lines."""
    return LiveTable(
        silver,
        uri,
        buying_sessions,
        "session_end",
        "session_start",
        SESSION_GAP_MINUTES,
    )


def merged_performance(lake: Lake) -> MonthlyTable:
    """Return the sales table derived from a lake's ``merged_silver``."""
    silver = IncrementalSilver(lake.spark, lake.uri("merged_silver"))
    return performance_table(silver, lake.uri("merged_performance"))


def live_tables(lake: Lake) -> list[LiveTable]:
    """Return the hourly sales and session tables derived from a lake's ``on_time_silver``."""
    silver = IncrementalSilver(lake.spark, lake.uri("on_time_silver"))
    return [
        hourly_table(silver, lake.uri("hourly_sales")),
        session_table(silver, lake.uri("sessions")),
    ]


def merge_into_lake(lines: DataFrame, lake: Lake) -> None:
    """Merge raw lines into a lake's ``merged_silver`` and update its downstream gold tables.

    These tables are separate from the full-refresh tables; the first merge must load the history.
    """
    sales_table = merged_performance(lake)
    catalog_table = lake.table("merged_catalog")
    silver = sales_table.silver
    silver.merge(lines)
    updates = [
        partial(upsert_customers, silver, lake.table("merged_customers")),
        sales_table.catch_up,
        partial(
            upsert_catalog,
            lines if catalog_table.exists() else silver.read(),
            catalog_table,
        ),
    ]
    run_concurrently(lake.spark, updates)


def rebuild_followers(lake: Lake) -> None:
    """Rebuild all existing downstream tables after lines are deleted from incremental silver."""
    sales_table = merged_performance(lake)
    existing_tables = lake.tables()
    if "merged_customers" in existing_tables:
        lake.table("merged_customers").replace(
            _merge_customer_totals(None, sales_table.silver.stored())
        )
    if "merged_catalog" in existing_tables:
        lake.table("merged_catalog").replace(catalog(sales_table.silver.read()))
    for table in [sales_table, *live_tables(lake)]:
        if files.exists(lake.spark, table.uri):
            table.rebuild()


def apply_delivery(spark: SparkSession, lines_uri: str, root: str) -> None:
    """Merge a Parquet table of raw lines into a lake's merged silver and gold tables."""
    merge_into_lake(spark.read.parquet(lines_uri), Lake(spark, root))

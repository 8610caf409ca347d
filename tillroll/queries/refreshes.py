"""Full data lake refresh and customer erasure queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.segments import STANDARD_MODEL
from tillroll.operators.audit import union_table_results
from tillroll.operators.changes import diff_performance
from tillroll.operators.reconciliation import compute_table_totals
from tillroll.plans.erasure import erase_lapsed
from tillroll.plans.gold import GOLD_TABLES
from tillroll.plans.lake import Lake
from tillroll.plans.refresh import RefreshRunLog, refresh_from_export, refresh_lake
from tillroll.queries.inputs import prepare_export_files
from tillroll.queries.shared_sql import (
    ALL_LINES,
    EXPORT_RECORDS,
    LINE_COLUMNS_SQL,
    PERFORMANCE,
    catalog_sql,
    customers_sql,
    performance_sql,
    silver_sql,
)
from tillroll.sources import landed
from tillroll.sources.scratch import materialize, create_scratch_folder

LAYER_TOTALS = f"""
SELECT 'bronze' AS table_name, count(*) AS row_count, sum(quantity * price) AS amount FROM bronze
UNION ALL SELECT 'silver', count(*), sum(quantity * price) FROM silver
UNION ALL SELECT 'customer_features', count(*), sum(monetary) FROM {customers_sql("silver")}
UNION ALL SELECT 'business_performance', count(*), sum(revenue) FROM {performance_sql("silver")}
UNION ALL SELECT 'product_catalog', count(*), NULL FROM {catalog_sql("silver")}
"""


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full medallion pipeline and audits on the CSV export and return totals per table."""
    return refresh_from_export(
        spark, prepare_export_files(spark, data_dir), create_scratch_folder(spark)
    )


MEDALLION_RUN_SQL = f"""
WITH bronze AS (SELECT {LINE_COLUMNS_SQL} FROM {EXPORT_RECORDS}),
silver AS {silver_sql("(FROM bronze WHERE NOT isnan(customer_id))")}
{LAYER_TOTALS}
UNION ALL SELECT 'marker', least(count(*), 10), NULL FROM bronze
UNION ALL SELECT 'customer_segments', count(*), sum(monetary) FROM {customers_sql("silver")}
"""


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a partial lake refresh and report which run wrote each table.

    The first run builds the lake. The second ingests the feed but stops after writing silver,
    and the third completes that refresh.
    """
    lake = Lake(spark, create_scratch_folder(spark))
    tables = ("bronze", "silver", *GOLD_TABLES)
    refresh_lake(lake, landed.invoice_lines(spark, data_dir), "landed", only=tables)
    all_lines = landed.read_lines_with_feed(spark, data_dir)
    refresh_lake(lake, all_lines, "with-feed", only=("bronze", "silver"))
    refresh_lake(lake, all_lines, "with-feed", only=tables)

    def summarise_table(name: str) -> DataFrame:
        run_id = F.lit(RefreshRunLog(lake).last_entry(name)["run"])
        return compute_table_totals(lake.read(name)).select(
            run_id.alias("written_by"), "row_count", "amount"
        )

    return union_table_results({name: summarise_table(name) for name in tables})


MEDALLION_RESTART_SQL = f"""
WITH bronze AS {ALL_LINES}, silver AS {silver_sql("bronze")}
SELECT table_name, if(table_name IN ('bronze', 'silver'), 2, 3) AS written_by, row_count, amount
FROM ({LAYER_TOTALS})
"""


def late_rows_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with a full refresh and return the added or changed performance rows."""
    lake = Lake(spark, create_scratch_folder(spark))
    tables = ("bronze", "silver", "business_performance")
    refresh_lake(lake, landed.invoice_lines(spark, data_dir), only=tables)
    performance_before = materialize(lake.read("business_performance"))
    refresh_lake(lake, landed.read_lines_with_feed(spark, data_dir), only=tables)
    return diff_performance(performance_before, lake.read("business_performance"))


LATE_ROWS_FULL_REFRESH_SQL = f"""
SELECT a.invoice_date, a.country, if(b.sales_volume IS NULL, 'added', 'changed') AS change,
    b.sales_volume AS volume_before, a.sales_volume AS volume_after,
    b.revenue AS revenue_before, a.revenue AS revenue_after
FROM {performance_sql(silver_sql(ALL_LINES))} a LEFT JOIN {PERFORMANCE} b
    ON a.invoice_date IS NOT DISTINCT FROM b.invoice_date
    AND a.country IS NOT DISTINCT FROM b.country
WHERE a.sales_volume IS DISTINCT FROM b.sales_volume
"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, erase customers inactive for over a year, and return a per-table erasure report."""
    lake = Lake(spark, create_scratch_folder(spark))
    tables = ("bronze", "silver", *GOLD_TABLES)
    refresh_lake(lake, landed.invoice_lines(spark, data_dir), only=tables)
    STANDARD_MODEL.save(spark, lake.uri("segment_model"))
    lake.table("customer_segments").replace(
        STANDARD_MODEL.assign(lake.read("customer_features"))
    )
    erasure_report = erase_lapsed(spark, lake.root, days=365)
    return erasure_report.replace("customer_segments", "segments", "table_name")


_TOTALS_WITH_SEGMENTS = f"""silver AS {silver_sql("bronze")} {LAYER_TOTALS}
UNION ALL SELECT 'segments', count(*), sum(monetary) FROM {customers_sql("silver")}"""

CUSTOMER_ERASURE_SQL = f"""
WITH lapsed AS (
    SELECT customer_id FROM invoice_lines GROUP BY customer_id
    QUALIFY max(max(invoice_date)::DATE) OVER () - max(invoice_date)::DATE > 365),
earlier AS (WITH bronze AS (FROM invoice_lines), {_TOTALS_WITH_SEGMENTS}),
later AS (
    WITH bronze AS (FROM invoice_lines ANTI JOIN lapsed USING (customer_id)),
    {_TOTALS_WITH_SEGMENTS})
SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
    later.amount AS amount_after
FROM earlier JOIN later USING (table_name)
"""

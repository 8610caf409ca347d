"""Bronze ingestion queries for exports, uploads and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.rows import deduplicate_by_key
from tillroll.operators.uploads import infer_types
from tillroll.plans.bronze import (
    publish_or_quarantine_deliveries,
    ingest_export,
    ingest_uploads,
)
from tillroll.queries.inputs import prepare_export_files
from tillroll.queries.shared_sql import (
    EXPORT_RECORDS,
    LINE_COLUMNS_SQL,
    split_fields_sql,
    parse_number_sql,
    parse_timestamp_sql,
    parse_integer_sql,
)
from tillroll.schema import normalize_column_names
from tillroll.sources import landed
from tillroll.sources.scratch import create_scratch_location


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV export into a typed bronze table, keeping every record."""
    bronze_uri = create_scratch_location(spark, "bronze")
    return normalize_column_names(
        ingest_export(spark, prepare_export_files(spark, data_dir), bronze_uri)
    )


BRONZE_INGEST_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM {EXPORT_RECORDS}"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines from uploaded files, quarantine the rest and return each line's status."""
    bronze_uri, quarantine_uri = (
        create_scratch_location(spark, n) for n in ("bronze", "quarantine")
    )
    return ingest_uploads(
        landed.invoice_uploads(spark, data_dir), bronze_uri, quarantine_uri
    )


CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, raw_line, CASE
    WHEN trim(raw_line, ' ') = '' THEN 'blank'
    WHEN f IS NULL THEN 'bad_quoting'
    WHEN len(f) <> 8 THEN 'field_count'
    WHEN f[4] IS NOT NULL AND {parse_integer_sql("f[4]")} IS NULL THEN 'bad_quantity'
    WHEN f[5] IS NOT NULL AND {parse_timestamp_sql("f[5]")} IS NULL THEN 'bad_date'
    WHEN f[6] IS NOT NULL AND {parse_number_sql("f[6]")} IS NULL THEN 'bad_price'
    WHEN f[7] IS NOT NULL AND {parse_number_sql("f[7]")} IS NULL THEN 'bad_customer'
    ELSE 'ok' END AS status
FROM {split_fields_sql("invoice_uploads")} WHERE line_no <> 1
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per uploaded file to find files incompatible with the bronze schema."""
    return infer_types(landed.invoice_uploads(spark, data_dir))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT file_name, position::INT AS position,
        CASE WHEN line_no = 1 AND len(f) = 8 THEN coalesce(f[position], '') END AS header,
        CASE WHEN line_no <> 1 AND len(f) = 8 THEN f[position] END AS v
    FROM (SELECT *, unnest(range(1, 9)) AS position FROM {split_fields_sql("invoice_uploads")}))
SELECT file_name, position, max(header) AS header_name, CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count({parse_integer_sql("v")}) THEN 'int'
        WHEN count({parse_integer_sql("v", "BIGINT")}) THEN 'bigint'
        WHEN count({parse_number_sql("v")}) THEN 'double'
        WHEN count({parse_timestamp_sql("v")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(v) AS value_count
FROM (FROM cells UNION ALL SELECT NULL, position, NULL, v FROM cells
      UNION ALL SELECT NULL, range::INT, NULL, NULL FROM range(1, 9))
GROUP BY file_name, position
"""


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each feed delivery and publish only those that pass."""
    published_uri, quarantine_uri = (
        create_scratch_location(spark, n) for n in ("bronze", "quarantine")
    )
    return publish_or_quarantine_deliveries(
        landed.invoice_feed(spark, data_dir), published_uri, quarantine_uri
    )


DELIVERY_QUALITY_GATE_SQL = f"""
SELECT delivery_id, count(*) AS row_count,
    row_count - count(DISTINCT ({LINE_COLUMNS_SQL})) AS duplicate_surplus,
    count(*) FILTER (invoice IS NULL OR quantity IS NULL OR invoice_date IS NULL OR price IS NULL)
        AS incomplete_rows,
    duplicate_surplus * 4 <= row_count AND incomplete_rows * 10 <= row_count AS passed,
    if(passed, row_count, 0) AS published_rows
FROM invoice_feed GROUP BY delivery_id
"""


def one_line_per_invoice_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze to one intact row per invoice and stock code, to provide a unique key."""
    lines = landed.invoice_lines(spark, data_dir)
    return deduplicate_by_key(lines, ["invoice", "stock_code"], "line_count")


ONE_LINE_PER_INVOICE_PRODUCT_SQL = """
SELECT *, count(*) OVER same AS line_count FROM invoice_lines
WINDOW same AS (PARTITION BY invoice, stock_code)
QUALIFY row_number() OVER (same ORDER BY description DESC, quantity DESC, invoice_date DESC,
    price DESC, customer_id DESC, country DESC) = 1
"""

"""Jobs that audit stored layers and write text reports for operators."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.audit import (
    union_table_results,
    audit_gold_table,
    line_findings,
    summarise_schema,
)
from tillroll.operators.reconciliation import (
    reconcile_by_month,
    find_unreconciled_months,
)
from tillroll.plans.gold import read_gold
from tillroll.sources.reports import save_report
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import GoldTable, read_table, replace_table

log = logging.getLogger(__name__)

MARKER_ROWS = 10

# Keep the report wording stable: operators know these strings and search for them.
_LINE_TITLE = "{layer} LAYER AUDIT REPORT"
_LINE_LABELS = {
    "row_count": "Total Rows",
    "duplicate_groups": "Duplicate Rows",
    "null_customers": "Null Rows (Customer ID)",
    "negative_quantities": "Negative Quantity Rows",
}
_GOLD_HEADINGS = {
    "customer_features": "=== GOLD CUSTOMERS AI ===",
    "business_performance": "=== GOLD BUSINESS PERFORMANCE ===",
    "product_catalog": "=== GOLD PRODUCT CATALOG ===",
    "customer_segments": "=== CUSTOMER SEGMENTS ===",
}
_GOLD_LABELS = {
    "row_count": "Row count",
    "null_count": "Null values",
    "duplicate_surplus": "Duplicate rows",
    "nonpositive_aov": "AOV <= 0 rows",
}


def write_marker(bronze: DataFrame, marker_uri: str) -> DataFrame:
    """Overwrite the marker table with a few bronze rows to signal a load to downstream tools."""
    # Writing a limit() opens every file in the table, whereas take() stops after the first few.
    file_path = F.col("_metadata.file_path")
    first_files = {row[0] for row in bronze.select(file_path).take(MARKER_ROWS)}
    return replace_table(
        bronze.filter(file_path.isin(first_files)).limit(MARKER_ROWS), marker_uri
    )


def audit_bronze(
    spark: SparkSession, bronze_uri: str, marker_uri: str, report_uri: str | None = None
) -> DataFrame:
    """Summarise the schema and row count of a bronze load, and write its marker table."""
    bronze = read_table(spark, bronze_uri)
    marker_rows = write_marker(bronze, marker_uri).agg(F.count("*")).scalar()
    summary = summarise_schema(bronze)
    if report_uri:
        columns = summary.collect()
        count_line = f"{_LINE_LABELS['row_count']}: {columns[0].row_count}"
        schema_lines = [
            f"{column.column_name}: {column.data_type}" for column in columns
        ]
        save_report(
            spark, report_uri, [[*_format_title("bronze"), count_line, *schema_lines]]
        )
    return summary.withColumn("marker_rows", marker_rows)


def audit_lines(
    spark: SparkSession, table_uris: Mapping[str, str], report_uri: str
) -> DataFrame:
    """Audit the named invoice line tables and write a report with one titled section per table."""
    return report_lines(
        {name: read_table(spark, uri) for name, uri in table_uris.items()}, report_uri
    )


def report_lines(tables: Mapping[str, DataFrame], report_uri: str) -> DataFrame:
    """Audit invoice line DataFrames and write the same report as ``audit_lines``."""
    findings = materialize(
        union_table_results({name: line_findings(df) for name, df in tables.items()})
    )
    sections = [
        [
            *_format_title(name),
            *(_format_finding(_LINE_LABELS[row.metric], row) for row in rows),
        ]
        for name, rows in _group_findings_by_table(findings, tables).items()
    ]
    save_report(findings.sparkSession, report_uri, sections)
    return findings.select("table_name", "metric", "value")


def audit_silver(spark: SparkSession, silver_uri: str, report_uri: str) -> DataFrame:
    """Audit silver for row count, duplicates, null customer IDs and negative quantities."""
    return audit_lines(spark, {"silver": silver_uri}, report_uri)


def audit_gold(
    spark: SparkSession,
    gold_uri: str,
    report_uri: str,
    file_format: str = "parquet",
    segments_uri: str | None = None,
) -> DataFrame:
    """Audit the gold tables for row count, nulls, duplicates and non-positive order values.

    The tables may come from another system. Pass ``segments_uri`` to also audit a segment table.
    """
    tables = read_gold(spark, gold_uri, file_format)
    if segments_uri:
        tables["customer_segments"] = GoldTable(spark, segments_uri, file_format).read()
    return report_gold(tables, report_uri)


def report_gold(tables: Mapping[str, DataFrame], report_uri: str) -> DataFrame:
    """Audit gold DataFrames and write the same report as ``audit_gold``."""
    findings = materialize(
        union_table_results({name: audit_gold_table(df) for name, df in tables.items()})
    )
    sections = [
        _format_gold_section(*entry)
        for entry in _group_findings_by_table(findings, tables).items()
    ]
    save_report(findings.sparkSession, report_uri, sections)
    return findings.drop("position")


def reconcile_layers(
    spark: SparkSession,
    bronze_uri: str,
    silver_uri: str,
    performance_uri: str,
    report_uri: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Reconcile bronze, silver and gold by month, and report the months with mismatches."""
    reconciliation_df = materialize(
        reconcile_by_month(
            read_table(spark, bronze_uri),
            read_table(spark, silver_uri),
            GoldTable(spark, performance_uri, file_format).read(),
        )
    )
    metrics_json = F.to_json(F.struct(*reconciliation_df.columns[1:]))
    unreconciled = (
        find_unreconciled_months(reconciliation_df)
        .select("month_start", metrics_json)
        .collect()
    )
    mismatches = sorted(
        f"{month or 'undated'}: {details}" for month, details in unreconciled
    )
    if mismatches:
        log.warning(
            "The layers disagree in %d months; see %s", len(mismatches), report_uri
        )
    save_report(
        spark, report_uri, [[f"Months out of balance: {len(mismatches)}", *mismatches]]
    )
    return reconciliation_df


def _group_findings_by_table(
    findings: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, list[Row]]:
    rows = sorted(findings.collect(), key=lambda row: row.position)
    return {name: [row for row in rows if row.table_name == name] for name in tables}


def _format_title(layer: str) -> list[str]:
    title = _LINE_TITLE.format(layer=layer.upper())
    return [title, "=" * len(title)]


def _format_finding(label: str, finding: Row) -> str:
    return f"{label}: {'not checked' if finding.value is None else finding.value}"


def _format_gold_section(table_name: str, findings: list[Row]) -> list[str]:
    lines = [_GOLD_HEADINGS[table_name]]
    previous_metric = None
    for finding in findings:
        label = _GOLD_LABELS[finding.metric]
        if finding.column_name and finding.metric != previous_metric:
            lines.append(f"{label}:")
        lines.append(_format_finding(finding.column_name or label, finding))
        previous_metric = finding.metric
    return lines

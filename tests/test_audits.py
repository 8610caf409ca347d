from tests.support import collect_multiset, line, table, write_parquet
from tillroll.operators import audit
from tillroll.operators import rows as row_operators
from tillroll.operators.audit import audit_gold_table, line_findings
from tillroll.plans.audits import audit_bronze, audit_silver, reconcile_layers
from tillroll.plans.gold import publish


def test_line_audit_accepts_source_header_names(small_bronze):
    assert dict(line_findings(small_bronze).select("metric", "value").collect()) == {
        "row_count": 12,
        "duplicate_groups": 1,
        "null_customers": 1,
        "negative_quantities": 1,
    }


def test_gold_audit_accepts_arbitrary_column_names(spark):
    rows = [(None, "", 0.0)] * 3 + [(1, None, float("nan")), (2, "x", None)]
    findings_df = audit_gold_table(
        table(spark, rows, "count int, `a.b c` string, aov double")
    )
    assert set(collect_multiset(findings_df, "metric", "column_name", "value")) == {
        ("row_count", None, 5),
        ("null_count", "count", 3),
        ("null_count", "a.b c", 1),
        ("null_count", "aov", 1),
        ("duplicate_surplus", None, 2),
        ("nonpositive_aov", None, 3),
    }


def test_report_marks_missing_column_as_not_checked(spark, tmp_path):
    lines_df = table(spark, [line(quantity=-1)] * 2).drop("customer_id")
    lines_df.write.parquet(str(tmp_path / "silver"))
    audit_silver(spark, str(tmp_path / "silver"), str(tmp_path / "report.txt"))
    assert (tmp_path / "report.txt").read_text().splitlines() == [
        "SILVER LAYER AUDIT REPORT",
        "=========================",
        "Total Rows: 2",
        "Duplicate Rows: 1",
        "Null Rows (Customer ID): not checked",
        "Negative Quantity Rows: 2",
    ]


def test_marker_contains_ten_bronze_rows_after_every_run(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze table")
    for part, num_rows in enumerate([0, 4, 7, 7, 7]):
        write_parquet(
            f"{bronze_path}/{part}.parquet", [line(quantity=n) for n in range(num_rows)]
        )
    for _ in range(2):
        summary_df = audit_bronze(spark, bronze_path, str(tmp_path / "marker"))
    assert collect_multiset(summary_df, "row_count", "marker_rows") == {(25, 10): 8}
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "marker"))
    ) <= collect_multiset(spark.read.parquet(bronze_path))


def test_reconciliation_reports_mismatched_months_for_stale_layer(spark, tmp_path):
    rows = [line(invoice_date=day) for day in ("2024-01-07", "2024-02-07", None)]
    bronze_path = write_parquet(tmp_path / "bronze", rows)
    silver_path = write_parquet(tmp_path / "silver", rows[:2])
    publish("business_performance", table(spark, rows[:1]), str(tmp_path))
    report_path = tmp_path / "report.txt"
    reconcile_layers(
        spark,
        bronze_path,
        silver_path,
        str(tmp_path / "business_performance"),
        str(report_path),
    )
    line_prefixes = [
        text.split(": {")[0] for text in report_path.read_text().splitlines()
    ]
    assert line_prefixes == ["Months out of balance: 2", "2024-02-01", "undated"]


def test_audit_compares_only_rows_with_duplicate_hashes(spark, monkeypatch):
    compared_counts = []
    count_copies = row_operators.count_copies

    def spy_count_copies(df, name):
        if "a" in df.columns:
            compared_counts.append(df.count())
        return count_copies(df, name)

    monkeypatch.setattr(row_operators, "count_copies", spy_count_copies)
    # Hashing skips nulls, so the last two rows collide even though they are not equal.
    edge_cases_df = table(
        spark, [(5, 5), (5, 5), (6, 6), (None, 1), (1, None)], "a long, b long"
    )
    df = spark.range(150_000).selectExpr("id AS a", "id AS b").union(edge_cases_df)
    checks = [audit.row_count(), audit.duplicate_groups(), audit.duplicate_surplus()]
    findings_df = audit.run_checks(df, [*checks, *audit.null_count_checks(df)]).orderBy(
        "position"
    )
    assert [row.value for row in findings_df.collect()] == [150_005, 2, 3, 1, 1]
    assert 7 <= sum(compared_counts) < 1000

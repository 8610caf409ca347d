from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_frames,
    at,
    collect_multiset,
    list_data_files,
    line,
    table,
)
from tillroll.operators.changes import classify_customer_changes
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.sales import performance
from tillroll.plans import upkeep
from tillroll.plans.increments import UNDATED_PARTITION, IncrementalSilver
from tillroll.plans.upkeep import performance_table, session_table, upsert_customers
from tillroll.sources import files
from tillroll.sources.tables import GoldTable, SchemaMismatch, replace_partitions


@pytest.fixture
def silver(spark, tmp_path):
    return IncrementalSilver(spark, str(tmp_path / "silver"))


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_incremental_merge_matches_full_rebuild(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    null_row = line(
        stock_code=None, description=None, invoice_date=None, price=None, country=None
    )
    first_batch = [line(), line(), null_row, line(price=0.0), line(description="MUG ")]
    second_batch = [
        line(),
        null_row,
        line(price=-0.0),
        line(description=" MUG"),
        line(quantity=-1),
    ]
    silver = IncrementalSilver(spark, str(tmp_path))
    for rows in (first_batch, second_batch, first_batch):
        silver.merge(table(spark, rows))
    assert silver.read().count() == 5
    assert_same_frames(
        silver.read(), clean_lines(table(spark, first_batch + second_batch))
    )


def test_interrupted_merge_completes_on_retry(spark, silver, tmp_path, monkeypatch):
    def rename_only_january(spark, source, target, rename=files.rename):
        if "202401" not in target:
            raise OSError("made to fail")
        rename(spark, source, target)

    customers = GoldTable(spark, str(tmp_path / "customers"))
    silver.merge(table(spark, [line(invoice="1")]))
    batch_df = table(
        spark, [line(invoice="2"), line(invoice="3", invoice_date="2024-02-01")]
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(files, "rename", rename_only_january)
        silver.merge(batch_df)
    upsert_customers(silver, customers)
    silver.merge(batch_df)
    upsert_customers(silver, customers)
    assert collect_multiset(silver.read(), "invoice") == {
        ("1",): 1,
        ("2",): 1,
        ("3",): 1,
    }
    assert collect_multiset(customers.read(), "frequency") == {(3,): 1}


def test_reads_only_requested_partitions(spark, silver):
    silver.merge(
        table(spark, [line(invoice_date=f"2024-0{month}-05") for month in (1, 2, 3)])
    )
    silver.merge(
        table(spark, [line(invoice_date=f"2024-0{month}-06") for month in (1, 2)])
    )
    pruned_df = silver.stored([202402, 202403], after=1)
    assert all("/invoice_month=202402/" in file for file in pruned_df.inputFiles())
    assert collect_multiset(pruned_df, "invoice_date") == {(at("2024-02-06"),): 1}


def test_directory_and_file_counts_stay_bounded_across_merges(spark, tmp_path):
    silver = IncrementalSilver(spark, str(tmp_path / "silver"), spare_files=1)
    for increment in range(1, 9):
        silver.merge(table(spark, [line(quantity=increment), line(quantity=1)]))
        assert len([path for path in Path(silver.uri).rglob("*") if path.is_dir()]) == 1
        assert len(list_data_files(silver.uri)) <= 3
    assert collect_multiset(silver.stored(), "quantity", "increment") == {
        (n, n): 1 for n in range(1, 9)
    }


def test_duplicate_candidates_are_pruned_by_day_without_broadcast(cluster, tmp_path):
    silver = IncrementalSilver(cluster, str(tmp_path))
    daily_rows = [
        line(invoice_date=f"2024-01-{day:02d} 23:59:59.5") for day in range(1, 31)
    ]
    silver.merge(table(cluster, [*daily_rows, line(invoice_date=None)]))
    candidates_df = silver._possible_copies(
        table(cluster, [daily_rows[0], daily_rows[20]])
    )
    assert collect_multiset(candidates_df, F.day("invoice_date")) == {(1,): 1, (21,): 1}


def test_recomputes_only_days_with_new_lines(spark, silver, tmp_path):
    processed_days = []

    def spy_performance(lines_df):
        processed_days.extend(row.invoice_date.day for row in lines_df.collect())
        return performance(lines_df)

    metrics_table = upkeep.MonthlyTable(
        silver, str(tmp_path / "performance"), spy_performance, "invoice_date"
    )
    silver.merge(
        table(spark, [line(invoice_date=f"2024-01-0{day}") for day in (1, 2, 3)])
    )
    metrics_table.catch_up()
    processed_days.clear()
    silver.merge(table(spark, [line(invoice_date="2024-01-02", customer_id=2)]))
    metrics_table.catch_up()
    assert processed_days == [2, 2]
    assert_same_frames(metrics_table.read(), performance(silver.read()))


def test_export_lines_merge_with_feed_lines(spark, silver, small_bronze):
    silver.merge(small_bronze)
    silver.merge(table(spark, [line(quantity=2)]))
    assert silver.read().count() == 6
    with pytest.raises(Exception, match="not a whole number"):
        silver.merge(small_bronze.withColumn("Customer ID", F.col("Customer ID") + 0.5))


def test_merge_rejects_mismatched_column_types(spark, silver):
    with pytest.raises(SchemaMismatch, match="price"):
        silver.merge(table(spark, [line()]).withColumn("price", F.lit("2.5")))


def test_customer_upsert_applies_increments_exactly_once(spark, silver, tmp_path):
    customers = GoldTable(spark, str(tmp_path / "customers"))
    silver.merge(table(spark, [line(customer_id=1), line(customer_id=2)]))
    upsert_customers(silver, customers)
    silver.merge(table(spark, [line(customer_id=1, invoice_date="2023-01-01")]))
    silver.merge(
        table(spark, [line(customer_id=3, invoice_date="2024-01-17", price=None)])
    )
    upsert_customers(silver, customers)
    files_before = list_data_files(customers.uri)
    silver.merge(table(spark, [line(customer_id=2)]))
    upsert_customers(silver, customers)
    assert list_data_files(customers.uri) == files_before
    assert set(
        collect_multiset(classify_customer_changes(customers.read(), since=1))
    ) == {
        (1, at("2024-01-07 09:00"), 10, 2, 5.0, "updated"),
        (2, at("2024-01-07 09:00"), 10, 1, 2.5, "kept"),
        (3, at("2024-01-17"), 0, 1, None, "inserted"),
    }


def test_backfill_overwrites_only_partitions_with_new_lines(spark, silver, tmp_path):
    metrics_table = performance_table(silver, str(tmp_path / "performance"))
    silver.merge(table(spark, [line(), line(invoice_date="2024-02-01")]))
    assert metrics_table.catch_up() == [202401, 202402]
    january_files = list_data_files(f"{metrics_table.uri}/invoice_month=202401")
    late_rows = [
        line(),
        line(invoice_date="2024-02-01", stock_code="B2"),
        line(invoice_date=None),
    ]
    for expected in ([UNDATED_PARTITION, 202402], []):
        silver.merge(table(spark, late_rows))
        assert metrics_table.catch_up() == expected
    assert list_data_files(f"{metrics_table.uri}/invoice_month=202401") == january_files
    assert_same_frames(metrics_table.read(), performance(silver.read()))


def test_late_arriving_line_merges_sessions_across_month_boundary(
    spark, silver, tmp_path
):
    sessions = session_table(silver, str(tmp_path / "sessions"))
    session_counts_by_batch = {
        ("2023-12-05 10:00", "2024-01-31 23:30", "2024-02-01 00:30"): 3,
        ("2024-02-01 00:00",): 2,
        ("2024-02-01 01:00:00.000001",): 3,
    }
    for timestamps, expected_count in session_counts_by_batch.items():
        silver.merge(
            table(spark, [line(invoice_date=timestamp) for timestamp in timestamps])
        )
        sessions.catch_up()
        assert sessions.read().count() == expected_count
    merged_session = (1, at("2024-01-31 23:30"), at("2024-02-01 00:30"), 3, 1, 7.5)
    assert merged_session in collect_multiset(sessions.read())
    assert sessions.catch_up() == []


def test_sessions_recover_from_interrupted_partition_overwrite(
    spark, silver, tmp_path, monkeypatch
):
    def replace_january_then_fail(df, uri, column, _):
        replace_partitions(df.filter(F.col(column) == 202401), uri, column, [202401])
        raise OSError("made to fail")

    sessions = session_table(silver, str(tmp_path / "sessions"))
    silver.merge(
        table(
            spark,
            [line(invoice_date=f"2024-01-31 23:{minute}") for minute in (10, 30, 50)],
        )
    )
    sessions.catch_up()
    silver.merge(table(spark, [line(invoice_date="2024-02-01 00:10")]))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(upkeep, "replace_partitions", replace_january_then_fail)
        sessions.catch_up()
    sessions.catch_up()
    assert collect_multiset(sessions.read(), "session_start", "line_count") == {
        (at("2024-01-31 23:10"), 4): 1
    }


def test_duplicate_candidates_are_pruned_by_invoice_without_broadcast(
    cluster, tmp_path
):
    silver = IncrementalSilver(cluster, str(tmp_path / "silver"))
    silver.merge(table(cluster, [line(invoice=str(number)) for number in range(50)]))
    candidates_df = silver._possible_copies(
        table(cluster, [line(invoice="7"), line(invoice="99")])
    )
    assert collect_multiset(candidates_df, "invoice") == {("7",): 1}

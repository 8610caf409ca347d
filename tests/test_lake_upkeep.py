"""Tests for data lake maintenance: daily deliveries, external tables, compaction and erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    make_feed_row,
    assert_same_frames,
    collect_multiset,
    list_data_files,
    line,
    table,
    write_parquet,
)
from tillroll.models.scaling import scaled_customers
from tillroll.models.segments import STANDARD_MODEL
from tillroll.operators.audit import line_findings
from tillroll.operators.cleaning import clean_lines, clean_lines_as_landed, split_lines
from tillroll.operators.products import catalog
from tillroll.operators.reconciliation import reconcile_by_month
from tillroll.operators.sales import performance
from tillroll.plans import daily
from tillroll.plans.audits import audit_gold
from tillroll.plans.bronze import compact_table, gate_feed
from tillroll.plans.erasure import ErasureIncomplete, erase_customers
from tillroll.plans.gold import build_segments
from tillroll.plans.lake import Lake
from tillroll.plans.refresh import refresh_from_export, refresh_lake
from tillroll.schema import (
    FEED_SCHEMA,
    GOLD_DISPLAY_NAMES,
    LINE_COLUMNS,
    normalize_column_names,
)
from tillroll.sources import compaction, files
from tillroll.streaming.runs import follow_export, follow_live_sales

HISTORY = [line(), line(customer_id=2, stock_code="B2", invoice_date="2023-06-01")]
# The customer name in these descriptions is fictitious.
VALID_FEED_ROWS = [
    make_feed_row(1, "2024-01-07 10:00", 1),
    make_feed_row(
        2, "2024-01-07 10:00", 1, customer_id=3, description="MUG FOR MRS SMITH"
    ),
    make_feed_row(3, "2024-02-01", 2, customer_id=3, description="MUG FOR MRS SMITH"),
    make_feed_row(4, "2024-02-01", 2, invoice_date="2024-02-01", quantity=4),
]
DUPLICATE_FEED_ROWS = [
    make_feed_row(number, "2024-02-02", 3, customer_id=3, quantity=9)
    for number in (5, 6)
]


def assert_matches_full_rebuild(lake, lines_df):
    silver_df = clean_lines(lines_df)
    features_df = scaled_customers(silver_df)
    rebuilt_dfs = [silver_df, features_df, performance(silver_df), catalog(silver_df)]
    for actual_df, expected_df in zip(
        daily.read_merged_tables(lake).values(),
        [*rebuilt_dfs, STANDARD_MODEL.assign(features_df)],
        strict=True,
    ):
        assert_same_frames(actual_df, expected_df)


@pytest.mark.parametrize("landed_by", ["gate", "stream"])
def test_deduplication_ignores_ingestion_metadata(spark, tmp_path, landed_by):
    source_uri, bronze_uri, auxiliary_uri = (
        str(tmp_path / name) for name in ("in", "bronze", "other")
    )
    if landed_by == "gate":
        gate_feed(
            spark,
            write_parquet(source_uri, VALID_FEED_ROWS, FEED_SCHEMA),
            bronze_uri,
            auxiliary_uri,
        )
    else:
        Path(source_uri).mkdir()
        for name in "ab":
            Path(source_uri, name).write_text(
                f"{HEADER}\n1,A1,MUG,2,2024-01-07 09:00:00,2.5,1.0,UK\n"
            )
        follow_export(spark, source_uri, bronze_uri, auxiliary_uri)
    bronze_df = spark.read.parquet(bronze_uri)
    no_metadata_df = normalize_column_names(bronze_df).select(*LINE_COLUMNS)
    silver_df = clean_lines(no_metadata_df)
    assert silver_df.count() == bronze_df.count() - 1
    for transform in [
        clean_lines,
        clean_lines_as_landed,
        line_findings,
        lambda df: split_lines(df)[1],
        lambda df: reconcile_by_month(df, silver_df, performance(silver_df)),
    ]:
        assert_same_frames(transform(bronze_df), transform(no_metadata_df))


def test_daily_runs_match_full_rebuild_and_stop_on_stage_failure(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made to fail")

    lake = Lake(spark, str(tmp_path / "lake"))
    refresh_lake(lake, table(spark, HISTORY), only=["bronze"])
    STANDARD_MODEL.save(spark, lake.uri("segment_model"))
    daily.run_deliveries(
        spark,
        write_parquet(tmp_path / "monday", DUPLICATE_FEED_ROWS, FEED_SCHEMA),
        lake.root,
    )
    tuesday_uri = write_parquet(
        tmp_path / "tuesday", VALID_FEED_ROWS + DUPLICATE_FEED_ROWS, FEED_SCHEMA
    )
    segment_files = list_data_files(lake.uri("merged_segments"))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(daily, "merge_into_lake", fail)
        daily.run_deliveries(spark, tuesday_uri, lake.root)
    assert list_data_files(lake.uri("merged_segments")) == segment_files

    daily.run_deliveries(spark, tuesday_uri, lake.root)
    assert_matches_full_rebuild(lake, table(spark, HISTORY + VALID_FEED_ROWS))
    assert [
        lake.read(table_name).count() for table_name in ("published", "quarantine")
    ] == [4, 2]
    assert "Total Rows: 4" in Path(lake.uri("silver_report")).read_text()

    # Both published deliveries fail validation when resent with every line duplicated.
    daily.run_deliveries(
        spark,
        write_parquet(tmp_path / "again", VALID_FEED_ROWS * 2, FEED_SCHEMA),
        lake.root,
    )
    assert_matches_full_rebuild(lake, table(spark, HISTORY))
    assert [
        lake.read(table_name).count() for table_name in ("published", "quarantine")
    ] == [0, 10]


def test_external_gold_tables_are_segmented_and_audited(spark, small_bronze, tmp_path):
    silver_df = clean_lines(small_bronze)
    segments_uri = str(tmp_path / "segments")
    for name, transform in [
        ("customer_features", scaled_customers),
        ("business_performance", performance),
        ("product_catalog", catalog),
    ]:
        transform(silver_df).withColumnsRenamed(GOLD_DISPLAY_NAMES).write.parquet(
            str(tmp_path / "gold" / name)
        )
    files_before = list_data_files(tmp_path / "gold")
    segments_df = build_segments(
        spark, str(tmp_path / "gold" / "customer_features"), segments_uri
    )
    assert segments_df.columns == [
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        "Customer_Segment",
    ]
    findings_df = audit_gold(
        spark, str(tmp_path / "gold"), str(tmp_path / "report"), "parquet", segments_uri
    )
    assert (
        findings_df.count() == 34 and list_data_files(tmp_path / "gold") == files_before
    )
    assert ("business_performance", "nonpositive_aov", None, 1) in collect_multiset(
        findings_df
    )
    assert ("product_catalog", "null_count", "Description", 1) in collect_multiset(
        findings_df
    )


@pytest.fixture
def scattered(spark, tmp_path):
    """Write a table of 210 mostly duplicate rows: 20 files in one partition and one in another."""
    rows = [line()] * 9 + [line(price=None)]
    for month, file_index in [
        (202402, 0),
        *((202401, file_index) for file_index in range(20)),
    ]:
        write_parquet(tmp_path / f"month={month}" / f"part-{file_index}", rows)
    return tmp_path


def test_compacts_only_fragmented_partitions_to_target_file_size(spark, scattered):
    rows_before = collect_multiset(spark.read.parquet(str(scattered)))
    february_files = list_data_files(scattered / "month=202402")
    january_bytes = sum(
        path.stat().st_size for path in list_data_files(scattered / "month=202401")
    )
    report_df = compact_table(
        spark, str(scattered), target_bytes=january_bytes // 3 + 1
    )
    assert set(collect_multiset(report_df)) == {
        ("202401", 20, january_bytes, 3),
        ("202402", 1, january_bytes // 20, 1),
    }
    assert len(list_data_files(scattered)) == 4 and february_files <= list_data_files(
        scattered
    )
    assert collect_multiset(spark.read.parquet(str(scattered))) == rows_before


@pytest.mark.parametrize("is_killed", [False, True])
def test_compaction_failure_during_partition_overwrite_loses_no_rows(
    spark, scattered, monkeypatch, is_killed
):
    def move_january_then_fail(*_):
        (scattered / "month=202401").rename(scattered / "_out_of_sight")
        raise OSError("made to fail")

    rows_before = collect_multiset(spark.read.parquet(str(scattered)))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(compaction, "replace_partitions", move_january_then_fail)
        if is_killed:
            patched.setattr(compaction, "_restore", lambda *_: None)
            patched.setattr(files.ManagedFolder, "remove", lambda _: None)
        compact_table(spark, str(scattered))
    if is_killed:
        compact_table(spark, str(scattered))
    assert collect_multiset(spark.read.parquet(str(scattered))) == rows_before


def test_erasure_removes_customer_data_from_all_lake_files(
    spark, small_export, small_bronze, tmp_path
):
    def find_customer_rows():
        arrow_tables = [
            pq.ParquetFile(path).read() for path in list_data_files(lake.root)
        ]
        rows = [row for arrow_table in arrow_tables for row in arrow_table.to_pylist()]
        id_matches = [
            row for row in rows if 3 in (row.get("customer_id"), row.get("Customer ID"))
        ]
        return id_matches + [
            row for row in rows if "SMITH" in (row.get("description") or "")
        ]

    lake = Lake(spark, str(tmp_path / "lake"))
    feed_uri = str(tmp_path / "feed")
    refresh_from_export(spark, small_export, lake.root)
    STANDARD_MODEL.save(spark, lake.uri("segment_model"))
    write_parquet(
        f"{feed_uri}/1.parquet", VALID_FEED_ROWS + DUPLICATE_FEED_ROWS, FEED_SCHEMA
    )
    daily.run_deliveries(spark, feed_uri, lake.root)
    follow_live_sales(spark, feed_uri, lake.root, str(tmp_path / "state"))
    assert find_customer_rows()

    erasure_ids_df = table(spark, [(3,), (3,), (99,), (None,)], "customer_id long")
    row_counts = {
        row.table_name: row[1:3]
        for row in erase_customers(lake, erasure_ids_df).collect()
    }
    assert not find_customer_rows()
    assert row_counts["bronze"] == (12, 11) and row_counts["quarantine"] == (2, 0)
    assert_same_frames(
        lake.read("customer_features"), scaled_customers(lake.read("silver"))
    )
    lines_df = table(spark, VALID_FEED_ROWS).union(normalize_column_names(small_bronze))
    cast_df = lines_df.withColumn("customer_id", lines_df.customer_id.cast("long"))
    assert_matches_full_rebuild(lake, cast_df.filter("customer_id <> 3"))


def test_erasure_is_incomplete_while_orphaned_temp_files_remain(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    refresh_lake(lake, table(spark, HISTORY), only=["bronze", "silver"])
    unknown_ids_df = table(spark, [(99,)], "customer_id long")
    files_before = list_data_files(tmp_path)
    assert all(
        row.rows_before == row.rows_after
        for row in erase_customers(lake, unknown_ids_df).collect()
    )
    assert list_data_files(tmp_path) == files_before
    write_parquet(f"{lake.uri('silver')}/_temporary/0/part-0", [line(customer_id=99)])
    with pytest.raises(ErasureIncomplete, match="_temporary"):
        erase_customers(lake, unknown_ids_df)

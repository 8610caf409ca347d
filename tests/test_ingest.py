import random
from collections import Counter

import pytest

from tests.awkward_data import (
    ARCHIVE_SCHEMA,
    build_archive_rows,
    to_csv_line,
    write_data_folder,
)
from tests.support import (
    HEADER,
    make_feed_row,
    assert_matches_sql,
    assert_same_frames,
    at,
    collect_multiset,
    list_data_files,
    make_feed_df,
    get_sample_folder,
    table,
)
from tillroll.operators.uploads import validate_lines, parse_valid_lines
from tillroll.plans.bronze import (
    publish_or_quarantine_deliveries,
    ingest_export,
    ingest_upload_files,
)
from tillroll.queries.bronze import BRONZE_INGEST_SQL
from tillroll.queries.storage_steps import export_with_inferred_types
from tillroll.sources.csv_export import read_by_header, read_export, read_inferred
from tillroll.sources.line_archive import archive_files, unpack_export
from tillroll.streaming.runs import follow_export


def test_bronze_ingest_preserves_header_names_and_is_idempotent(
    spark, small_export, tmp_path
):
    for _ in range(2):
        ingest_export(spark, small_export, tmp_path.as_uri())
    bronze_df = spark.read.parquet(str(tmp_path))
    assert bronze_df.columns == HEADER.split(",") and bronze_df.count() == 12


def test_inferred_schema_matches_explicit_schema_on_clean_export(spark, small_export):
    assert_same_frames(
        read_inferred(spark, small_export), read_export(spark, small_export)
    )


def test_sample_export_with_inferred_schema_matches_bronze(spark):
    folder = get_sample_folder("sf0.001")
    assert_matches_sql(
        export_with_inferred_types(spark, folder), BRONZE_INGEST_SQL, folder
    )


def test_malformed_value_breaks_inference_but_not_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,A,B,2,,1.5,,UK\n2,A,B,two,,1.5,,UK\n")
    assert collect_multiset(read_inferred(spark, str(tmp_path)), "Quantity") == {
        ("2",): 1,
        ("two",): 1,
    }
    assert collect_multiset(read_export(spark, str(tmp_path)), "Quantity") == {
        (2,): 1,
        (None,): 1,
    }


def test_special_characters_round_trip_through_archive_and_reader(spark, tmp_path):
    # Synthetic strings built from the characters that most often break CSV handling.
    rng, characters = random.Random(1), "\",\\ \t#'aé\U0001f381\0\x1a\x85\u2028\ufeff"
    texts = ["".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(3000)]
    records = list(zip(texts[::3], texts[1::3], texts[2::3]))
    lines = [to_csv_line([a, "A1", b, 1, "", 1.5, 1.0, c]) for a, b, c in records]
    archive_df = table(
        spark, build_archive_rows({"a.csv": [HEADER, *lines]}), ARCHIVE_SCHEMA
    )
    unpack_export(archive_df, str(tmp_path))
    actual = collect_multiset(
        read_export(spark, str(tmp_path)), "Invoice", "Description", "Country"
    )
    assert actual == Counter(records)
    valid_df = validate_lines(archive_df).filter("status = 'ok'")
    assert collect_multiset(
        parse_valid_lines(valid_df), "Invoice", "Description", "Country"
    ) == Counter(records)


def test_large_file_unpacks_losslessly_into_ordered_parts_with_header(spark, tmp_path):
    lines = [f"{n},A1" for n in range(100)] + ["\t", ""]
    rows = build_archive_rows({"a.csv": ["Own,Header", *lines]})
    unpack_export(
        table(spark, rows[::-1], ARCHIVE_SCHEMA), str(tmp_path), part_lines=20
    )
    parts = [
        path.read_text().splitlines() for path in sorted(list_data_files(tmp_path))
    ]
    assert len(parts) > 1 and {part[0] for part in parts} == {"Own,Header"}
    assert [text for part in parts for text in part[1:]] == lines


def test_schema_inference_uses_archived_file_header(spark, tmp_path):
    archive_rows = build_archive_rows({"a.csv": ["Invoice,Price,Quantity", "1,2.5,7"]})
    lines_df = export_with_inferred_types(
        spark, write_data_folder(tmp_path, export=archive_rows)
    )
    assert collect_multiset(lines_df, "quantity", "price") == {(7, 2.5): 1}


def test_batch_and_streaming_ingest_tab_only_and_very_wide_lines(spark, tmp_path):
    # These edge-case lines are synthetic.
    wide_lines = ["2,A1,,,,,,UK" + "," * 21_000, '3,"A,1",,,,,,UK' + ',"x"' * 100_000]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([HEADER, "\t", "  ", "", " \t ", *wide_lines])
    )
    export_uri, batch_uri, stream_uri, checkpoint_uri = (
        str(tmp_path / name) for name in ("in", "a", "b", "state")
    )
    ingest_export(spark, export_uri, batch_uri)
    follow_export(spark, export_uri, stream_uri, checkpoint_uri)
    expected = [
        ("\t", None, None),
        (" \t ", None, None),
        ("2", "A1", "UK"),
        ("3", "A,1", "UK"),
    ]
    for uri in (batch_uri, stream_uri):
        assert collect_multiset(
            spark.read.parquet(uri), "Invoice", "StockCode", "Country"
        ) == Counter(expected)


def test_each_file_is_parsed_with_its_own_header(cluster, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n" + "1,A1,MUG,2,,1.5,7.0,UK\n" * 500)
    (tmp_path / "b [%].csv").write_text(
        '\nprice,"a.b, c",CustomerID,QUANTITY\n2.5,x,8,3,surplus\n'
    )
    (tmp_path / "c.csv").write_text('\ufeffInvoice,"A.B, C",\n9,y,z\n')
    session = cluster.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = read_by_header(session, str(tmp_path))
    assert lines_df.columns == [*HEADER.split(","), "a.b, c", "column_3"]
    assert collect_multiset(lines_df) == {
        ("1", "A1", "MUG", 2, None, 1.5, 7.0, "UK", None, None): 500,
        (None, None, None, 3, None, 2.5, 8.0, None, "x", None): 1,
        ("9", None, None, None, None, None, None, None, "y", "z"): 1,
    }
    (tmp_path / "d.csv").write_text("Customer ID,CustomerID\n1,2\n")
    with pytest.raises(ValueError, match="d.csv names a column twice"):
        read_by_header(session, str(tmp_path))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "big + odd%.csv": [f"line {n}" * (n % 3) for n in range(2000)],
        "small.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert collect_multiset(archive_files(session, str(tmp_path))) == Counter(
        build_archive_rows(files)
    )


def test_upload_lines_are_ingested_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        HEADER,
        '1,A1,"9"" TIN",2,2024-01-07 09:00:00, 2.5,7,',
        "",
        '1,"A1',
        "1;A1",
        HEADER,
    ]
    (tmp_path / "up.csv").write_text("\n".join(lines))
    uploads_uri, bronze_uri, quarantine_uri = (
        str(tmp_path / name) for name in ("up.csv", "bronze", "bad")
    )
    ingest_upload_files(spark, uploads_uri, bronze_uri, quarantine_uri)
    expected_row = ("1", "A1", '9" TIN', 2, at("2024-01-07 09:00"), 2.5, 7.0, None)
    assert collect_multiset(spark.read.parquet(bronze_uri)) == {expected_row: 1}
    assert set(
        collect_multiset(
            spark.read.parquet(quarantine_uri), "file_name", "line_no", "reason"
        )
    ) == {
        ("up.csv", 4, "bad_quoting"),
        ("up.csv", 5, "field_count"),
        ("up.csv", 6, "bad_quantity"),
    }


def test_quality_gate_thresholds_are_inclusive_and_reruns_are_idempotent(
    spark, tmp_path
):
    def make_delivery(delivery_id, quantities):
        return [
            make_feed_row(n, "2024-01-08", delivery_id, quantity=q)
            for n, q in enumerate(quantities)
        ]

    passing_rows = make_delivery(1, [1, 2, 3, 3]) + make_delivery(2, [*range(9), None])
    failing_rows = make_delivery(3, [1, 2, 2]) + make_delivery(4, [*range(8), None])
    published_uri = str(tmp_path / "published")
    quarantine_uri = str(tmp_path / "quarantine")
    feed_df = make_feed_df(spark, passing_rows + failing_rows)
    for _ in range(2):
        results = publish_or_quarantine_deliveries(
            feed_df, published_uri, quarantine_uri
        ).collect()
        assert {row.delivery_id: row.published_rows for row in results} == {
            1: 4,
            2: 10,
            3: 0,
            4: 0,
        }
    for uri, rows in [(published_uri, passing_rows), (quarantine_uri, failing_rows)]:
        assert collect_multiset(
            spark.read.parquet(uri), *feed_df.columns
        ) == collect_multiset(make_feed_df(spark, rows))


def test_revalidated_delivery_is_never_both_published_and_quarantined(spark, tmp_path):
    def make_feed(duplicated_id):
        rows = [
            make_feed_row(n, "2024-01-08", delivery_id, quantity=n)
            for delivery_id in (1, 2)
            for n in (1, 2)
        ]
        return make_feed_df(
            spark, rows + [row for row in rows if row["delivery_id"] == duplicated_id]
        )

    published_uri = str(tmp_path / "published")
    quarantine_uri = str(tmp_path / "quarantine")
    for valid_id, duplicated_id in [(1, 2), (2, 1)]:
        results = publish_or_quarantine_deliveries(
            make_feed(duplicated_id), published_uri, quarantine_uri
        ).collect()
        assert {row.delivery_id: row.published_rows for row in results} == {
            valid_id: 2,
            duplicated_id: 0,
        }
        assert collect_multiset(spark.read.parquet(published_uri), "delivery_id") == {
            (valid_id,): 2
        }
        assert collect_multiset(spark.read.parquet(quarantine_uri), "delivery_id") == {
            (duplicated_id,): 4
        }

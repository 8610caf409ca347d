"""Tests that daily pipeline steps avoid redundant scans and recomputation."""

import pytest

from tests.support import (
    make_feed_row,
    assert_same_frames,
    collect_multiset,
    with_read_counter,
    line,
    table,
    write_parquet,
)
from tillroll.models.segments import STANDARD_MODEL
from tillroll.operators.audit import audit_gold_table, line_findings
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.deliveries import delivery_verdicts
from tillroll.plans import bronze, daily
from tillroll.plans.increments import IncrementalSilver
from tillroll.plans.lake import Lake
from tillroll.schema import FEED_SCHEMA
from tillroll.sources import scratch


def values(findings_df):
    return [row.value for row in sorted(findings_df.collect())]


@pytest.mark.parametrize(("count", "scans"), [(0, 0), (40, 2), (120_000, 3)])
def test_audit_computes_counts_while_sizing_shuffle(spark, count, scans):
    ids_df = spark.range(count, numPartitions=2)
    lines_df, rows_read = with_read_counter(
        ids_df.selectExpr(
            "if(id % 4 = 0, NULL, string(id)) AS invoice",
            "if(id % 2 = 0, NULL, id) AS customer_id",
            "if(id % 4 = 1, -1, NULL) AS quantity",
        )
    )
    assert values(line_findings(lines_df)) == [
        count,
        min(count, 1),
        count // 2,
        count // 4,
    ]
    assert rows_read.value <= scans * count


def test_audit_handles_map_types_and_missing_columns(spark):
    df = spark.range(3).selectExpr("id % 2 AS `a.b`", "map('k', id % 2) AS tags")
    assert values(audit_gold_table(df)) == [3, 0, 0, 1]
    assert values(line_findings(df)) == [3, 1, None, None]


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_merge_scans_stored_days_once(request, session, tmp_path, monkeypatch):
    spark = request.getfixturevalue(session)
    edge_cases = [
        line(invoice_date=None),
        line(description=None),
        line(invoice=""),
        line(invoice=None),
    ]
    delivery_rows = [
        *edge_cases,
        *edge_cases,
        line(description=" MUG"),
        line(invoice_date="1500-01-01"),
    ]
    silver = IncrementalSilver(spark, str(tmp_path / "silver"))
    silver.merge(table(spark, [line(), *edge_cases]))
    history_df, history_rows_read = with_read_counter(silver.stored())
    delivery_df, delivery_rows_read = with_read_counter(table(spark, delivery_rows))
    with monkeypatch.context() as patched:
        patched.setattr(IncrementalSilver, "stored", lambda *_: history_df)
        patched.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
        silver.merge(delivery_df)
    assert history_rows_read.value == 4 and delivery_rows_read.value <= 3 * len(
        delivery_rows
    )
    assert not list(tmp_path.glob("scratch/*"))
    silver.merge(table(spark, []))
    assert_same_frames(
        silver.read(), clean_lines(table(spark, [line(), *delivery_rows]))
    )


def test_resent_deliveries_are_validated_once(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "lake"))
    validated_feeds = []
    STANDARD_MODEL.save(spark, lake.uri("segment_model"))
    rows = [
        make_feed_row(i, "2024-01-08", delivery_id)
        for i, delivery_id in enumerate([1, 2, 2])
    ]
    feed_uri = write_parquet(tmp_path / "feed", rows, FEED_SCHEMA)
    bronze.gate_feed(spark, feed_uri, lake.uri("published"), lake.uri("quarantine"))

    def spy_delivery_verdicts(feed):
        validated_feeds.append(feed)
        return delivery_verdicts(feed)

    for module in (bronze, daily):
        monkeypatch.setattr(module, "delivery_verdicts", spy_delivery_verdicts)
    results_df = daily.run_deliveries(spark, feed_uri, lake.root)
    actual = collect_multiset(results_df, "delivery_id", "passed", "published_rows")
    assert actual == {(1, True, 1): 1, (2, False, 0): 1}
    assert len(validated_feeds) == 1

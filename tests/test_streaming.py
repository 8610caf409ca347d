import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import groupby
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    make_feed_row,
    at,
    collect_multiset,
    make_feed_df,
    table,
    write_parquet,
)
from tillroll.plans.increments import IncrementalSilver
from tillroll.plans.upkeep import hourly_table, session_table, upsert_customers
from tillroll.schema import FEED_SCHEMA
from tillroll.sources.feed import split_by_arrival_time, stream_feed
from tillroll.sources.tables import GoldTable
from tillroll.streaming import sales
from tillroll.streaming.audit import keep_arrival_audit
from tillroll.streaming.runs import follow_export


class LandingZone:
    """Manage the landing folder and checkpoint for a single streaming job."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        self.silver = IncrementalSilver(spark, self.uri("silver"))

    def uri(self, name):
        return str(self.folder / name)

    def deliver(self, *rows):
        self.files += 1
        staging_path = write_parquet(self.uri("feed/_arriving"), rows, FEED_SCHEMA)
        os.rename(staging_path, self.uri(f"feed/{self.files}.parquet"))

    def run(self, job, *args):
        job(stream_feed(self.spark, self.uri("feed")), *args).run(self.uri("state"))

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash just after its output was written."""
        for path in (self.folder / "state" / "commits").glob(f"*{batch_id}*"):
            path.unlink()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_outlier_arrival_time_does_not_skew_batch_sizes(spark):
    rows = [
        make_feed_row(n, at("2024-03-10 02:00") + timedelta(minutes=n))
        for n in range(1, 9)
    ]
    batches = split_by_arrival_time(
        make_feed_df(spark, [make_feed_row(0, "1970-01-01"), *rows]), 3
    )
    feed_ids = [
        sorted(row.feed_id for row in batch_df.collect()) for batch_df in batches
    ]
    assert feed_ids == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


def test_each_export_file_is_ingested_once_with_its_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    uris = [str(tmp_path / name) for name in ("in", "bronze", "state")]
    for name in ("first.csv", "second + 100%.csv"):
        (tmp_path / "in" / name).write_text(f"{HEADER}\n1,A1\n1,A1\n\n")
        follow_export(spark, *uris)
    follow_export(spark, *uris)
    rows_per_file = collect_multiset(spark.read.parquet(uris[1]), "file_name")
    assert rows_per_file == {("first.csv",): 2, ("second + 100%.csv",): 2}


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, landing):
    def wait_for_increment(increment):
        deadline = monotonic() + 120
        while landing.silver.last_increment() < increment:
            assert monotonic() < deadline and not job_future.done()
            sleep(0.1)

    landing.deliver(make_feed_row(1, "2024-01-08"))
    job = sales.keep_silver(stream_feed(spark, landing.uri("feed")), landing.silver)
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(job.run, landing.uri("state"), every="1 second")
        try:
            wait_for_increment(1)
            landing.deliver(
                make_feed_row(2, "2024-01-08"),
                make_feed_row(3, "2024-01-08", quantity=2),
            )
            wait_for_increment(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_multiset(landing.silver.read(), "quantity") == {(1,): 1, (2,): 1}


def test_customer_table_recovers_from_failures_before_and_after_upsert(spark, landing):
    customers = GoldTable(spark, landing.uri("customers"))

    def upsert():
        upsert_customers(landing.silver, customers)

    def fail():
        raise OSError("made to fail")

    landing.deliver(
        make_feed_row(1, "2024-01-08"), make_feed_row(2, "2024-01-08", quantity=3)
    )
    for steps in ([fail], [upsert, fail]):
        with pytest.raises(StreamingQueryException, match="made to fail"):
            landing.run(sales.keep_silver, landing.silver, *steps)
    landing.run(sales.keep_customers, landing.silver, customers)
    assert collect_multiset(customers.read(), "frequency", "monetary") == {(2, 10.0): 1}


def test_late_data_detection_uses_only_stored_timestamps(spark, landing):
    hourly_sales = hourly_table(landing.silver, landing.uri("hours"))
    landing.deliver(make_feed_row(1, "2024-01-01", invoice_date="2030-01-01"))
    landing.run(sales.keep_live_tables, [hourly_sales], landing.uri("late"))
    landing.deliver(
        make_feed_row(2, "2024-01-09 09:00:01"), make_feed_row(3, "2024-01-09 09:00:00")
    )
    landing.run(sales.keep_live_tables, [hourly_sales], landing.uri("late"))
    landing.forget_commit(1)
    landing.run(sales.keep_live_tables, [hourly_sales], landing.uri("late"))
    counts = dict(hourly_sales.read().select("hour_start", "line_count").collect())
    assert counts == {at("2030-01-01"): 1, at("2024-01-07 09:00"): 1}
    assert collect_multiset(spark.read.parquet(landing.uri("late")), "feed_id") == {
        (2,): 1
    }


def test_replayed_batch_is_not_audited_twice(spark, landing):
    audit = GoldTable(spark, landing.uri("audit"))
    landing.deliver(make_feed_row(1, "2024-01-07 08:59:58.500", price=None))
    landing.run(keep_arrival_audit, audit)
    landing.forget_commit(0)
    landing.run(keep_arrival_audit, audit)
    assert collect_multiset(
        audit.read(), "row_count", "null_prices", "max_delay_seconds"
    ) == {(1, 1, -1): 1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_replayed_batch_does_not_duplicate_enriched_rows(spark, landing):
    products_df = table(
        spark, [("A1", "MUG"), (None, "NOTE")], "stock_code string, description string"
    )
    segments_df = table(
        spark, [(1, None)], "customer_id bigint, customer_segment string"
    )
    unmatched_row = make_feed_row(2, "2024-01-08", stock_code=None, customer_id=2)
    landing.deliver(make_feed_row(1, "2024-01-08"), unmatched_row)
    landing.run(sales.enrich_sales, products_df, segments_df, landing.uri("out"))
    landing.forget_commit(0)
    landing.run(sales.enrich_sales, products_df, segments_df, landing.uri("out"))
    enriched_df = spark.read.parquet(landing.uri("out"))
    assert collect_multiset(
        enriched_df, "feed_id", "known_product", "product_name", "known_customer"
    ) == {
        (1, True, "MUG", True): 1,
        (2, False, None, False): 1,
    }


def test_sessionization_is_independent_of_arrival_order(landing):
    rng = random.Random(3)
    month_ends = [at("2024-01-31 20:00"), at("2024-02-29 20:00")]
    times = [
        end + timedelta(minutes=15 * step) for end in month_ends for step in range(32)
    ]
    lines = {
        (rng.randint(1, 3), rng.choice(times), rng.choice("abc")) for _ in range(110)
    }
    rows = [
        make_feed_row(n, time, customer_id=customer, invoice_date=time, invoice=invoice)
        for n, (customer, time, invoice) in enumerate(
            rng.sample(sorted(lines), len(lines))
        )
    ]
    sessions = session_table(landing.silver, landing.uri("sessions"))
    for batch_index in range(3):
        landing.deliver(*rows[batch_index::3], *rows[:5])
        landing.run(sales.keep_live_tables, [sessions])

    expected_sessions = []
    for _, customer_lines in groupby(sorted(lines), key=lambda row: row[0]):
        expected_sessions.append([next(customer_lines)])
        for row in customer_lines:
            if row[1] - expected_sessions[-1][-1][1] > timedelta(minutes=30):
                expected_sessions.append([])
            expected_sessions[-1].append(row)
    assert collect_multiset(sessions.read().drop("revenue")) == {
        (*events[0][:2], events[-1][1], len(events), len({row[2] for row in events})): 1
        for events in expected_sessions
    }

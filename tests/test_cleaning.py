from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.awkward_data import TEXT_SCHEMA
from tests.support import (
    assert_same_frames,
    collect_multiset,
    line,
    table,
    write_parquet,
)
from tillroll.operators.cleaning import (
    clean_lines,
    clean_lines_as_landed,
    conform_silver,
)
from tillroll.plans.silver import build_silver, build_silver_with_rejects


def make_text_line(
    invoice, quantity="1", date="2024-01-07 09:00:00", price="2.5", customer=1.0
):
    return (invoice, "A1", "MUG", quantity, date, price, customer, "UK")


def test_deduplicates_before_trimming(small_bronze):
    silver_df = clean_lines(small_bronze)
    invoice_counts = Counter(row.invoice for row in silver_df.collect())
    assert invoice_counts == {"1001": 2, "1002": 1, "1003": 1, "1004": 1, "1005": 1}
    assert clean_lines(silver_df).count() == 5


def test_trims_only_ascii_spaces(spark):
    unchanged = ["\tA", "A\N{NO-BREAK SPACE}", None]
    lines_df = table(
        spark, [line(description=name) for name in ["  A B ", " ", *unchanged]]
    )
    assert {row.description for row in clean_lines(lines_df).collect()} == {
        "A B",
        "",
        *unchanged,
    }


def test_prices_and_dates_are_not_validated(spark):
    valid = [
        line(price=0.0),
        line(price=-1.0),
        line(price=None),
        line(invoice_date=None),
    ]
    invalid = [
        line(quantity=0),
        line(quantity=None),
        line(invoice=None),
        line(customer_id=None),
    ]
    assert_same_frames(clean_lines(table(spark, valid + invalid)), table(spark, valid))


def test_casts_string_columns(spark):
    rows = [
        make_text_line("cut", quantity="2.7", date="12/1/2009 7:45", price="2,5"),
        make_text_line("under one", quantity="0.5"),
        make_text_line("no number", quantity="x"),
        make_text_line("guest", customer=float("nan")),
    ]
    (row,) = clean_lines(table(spark, rows, TEXT_SCHEMA)).collect()
    assert (row.invoice, row.quantity, row.invoice_date, row.price) == (
        "cut",
        2,
        None,
        None,
    )


def test_as_landed_silver_preserves_strings_and_conforms_to_typed_silver(spark):
    bronze_df = table(
        spark, [make_text_line("1", quantity=" 2.7", price="tbc")], TEXT_SCHEMA
    )
    for column_name in ("customer_id", "Customer ID", "CustomerID"):
        silver_df = clean_lines_as_landed(
            bronze_df.withColumnRenamed("customer_id", column_name)
        )
        assert collect_multiset(silver_df, "quantity", "price", "CustomerID") == {
            (" 2.7", "tbc", 1.0): 1
        }
    assert_same_frames(conform_silver(silver_df), clean_lines(bronze_df))


def test_silver_and_rejects_reconcile_with_bronze(spark, tmp_path):
    rows = [line()] * 3 + [line(invoice=None, customer_id=None)] * 2
    rows += [line(customer_id=None, quantity=0), line(quantity=None)]
    bronze_path = write_parquet(tmp_path / "bronze", rows)
    silver_path = str(tmp_path / "silver")
    rejects_df = build_silver_with_rejects(
        spark, bronze_path, silver_path, str(tmp_path / "rejects")
    )
    reasons = Counter(row.reason for row in rejects_df.collect())
    assert reasons == Counter(
        duplicate=3, missing_invoice=1, missing_customer=1, bad_quantity=1
    )
    assert_same_frames(spark.read.parquet(silver_path), table(spark, [line()]))


def test_missing_bronze_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        build_silver(spark, str(tmp_path / "absent"), str(tmp_path / "silver"))

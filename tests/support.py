"""Helpers for building small test inputs and comparing results with reference SQL."""

import math
import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillroll.schema import FEED_SCHEMA, LINE_SCHEMA
from tillroll.session import start_session

TABLES = (
    "invoice_lines",
    "invoice_text",
    "invoice_feed",
    "invoice_csv",
    "invoice_uploads",
)
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
_TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_local_session(**conf_overrides):
    """Create a local SparkSession in a DST time zone, which must not affect results."""
    spark = start_session(
        "tillroll-tests",
        {
            "spark.master": "local[8]",
            **_TEST_SPARK_CONF,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **conf_overrides,
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def line(**overrides):
    """Build a default invoice line with the given field overrides."""
    row = {
        "invoice": "1001",
        "stock_code": "A1",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": "2024-01-07 09:00",
        "price": 2.5,
        "customer_id": 1,
        "country": "UK",
        **overrides,
    }
    return {**row, "invoice_date": at(row["invoice_date"])}


def make_feed_row(feed_id, received_at, delivery_id=1, **overrides):
    """Build a feed row from the envelope fields and ``line(**overrides)``."""
    envelope = {
        "feed_id": feed_id,
        "delivery_id": delivery_id,
        "received_at": at(received_at),
    }
    return {**envelope, **line(**overrides)}


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, rows, schema=LINE_SCHEMA):
    """Create a DataFrame from dicts or tuples; ``schema`` is a StructType or a DDL string."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_feed_df(spark, rows):
    return table(spark, rows, FEED_SCHEMA)


def write_parquet(path, rows, schema=LINE_SCHEMA):
    """Write a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_multiset(df, *columns):
    """Collect a DataFrame, or only the given columns, as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def list_data_files(folder):
    return {path for path in Path(folder).rglob("part-*")}


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(result_df.toArrow(), pa.table(connection.sql(sql)))


def assert_same_frames(actual, expected):
    assert_same_rows(actual.toArrow(), expected.toArrow())


def assert_same_rows(actual, expected):
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"


def _get_column_types(arrow_table):
    def normalize_type(dtype):
        return (
            [normalize_type(dtype.value_type)]
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, normalize_type(field.type)) for field in arrow_table.schema]


def _sort_rows(arrow_table):
    """Sort rows by non-float columns first, so that rounding errors can't change the order."""
    ordered_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [arrow_table[field.name].to_pylist() for field in ordered_fields]

    def sort_key(row):
        return [
            f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*columns), key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted

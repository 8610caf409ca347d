"""Validate manually created CSV files, given as a line archive, before loading into bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.parsing import (
    is_number,
    parse_number,
    parse_timestamp,
    parse_whole,
)
from tillroll.functions.text import is_blank, is_csv_line
from tillroll.schema import HEADER_NAMES
from tillroll.sources.csv_export import split_record, parse_record_columns
from tillroll.sources.line_archive import is_header

FIELD_COUNT = len(HEADER_NAMES)

# (status on parse failure, header name, parser), in order of precedence.
_VALUE_CHECKS = (
    ("bad_quantity", "Quantity", parse_whole),
    ("bad_date", "InvoiceDate", parse_timestamp),
    ("bad_price", "Price", parse_number),
    ("bad_customer", "Customer ID", parse_number),
)

# Candidate types in inference order. Each numeric type is wider than those before it.
_INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_INFERRED_TYPES))


def _with_parsed_record(archive: DataFrame) -> DataFrame:
    """Add the parsed fields as ``record``; null unless the line is valid CSV with eight fields."""
    line = F.col("raw_line")
    return archive.withColumn(
        "record", F.when(is_csv_line(line, FIELD_COUNT), split_record(line))
    )


def validate_lines(archive: DataFrame) -> DataFrame:
    """Return each non-header line with its ``status``: ``ok``, ``blank`` or its first error."""
    line, record = F.col("raw_line"), F.col("record")
    format_status = F.when(is_blank(line), "blank").when(
        is_csv_line(line), "field_count"
    )
    status = F.when(record.isNull(), format_status.otherwise("bad_quoting"))
    for error_status, name, parser in _VALUE_CHECKS:
        status = status.when(
            record[name].isNotNull() & parser(record[name]).isNull(), error_status
        )
    return _with_parsed_record(archive.filter(~is_header())).select(
        "file_name", "line_no", "raw_line", status.otherwise("ok").alias("status")
    )


def parse_valid_lines(valid_lines: DataFrame) -> DataFrame:
    """Parse lines that ``validate_lines`` marked ``ok`` into bronze table rows."""
    records = valid_lines.select(split_record(F.col("raw_line")).alias("record"))
    return records.select(*parse_record_columns(F.col("record")))


def _narrowest_type_index(value: Column) -> Column:
    """Return the ``_INFERRED_TYPES`` index of the first matching type, or null for null input."""
    numeric_type = (
        F.when(parse_whole(value).isNotNull(), _INT)
        .when(parse_whole(value, "bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(is_number(value), numeric_type)
        .when(parse_timestamp(value).isNotNull(), _TIMESTAMP)
        .when(value.isNotNull(), _STRING)
    )


def infer_types(archive: DataFrame) -> DataFrame:
    """Infer the narrowest type of each field position, per file and overall (null ``file_name``).

    Only well-formed lines with eight fields are considered. The per-file types identify which file
    would widen a column of the combined table to string.
    """
    values = F.array(*(F.col("record")[name] for name in HEADER_NAMES))
    fields = _with_parsed_record(archive).select(
        "file_name",
        (is_header() & F.col("record").isNotNull()).alias("is_name"),
        F.posexplode(values).alias("index", "text"),
    )
    typed = fields.withColumn(
        "type", F.when(~F.col("is_name"), _narrowest_type_index(F.col("text")))
    )
    # Grouping by the header's text instead of aggregating it keeps this a hash aggregation.
    per_file = typed.groupBy(
        "file_name",
        (F.col("index") + 1).alias("position"),
        F.when(F.col("is_name"), F.coalesce("text", F.lit(""))).alias("header_name"),
    ).agg(
        F.count("type").alias("values"),
        F.min("type").alias("low"),
        F.max("type").alias("high"),
    )
    file_rollup_key = F.explode(F.array("file_name", F.lit(None)))
    positions = archive.sparkSession.range(1, FIELD_COUNT + 1, numPartitions=1)
    type_stats = per_file.withColumn("file_name", file_rollup_key).unionByName(
        positions.select(F.col("id").cast("int").alias("position")),
        allowMissingColumns=True,
    )
    min_type, max_type = F.min("low"), F.max("high")
    common_type = F.when(
        (max_type <= _DOUBLE) | (min_type == max_type), max_type
    ).otherwise(_STRING)
    return type_stats.groupBy("file_name", "position").agg(
        F.when(F.col("file_name").isNotNull(), F.max("header_name")).alias(
            "header_name"
        ),
        F.lit(list(_INFERRED_TYPES))[common_type].alias("inferred_type"),
        sum_or_zero("values").alias("value_count"),
    )

"""Readers for the shop's CSV export: files with a header and one invoice line per text line."""

import csv
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.parsing import parse_number_or_nan, parse_timestamp, parse_whole
from tillroll.functions.text import split_csv_fields, is_blank, decode_file_name
from tillroll.operators.lookup import lookup
from tillroll.schema import HEADER_NAMES, LINE_COLUMNS, normalize_column_name
from tillroll.sources.feed import BATCH_BYTES
from tillroll.sources.scratch import materialize

# More distinct first lines than this suggests that the files start with records, not headers.
MAX_HEADER_LAYOUTS = 1_000

# Quotes are escaped by doubling; Spark's default of a backslash would corrupt names like "W\LID".
# Disable charToEscapeQuoteEscaping by setting it to a line break; the default drops NUL bytes.
_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": "\r"}
_CSV_READ_OPTIONS = {**_QUOTE_OPTIONS, "header": True, "recursiveFileLookup": True}
# Lines never contain line breaks, so these options read each line as a single field.
_RAW_LINE_OPTIONS = {"header": True, "sep": "\r", "quote": "\n", "escape": "\n"}
# Lines that the CSV reader skips as blank.
_BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"
_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in HEADER_NAMES])
_COLUMN_PARSERS = {
    "Quantity": parse_whole,
    "InvoiceDate": parse_timestamp,
    "Price": parse_number_or_nan,
    "Customer ID": parse_number_or_nan,
}


def split_record(line: Column) -> Column:
    """Split an export line into a struct of eight string fields. Empty values become null."""
    return F.from_csv(line, _TEXT_SCHEMA.toDDL(), _QUOTE_OPTIONS)


def parse_record_columns(record: Mapping[str, Column] | Column) -> list[Column]:
    """Parse a mapping or struct of string fields into typed columns with the same names."""
    return [
        (
            _COLUMN_PARSERS[name](record[name])
            if name in _COLUMN_PARSERS
            else record[name]
        ).alias(name)
        for name in HEADER_NAMES
    ]


def _read_records(
    make_reader: Callable[[], DataFrameReader | DataStreamReader], uri: str
) -> DataFrame:
    """Read each line as ``file`` and ``fields``, skipping headers and empty or space-only lines.

    Only Spark's CSV reader can skip the first line of each file without a shuffle. It limits the
    number of fields per line, so fields are split separately. It also drops lines containing only
    tabs or other control characters, which are recovered with a plain text scan.
    """
    line = F.col("value")
    file_path = F.col("_metadata.file_path").alias("file")
    listing_options = {"recursiveFileLookup": True}
    csv_df = (
        make_reader()
        .options(**listing_options, **_RAW_LINE_OPTIONS)
        .csv(uri, schema="value string")
    )
    text_df = make_reader().options(**listing_options).text(uri)
    skipped_df = text_df.filter(
        (line < "!") & line.rlike(_BLANK_LINE_PATTERN) & ~is_blank(line)
    )
    lines_df = csv_df.select(file_path, line).union(skipped_df.select(file_path, line))
    return lines_df.select("file", split_csv_fields(line).alias("fields"))


def _get_field(position: Column | int) -> Column:
    value = F.get("fields", position)
    return F.when(value != "", value)


def _parse_fields_by_position() -> list[Column]:
    return parse_record_columns(
        {name: _get_field(position) for position, name in enumerate(HEADER_NAMES)}
    )


def read_export(spark: SparkSession, uri: str) -> DataFrame:
    """Read all records from the CSV files at ``uri``.

    Fields are mapped by position. Empty, missing and invalid values become null, and any extra
    fields are ignored. Only headers and empty or space-only lines are skipped.
    """
    return _read_records(lambda: spark.read, uri).select(*_parse_fields_by_position())


def stream_export(
    spark: SparkSession,
    uri: str,
    file_name: Column | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new files, parsed as in ``read_export``, with ``file_name`` as the first column.

    ``file_name`` is an expression over the ``file`` URI column and defaults to the base name.
    """
    records_df = _read_records(
        lambda: spark.readStream.option("maxBytesPerTrigger", batch_bytes), uri
    )
    if file_name is None:
        file_name = decode_file_name(F.substring_index("file", "/", -1))
    return records_df.select(file_name.alias("file_name"), *_parse_fields_by_position())


def read_by_header(spark: SparkSession, uri: str) -> DataFrame:
    """Read CSV files like ``read_export``, but map fields using each file's header.

    Standard columns are matched regardless of case and spacing, and come first. Extra columns
    follow as strings, in alphabetical order. Columns missing from a file are null in its rows.
    """
    layouts_df, headers = _detect_header_layouts(spark, uri)
    canonical_names = {
        name.lower(): name
        for name in sorted({*sum(headers.values(), []), *HEADER_NAMES})
    }

    def get_field_by_name(name: str) -> Column:
        map_entries = ",".join(
            f"{layout}:{position}"
            for layout, header in headers.items()
            for position, header_name in enumerate(header)
            if header_name.lower() == name.lower()
        )
        position_by_layout = F.str_to_map(F.lit(map_entries or None)).cast(
            "map<bigint, int>"
        )
        return _get_field(position_by_layout[F.col("layout")]).alias(name)

    extra_columns = [
        get_field_by_name(name)
        for _, name in sorted(canonical_names.items())
        if name not in HEADER_NAMES
    ]
    records_df = lookup(_read_records(lambda: spark.read, uri), layouts_df, ["file"])
    return records_df.select(
        *parse_record_columns({name: get_field_by_name(name) for name in HEADER_NAMES}),
        *extra_columns,
    )


def _detect_header_layouts(
    spark: SparkSession, uri: str
) -> tuple[DataFrame, dict[int, list[str]]]:
    """Return each ``file`` with its header hash (``layout``), and the column names per layout."""
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    text_df = spark.read.text(uri, recursiveFileLookup=True)
    first_splits_df = text_df.filter(
        (F.col("_metadata.file_block_start") == 0) & ~line.rlike(_BLANK_LINE_PATTERN)
    )
    numbered_df = first_splits_df.select(
        file_path.alias("file"), line, F.monotonically_increasing_id().alias("at")
    )
    header_hash = F.min_by(F.xxhash64(line), "at").alias("layout")
    layouts_df = materialize(numbered_df.groupBy("file").agg(header_hash))
    layout_samples = (
        layouts_df.groupBy("layout").agg(F.min("file")).take(MAX_HEADER_LAYOUTS + 1)
    )
    if len(layout_samples) > MAX_HEADER_LAYOUTS:
        raise ValueError(
            f"The files at {uri} have over {MAX_HEADER_LAYOUTS} different headers"
        )
    return layouts_df, {
        layout: _parse_header(
            first_splits_df.filter(file_path == sample_path).first().value, sample_path
        )
        for layout, sample_path in layout_samples
    }


def _parse_header(header: str, file_path: str) -> list[str]:
    standard_names = dict(zip(LINE_COLUMNS, HEADER_NAMES))
    names = [
        standard_names.get(
            normalize_column_name(name), name.strip() or f"column_{position}"
        )
        for position, name in enumerate(next(csv.reader([header])), start=1)
    ]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"The header of {file_path} names a column twice: {header}")
    return names


def get_export_fingerprint(spark: SparkSession, uri: str) -> str:
    """Return a metadata-only fingerprint that changes when a file is added, removed or edited."""
    files_df = spark.read.load(uri, "binaryFile", recursiveFileLookup=True)
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    file_count, combined_hash = files_df.agg(
        F.count("*"), F.bit_xor(metadata_hash)
    ).first()
    return f"{file_count} files, stamped {combined_hash}"


def read_inferred(spark: SparkSession, uri: str) -> DataFrame:
    """Read CSV files of any layout, taking column names from the header and inferring types.

    Schema inference reads the files twice, and one bad value turns its whole column into strings.
    An empty folder yields an empty DataFrame with the standard export columns.
    """
    try:
        inferred_schema = (
            spark.read.options(**_CSV_READ_OPTIONS, inferSchema=True).csv(uri).schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_export(spark, uri)
    type_overrides = {TimestampType(): TimestampNTZType()}
    fields = [
        StructField(f.name, type_overrides.get(f.dataType, f.dataType))
        for f in inferred_schema
    ]
    return spark.read.options(**_CSV_READ_OPTIONS).csv(uri, schema=StructType(fields))

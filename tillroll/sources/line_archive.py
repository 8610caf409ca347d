"""Conversion between text files and an archive table of ``(file_name, line_no, raw_line)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import is_blank, decode_file_name
from tillroll.schema import HEADER_NAMES
from tillroll.sources.scratch import materialize

# About 25 MB of text.
LINES_PER_PART = 250_000


def is_header() -> Column:
    """Return whether an archived line is the first line of its file."""
    return F.col("line_no") == 1


def archive_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read a folder of text files of any size into an archive with per-file line numbers.

    Spark reads a large file in several splits. Lines are numbered within their split and then
    offset by the line counts of the preceding splits.
    """
    lines_df = materialize(
        spark.read.text(uri).select(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("raw_line"),
        )
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        F.count("*").alias("length"), F.max("read_order").alias("last_read")
    )
    last_line_no = F.sum("length").over(Window.partitionBy("file").orderBy("split"))
    offsets_df = splits_df.select(
        "file", "split", (last_line_no - F.col("last_read")).alias("shift")
    )
    return lines_df.join(offsets_df, ["file", "split"]).select(
        decode_file_name(F.col("file")).alias("file_name"),
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        "raw_line",
    )


def split_into_batches(archive: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an archive into batches of whole files by file name hash, preserving all lines.

    The minimum name goes to the first batch and the maximum to the last, so that even two files
    produce two non-empty batches.
    """
    file_name = F.col("file_name")
    min_name, max_name = archive.agg(F.min(file_name), F.max(file_name)).first()
    hash_bucket = F.pmod(F.xxhash64(file_name), F.lit(num_batches))
    batch_index = (
        F.when(file_name == min_name, 0)
        .when(file_name == max_name, num_batches - 1)
        .otherwise(hash_bucket)
    )
    return [archive.filter(batch_index == i) for i in range(num_batches)]


def unpack_export(
    archive: DataFrame, uri: str, part_lines: int = LINES_PER_PART
) -> None:
    """Append the archived export files to the folder ``uri`` as CSV, writing lines verbatim.

    Each file becomes a folder of part files, so that large files are written in parallel. Every
    part starts with the source file's header, or the standard header if that is missing or blank.
    """
    part_index = F.floor(F.col("line_no") / part_lines).alias("part")
    records_df = archive.filter(~is_header()).select(
        "file_name", part_index, "line_no", "raw_line"
    )
    headers_df = archive.filter(is_header() & ~is_blank(F.col("raw_line")))
    part_headers_df = (
        records_df.select("file_name", "part")
        .distinct()
        .join(headers_df, "file_name", "left")
    )
    lines_df = part_headers_df.fillna(
        {"line_no": 1, "raw_line": ",".join(HEADER_NAMES)}
    ).unionByName(records_df)
    partitioned_df = lines_df.withColumn("export", _encode_folder_name()).repartition(
        "export", "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions("export", "part", "line_no")
    writer = sorted_df.select("export", "part", "raw_line").write.mode("append")
    writer.partitionBy("export", "part").text(uri)


def _encode_folder_name() -> Column:
    """Encode a file name as a safe folder name, using ``~`` for ``%`` to avoid double escaping."""
    escaped = F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A"))
    return F.concat(F.translate(escaped, "%", "~"), F.lit(".parts"))


def decode_archived_file_name() -> Column:
    """Decode the original file name from the ``file`` URI of an ``unpack_export`` part file."""
    folder = F.regexp_extract("file", r"/export=([^/]*)\.parts/part=", 1)
    return F.url_decode(F.translate(folder, "~", "%"))

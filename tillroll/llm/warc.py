"""Read and write web archives (WARC 1.1) with one gzip member per record.

A gzip stream is not splittable, but decoding can start at any member. The reader assigns byte
ranges to tasks. Each task scans its range for the gzip magic bytes, validates candidates by
decoding them, and reads the records that *start* in the range, so large files are read in parallel.

Tasks open archives through ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.batches import CHUNK_BYTES, limit_arrow_batch_size, map_batches
from tillroll.operators.lookup import lookup
from tillroll.sources import files
from tillroll.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 8 * 1024
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(OSError):
    """Raised when bytes cannot be decoded as a compressed WARC record."""


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    base32_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", base32_alphabet)


def write_warc(
    pages: DataFrame,
    uri: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 6,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new directory and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the others as revisits that refer to it and have no payload. Null
    html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort first.
    Duplicate rows produce duplicate records; other columns are ignored. Each task writes a hidden
    file and then renames it, so retries are idempotent and readers never see a partial archive.
    """
    spark = pages.sparkSession
    if files.find_data_file(spark, uri):
        raise FileExistsError(f"{uri} is not empty")
    output_dir = files.make_folder(spark, uri)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    dedup_candidates_df = hashed_df.where(
        F.octet_length("payload") >= min_revisit_bytes
    )
    payload_groups_df = dedup_candidates_df.groupBy("content").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("pages")
    )
    responses_df = materialize(
        payload_groups_df.where(F.col("pages") > 1).drop("pages")
    )
    records_df = lookup(hashed_df, responses_df, ["content"]).select(
        _serialise_record(warc_date).alias("record")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(record, compression_level, _GZIP_FORMAT)
            for batch in batches
            for record in batch["record"].to_pylist()
        )
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        yield pa.record_batch(
            {"records": [_write_members(members, output_dir, file_name)]}
        )

    record_counts_df = limit_arrow_batch_size(records_df).mapInArrow(
        write_archive, "records long"
    )
    return record_counts_df.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession,
    uri: str,
    split_bytes: int | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read all records of the ``*.warc.gz`` files at ``uri``, with schema ``RECORD_SCHEMA``.

    Names in ``headers`` are lowercased. ``payload`` is the raw body for HTTP records and the whole
    content block otherwise. ``split_bytes`` defaults to Spark's maximum file partition size.
    Corrupt data raises ``CorruptArchiveError``. With ``skip_corrupt``, reading resumes after it
    instead, and valid records up to 64 KiB before the corruption may also be lost.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    files_df = reader.load(uri).where(F.col("length") > 0)
    ranges_df = files_df.select(
        "_metadata.file_path", F.explode(split_offsets).alias("start")
    )

    def read_ranges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for file_uri, start in zip(*batch.to_pydict().values()):
            file_system, path = _resolve_filesystem(file_uri)
            with file_system.open_input_file(path) as source:
                members = _ArchiveReader(source).owned(
                    start, start + split_bytes, skip_corrupt
                )
                yield from _iter_record_batches(file_uri, members)

    repartitioned_df = ranges_df.repartition(max(ranges_df.count(), 1))
    return map_batches(
        repartitioned_df, read_ranges, from_arrow_schema(RECORD_SCHEMA).toDDL()
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of the stored payload.

    Revisits inherit both from the referenced response, whose page id is given in ``refers_to``.
    All three are null if that response is missing from ``records``.
    """
    headers = F.col("headers")
    payload = F.col("payload")
    record_type = headers["warc-type"]
    response_record_id = F.when(record_type == RESPONSE, headers["warc-record-id"])
    index_df = materialize(
        records.where(record_type.isin(RESPONSE, REVISIT)).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            record_type.alias("record_type"),
            response_record_id.otherwise(headers["warc-refers-to"]).alias("holder"),
            F.octet_length(payload).cast("long").alias("payload_bytes"),
            payload_digest(payload).alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses_df = index_df.where(F.col("record_type") == RESPONSE)
    revisits_df = index_df.where(F.col("record_type") == REVISIT).drop(*payload_cols)
    referenced_df = responses_df.join(
        revisits_df.select("holder").distinct(), "holder", "semi"
    )
    targets_df = referenced_df.groupBy("holder").agg(
        F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
            "target"
        )
    )
    resolved_df = lookup(
        revisits_df, materialize(targets_df.select("holder", "target.*")), ["holder"]
    )
    pages_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return pages_df.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _serialise_record(warc_date: str) -> Column:
    """Serialise a page as WARC record bytes, omitting header fields with null values."""

    def build_record_id(id_col: str) -> Column:
        digest = F.sha1(
            F.concat_ws(" ", F.lit(warc_date), F.col(id_col).cast("string"), "content")
        )
        uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
        return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            F.concat(F.lit(f"{key}: "), value.cast("string"))
            for key, value in fields.items()
        ]
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast(
            "binary"
        )

    payload = F.col("payload")
    response_id = F.col("response_id")
    is_revisit = response_id.isNotNull() & ~response_id.eqNullSafe(F.col("page_id"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("response_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(
        build_header("WARC/1.1", warc_fields),
        http_header,
        body,
        F.lit(_HEADER_TERMINATOR),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def _write_members(members: Iterator[bytes], output_dir: str, file_name: str) -> int:
    first_member = next(members, None)
    if first_member is None:
        return 0
    file_system, path = _resolve_filesystem(output_dir)
    temp_path = f"{path}/.{uuid4().hex}.unfinished"
    count = 1
    with file_system.open_output_stream(temp_path, None, CHUNK_BYTES) as archive:
        archive.write(first_member)
        for count, member in enumerate(members, 2):
            archive.write(member)
    file_system.move(temp_path, f"{path}/{file_name}")
    return count


class _GzipMember(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Random-access reader for the gzip members of one file, buffered to reduce remote reads."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._size = source, source.size()
        self._buffer, self._buffer_start = b"", 0

    def owned(self, start: int, end: int, skip_corrupt: bool) -> Iterator[_GzipMember]:
        """Yield the members that start in the byte range ``[start, end)``."""
        end = min(end, self._size)
        offset = self._next_boundary(start, end) if start else 0
        while offset < end:
            member = self._decode(offset)
            # The next task would silently skip corruption just after this range, so report it here.
            is_valid = member and (member.end < end or self._is_boundary(member.end))
            if not is_valid and not skip_corrupt:
                raise CorruptArchiveError(
                    f"Damaged WARC record at or just after byte {offset}"
                )
            if member:
                yield member
            offset = member.end if member else self._next_boundary(offset + 1, end)

    def _read(self, offset: int) -> bytes:
        buffer_offset = offset - self._buffer_start
        length = min(_READ_BYTES, self._size - offset)
        if buffer_offset < 0 or buffer_offset + length > len(self._buffer):
            self._buffer = self._source.read_at(CHUNK_BYTES, offset)
            self._buffer_start, buffer_offset = offset, 0
        return self._buffer[buffer_offset : buffer_offset + length]

    def _next_boundary(self, offset: int, end: int) -> int:
        while offset < end:
            magic_index = self._read(offset).find(_GZIP_MAGIC)
            if magic_index < 0:
                offset += _READ_BYTES - len(_GZIP_MAGIC) + 1
            elif offset + magic_index < end and self._is_boundary(offset + magic_index):
                return offset + magic_index
            else:
                offset += magic_index + 1
        return end

    def _is_boundary(self, start: int) -> bool:
        """Check whether a sequence of consecutive valid members begins at ``start``.

        One valid member is not enough, since a payload may itself be an archive that deflate has
        stored verbatim. Such a copy is contiguous for at most the length of one stored block.
        """
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            if not (member := self._decode(offset)):
                return False
            offset = member.end
        return True

    def _decode(self, start: int) -> _GzipMember | None:
        """Decode a member; return None unless it has a valid checksum and exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        record = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(record[:5]):
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        header_bytes, _, body = bytes(record).partition(_HEADER_TERMINATOR)
        headers = _parse_headers(header_bytes)
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or len(body) < int(length)
            or body[int(length) :].strip(b"\r\n")
        ):
            return None
        return _GzipMember(start, offset, headers, body[: int(length)])


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _iter_record_batches(
    file_uri: str, members: Iterator[_GzipMember]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    try:
        for member in members:
            http_headers, payload = None, member.block
            if member.headers.get("content-type", "").startswith("application/http"):
                header_bytes, _, payload = payload.partition(_HEADER_TERMINATOR)
                http_headers = header_bytes.decode("latin-1")
            rows.append(
                (
                    file_uri,
                    member.offset,
                    list(member.headers.items()),
                    http_headers,
                    payload,
                )
            )
            batch_bytes += len(member.block) + member.end - member.offset
            if batch_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{error} of {file_uri}") from None
    if rows:
        yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)

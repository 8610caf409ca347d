"""Pack per-word records to shuffle a few bytes each, rather than tens of bytes per Spark row."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import (
    limit_arrow_batch_size,
    release_memory,
    rebatch_by_group,
)

PACKED_BUCKET_SCHEMA = "bucket int, size int, records binary"
_CODEC = "zstd"
# Buffer records up to this size so that packed rows stay large when there are many buckets.
_PACK_BUFFER_BYTES = 16 * 1024**2


def pack_buckets(bucket_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack records of integer fields into one compressed row per bucket.

    Fields are split into byte planes (all first bytes, then all second bytes) to compress better.
    """
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    codec = pa.Codec(_CODEC)
    offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
    planes = np.empty((len(fields), 8, len(order)), np.uint8)
    for plane, field in zip(planes, fields):
        plane[:] = (
            field[order].astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
        )
    packed = [
        codec.compress(planes[..., a:b].tobytes(), asbytes=True)
        for a, b in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "size": np.diff(offsets).astype(np.int32),
            "records": pa.array(packed, pa.binary()),
        }
    )


def _buffer_and_pack(made: Iterable[Sequence[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for records in made:
        buffer.append(records)
        buffered_bytes += sum(field.nbytes for field in records)
        if buffered_bytes >= _PACK_BUFFER_BYTES:
            yield pack_buckets(*map(np.concatenate, zip(*buffer)))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pack_buckets(*map(np.concatenate, zip(*buffer)))


def map_to_buckets(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence[np.ndarray]]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each batch and pack its bucket IDs and fields with ``pack_buckets``.

    If ``df`` was grouped by ``keys`` with ``partition_and_sort``, no group is split across batches.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_group(batches, keys) if keys else batches
        yield from _buffer_and_pack(chain.from_iterable(map(func, rebatched)))
        release_memory()

    return limit_arrow_batch_size(df).mapInArrow(pack_partition, PACKED_BUCKET_SCHEMA)


def map_buckets(
    df: DataFrame,
    num_fields: int,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Unpack one bucket at a time and pass all its records to ``func``, one array per field."""
    return _apply_per_bucket(df, num_fields, func, iter, schema)


def rebucket(
    df: DataFrame, num_fields: int, func: Callable[..., Iterable[Sequence[np.ndarray]]]
) -> DataFrame:
    """Apply ``func`` to each bucket and repack the resulting records by their new bucket IDs."""
    return _apply_per_bucket(
        df, num_fields, func, _buffer_and_pack, PACKED_BUCKET_SCHEMA
    )


def _apply_per_bucket(
    df: DataFrame,
    num_fields: int,
    func: Callable[..., Iterable],
    to_batches: Callable[[Iterable], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def unpack_bucket(packed_rows: list[dict]) -> np.ndarray:
        records = np.empty(
            (num_fields, sum(row["size"] for row in packed_rows), 8), np.uint8
        )
        codec, offset = pa.Codec(_CODEC), 0
        for row in packed_rows:
            size = row["size"]
            planes = np.frombuffer(
                codec.decompress(row["records"], num_fields * 8 * size), np.uint8
            )
            records[:, offset : offset + size] = planes.reshape(
                num_fields, 8, size
            ).transpose(0, 2, 1)
            offset += size
        return records.view("<i8")[..., 0]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        buckets = groupby(packed_rows, lambda row: row["bucket"])
        results = (
            func(*unpack_bucket(list(bucket_rows))) for _, bucket_rows in buckets
        )
        yield from to_batches(chain.from_iterable(results))
        release_memory()

    sorted_df = (
        limit_arrow_batch_size(df).repartition("bucket").sortWithinPartitions("bucket")
    )
    return sorted_df.mapInArrow(process_partition, schema)

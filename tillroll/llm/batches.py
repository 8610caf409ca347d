"""Running array code inside tasks, on batches whose size is bounded in bytes."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named

# Array code needs tens of bytes for each byte of text, so it works on pieces of this size.
CHUNK_BYTES = 1024**2
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024**2
_ITEMS_PER_STEP = 2**17

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without a copy, where each value begins, and where the last ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8), edges


def pieces(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts, each of at most ``size`` bytes plus its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(counts_to_offsets(lengths)[:-1] // size)) + 1
    return map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(texts)])


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several runs begins if they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of runs with these lengths: the number of its run, and its place in it."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def expand_runs_in_chunks(
    counts: np.ndarray, size: int = _ITEMS_PER_STEP
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``unfold`` for at most ``size`` items at a time."""
    offsets = counts_to_offsets(counts)
    for start in range(0, offsets[-1], size):
        end = min(start + size, offsets[-1])
        first = np.searchsorted(offsets, start, "right") - 1
        stop = np.searchsorted(offsets, end)
        run = np.repeat(
            np.arange(first, stop), np.diff(offsets[first : stop + 1].clip(start, end))
        )
        yield run, np.arange(start, end) - offsets[run]


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """The order of rows by 64-bit integer keys. As many keys as fit are sorted as one number."""
    if not len(keys[0]):
        return np.arange(0)
    packed, room = [], 0
    for key in keys:
        least = key.min()
        values = int(key.max()) - int(least) + 1
        if values <= room:
            packed[-1] = packed[-1] * values + (key - least)
            room //= values
        else:
            room = (2**63 - 1) // values
            packed.append(key - least if room else key)
    return np.argsort(packed[0]) if len(packed) == 1 else np.lexsort(packed[::-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal ``keys`` begins."""
    is_new = np.ones(len(keys[0]), np.bool_)
    is_new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_new)


def build_list_array(values: pa.Array, row: np.ndarray, rows: int) -> pa.ListArray:
    """Deal ``values`` into one list for each of ``rows`` rows; ``row`` must be ascending."""
    offsets = np.searchsorted(row, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of equal length as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and would sit on it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, piece_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that applies ``compute`` piece by piece. Its first argument is a text."""

    def by_piece(*columns: pa.Array) -> pa.Array:
        parts = pieces(columns[0], piece_bytes)
        results = [compute(*(column[part] for column in columns)) for part in parts]
        release_memory()
        return pa.concat_arrays(results)

    by_piece.__name__ = compute.__name__
    return F.arrow_udf(by_piece, result_type)


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns of the same names.

    The struct is computed once per row, even if filters and projections on its fields follow.
    """
    fields = F.inline(F.array(record))
    added = {name.lower() for name in rows.select(fields).columns}
    kept = [named(name) for name in rows.columns if name.lower() not in added]
    return limit_arrow_batch_size(rows).select(*kept, fields)


def map_batches(rows: DataFrame, compute: BatchFunction, schema: str) -> DataFrame:
    """Turn each batch of rows into any number of batches."""

    def by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compute(batch)
        release_memory()

    return limit_arrow_batch_size(rows).mapInArrow(by_batch, schema)


def map_texts(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Turn each piece of a table with a ``text`` column into any number of rows."""
    return map_batches(
        rows,
        lambda batch: (compute(batch[part]) for part in pieces(batch["text"])),
        schema,
    )


def get_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where each run of rows with equal numeric ``keys`` begins, and where the last one ends."""
    columns = [batch[key].to_numpy() for key in keys]
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [batch.num_rows]])


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: BatchFunction,
    schema: str,
) -> DataFrame:
    """Sort the rows of each group, and give ``compute`` batches that hold only whole groups.

    Unlike ``applyInArrow`` this handles thousands of tiny groups in one call. The caller must
    have bounded the size of a group.
    """

    def by_whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, keys):
            yield from compute(batch)
        release_memory()

    return partition_and_sort(rows, keys, order).mapInArrow(by_whole_groups, schema)


def partition_and_sort(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """The rows of each group together in one task, in ``order``."""
    return (
        limit_arrow_batch_size(rows)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut the batches of rows ``in_groups``, so that no group spans two of them."""
    unfinished = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        last_group = int(get_group_offsets(batch, keys)[-2])
        unfinished = [batch[last_group:]]
        if last_group:
            yield batch[:last_group]
    yield from unfinished


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Lower Spark's default size of Arrow batches, unless the session has chosen its own."""
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    return rows

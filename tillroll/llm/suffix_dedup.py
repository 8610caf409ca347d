"""Exact substring deduplication across documents using a sparse suffix array.

Only suffixes that start at a minimiser are sampled, about one in sixteen. Minimisers depend on
content, so every copy of a ``min_words`` passage has a sampled suffix at the same offset. The
suffixes are sorted, neighbours are compared, and each match is extended to the left and right.

The result is exact up to hash collisions: a word is a duplicate if it lies in a window of
``min_words`` words that also occurs in a document with a smaller ID. The first occurrence is
therefore preserved, as are repeats within a single document. Text is tokenized on ASCII
whitespace, with A-Z lowercased.

Null, empty and short texts produce no matches, and rows with a null ID are left unchanged. Rows
with the same ID count as one document, represented by the maximum ``text`` value. Other columns
are ignored.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    get_group_offsets,
    build_list_array,
    map_groups,
    map_texts,
    counts_to_offsets,
    expand_runs,
)
from tillroll.llm.corpus import select_ids_and_texts, sparse_lookup, with_texts
from tillroll.llm.spans import collect_spans, remove_spans
from tillroll.llm.words import TokenizedTexts
from tillroll.sources.scratch import materialize, materialized

MIN_WORDS = 50
MAX_BUCKET_SUFFIXES = 1_024
# Each pass divides the number of window words outside the prefix by this factor.
_NARROWING = 6
_CODE_BYTES = 4
_CHUNK_KEYS = ["head", "chunk"]
_COMPARISON_SCHEMA = (
    "doc_id long, start int, end int, "
    "head long, position int, before binary, after binary, open_parts array<int>"
)


@materialized
def find_repeats(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    bucket_suffixes: int = MAX_BUCKET_SUFFIXES,
) -> DataFrame:
    """Return the maximal spans of duplicate words as ``(doc_id, start, end)``.

    Suffixes are bucketed by prefix hash (``head``), and each bucket is sorted in chunks of about
    ``bucket_suffixes``. Windows that a chunk cannot resolve move to the next pass with a longer
    prefix and a smaller bucket, until the prefix covers the whole window. Windows of 50 words need
    at most three passes.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    prefix_words = max(2 * min_words // 5, 1)
    texts = select_ids_and_texts(documents).dropna()
    suffixes = materialize(_select_sparse_suffixes(texts, prefix_words, min_words))
    suffixes = _with_context_words(
        _filter_shared_prefixes(suffixes, bucket_suffixes), texts, prefix_words
    )

    spans, reach = [], min_words - prefix_words
    while reach:
        extend = partial(_extend_matches, reach=reach, min_words=min_words)
        compared = materialize(
            map_groups(suffixes, _CHUNK_KEYS, ["after"], extend, _COMPARISON_SCHEMA)
        )
        spans.append(compared.select("doc_id", "start", "end").dropna())
        unresolved = compared.filter(F.size("open_parts") > 0)
        if unresolved.isEmpty():
            break
        extended = materialize(_extend_prefixes(unresolved, reach))
        suffixes = _filter_shared_prefixes(extended, bucket_suffixes)
        reach = reach // _NARROWING
    if not reach:
        duplicates = suffixes.filter(F.col("doc_id") > F.col("first_id"))
        spans.append(
            duplicates.select("doc_id", "position", F.col("position") + min_words)
        )
    return collect_spans(reduce(DataFrame.union, spans)).select(
        "doc_id", F.inline("spans")
    )


def remove_duplicate_substrings(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate passages and drop documents that become empty."""
    return remove_spans(documents, find_repeats(documents, min_words))


def _select_sparse_suffixes(
    texts: DataFrame, prefix_words: int, min_words: int
) -> DataFrame:
    """Return the suffix at each minimiser, with the span of the windows that selected it."""

    def sample_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        windows, minimisers = words.minimisers(prefix_words, min_words)
        first = np.flatnonzero(np.diff(minimisers, prepend=-1))
        last = np.flatnonzero(np.diff(minimisers, append=-1))
        suffixes = minimisers[first]
        position = words.position.astype(np.int32)
        return pa.record_batch(
            {
                "head": words.run_hashes(suffixes, prefix_words).view(np.int64),
                "doc_id": batch["doc_id"].take(words.owner[suffixes]),
                "position": position[suffixes],
                "start": position[windows[first]],
                "end": position[windows[last]] + min_words,
            }
        )

    return map_texts(
        texts,
        sample_suffixes,
        "head long, doc_id long, position int, start int, end int",
    )


def _filter_shared_prefixes(suffixes: DataFrame, bucket_suffixes: int) -> DataFrame:
    """Keep suffixes whose prefix occurs in multiple documents; ``first_id`` is their smallest ID.

    ``chunk`` is 0 for a bucket sorted in one piece, and is numbered from 1 for a split bucket.
    """
    buckets = suffixes.groupBy("head").agg(
        F.min("doc_id").alias("first_id"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        F.ceil(F.count("*") / bucket_suffixes).alias("chunks"),
    )
    shared_buckets = materialize(buckets.filter("shared").drop("shared"))
    n_chunks = F.col("chunks")
    chunk_id = F.when(
        n_chunks > 1, F.pmod(F.xxhash64("doc_id", "position"), n_chunks) + 1
    ).otherwise(0)
    return (
        sparse_lookup(suffixes, shared_buckets, "head")
        .withColumn("chunk", chunk_id)
        .drop("chunks")
    )


def _with_context_words(
    suffixes: DataFrame, texts: DataFrame, prefix_words: int
) -> DataFrame:
    """Add the word codes ``before`` and ``after`` each prefix, ordered nearest first."""

    def extract_context(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        doc_suffixes = batch["suffixes"].flatten()
        row_idx = pc.list_parent_indices(batch["suffixes"]).to_numpy()
        position, start, end, chunk_id = (
            field.to_numpy() for field in doc_suffixes.flatten()
        )
        prefix_start = words.first[row_idx] + position
        codes = words.codes()

        def read_codes(
            origin: np.ndarray, direction: int, lengths: np.ndarray
        ) -> pa.Array:
            suffix_idx, step = expand_runs(lengths)
            offsets = (counts_to_offsets(lengths) * codes.itemsize).astype(np.int32)
            buffers = map(
                pa.py_buffer, [offsets, codes[origin[suffix_idx] + direction * step]]
            )
            return pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers])

        return pa.record_batch(
            {
                "head": words.run_hashes(prefix_start, prefix_words).view(np.int64),
                "chunk": chunk_id,
                "doc_id": batch["doc_id"].take(row_idx),
                "position": position,
                "before": read_codes(prefix_start - 1, -1, position - start),
                "after": read_codes(
                    prefix_start + prefix_words, 1, end - position - prefix_words
                ),
            }
        )

    suffix_list = F.collect_list(F.struct("position", "start", "end", "chunk")).alias(
        "suffixes"
    )
    suffixes_by_doc = materialize(suffixes.groupBy("doc_id").agg(suffix_list))
    schema = (
        "head long, chunk long, doc_id long, position int, before binary, after binary"
    )
    return map_texts(with_texts(suffixes_by_doc, texts), extract_context, schema)


def _extend_prefixes(unresolved: DataFrame, reach: int) -> DataFrame:
    """Emit one suffix per unresolved run, extending its prefix to the words its windows share."""

    def slice_codes(side: str, offset: Column | int, n_words: Column | int) -> Column:
        return F.substring(
            side, F.lit(offset) * _CODE_BYTES + 1, F.lit(n_words) * _CODE_BYTES
        )

    next_reach = reach // _NARROWING
    left = F.col("left")
    right = reach - next_reach - left
    return unresolved.withColumn("left", F.explode("open_parts")).select(
        F.xxhash64(
            "head", slice_codes("before", 0, left), slice_codes("after", 0, right)
        ).alias("head"),
        "doc_id",
        (F.col("position") - left).alias("position"),
        slice_codes("before", left, next_reach).alias("before"),
        slice_codes("after", right, next_reach).alias("after"),
    )


def _count_words(codes: pa.Array) -> np.ndarray:
    return pc.binary_length(codes).to_numpy() // _CODE_BYTES


def _compute_lcp_array(
    chunk_ids: np.ndarray, codes: pa.Array, width: int
) -> np.ndarray:
    """Return each row's common prefix length in words with the previous row; -1 at chunk starts."""
    lengths = _count_words(codes)
    padded = b"".join(
        row.ljust(_CODE_BYTES * width, b"\0") for row in codes.to_pylist()
    )
    words = np.frombuffer(padded, "<u4").reshape(-1, width)
    lcp = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    lcp = np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))
    return np.append(-1, np.where(chunk_ids[1:] == chunk_ids[:-1], lcp, -1))


def _find_repeats_in_chunk(batch: pa.RecordBatch, reach: int) -> np.ndarray:
    """Flag windows that also occur in the same chunk under a smaller document ID.

    The result is indexed by suffix and by the number of window words left of the prefix. Suffixes
    with the same right context are adjacent in the input order, and those with the same left
    context are adjacent when sorted by ``before``. Two suffixes share a window if, for some split
    of its words between left and right, they fall in the same run in both orders.
    """
    doc_ids = batch["doc_id"].to_numpy()
    n_rows = batch.num_rows
    chunk_ids, _ = expand_runs(np.diff(get_group_offsets(batch, _CHUNK_KEYS)))
    sort_keys = [(name, "ascending") for name in (*_CHUNK_KEYS, "before")]
    left_order = pc.sort_indices(batch, sort_keys).to_numpy()
    right_lcp = _compute_lcp_array(chunk_ids, batch["after"], reach)
    left_lcp = _compute_lcp_array(
        chunk_ids[left_order], batch["before"].take(left_order), reach
    )
    left_rank = np.argsort(left_order)

    is_duplicate = np.empty((n_rows, reach + 1), np.bool_)
    for left in range(reach + 1):
        right = reach - left
        run_ids = (
            np.cumsum(right_lcp < right) * (n_rows + 1)
            + np.cumsum(left_lcp < left)[left_rank]
        )
        window_ids = pa.array(run_ids).dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(n_rows, doc_ids.max())
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        is_duplicate[:, left] = doc_ids > min_doc_ids[window_ids]
    return is_duplicate


def _find_unresolved_runs(
    batch: pa.RecordBatch, is_duplicate: np.ndarray, reach: int
) -> pa.ListArray:
    """List each suffix's window runs containing a window that may occur earlier in another chunk.

    A run is identified by the minimum number of words its windows have left of the prefix.
    Identical windows have their prefix at the same offset, so their runs get the same identifier.
    """
    left = np.arange(reach + 1, dtype=np.int32)
    next_reach = reach // _NARROWING
    n_before, n_after = (
        _count_words(batch[side])[:, None] for side in ("before", "after")
    )
    is_split = batch["chunk"].to_numpy()[:, None] > 0
    is_unresolved = (
        is_split & ~is_duplicate & (left <= n_before) & (reach - left <= n_after)
    )
    run_starts = left[:: next_reach + 1]
    row_idx, run_idx = np.nonzero(
        np.logical_or.reduceat(is_unresolved, run_starts, axis=1)
    )
    return build_list_array(
        pa.array(np.minimum(run_starts, reach - next_reach)[run_idx]),
        row_idx,
        batch.num_rows,
    )


def _extend_matches(
    batch: pa.RecordBatch, reach: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate span and unresolved runs of each suffix in a batch of sorted chunks.

    Suffixes with neither are omitted.
    """
    is_duplicate = _find_repeats_in_chunk(batch, reach)
    position = batch["position"].to_numpy()
    start = position - reach + is_duplicate[:, ::-1].argmax(axis=1)
    end = position + min_words - is_duplicate.argmax(axis=1)
    unresolved_runs = _find_unresolved_runs(batch, is_duplicate, reach)
    has_span = is_duplicate.any(axis=1)
    is_unresolved = pc.list_value_length(unresolved_runs).to_numpy() > 0
    unresolved_idx = pa.array(np.arange(batch.num_rows), mask=~is_unresolved)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "start": pa.array(start, pa.int32(), mask=~has_span),
            "end": pa.array(end, pa.int32(), mask=~has_span),
            **{
                name: batch[name].take(unresolved_idx)
                for name in ("head", "position", "before", "after")
            },
            "open_parts": unresolved_runs,
        }
    ).filter(has_span | is_unresolved)

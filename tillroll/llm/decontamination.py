"""Benchmark decontamination: find and remove test data in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A *window* is
``window_words`` consecutive words of a benchmark item; a shorter item with at least one word is a
single window. The windows are broadcast as a hash set and the documents are scanned against it
without a shuffle. Hash matches are verified by comparing the words themselves.

Null and empty texts have no words, so they never match. Duplicate documents get the same result
and duplicate items count once. An item with a null id still matches but is left out of ``item_ids``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    build_list_array,
    map_texts,
    build_struct_array,
    make_text_udf,
    expand_runs,
)
from tillroll.llm.corpus import pack_columns, unpack_columns
from tillroll.llm.shards import SHARD_BYTES, probe_in_shards
from tillroll.llm.spans import (
    SPANS_TYPE,
    count_covered_words,
    remove_span_words,
    merge_spans,
    unpack_remaining_documents,
)
from tillroll.llm.words import NOT_SPACE_OR_PUNCTUATION, TokenizedTexts

WINDOW_WORDS = 10
_SLOTS_PER_WINDOW = 16
_ENTRY_OVERHEAD_BYTES = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report the overlap of each row of ``documents`` with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), their
    ``spans``, and the ``item_ids`` of the matching windows, as sorted strings.
    """
    scanned = _scan_for_contamination(
        documents.select("doc_id", "text"), benchmark, window_words, shard_bytes
    )
    return scanned.select(
        "doc_id",
        F.col("found")[0]["n_words"].alias("n_words"),
        count_covered_words(F.col("spans")).alias("n_hit"),
        "spans",
        F.sort_array(F.array_distinct(F.flatten("found.item_ids"))).alias("item_ids"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop documents whose fraction of contaminated words exceeds ``max_hit_share``.

    Contaminated spans are removed from the remaining documents. By default any match drops the
    document. With a threshold of 1, a document is dropped only if removing its spans leaves no
    words. All other columns pass through.
    """
    scanned = _scan_for_contamination(
        pack_columns(documents, "text"), benchmark, window_words, shard_bytes
    )
    max_hit_words = F.col("found")[0]["n_words"] * max_hit_share
    filtered = scanned.filter(count_covered_words(F.col("spans")) <= max_hit_words)
    if not max_hit_share:
        return filtered.select(*unpack_columns(documents, "text").values())
    return unpack_remaining_documents(
        remove_span_words(filtered, NOT_SPACE_OR_PUNCTUATION), documents, "text"
    )


def _scan_for_contamination(
    df: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    windows = _extract_benchmark_windows(benchmark, window_words)
    ids_bytes = F.octet_length(F.array_join("item_ids", "")) + 4 * F.size("item_ids")
    entry_bytes = F.octet_length("words") + ids_bytes + _ENTRY_OVERHEAD_BYTES
    probed = probe_in_shards(
        df, windows, entry_bytes, _build_window_index, _probe_window_index, shard_bytes
    )
    return probed.withColumn("spans", merge_spans(F.flatten("found.spans")))


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with its hash and the ids of the items that contain it."""

    def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"], NOT_SPACE_OR_PUNCTUATION)
        starts, lengths = words.shingles(window_words)
        return pa.record_batch(
            {
                "hash": words.run_hashes(starts, lengths).view(np.int64),
                "length": lengths,
                "words": words.run_texts(starts, lengths),
                "item_id": batch["item_id"].take(words.owner[starts]),
            }
        )

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = map_texts(
        items, extract_windows, "hash long, length long, words binary, item_id string"
    )
    item_ids = F.collect_set("item_id").alias("item_ids")
    return windows.groupBy("hash", "length", "words").agg(item_ids)


def _build_window_index(windows: pa.Table) -> dict:
    """Build a hash-sorted window index with a bitmap prefilter that rejects most misses early."""
    windows = windows.sort_by("hash")
    hashes = windows["hash"].to_numpy()
    bitmap = np.zeros(
        1 << max((len(hashes) * _SLOTS_PER_WINDOW).bit_length(), 20), np.bool_
    )
    bitmap[hashes & (len(bitmap) - 1)] = True
    return {
        "taken": bitmap,
        "hashes": hashes,
        "lengths": pc.unique(windows["length"]).to_pylist(),
        "words": windows["words"].combine_chunks(),
        "item_ids": windows["item_ids"].combine_chunks(),
    }


def _find_occurrences(
    words: TokenizedTexts, length: int, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and index entries of matching windows of the given length."""
    starts = words.windows(length)
    hashes = words.run_hashes(starts, length).view(np.int64)
    may_match = index["taken"][hashes & (len(index["taken"]) - 1)]
    starts = starts[may_match]
    hashes = hashes[may_match]
    first_entry = np.searchsorted(index["hashes"], hashes)
    candidate_idx, offsets = expand_runs(
        np.searchsorted(index["hashes"], hashes, "right") - first_entry
    )
    starts = starts[candidate_idx]
    entries = first_entry[candidate_idx] + offsets
    words_match = pc.equal(
        words.run_texts(starts, length), index["words"].take(entries)
    )
    verified = words_match.to_numpy(zero_copy_only=False)
    return starts[verified], entries[verified]


def _probe_window_index(index: Broadcast) -> Column:
    def scan_windows(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NOT_SPACE_OR_PUNCTUATION)
        is_hit = np.zeros(len(words.hashes), np.bool_)
        text_entry_pairs = [np.empty((0, 2), np.int64)]
        for length in index.value["lengths"]:
            starts, entries = _find_occurrences(words, length, index.value)
            is_hit[starts[:, None] + np.arange(length)] = True
            text_entry_pairs.append(np.column_stack([words.owner[starts], entries]))

        continues_span = is_hit & np.roll(is_hit, 1) & (words.position > 0)
        span_starts = np.flatnonzero(is_hit & ~continues_span)
        span_ends = np.flatnonzero(is_hit & ~np.roll(continues_span, -1))
        spans = build_struct_array(
            start=words.position[span_starts], end=words.position[span_ends] + 1
        )

        text_idx, entry_idx = np.unique(np.concatenate(text_entry_pairs), axis=0).T
        item_ids = index.value["item_ids"].take(entry_idx)
        item_text_idx = text_idx[pc.list_parent_indices(item_ids).to_numpy()]
        return build_struct_array(
            n_words=words.counts,
            spans=build_list_array(spans, words.owner[span_starts], len(texts)),
            item_ids=build_list_array(item_ids.flatten(), item_text_idx, len(texts)),
        )

    schema = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
    return make_text_udf(scan_windows, schema)("text")

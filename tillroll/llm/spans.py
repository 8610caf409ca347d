"""Utilities for merging word spans, finding duplicate spans and removing spans from text.

A span ``(start, end)`` is a half-open range of zero-based word positions.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.llm.batches import (
    map_texts,
    build_struct_array,
    make_text_udf,
    expand_runs,
    with_struct_fields,
)
from tillroll.llm.corpus import (
    join_by_doc_id,
    deduplicate_by_doc_id,
    pack_columns,
    unpack_columns,
    with_texts,
)
from tillroll.llm.words import NOT_SPACE, TokenizedTexts
from tillroll.operators.lookup import lookup
from tillroll.operators.membership import build_membership_filter
from tillroll.sources.scratch import materialize

SPANS_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def collect_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Group by ``doc_id`` and ``keys`` and collect each group's merged ``spans``."""
    merged_spans = merge_spans(F.collect_list(F.struct("start", "end")))
    return spans.groupBy("doc_id", *keys).agg(merged_spans.alias("spans"))


def find_repeated_windows(
    candidate_spans: DataFrame, documents: DataFrame, length: int
) -> DataFrame:
    """Find ``length``-word windows in ``candidate_spans`` that an earlier document's spans share.

    Returns ``(doc_id, start, end, source_id)``. This generates one row per word, but uses a plain
    aggregation, so frequent passages cannot cause skew.
    """

    def hash_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        spans = batch["spans"].flatten()
        starts = spans.field("start").to_numpy()
        ends = spans.field("end").to_numpy()
        span_idx, offset = expand_runs(np.maximum(ends - starts - length + 1, 0))
        row_idx = pc.list_parent_indices(batch["spans"]).to_numpy()[span_idx]
        window_start = words.first[row_idx] + starts[span_idx] + offset
        half = length // 2
        return pa.record_batch(
            {
                "head": words.run_hashes(window_start, half).view(np.int64),
                "tail": words.run_hashes(window_start + half, length - half).view(
                    np.int64
                ),
                "doc_id": batch["doc_id"].take(row_idx),
                "start": words.position[window_start].astype(np.int32),
            }
        )

    texts = with_texts(materialize(collect_spans(candidate_spans)), documents)
    schema = "head long, tail long, doc_id long, start int"
    windows = materialize(map_texts(texts, hash_windows, schema))
    id_ranges = windows.groupBy("head", "tail").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = materialize(
        id_ranges.filter(F.col("source_id") < F.col("last_id")).drop("last_id")
    )
    return (
        lookup(windows, duplicates, ["head", "tail"], "inner")
        .filter(F.col("doc_id") > F.col("source_id"))
        .select("doc_id", "start", (F.col("start") + length).alias("end"), "source_id")
    )


def remove_span_words(df: DataFrame, word_bytes: bytes = NOT_SPACE) -> DataFrame:
    """Remove each row's merged ``spans`` from ``text``; set ``emptied`` if that leaves no words."""

    def remove_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, word_bytes)
        spans_by_text = [
            [(s["start"], s["end"]) for s in text_spans]
            for text_spans in spans.to_pylist()
        ]
        cleaned_texts = [
            words.without(i, text_spans) if text_spans else None
            for i, text_spans in enumerate(spans_by_text)
        ]
        emptied = [
            text_spans == [(0, count)]
            for text_spans, count in zip(spans_by_text, words.counts.tolist())
        ]
        return build_struct_array(
            text=pc.coalesce(
                pa.array(cleaned_texts, pa.binary()).view(pa.string()), texts
            ),
            emptied=pa.array(emptied, pa.bool_()),
        )

    return with_struct_fields(
        df, make_text_udf(remove_words, "text string, emptied boolean")("text", "spans")
    )


def unpack_remaining_documents(
    cleaned: DataFrame, documents: DataFrame, *exposed_cols: str
) -> DataFrame:
    """Unpack the rows not emptied by ``remove_span_words`` and update any numeric ``n_chars``."""
    columns = unpack_columns(documents, *exposed_cols)
    n_chars_type = (
        documents.schema["n_chars"].dataType if "n_chars" in columns else None
    )
    if isinstance(n_chars_type, NumericType):
        length = F.when(F.size("spans") > 0, F.length("text").cast(n_chars_type))
        columns["n_chars"] = length.otherwise(columns["n_chars"]).alias("n_chars")
    return cleaned.filter(~F.col("emptied")).select(*columns.values())


def remove_spans_with_stats(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans and return ``(doc_id, text, removed_words, removed_spans)`` for every document.

    ``spans`` has the columns ``doc_id``, ``start`` and ``end``; its rows may overlap.
    """
    return _join_and_remove_spans(documents.select("doc_id", "text"), spans).select(
        "doc_id",
        "text",
        count_covered_words(F.col("spans")).alias("removed_words"),
        F.col("spans").alias("removed_spans"),
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans, preserving the input columns and dropping documents that become empty."""
    return unpack_remaining_documents(
        _join_and_remove_spans(documents, spans), documents, "doc_id", "text"
    )


def _join_and_remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    packed = pack_columns(deduplicate_by_doc_id(documents), "doc_id", "text")
    spans_by_doc = materialize(collect_spans(spans))
    may_have_spans = build_membership_filter(spans_by_doc)
    empty_spans = F.array().cast(SPANS_TYPE)
    joined = join_by_doc_id(packed.filter(may_have_spans), spans_by_doc, "left")
    cleaned = remove_span_words(
        joined.withColumn("spans", F.coalesce("spans", empty_spans))
    )
    unchanged = packed.filter(~may_have_spans).withColumns(
        {"spans": empty_spans, "emptied": F.lit(False)}
    )
    return cleaned.unionByName(unchanged)

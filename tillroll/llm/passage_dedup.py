"""Near-duplicate passage detection using seeding, chaining and alignment.

Seeds are all word n-grams of the length that any passage is guaranteed to match exactly. Each
occurrence of a seed is joined to its first occurrence in the corpus, so the number of alignments
is linear rather than quadratic in the documents that share a passage. ``screening`` filters out
sources that share only a phrase. Each document is then joined to the blocks around the seeds in
its remaining sources, and ``chaining`` extends the seeds into passages. The first occurrence of a
passage is retained.

The documents where a passage's seeds first occur may each contain only a fragment of it. A
duplicate and its source then have the same fragments close together, so ``pairing`` also joins
fragment pairs: first with the earliest document that contains the pair, then, if the pair is still
not covered and spans ``min_words``, with every earlier one. Only this last step is quadratic in
the number of documents that share a pair.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. Null, empty and short texts never
match. Rows with a null id and repeats within a single document are left unchanged. Rows that share
an id are treated as one document, represented by the maximum text value. Other columns are ignored.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.batches import (
    get_bytes_and_offsets,
    map_texts,
    counts_to_offsets,
    argsort_by_keys,
    pieces,
    find_run_starts,
    expand_runs,
)
from tillroll.llm.buckets import map_buckets, map_to_buckets, rebucket
from tillroll.llm.chaining import Aligner
from tillroll.llm.corpus import select_ids_and_texts, join_by_doc_id, with_texts
from tillroll.llm.pairing import all_partners, first_partners
from tillroll.llm.passage_rule import PassageConfig
from tillroll.llm.screening import MatchPrefilter, is_bundled, build_outlines, promising
from tillroll.llm.spans import remove_spans
from tillroll.llm.words import TokenizedTexts, mix64
from tillroll.operators.lookup import lookup
from tillroll.operators.membership import build_membership_filter
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import materialize, materialized

# Target bytes of input text per bucket. Seeds are sorted one bucket at a time.
_BUCKET_BYTES = 4 * 1024**2
_BLOCKS = pa.schema(
    {"source_id": pa.int64(), "block": pa.int32(), "codes": pa.binary()}
)
_PASSAGES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "identity": pa.float64(),
    }
)


@materialized
def find_similar_passages(
    documents: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return the spans ``(doc_id, start, end)`` that match an earlier document, ``source_id``.

    ``identity`` is the fraction of matching words. Spans within a document may overlap.
    """
    texts = select_ids_and_texts(documents).dropna()
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // _BUCKET_BYTES, get_shuffle_partitions(texts.sparkSession)
    )
    fragments = _find_fragments(texts, rule, buckets)
    prefilter = MatchPrefilter(rule.min_words, rule.min_identity, rule.max_edit_run)
    outlines = materialize(build_outlines(texts, prefilter))
    passages = _aligned(
        promising(fragments.drop("turn", "turns"), outlines, prefilter), texts, rule
    )
    for find_partners in (first_partners, all_partners):
        matches = materialize(find_partners(fragments, passages, rule, buckets))
        if not matches.isEmpty():
            matches = promising(matches, outlines, prefilter)
        if not matches.isEmpty():
            passages = passages.union(_aligned(matches, texts, rule))
    return passages.distinct()


def remove_similar_passages(
    documents: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove near-duplicate passages, dropping documents that contain nothing else."""
    return remove_spans(documents, find_similar_passages(documents, rule))


@materialized
def _find_fragments(texts: DataFrame, rule: PassageConfig, buckets: int) -> DataFrame:
    """Find runs of seeds whose first occurrences are consecutive in an earlier document."""
    seed_words = rule.seed_words

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for part in pieces(batch["text"]):
            words = TokenizedTexts(batch["text"][part])
            starts = words.windows(seed_words)
            seed = words.run_hashes(starts, seed_words)
            ids = batch["doc_id"][part].to_numpy()
            # 48 hash bits are enough to distinguish seeds within a bucket.
            yield seed % buckets, seed >> 16, ids[words.owner[starts]], words.position[
                starts
            ]

    def match_first_occurrences(
        seed: np.ndarray, doc_id: np.ndarray, position: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        order = np.argsort(seed)
        is_run_start = np.diff(seed[order], prepend=-1) != 0
        duplicate_idx = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        order = order[duplicate_idx]
        is_run_start = is_run_start[duplicate_idx]
        doc_id, position = doc_id[order], position[order]
        starts = np.flatnonzero(is_run_start)
        group = np.cumsum(is_run_start) - 1
        source_id = np.minimum.reduceat(doc_id, starts)[group]
        source_position = np.where(
            doc_id == source_id, position, position.max(initial=0)
        )
        shift = np.minimum.reduceat(source_position, starts)[group] - position
        match_idx = np.flatnonzero(source_id < doc_id)
        match_idx = match_idx[argsort_by_keys(doc_id[match_idx], position[match_idx])]
        fields = [field[match_idx] for field in (doc_id, position, source_id, shift)]
        yield mix64(fields[0].view(np.uint64)) % buckets, *fields

    def merge_consecutive_seeds(*fields: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = argsort_by_keys(*fields[:2])
        doc_id, position, source_id, shift = (field[order] for field in fields)
        starts = find_run_starts(
            doc_id, source_id, shift, position - np.arange(len(order))
        )
        fragments = {
            "doc_id": doc_id[starts],
            "source_id": source_id[starts],
            "position": position[starts].astype(np.int32),
            "source_position": (position + shift)[starts].astype(np.int32),
            "length": (np.diff(starts, append=len(order)) + seed_words - 1).astype(
                np.int32
            ),
        }
        repeat_idx, n_repeats, is_redundant = _number_repetitions(
            *fragments.values(), rule
        )
        fragments |= {
            "turn": repeat_idx.astype(np.int32),
            "turns": n_repeats.astype(np.int32),
        }
        yield pa.record_batch(fragments).filter(pa.array(~is_redundant))

    seed_matches = rebucket(
        map_to_buckets(texts, extract_seeds), 3, match_first_occurrences
    )
    schema = (
        "doc_id long, source_id long, position int, source_position int, length int"
    )
    return map_buckets(
        seed_matches, 4, merge_consecutive_seeds, f"{schema}, turn int, turns int"
    )


def _number_repetitions(
    doc_id: np.ndarray,
    source_id: np.ndarray,
    position: np.ndarray,
    source_position: np.ndarray,
    length: np.ndarray,
    rule: PassageConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the repetition index, repetition count and redundancy flag of each sorted fragment.

    Only periodic text has more than one repetition. Repetitions in the interior of a run all align
    the same way, so keeping one per ``min_words`` words is sufficient.
    """
    period = length - rule.seed_words + 1
    is_equal = [
        field[1:] == field[:-1]
        for field in (doc_id, source_id, source_position, length)
    ]
    is_repeat = np.all([*is_equal, np.diff(position) == period[1:]], axis=0)
    n_repeats = np.diff(
        np.flatnonzero(np.append(True, ~is_repeat)), append=len(position)
    )
    run_id, repeat_idx = expand_runs(n_repeats)
    is_interior = (
        np.minimum(repeat_idx, n_repeats[run_id] - 1 - repeat_idx) * period
        > rule.min_words
    )
    return (
        repeat_idx,
        n_repeats[run_id],
        is_interior & (repeat_idx % np.maximum(rule.min_words // period, 1) != 0),
    )


@materialized
def _aligned(matches: DataFrame, texts: DataFrame, rule: PassageConfig) -> DataFrame:
    """Extend exact matches into aligned passages."""
    requests = materialize(_build_block_requests(matches, rule))
    blocks = materialize(_fetch_source_blocks(requests, texts, rule))
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("source_id", "block", "codes", "seeds"))
    )
    requests_with_blocks = lookup(requests, blocks, ["source_id", "block"])
    targets = requests_with_blocks.groupBy("doc_id").agg(sorted_blocks.alias("blocks"))
    target_texts = texts.where(
        build_membership_filter(materialize(requests.select("doc_id").distinct()))
    )
    schema = from_arrow_schema(_PASSAGES).toDDL()
    return map_texts(
        join_by_doc_id(targets, target_texts),
        lambda batch: _align_passages(batch, rule),
        schema,
    )


def _build_block_requests(matches: DataFrame, rule: PassageConfig) -> DataFrame:
    """List the source blocks each document needs: those with a match, plus adjacent blocks.

    ``seeds`` interleaves the target and source positions of the matches that start in a block.
    """
    first_block = (F.col("source_position") / rule.block_words).cast("int")
    last_block = (
        (F.col("source_position") + F.col("length") - 1) / rule.block_words
    ).cast("int")
    block_range = F.sequence(F.greatest(first_block - 1, F.lit(0)), last_block + 1)
    seeds = (
        F.col("seeds")
        if is_bundled(matches)
        else F.array("position", "source_position")
    )
    block_seeds = F.when(F.col("block") == first_block, seeds)
    return (
        matches.repartition("doc_id", "source_id")
        .withColumn("block", F.explode(block_range))
        .groupBy("doc_id", "source_id", "block")
        .agg(F.flatten(F.collect_list(block_seeds)).alias("seeds"))
    )


def _fetch_source_blocks(
    requests: DataFrame, texts: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Fetch the word codes of each requested block, deduplicating requests across documents."""

    def extract_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        block_words = rule.block_words
        ids = batch["doc_id"].to_pylist()
        block_ids = batch["blocks"].to_pylist()
        rows = [
            (
                doc_id,
                block,
                codes[block * block_words : (block + 1) * block_words].tobytes(),
            )
            for doc_id, blocks, codes in zip(
                ids, block_ids, np.split(words.codes(), words.first[1:])
            )
            for block in blocks
        ]
        return _to_record_batch(rows, _BLOCKS)

    by_source = requests.groupBy(F.col("source_id").alias("doc_id"))
    requested_blocks = materialize(
        by_source.agg(F.collect_set("block").alias("blocks"))
    )
    return map_texts(
        with_texts(requested_blocks, texts),
        extract_blocks,
        from_arrow_schema(_BLOCKS).toDDL(),
    )


def _iter_excerpts(
    block_lists: pa.ListArray, block_words: int
) -> Iterator[tuple[int, int, list, list]]:
    """Yield the row index, source id, word codes and seeds of each run of consecutive blocks."""
    blocks = block_lists.flatten()
    row = pc.list_parent_indices(block_lists).to_numpy()
    source_id, block = (
        blocks.field(name).to_numpy() for name in ("source_id", "block")
    )
    codes, code_offsets = get_bytes_and_offsets(blocks.field("codes"))
    seeds = blocks.field("seeds").flatten().to_numpy()
    seed_offsets = counts_to_offsets(
        pc.list_value_length(blocks.field("seeds")).to_numpy()
    )
    starts = find_run_starts(row, source_id, block - np.arange(len(block))).tolist()
    for start, end in pairwise([*starts, len(block)]):
        source = codes[code_offsets[start] : code_offsets[end]].view("<u4")
        excerpt_seeds = seeds[seed_offsets[start] : seed_offsets[end]].reshape(-1, 2)
        relative_seeds = excerpt_seeds - (0, block[start] * block_words)
        yield int(row[start]), int(
            source_id[start]
        ), source.tolist(), relative_seeds.tolist()


def _align_passages(batch: pa.RecordBatch, rule: PassageConfig) -> pa.RecordBatch:
    """Align each document in the batch with its source excerpts and return the passages."""
    words = TokenizedTexts(batch["text"])
    ids = batch["doc_id"].to_pylist()
    rows = []
    codes = words.codes()
    for row, excerpts in groupby(
        _iter_excerpts(batch["blocks"], rule.block_words), itemgetter(0)
    ):
        target = codes[words.first[row] : words.first[row + 1]].tolist()
        for _, source_id, source, seeds in excerpts:
            aligner = Aligner(target, source, rule.min_identity, rule.max_edit_run)
            for passage in aligner.passages(seeds, rule.min_words):
                identity = passage.matched / (passage.matched + passage.edits)
                rows.append((ids[row], passage.start, passage.end, source_id, identity))
    return _to_record_batch(rows, _PASSAGES)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)) or [[] for _ in schema], schema)

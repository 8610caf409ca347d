"""Prefilter exact matches that cannot extend into a passage, before any text is shuffled.

Most short matches are common phrases, and their count grows faster than the corpus. They are
scored on outlines, which hash each word to one byte. Equal words have equal hashes, so an outline
can only overestimate a match's score.

A row is either a single match ``(doc_id, source_id, position, source_position, length)`` or a
bundle of matches that start close together. A bundle stores their interleaved document and source
positions in ``seeds`` and their lengths in ``lengths``. It spans ``length`` words of the source
and ``own_length`` words of the document.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    get_bytes_and_offsets,
    map_batches,
    map_texts,
    argsort_by_keys,
    find_run_starts,
)
from tillroll.llm.words import TokenizedTexts
from tillroll.operators.lookup import Dimension, lookup_with_key_counts
from tillroll.operators.membership import build_membership_filter
from tillroll.sources.scratch import materialize, materialized

BUNDLE_SCHEMA = (
    "doc_id long, source_id long, position int, source_position int, length int, own_length int, "
    "seeds array<int>, lengths array<int>"
)
# Each outline row covers the matches that start within a section of this many words.
_SECTION_WORDS = 2048
_NO_WORD_SENTINEL = 0
_MATCHES_PER_STEP = 4096


class MatchPrefilter:
    """Prefilter that accepts a match if an ``Aligner`` could extend it to ``min_words`` words."""

    def __init__(self, min_words: int, min_identity: float, max_edit_run: int):
        self.min_words = min_words
        self._edit_cost = round(min_identity / (1 - min_identity), 9)
        self._patience = self._edit_cost * max_edit_run
        # Bound the offset that edits can introduce between the two texts. Every qualifying passage
        # contains one shorter than twice ``min_words``.
        edit_budget = min_words / self._edit_cost
        self.reach = min_words + math.ceil(edit_budget + max(edit_budget, max_edit_run))

    def passing(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``link`` for rows where extending a match both ways could reach ``min_words``."""
        if "seeds" in batch.column_names:
            row_idx = pc.list_parent_indices(batch["lengths"]).to_numpy()
            length = batch["lengths"].flatten().to_numpy()
            origins = [
                batch[name].to_numpy()[row_idx]
                for name in ("position", "source_position")
            ]
            starts = batch["seeds"].flatten().to_numpy().reshape(-1, 2).T - origins
        else:
            row_idx, length, starts = (
                np.arange(len(batch)),
                batch["length"].to_numpy(),
                (0, 0),
            )

        def get_flank_windows(
            name: str, start: np.ndarray | int, width: int
        ) -> tuple[np.ndarray, ...]:
            word_hashes, offsets = get_bytes_and_offsets(batch[name])
            left_start = offsets[row_idx] + start
            return (
                sliding_window_view(word_hashes, width),
                left_start,
                left_start + width + length,
            )

        sides = get_flank_windows("own", starts[0], self.min_words), get_flank_windows(
            "theirs", starts[1], self.reach
        )
        passes = np.zeros(len(batch), np.bool_)
        # A bundle passes if any match does, so each step tests a few from every remaining bundle.
        n_steps = math.ceil(len(row_idx) / _MATCHES_PER_STEP)
        for step in range(n_steps):
            match_idx = np.arange(step, len(row_idx), n_steps)
            match_idx = match_idx[~passes[row_idx[match_idx]]]
            left = self._best_scores(
                *(flanks[pos[match_idx]].T[::-1].copy() for flanks, pos, _ in sides)
            )
            right = self._best_scores(
                *(flanks[pos[match_idx]].T.copy() for flanks, _, pos in sides)
            )
            passes[
                row_idx[match_idx[self._suffice(left, right, length[match_idx])]]
            ] = True
        return batch.select(["link"]).filter(pa.array(passes))

    def _suffice(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        words_needed = np.maximum(
            self.min_words - length - np.arange(len(left))[:, None], 0
        )
        best_score = length + (
            left + np.take_along_axis(right, words_needed, axis=0)
        ).max(axis=0)
        return best_score.round(6) >= 0

    def _best_scores(
        self, doc_flanks: np.ndarray, source_flanks: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the alignment score for each minimum extension length.

        A word counts as matching if it occurs nearby in the source. Arrays have one row per word
        and one column per match. An extension still active after ``min_words`` is unbounded.
        """
        max_shift = self.reach - self.min_words
        matches = doc_flanks.shape[1]
        has_match = np.zeros(doc_flanks.shape, np.bool_)
        for shift in range(max(-max_shift, 1 - len(doc_flanks)), max_shift + 1):
            start = max(-shift, 0)
            has_match[start:] |= (
                doc_flanks[start:]
                == source_flanks[start + shift : len(doc_flanks) + shift]
            )
        outcomes = has_match.view(np.uint8) + 2 * (
            doc_flanks == _NO_WORD_SENTINEL
        ).view(np.uint8)
        score_by_outcome = np.array([-self._edit_cost, 1, -math.inf, -math.inf])
        scores = np.zeros((len(doc_flanks) + 1, matches))
        for i, word_outcomes in enumerate(outcomes):
            np.add(scores[i], score_by_outcome.take(word_outcomes), out=scores[i + 1])
        scores[-1, scores.min(axis=0).round(6) >= -self._patience] = np.finfo(
            np.float32
        ).max
        for i in reversed(range(len(doc_flanks))):
            np.maximum(scores[i], scores[i + 1], out=scores[i])
        return scores


def build_outlines(texts: DataFrame, screen: MatchPrefilter) -> DataFrame:
    """Return ``(doc_id, section, outline)`` rows, each including the section's context words."""
    reach = screen.reach
    width = _SECTION_WORDS + screen.min_words + 2 * screen.reach

    def build_batch_outlines(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        padding = bytes([_NO_WORD_SENTINEL]) * reach
        word_hashes = (words.codes() % 255 + 1).astype(np.uint8).tobytes()
        offsets = words.first
        doc_ids, sections, outlines = [], [], []
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            padded = padding + word_hashes[start:end] + padding
            for section, section_start in enumerate(
                range(0, end - start, _SECTION_WORDS)
            ):
                doc_ids.append(doc_id)
                sections.append(section)
                outlines.append(padded[section_start : section_start + width])
        types = {"doc_id": pa.int64(), "section": pa.int32(), "outline": pa.binary()}
        return pa.record_batch([doc_ids, sections, outlines], pa.schema(types))

    return map_texts(
        texts, build_batch_outlines, "doc_id long, section int, outline binary"
    )


def is_bundled(matches: DataFrame) -> bool:
    """Return whether the rows are bundles rather than single matches."""
    return "seeds" in matches.columns


def build_bundles(
    doc_id: np.ndarray,
    source_id: np.ndarray,
    position: np.ndarray,
    source_position: np.ndarray,
    length: np.ndarray,
    block_words: int,
) -> pa.RecordBatch:
    """Group matches into one row per document pair, starting sections and source block."""
    sections = position // _SECTION_WORDS, source_position // _SECTION_WORDS
    keys = doc_id, source_id, *sections, source_position // block_words
    order = argsort_by_keys(*keys)
    starts = find_run_starts(*(key[order] for key in keys))
    seeds = np.stack([position[order], source_position[order]], axis=1).astype(np.int32)
    length = length[order].astype(np.int32)
    origins = np.minimum.reduceat(seeds, starts)
    doc_length, source_length = (
        np.maximum.reduceat(seeds + length[:, None], starts) - origins
    ).T
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_id[order[starts]],
            "source_id": source_id[order[starts]],
            "position": origins[:, 0],
            "source_position": origins[:, 1],
            "length": source_length,
            "own_length": doc_length,
            "seeds": pa.ListArray.from_arrays(2 * offsets, seeds.ravel()),
            "lengths": pa.ListArray.from_arrays(offsets, length),
        }
    )


@materialized
def promising(
    matches: DataFrame, outlines: DataFrame, screen: MatchPrefilter
) -> DataFrame:
    """Filter materialized ``matches`` to document-source pairs with at least one passing match."""
    keyed = matches.withColumn("link", F.xxhash64("doc_id", "source_id"))
    max_length = F.array_max("lengths") if is_bundled(matches) else F.col("length")
    is_long = max_length >= screen.min_words
    with_flanks = _with_flanking_outlines(keyed.filter(~is_long), outlines, screen)
    extendable = map_batches(
        with_flanks, lambda batch: [screen.passing(batch)], "link long"
    )
    links = materialize(
        extendable.union(keyed.filter(is_long).select("link")).distinct()
    )
    candidates = keyed.filter(build_membership_filter(links, "link")).join(
        links.hint("merge"), "link", "semi"
    )
    return candidates.drop("link")


def _with_flanking_outlines(
    matches: DataFrame, outlines: DataFrame, screen: MatchPrefilter
) -> DataFrame:
    """Add document (``own``) and source (``theirs``) outlines of each row's matches and flanks."""

    def get_section(position_col: str) -> Column:
        return (F.col(position_col) / _SECTION_WORDS).cast("int").alias("section")

    def slice_outline(position_col: str, length_col: str, flank_words: int) -> Column:
        start = F.col(position_col) % _SECTION_WORDS + screen.reach + 1
        return F.substring(
            "outline", start - flank_words, F.col(length_col) + 2 * flank_words
        )

    doc_counts, source_counts = (
        materialize(matches.groupBy(F.col(name).alias("doc_id")).count())
        for name in ("doc_id", "source_id")
    )
    join_keys = ["doc_id", "section"]
    output_cols = ["link", "length", "source_position"]
    doc_length_col = "own_length" if is_bundled(matches) else "length"
    output_cols += ["position", "seeds", "lengths"] if is_bundled(matches) else []
    with_section = matches.select("*", get_section("position"))
    with_doc_outline = with_section.join(
        outlines.filter(build_membership_filter(doc_counts)).hint("merge"), join_keys
    ).select(
        *output_cols,
        F.col("source_id").alias("doc_id"),
        get_section("source_position"),
        slice_outline("position", doc_length_col, screen.min_words).alias("own"),
    )
    source_dim = Dimension(
        outlines.filter(build_membership_filter(source_counts)), join_keys, False
    )
    return lookup_with_key_counts(
        with_doc_outline, source_dim, source_counts, "inner"
    ).select(
        *output_cols,
        "own",
        slice_outline("source_position", "length", screen.reach).alias("theirs"),
    )

"""Find the source of a passage whose seeds all first occur in documents other than that source.

A seed's holder is the first document that contains it, and a fragment is a run of seeds with the
same holder. A duplicate and its source have the same fragments close together, so fragment pairs
are shuffled and joined with their two holders as the join key. Two pairs are partners if they
share a seed on both sides, at approximately the same distance apart.

Periodic text matches its partners at hundreds of shifts. Matches are therefore shuffled in packed
batches and returned in the bundle format described in ``screening``.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    partition_and_sort,
    argsort_by_keys,
    find_run_starts,
    expand_runs,
    expand_runs_in_chunks,
)
from tillroll.llm.buckets import map_buckets, map_to_buckets, rebucket
from tillroll.llm.passage_rule import PassageConfig
from tillroll.llm.screening import BUNDLE_SCHEMA, build_bundles
from tillroll.llm.spans import collect_spans
from tillroll.llm.words import mix64

# Skewed join keys that need more comparisons than this are salted across several buckets.
_COMPARISONS_PER_BUCKET = 20_000_000

Fields = tuple[np.ndarray, ...]


class _Pairs(NamedTuple):
    """Fragment pairs: one fragment at ``position`` and another ``distance`` words later.

    Fragments are identified by their location in their holder. ``is_wanted`` marks the probe side
    of the join, and ``is_offered`` the candidates it searches. ``period`` is the distance in words
    to the previous occurrence of the pair in the document, or 0. If both fragments belong to the
    same periodic run, ``turns`` is that run's repetition count, and otherwise 0. A fragment that
    does not repeat has a count of 1.
    """

    is_wanted: np.ndarray
    is_offered: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    period: np.ndarray
    turns: np.ndarray
    left_holder: np.ndarray
    right_holder: np.ndarray
    left_start: np.ndarray
    right_start: np.ndarray
    left_length: np.ndarray
    right_length: np.ndarray
    distance: np.ndarray

    @property
    def kind(self) -> Fields:
        """The fields that identify a pair's content, regardless of where it occurs."""
        return self[self._fields.index("left_holder") :]

    def take(self, rows: np.ndarray) -> "_Pairs":
        return _Pairs(*(field[rows] for field in self))


class _Partners(NamedTuple):
    """Indices of joined probe and candidate pairs, with their left and right matches as two rows.

    ``position`` is relative to the start of the probe pair.
    """

    wanted: np.ndarray
    offered: np.ndarray
    position: np.ndarray
    source_position: np.ndarray
    length: np.ndarray

    def take(self, rows: np.ndarray) -> "_Partners":
        return _Partners(*(field[..., rows] for field in self))


def first_partners(
    fragments: DataFrame, found: DataFrame, rule: PassageConfig, buckets: int
) -> DataFrame:
    """Match each pair not covered by ``found`` with its earliest partner.

    The earliest partner that spans a full passage is also included, which lets most duplicates
    skip the exhaustive search.
    """

    def join_pairs(*fields: np.ndarray) -> Iterator[Fields]:
        pairs = _filter_pairs_with_counterparts(_Pairs(*fields))
        pairs = pairs.take(argsort_by_keys(*pairs.kind, pairs.doc_id, pairs.position))
        probes = pairs.take(pairs.is_wanted)
        candidates = pairs.take(pairs.is_offered)
        groups = _PairGroups(probes)
        candidates = candidates.take(find_run_starts(*candidates.kind))
        min_source_id = np.full(2 * len(groups.ends), np.iinfo(np.int64).max)
        earliest = []
        for partners in _find_partners(
            groups.last, candidates, rule, rule.seed_words + 1
        ):
            key = _select_partners(partners, rule)
            source_id = candidates.doc_id[partners.offered]
            np.minimum.at(min_source_id, key, source_id)
            earliest.append(
                partners.take(np.flatnonzero(source_id == min_source_id[key]))
            )
        if earliest:
            partners = _Partners(*map(np.hstack, zip(*earliest)))
            key = _select_partners(partners, rule)
            source_id = candidates.doc_id[partners.offered]
            tiebreakers = [field[side] for side in (0, 1) for field in partners[2:]]
            order = argsort_by_keys(key, source_id, *tiebreakers)
            selected = partners.take(order[find_run_starts(key[order])])
            yield from groups.matches(selected, candidates, buckets)

    pairs_df = _build_fragment_pairs(
        fragments, found, rule, rule.seed_words + 1, buckets
    )
    return _bundle_matches(rebucket(pairs_df, len(_Pairs._fields), join_pairs), rule)


def all_partners(
    fragments: DataFrame, found: DataFrame, rule: PassageConfig, buckets: int
) -> DataFrame:
    """Match each pair not covered by ``found`` with every partner that spans a full passage."""

    def salt_pairs(*fields: np.ndarray) -> Iterator[Fields]:
        """Split each join key's probes across its buckets and replicate its candidates to each."""
        pairs = _filter_pairs_with_counterparts(_Pairs(*fields))
        pairs = pairs.take(argsort_by_keys(*pairs.kind, pairs.doc_id, pairs.position))
        pairs = pairs._replace(
            is_offered=pairs.is_offered & ~_is_inside_earlier_loop(pairs)
        )
        join_key = _dense_rank(*pairs.kind[:2])
        base_bucket = _hash_to_bucket(*pairs.kind[:2], buckets)
        probe_idx = np.flatnonzero(pairs.is_wanted)
        candidate_idx = np.flatnonzero(pairs.is_offered)
        n_probes = np.bincount(join_key[probe_idx])
        n_salts = (
            n_probes * np.bincount(join_key[candidate_idx]) // _COMPARISONS_PER_BUCKET
            + 1
        )
        n_salts = np.minimum(n_salts, np.minimum(n_probes, buckets))

        def assign_buckets(
            rows: np.ndarray, salt: np.ndarray, is_probe: bool
        ) -> Fields:
            mask = np.full(len(rows), is_probe)
            return (
                (base_bucket[rows] + salt) % buckets,
                mask,
                ~mask,
                *pairs.take(rows)[2:],
            )

        group, rank = expand_runs(n_probes)
        yield assign_buckets(probe_idx, rank * n_salts[group] // n_probes[group], True)
        for row, salt in expand_runs_in_chunks(n_salts[join_key[candidate_idx]]):
            yield assign_buckets(candidate_idx[row], salt, False)

    def join_pairs(*fields: np.ndarray) -> Iterator[Fields]:
        pairs = _Pairs(*fields)
        probes = pairs.take(pairs.is_wanted > 0)
        candidates = pairs.take(pairs.is_offered > 0)
        probes = probes.take(
            argsort_by_keys(*probes.kind, probes.period, probes.doc_id)
        )
        groups = _PairGroups(probes, probes.period)
        for partners in _find_partners(groups.last, candidates, rule, rule.min_words):
            period = groups.last.period[partners.wanted]
            # If both sides have the same pair one period earlier, this continues an existing match.
            is_start = (period == 0) | (period != candidates.period[partners.offered])
            yield from groups.matches(
                partners.take(np.flatnonzero(is_start)), candidates, buckets
            )

    pairs_df = _build_fragment_pairs(fragments, found, rule, rule.min_words, buckets)
    salted_df = rebucket(pairs_df, len(_Pairs._fields), salt_pairs)
    return _bundle_matches(rebucket(salted_df, len(_Pairs._fields), join_pairs), rule)


def _hash_to_bucket(one: np.ndarray, other: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(mix64(one.view(np.uint64)) + other.view(np.uint64)) % buckets).view(
        np.int64
    )


def _dense_rank(*keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row, ordered by ``keys``."""
    order = argsort_by_keys(*keys)
    starts = find_run_starts(*(key[order] for key in keys))
    ranks = np.empty_like(order)
    ranks[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    return ranks


def _build_fragment_pairs(
    fragments: DataFrame,
    found: DataFrame,
    rule: PassageConfig,
    min_span: int,
    buckets: int,
) -> DataFrame:
    """Return packed batches of the fragment pairs that span at least ``min_span`` words.

    Pairs not covered by ``found`` are marked as probes. Each fragment is also paired with itself
    as a candidate, since one fragment can match two others.
    """

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[Fields]:
        fields = [column.to_numpy().astype(np.int64) for column in batch.columns]
        doc_id, holder, position, _, length, *_ = fields
        is_span, end = holder == doc_id, position + length
        span = np.maximum.accumulate(np.where(is_span, np.arange(len(end)), 0))
        is_covered = (is_span[span] & (doc_id[span] == doc_id) & (end <= end[span]))[
            ~is_span
        ]
        *fields, repeat_idx, n_repeats = (field[~is_span] for field in fields)
        doc_id, holder, position, start, length = fields
        run_id = np.cumsum(repeat_idx == 0)

        def build_records(
            left: np.ndarray, right: np.ndarray, period: np.ndarray
        ) -> Fields:
            meets_min_span = (
                position[right] + length[right] - position[left] >= min_span
            )
            left, right = left[meets_min_span], right[meets_min_span]
            return (
                _hash_to_bucket(holder[left], holder[right], buckets),
                (left != right) & ~(is_covered[left] & is_covered[right]),
                np.ones(len(left), np.bool_),
                doc_id[left],
                position[left],
                period[meets_min_span],
                n_repeats[left] * (run_id[left] == run_id[right]),
                *(
                    field[side]
                    for field in (holder, start, length)
                    for side in (left, right)
                ),
                position[right] - position[left],
            )

        indices = np.arange(len(doc_id))
        yield build_records(indices, indices, np.zeros_like(indices))
        for neighbours in _find_neighbours(*fields, rule.min_words):
            yield build_records(*neighbours)

    # Shuffle already found spans with the fragments, using the document's own id as the holder.
    spans = collect_spans(found).select("doc_id", F.inline("spans"))
    span_length = F.col("end") - F.col("start")
    covered = spans.select(
        "doc_id", "doc_id", "start", "start", span_length, F.lit(0), F.lit(1)
    )
    sort_cols = ["position", F.desc("source_id")]
    return map_to_buckets(
        partition_and_sort(fragments.union(covered), ["doc_id"], sort_cols),
        generate_pairs,
        ["doc_id"],
    )


def _find_neighbours(
    doc_id: np.ndarray,
    holder: np.ndarray,
    position: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    max_gap: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left and right indices of sorted fragments separated by at most ``max_gap`` words.

    In periodic text, only the first and last repetitions in range are paired. The third array is
    the distance in words to the previous emitted occurrence of the same pair, or 0.
    """
    order = argsort_by_keys(doc_id, holder, start, length, position)
    earlier, later = order[:-1], order[1:]
    is_equal = [
        field[earlier] == field[later] for field in (doc_id, holder, start, length)
    ]
    is_repeat = np.all(
        [*is_equal, position[later] - position[earlier] <= length[later]], axis=0
    )
    # A fragment with no previous or next repetition points to itself.
    prev_idx = np.arange(len(order))
    next_idx = np.arange(len(order))
    prev_idx[later[is_repeat]], next_idx[earlier[is_repeat]] = (
        earlier[is_repeat],
        later[is_repeat],
    )
    period = position - position[prev_idx]
    limit = position + length + max_gap

    def is_interior(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        before, after = prev_idx[right], next_idx[right]
        is_between = (left < before) & (before < right) & (right < after)
        return is_between & (position[after] <= limit[left])

    left = np.arange(len(order))
    for step in count(1):
        left = left[left + step < len(order)]
        left = left[
            (doc_id[left + step] == doc_id[left])
            & (position[left + step] <= limit[left])
        ]
        if not len(left):
            return
        selected = left[~is_interior(left, left + step)]
        right = selected + step
        is_periodic = (period[selected] == period[right]) & ~is_interior(
            prev_idx[selected], prev_idx[right]
        )
        yield selected, right, np.where(is_periodic, period[selected], 0)


def _filter_pairs_with_counterparts(pairs: _Pairs) -> _Pairs:
    """Keep probes with an earlier candidate, and candidates with a later probe, per join key.

    Most pairs have neither and are dropped.
    """
    join_key = _dense_rank(pairs.left_holder, pairs.right_holder)
    is_probe = pairs.is_wanted > 0
    min_doc_id = np.full(len(join_key), pairs.doc_id.max())
    max_probe_id = np.full(len(join_key), pairs.doc_id.min())
    np.minimum.at(min_doc_id, join_key, pairs.doc_id)
    np.maximum.at(max_probe_id, join_key[is_probe], pairs.doc_id[is_probe])
    is_probe &= min_doc_id[join_key] < pairs.doc_id
    is_candidate = pairs.doc_id < max_probe_id[join_key]
    flagged = pairs._replace(is_wanted=is_probe, is_offered=is_candidate)
    return flagged.take(np.flatnonzero(is_probe | is_candidate))


def _is_inside_earlier_loop(pairs: _Pairs) -> np.ndarray:
    """Flag pairs inside a periodic run that an earlier document contains in full.

    ``pairs`` must be sorted by ``kind`` and ``doc_id``. Anything that aligns with such a run also
    aligns with the earlier one, so later copies are redundant. A passage with seeds outside the
    run has pairs that extend beyond it, and those all remain candidates.
    """
    group = expand_runs(np.diff(find_run_starts(*pairs.kind), append=len(pairs.turns)))[
        0
    ]
    size = group * (pairs.turns.max(initial=0) + 1) + pairs.turns
    starts = find_run_starts(group, pairs.doc_id)
    running_max = np.maximum.accumulate(np.append(0, size))[starts]
    return (pairs.turns > 0) & (
        size <= np.repeat(running_max, np.diff(starts, append=len(size)))
    )


class _PairGroups:
    """Probe pairs grouped by ``kind`` and any extra keys, presorted by those and then ``doc_id``.

    The ``last`` pair of each group represents the whole group in the join.
    """

    def __init__(self, probes: _Pairs, *keys: np.ndarray):
        starts = find_run_starts(*probes.kind, *keys)
        sizes = np.diff(starts, append=len(probes.doc_id))
        self.ends = starts + sizes
        self.last = probes.take(self.ends - 1)
        self._wanted = probes
        self._ids, rank = np.unique(probes.doc_id, return_inverse=True)
        self._places = expand_runs(sizes)[0] * len(self._ids) + rank

    def matches(
        self, partners: _Partners, candidates: _Pairs, buckets: int
    ) -> Iterator[Fields]:
        """Expand each group's matches to all of its pairs in documents later than the partner's."""
        group = np.tile(partners.wanted, 2)
        source_id = np.tile(candidates.doc_id[partners.offered], 2)
        position, source_position, length = (field.ravel() for field in partners[2:])
        group, source_id, shift, position, length = _merge_matches(
            group, source_id, source_position - position, position, length
        )
        min_rank = np.searchsorted(self._ids, source_id, "right")
        first_idx = np.searchsorted(self._places, group * len(self._ids) + min_rank)
        for match_idx, step in expand_runs_in_chunks(self.ends[group] - first_idx):
            pair_idx = first_idx[match_idx] + step
            doc_id = self._wanted.doc_id[pair_idx]
            start = self._wanted.position[pair_idx]
            doc_coords = (
                shift[match_idx] - start,
                position[match_idx] + start,
                length[match_idx],
            )
            matches = _merge_matches(doc_id, source_id[match_idx], *doc_coords)
            yield _hash_to_bucket(*matches[:2], buckets), *matches


def _find_partners(
    probes: _Pairs, candidates: _Pairs, rule: PassageConfig, min_span: int
) -> Iterator[_Partners]:
    """Yield overlaps between probes and earlier candidates that span at least ``min_span`` words.

    The two span lengths differ by the difference between the pairs' offsets. Sorting by offset
    therefore limits each probe to a range scan of the candidates.
    """

    def explode_to_bins(pairs: _Pairs) -> tuple[np.ndarray, np.ndarray]:
        """Bin left fragments by holder position; only those in the same bin can share a seed."""
        first_bin = pairs.left_start // rule.min_words
        last_bin = (
            pairs.left_start + pairs.left_length - rule.seed_words
        ) // rule.min_words
        idx, step = expand_runs(last_bin - first_bin + 1)
        return idx, first_bin[idx] + step

    (probe_idx, probe_bin), (candidate_idx, candidate_bin) = explode_to_bins(
        probes
    ), explode_to_bins(candidates)
    pair_idx = np.append(probe_idx, candidate_idx)
    bin_id = np.append(probe_bin, candidate_bin)
    pairs = _Pairs(
        *map(np.append, probes.take(probe_idx), candidates.take(candidate_idx))
    )
    left_end = pairs.left_start + pairs.left_length
    right_end = pairs.right_start + pairs.right_length
    offset = pairs.distance + pairs.left_start - pairs.right_start
    tolerance = (
        (pairs.distance + pairs.right_length) * (1 / rule.min_identity - 1)
    ).astype(np.int64) + 1
    stride = 2 * (np.abs(offset) + tolerance).max(initial=0) + 1
    key = _dense_rank(pairs.left_holder, pairs.right_holder, bin_id) * stride + offset
    order = len(probe_idx) + np.argsort(key[len(probe_idx) :])
    probe_slice = slice(len(probe_idx))
    low = np.searchsorted(key[order], (key - tolerance)[probe_slice])
    high = np.searchsorted(key[order], (key + tolerance)[probe_slice], "right")

    for probe, step in expand_runs_in_chunks(high - low):
        candidate = order[low[probe] + step]
        valid = np.flatnonzero(pairs.doc_id[candidate] < pairs.doc_id[probe])
        probe, candidate = probe[valid], candidate[valid]
        left, right = (
            np.maximum(start[probe], start[candidate])
            for start in (pairs.left_start, pairs.right_start)
        )
        left_length = np.minimum(left_end[probe], left_end[candidate]) - left
        right_length = np.minimum(right_end[probe], right_end[candidate]) - right
        span_lengths = [
            offset[side] + (right + right_length - left) for side in (probe, candidate)
        ]
        valid = np.flatnonzero(
            (np.minimum(left_length, right_length) >= rule.seed_words)
            & (left >= bin_id[probe] * rule.min_words)
            & (span_lengths[0] >= min_span)
            & (
                np.minimum(*span_lengths) / np.maximum(*span_lengths).clip(1)
                >= rule.min_identity
            )
        )
        probe, candidate, left, right = (
            probe[valid],
            candidate[valid],
            left[valid],
            right[valid],
        )
        source_offset = pairs.position[candidate] - pairs.left_start[candidate]
        yield _Partners(
            pair_idx[probe],
            pair_idx[candidate],
            np.stack([left, right + offset[probe]]) - pairs.left_start[probe],
            np.stack([left, right + offset[candidate]]) + source_offset,
            np.stack([left_length[valid], right_length[valid]]),
        )


def _select_partners(partners: _Partners, rule: PassageConfig) -> np.ndarray:
    """Return a selection key that groups partners by probe and by whether they span a passage."""
    positions = partners.position, partners.source_position
    span_length = (
        np.minimum(*(right - left for left, right in positions)) + partners.length[1]
    )
    return 2 * partners.wanted + (span_length >= rule.min_words)


def _merge_matches(
    doc_id: np.ndarray,
    source_id: np.ndarray,
    shift: np.ndarray,
    position: np.ndarray,
    length: np.ndarray,
) -> Fields:
    """Merge overlapping or adjacent matches with the same document, source and shift."""
    order = argsort_by_keys(doc_id, source_id, shift, position)
    *keys, position = (field[order] for field in (doc_id, source_id, shift, position))
    end = position + length[order]
    # Offset the groups into disjoint ranges so that a single running maximum covers them all.
    group_offset = np.zeros_like(end)
    group_offset[find_run_starts(*keys)] = end.max(initial=0) + 1
    group_offset = np.cumsum(group_offset)
    max_end = np.maximum.accumulate(np.append(0, group_offset + end))
    starts = np.flatnonzero(group_offset + position > max_end[:-1])
    length = np.maximum.reduceat(end, starts) - position[starts]
    return *(key[starts] for key in keys), position[starts], length


def _bundle_matches(matches: DataFrame, rule: PassageConfig) -> DataFrame:
    """Convert packed batches of matches, bucketed by document and source, into bundles."""

    def merge_and_bundle(*fields: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_id, source_id, shift, position, length = _merge_matches(*fields)
        yield build_bundles(
            doc_id, source_id, position, position + shift, length, rule.block_words
        )

    return map_buckets(matches, 5, merge_and_bundle, BUNDLE_SCHEMA)

"""Find near-duplicate passages in two word sequences, starting from their shared seeds.

Seeds are extended to exact matches. Matches in the same order in both sequences are chained under
a gap cost (Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005).
The gaps and ends of a chain are then aligned by a greedy wavefront that stops where the texts
diverge (Zhang et al., "A greedy algorithm for aligning DNA sequences", 2000).
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress, count
from operator import add, ne
from typing import NamedTuple

# Penalty for each word that a chain skips in either sequence; a matched word scores 1.
GAP_COST = 0.25
# Number of words compared at a time when extending an exact match.
_STRIDE = 48
# Extension cache limits: maximum entries, and maximum words scanned for a result to be cached.
_KNOWN_ENDS, _KNOWN_END_WORDS = 4096, 128

# Alignment progress: target words consumed, source words consumed, matched words and edits.
Point = tuple[int, int, int, int]


class Alignment(NamedTuple):
    """An alignment of target words ``start:end`` with source words ``source_start:source_end``."""

    start: int
    end: int
    source_start: int
    source_end: int
    matched: int
    edits: int = 0


def chain_matches(matches: list[Alignment]) -> Iterator[list[Alignment]]:
    """Split matches into collinear chains, highest score first.

    Matches are processed in order of target start. Those that have already ended are stored in a
    Fenwick tree indexed by source end, which gives the best predecessor in logarithmic time.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    matches = sorted(matches)
    source_ends = sorted(match.source_end for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = [(0.0, -1)] * (len(matches) + 1)
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            candidate = matches[index]
            entry = (
                scores[index] + GAP_COST * (candidate.end + candidate.source_end),
                index,
            )
            node = bisect_right(source_ends, candidate.source_end)
            while node < len(tree) and tree[node] < entry:
                tree[node] = entry
                node += node & -node
        gap_offset = GAP_COST * (match.start + match.source_start)
        best = (gap_offset, -1)
        node = bisect_right(source_ends, match.source_start)
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        scores.append(match.matched + best[0] - gap_offset)
        predecessors.append(best[1])

    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _prune_redundant_matches(
    matches: list[Alignment], min_words: int
) -> list[Alignment]:
    """Reduce matches of at least ``min_words`` to the fewest that cover the same target words.

    Periodic text matches at every multiple of its period. Shorter matches are always kept.
    """
    long_matches = [match for match in matches if match.matched >= min_words]
    cover = []
    for match in sorted(long_matches, key=lambda match: (match.start, -match.end)):
        if not cover or match.end > cover[-1].end:
            while len(cover) > 1 and match.start <= cover[-2].end:
                cover.pop()
            cover.append(match)
    return cover + [match for match in matches if match.matched < min_words]


def _take_words(words: list[int], origin: int, step: int, limit: int) -> list[int]:
    """Return up to ``limit`` words starting at ``origin``, in the direction of ``step``."""
    if step > 0:
        return words[origin : origin + limit]
    return words[max(origin + 1 - limit, 0) : origin + 1][::-1]


def _find_first_mismatch(words: list[int], other_words: list[int]) -> int:
    return next(compress(count(), map(ne, words, other_words)))


def _max_words_scanned(points: list[Point]) -> int:
    """Return an upper bound on the number of words a wavefront scanned in either sequence."""
    return max(points)[0] + points[-1][3] + 1


def _extend_alignment(core: Alignment, left: Point, right: Point) -> Alignment:
    return Alignment(
        core.start - left[0],
        core.end + right[0],
        core.source_start - left[1],
        core.source_end + right[1],
        core.matched + left[2] + right[2],
        core.edits + left[3] + right[3],
    )


@lru_cache(maxsize=4096)
def _best_scores(
    is_near: bytes, min_words: int, edit_cost: float, patience: float
) -> list[float]:
    """Return the best extension score for each minimum length, assuming flagged words match."""
    if len(is_near) == min_words and edit_cost * is_near.count(0) < patience:
        return [math.inf] * (min_words + 1)
    score, prefix_scores = 0.0, [0.0]
    for flag in is_near:
        score += 1 if flag else -edit_cost
        prefix_scores.append(score)
        if score < -patience:
            break
    else:
        if len(is_near) == min_words:
            prefix_scores[-1] = math.inf
    best = prefix_scores[-1]
    return [
        best := score if score > best else best for score in reversed(prefix_scores)
    ][::-1]


@lru_cache(maxsize=16384)
def _may_reach_min_words(
    before: bytes, after: bytes, matched: int, min_words: int, *prices: float
) -> bool:
    """Check whether a match can extend to ``min_words``, assuming flagged context words match."""
    left = _best_scores(before, min_words, *prices)
    right = _best_scores(after, min_words, *prices)
    words_needed = min_words - matched
    min_left = max(words_needed - len(right) + 1, 0)
    totals = map(add, left[min_left:], right[words_needed - min_left :: -1])
    return matched + max(totals, default=-math.inf) >= 0


class _ContextMatcher:
    """Flags words around a match that also occur within ``reach`` of it in the other sequence.

    Results are cached because thousands of matches share the same few contexts in periodic text.
    """

    def __init__(
        self, words: list[int], other_words: list[int], width: int, reach: int
    ):
        @lru_cache(maxsize=1024)
        def get_other_word_set(start: int, end: int) -> frozenset[int]:
            return frozenset(other_words[max(start, 0) : end])

        @lru_cache(maxsize=4096)
        def build_mask(start: int, end: int, nearby_words: frozenset[int]) -> bytes:
            return bytes(map(nearby_words.__contains__, words[max(start, 0) : end]))

        self._facing = get_other_word_set
        self._marks = build_mask
        self._width = width
        self._reach = reach

    def of(
        self, start: int, end: int, other_start: int, other_end: int
    ) -> tuple[bytes, bytes]:
        """Return the context masks before and after a match, both ordered outward from it."""
        before = self._facing(other_start - self._reach, other_start)
        after = self._facing(other_end, other_end + self._reach)
        return (
            self._marks(start - self._width, start, before)[::-1],
            self._marks(end, end + self._width, after),
        )


class Aligner:
    """Aligns a target with a source so that at least ``min_identity`` of aligned positions match.

    An alignment ends where extending it would take more than ``max_edit_run`` consecutive edits.
    """

    def __init__(
        self,
        target: list[int],
        source: list[int],
        min_identity: float,
        max_edit_run: int,
    ):
        self._target, self._source = target, source
        # With this edit cost, a score of 0 corresponds to an identity of exactly ``min_identity``.
        self._edit_cost = round(min_identity / (1 - min_identity), 9)
        self._patience = self._edit_cost * max_edit_run
        self._max_edit_run = max_edit_run
        self._lookahead = int(2 * self._patience) + int(self._edit_cost) + 1
        self._known_ends: dict[tuple, list[Point]] = {}

    def passages(
        self, seeds: Iterable[tuple[int, int]], min_words: int
    ) -> list[Alignment]:
        """Find alignments of at least ``min_words`` target words around (target, source) seeds."""
        alignments = []
        is_covered = bytearray(len(self._target))
        matches = self._growing(self._exact_matches(seeds), min_words)

        def add_if_long_enough(passage: Alignment) -> None:
            if (length := passage.end - passage.start) >= min_words:
                alignments.append(passage)
                is_covered[passage.start : passage.end] = b"\1" * length

        for chain in chain_matches(_prune_redundant_matches(matches, min_words)):
            if is_covered.find(0, chain[0].start, chain[-1].end) >= 0:
                for core in self._closed(chain):
                    add_if_long_enough(self._extended(core))
        for match in matches:
            if is_covered.find(0, match.start, match.end) >= 0:
                add_if_long_enough(self._stretched(match, min_words))
        return alignments

    def _growing(self, matches: list[Alignment], min_words: int) -> list[Alignment]:
        """Keep matches that could reach ``min_words`` given their context, ignoring word order."""
        if all(match.matched >= min_words for match in matches):
            return matches
        min_matched = int(min_words * self._edit_cost / (self._edit_cost + 1))
        reach = 2 * min_words + int(self._patience)
        scoring_params = (self._edit_cost, self._patience)
        target_ctx = _ContextMatcher(self._target, self._source, min_words, reach)
        source_ctx = _ContextMatcher(
            self._source,
            self._target,
            min_matched,
            2 * min_matched + int(self._patience),
        )

        def may_extend(match: Alignment) -> bool:
            span = match[:2]
            source_span = match[2:4]
            matched = match.matched
            if matched < min_matched:
                if not _may_reach_min_words(
                    *source_ctx.of(*source_span, *span),
                    matched,
                    min_matched,
                    *scoring_params,
                ):
                    return False
            return _may_reach_min_words(
                *target_ctx.of(*span, *source_span), matched, min_words, *scoring_params
            )

        return [
            match
            for match in matches
            if match.matched >= min_words or may_extend(match)
        ]

    def _stretched(self, match: Alignment, min_words: int) -> Alignment:
        """Extend a match to the best alignment of at least ``min_words``, or return it unchanged.

        A passage close to ``min_identity`` needs negative-scoring extensions to reach that length.
        """

        def get_extensions(*scan_args: int) -> list[Point]:
            return self._ends(Aligner._best_of_each_length, *scan_args)

        remaining = len(self._target) - match.end, len(self._source) - match.source_end
        left_points = get_extensions(
            match.start - 1, match.source_start - 1, -1, match.start, match.source_start
        )
        right_points = get_extensions(match.end, match.source_end, 1, *remaining)
        candidates = []
        for left in left_points:
            words_needed = min_words - match.matched - left[0]
            if right := next(
                (point for point in right_points if point[0] >= words_needed), None
            ):
                candidates.append(_extend_alignment(match, left, right))
        best = max(
            candidates, key=lambda candidate: self._score(*candidate[4:]), default=match
        )
        return best if self._score(best.matched, best.edits) >= 0 else match

    def _score(self, matched: int, edits: int) -> float:
        return matched - self._edit_cost * edits

    def _exact_matches(self, seeds: Iterable[tuple[int, int]]) -> list[Alignment]:
        target = self._target
        source = self._source
        matches = []
        end_by_shift = {}
        for start, source_start in sorted(seeds):
            shift, end = source_start - start, start
            if start < end_by_shift.get(shift, 0):
                continue
            min_start = max(0, -shift)
            max_end = min(len(target), len(source) - shift)
            while start > min_start and target[start - 1] == source[start - 1 + shift]:
                stop = max(start - _STRIDE, min_start)
                chunk = target[stop:start]
                source_chunk = source[stop + shift : start + shift]
                start -= (
                    len(chunk)
                    if chunk == source_chunk
                    else _find_first_mismatch(chunk[::-1], source_chunk[::-1])
                )
            while end < max_end and target[end] == source[end + shift]:
                stop = min(end + _STRIDE, max_end)
                chunk = target[end:stop]
                source_chunk = source[end + shift : stop + shift]
                end += (
                    len(chunk)
                    if chunk == source_chunk
                    else _find_first_mismatch(chunk, source_chunk)
                )
            end_by_shift[shift] = end
            if start < end:
                matches.append(
                    Alignment(start, end, start + shift, end + shift, end - start)
                )
        return matches

    def _closed(self, chain: list[Alignment]) -> Iterator[Alignment]:
        """Align a chain's gaps, splitting it where alignment fails or identity drops too low."""
        passage = chain[0]
        for match in chain[1:]:
            gap = match.start - passage.end, match.source_start - passage.source_end
            origin = passage.end, passage.source_end, 1
            diverges = max(gap) > self._max_edit_run and self._parts(*origin)
            points = [] if diverges else self._wavefront(*origin, *gap)
            if gap_end := next((point for point in points if point[:2] == gap), None):
                merged = passage._replace(
                    end=match.end,
                    source_end=match.source_end,
                    matched=passage.matched + gap_end[2] + match.matched,
                    edits=passage.edits + gap_end[3],
                )
                if self._score(merged.matched, merged.edits) >= 0:
                    passage = merged
                    continue
            yield passage
            passage = match
        yield passage

    def _extended(self, core: Alignment) -> Alignment:
        def get_best_extension(*scan_args: int) -> Point:
            return self._ends(Aligner._best, *scan_args)[0]

        remaining = len(self._target) - core.end, len(self._source) - core.source_end
        left = get_best_extension(
            core.start - 1, core.source_start - 1, -1, core.start, core.source_start
        )
        right = get_best_extension(core.end, core.source_end, 1, *remaining)
        return _extend_alignment(core, left, right)

    def _ends(self, selector: Callable, *scan_args: int) -> list[Point]:
        """Select wavefront points, caching them because periodic text repeats the same context."""
        origin, source_origin, step = scan_args[:3]
        if self._parts(origin, source_origin, step):
            return [(0, 0, 0, 0)]
        target_window = tuple(_take_words(self._target, origin, step, _KNOWN_END_WORDS))
        key = (
            selector,
            target_window,
            tuple(_take_words(self._source, source_origin, step, _KNOWN_END_WORDS)),
        )
        if cached := self._known_ends.get(key):
            return cached
        points, words_scanned = selector(self, *scan_args)
        if words_scanned <= _KNOWN_END_WORDS:
            if len(self._known_ends) == _KNOWN_ENDS:
                self._known_ends.clear()
            self._known_ends[key] = points
        return points

    def _best(self, *scan_args: int) -> tuple[list[Point], int]:
        """Return the highest-scoring extension and an upper bound on the words scanned."""
        points = (
            list(self._wavefront(*scan_args))
            if self._resumes(*scan_args)
            else [(0, 0, 0, 0)]
        )
        best = max(points, key=lambda point: point[2] - self._edit_cost * point[3])
        return [best], max(_max_words_scanned(points), self._lookahead)

    def _best_of_each_length(
        self, origin: int, source_origin: int, step: int, *remaining: int
    ) -> tuple[list[Point], int]:
        """Return the best extension of each length and an upper bound on the words scanned.

        Non-empty extensions must end on a matching word. Results are sorted by descending score.
        """
        best_by_length = {0: (0, 0, 0, 0)}
        points = list(self._wavefront(origin, source_origin, step, *remaining))
        for point in points:
            length, source_length = point[:2]
            last = origin + step * (length - 1)
            source_last = source_origin + step * (source_length - 1)
            if (
                length
                and source_length
                and self._target[last] == self._source[source_last]
            ):
                current_best = best_by_length.setdefault(length, point)
                if self._score(*point[2:]) > self._score(*current_best[2:]):
                    best_by_length[length] = point
        return sorted(
            best_by_length.values(), key=lambda end: -self._score(*end[2:])
        ), _max_words_scanned(points)

    def _parts(self, origin: int, source_origin: int, step: int) -> bool:
        """Return True if no allowed run of edits reaches a matching word (the common case)."""
        window_size = self._max_edit_run + 1
        target_words = set(_take_words(self._target, origin, step, window_size))
        return target_words.isdisjoint(
            _take_words(self._source, source_origin, step, window_size)
        )

    def _resumes(
        self, origin: int, source_origin: int, step: int, words: int, source_words: int
    ) -> bool:
        """Check for a matching run that outweighs one edit within ``2 * self._patience`` words.

        An extension starts with an edit, so only such a run can improve the score. Most have none.
        """
        ngram_size = int(self._edit_cost) + 1

        def iter_ngrams(
            sequence: list[int], start: int, available: int
        ) -> Iterator[tuple[int, ...]]:
            window = _take_words(sequence, start, step, min(available, self._lookahead))
            return zip(*(window[shift:] for shift in range(ngram_size)))

        target_ngrams = set(iter_ngrams(self._target, origin, words))
        return not target_ngrams.isdisjoint(
            iter_ngrams(self._source, source_origin, source_words)
        )

    def _wavefront(
        self, origin: int, source_origin: int, step: int, words: int, source_words: int
    ) -> Iterator[Point]:
        """Yield the furthest-reaching point on each diagonal, in order of increasing edit count."""
        target, source = self._target, self._source
        front, edits, best_score = {0: (0, 0)}, 0, 0.0
        while front:
            next_front, cost = {}, self._edit_cost * edits
            for shift, (offset, matched) in front.items():
                max_offset = min(words, source_words - shift)
                if not -shift <= offset <= max_offset:
                    continue
                while (
                    offset < max_offset
                    and target[origin + step * offset]
                    == source[source_origin + step * (offset + shift)]
                ):
                    offset, matched = offset + 1, matched + 1
                yield offset, offset + shift, matched, edits
                if matched - cost > best_score:
                    best_score = matched - cost
                if matched - cost - self._edit_cost >= best_score - self._patience:
                    for diagonal, advance in (
                        (shift - 1, 1),
                        (shift, 1),
                        (shift + 1, 0),
                    ):
                        if (point := (offset + advance, matched)) > next_front.get(
                            diagonal, ()
                        ):
                            next_front[diagonal] = point
            front, edits = next_front, edits + 1

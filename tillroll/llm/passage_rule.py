"""Passage deduplication thresholds and the seed and block sizes derived from them."""

import math
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds for near-duplicate passage detection.

    A passage must have at least ``min_words`` words, an alignment identity (fraction of matching
    words) of at least ``min_identity``, and no more than ``max_edit_run`` consecutive edits.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edit_run: int = 8

    def __post_init__(self) -> None:
        if self.min_words < 1:
            raise ValueError("min_words must be at least 1")
        if not 0.5 <= self.min_identity < 1:
            raise ValueError("min_identity must be at least 0.5 and below 1")

    @cached_property
    def seed_words(self) -> int:
        """The longest exact match, in words, guaranteed in any passage wherever its edits fall."""
        matches_per_edit = self.min_identity / (1 - self.min_identity)
        return min(
            math.ceil(
                round(
                    max(self.min_words - edits, matches_per_edit * edits) / (edits + 1),
                    9,
                )
            )
            for edits in range(self.min_words + 1)
        )

    @property
    def block_words(self) -> int:
        """Words per block. An alignment can extend at least this far past its outermost seeds."""
        return (
            math.ceil(self.min_words / self.min_identity)
            + self.max_edit_run
            + self.seed_words
        )

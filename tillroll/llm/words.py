"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import counts_to_offsets, to_utf8_bytes, expand_runs


def _build_byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables marking the bytes allowed in words. Neither treats non-ASCII bytes as separators.
NOT_SPACE = _build_byte_class(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = _build_byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MIX_1)
    values ^= values >> 27
    values *= np.uint64(_MIX_2)
    values ^= values >> 31
    return values


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased and words indexed across the batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``first[t]``; a null text has none. Word
    ``w`` is at index ``position[w]`` of text ``owner[w]``, and has the 64-bit hash ``hashes[w]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        self._texts = to_utf8_bytes(texts)
        self._text_starts = (
            counts_to_offsets([len(text) + 1 for text in self._texts]) + 1
        )
        self._data = b" ".join([b"", *self._texts, b" " * 8]).lower()
        is_word_byte = np.frombuffer(self._data.translate(word_bytes), np.bool_)
        # Alternating start and end byte offsets of the words.
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.first = np.searchsorted(self._edges[::2], self._text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        return np.arange(self.first[-1]) - np.repeat(self.first[:-1], self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Word hashes, computed in 8-byte chunks, each salted with the remaining byte count."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * np.uint64(_GOLDEN))

        starts = self._edges[::2]
        sizes = self._edges[1::2] - self._edges[::2]
        hashes = hash_chunks(starts, sizes)
        long_word_idx = np.flatnonzero(sizes > 8)
        run_idx, chunk_idx = expand_runs((sizes[long_word_idx] - 1) >> 3)
        word_idx = long_word_idx[run_idx]
        chunk_offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
            ),
        )
        return hashes

    @cached_property
    def _sums(self) -> np.ndarray:
        powers = np.cumprod(np.full(len(self.hashes), _GOLDEN, np.uint64))
        return np.insert(np.cumsum(self.hashes * powers), 0, 0)

    @cached_property
    def _inverse_powers(self) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), pow(_GOLDEN, -1, 2**64), np.uint64))

    def codes(self) -> np.ndarray:
        """Return a 32-bit hash per word, to compare passages word by word without their text."""
        return self.hashes.astype("<u4")

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return np.flatnonzero(
            self.position <= np.repeat(self.counts - length, self.counts)
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle starts and lengths; a non-empty text under ``length`` words has one."""
        lengths = np.minimum(self.counts, length)
        starts = np.flatnonzero(
            self.position <= np.repeat(self.counts - lengths, self.counts)
        )
        return starts, lengths[self.owner[starts]]

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute unsigned 64-bit rolling hashes of word n-grams, in constant time per n-gram."""
        polynomial = self._sums[starts + lengths] - self._sums[starts]
        return mix64(polynomial * self._inverse_powers[starts])

    def run_texts(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return word n-grams as bytes, with a single space between words."""
        offsets = pa.py_buffer(np.append(self._edges, len(self._data)))
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(),
            len(self._edges),
            [None, offsets, pa.py_buffer(self._data)],
        )
        lengths = np.broadcast_to(lengths, starts.shape)
        ngram_idx, word_offsets = expand_runs(lengths)
        words = words_and_separators.take(2 * (starts[ngram_idx] + word_offsets)).cast(
            pa.binary()
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(counts_to_offsets(lengths), words), b" "
        )

    def minimisers(
        self, length: int, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of all windows of ``window_size`` words and of their minimisers.

        A minimiser is the window's n-gram of ``length`` words with the smallest hash. Ties are
        broken by position, so identical windows select the same n-gram.
        """
        starts = np.arange(len(self.hashes) - length + 1)
        min_keys = self.run_hashes(starts, length) & ~_LOW_32_BITS_MASK | starts.view(
            np.uint64
        )
        num_covered = 1
        ngrams_per_window = window_size - length + 1
        while num_covered < ngrams_per_window:
            step = min(num_covered, ngrams_per_window - num_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            num_covered += step
        window_starts = self.windows(window_size)
        return window_starts, (min_keys[window_starts] & _LOW_32_BITS_MASK).view(
            np.int64
        )

    def without(self, text_idx: int, spans: list[tuple[int, int]]) -> bytes:
        """Return a text with sorted, disjoint word spans and their trailing separators removed."""
        original = self._texts[text_idx]
        starts = self._edges[
            2 * self.first[text_idx] : 2 * self.first[text_idx + 1] : 2
        ]
        byte_offsets = np.append(starts - self._text_starts[text_idx], len(original))
        boundaries = [
            0,
            *(byte_offsets[word_idx] for span in spans for word_idx in span),
            len(original),
        ]
        return b"".join(
            original[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sliding_windows, split_words
from tillroll.llm.batches import pieces
from tillroll.llm.words import NOT_SPACE_OR_PUNCTUATION, TokenizedTexts

hypothesis_settings = settings(deadline=None, database=None)
edge_case_texts = st.lists(
    st.none() | st.text("abAB \n\t\0.,É\u00a0\U0001f381", max_size=60), max_size=6
)


def split(texts, *word_bytes):
    return TokenizedTexts(pa.array(texts, pa.string()), *word_bytes)


@hypothesis_settings
@given(edge_case_texts, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, length):
    tokenized = split(texts)
    starts = tokenized.windows(length)
    expected = [
        " ".join(window)
        for text in texts
        for window in sliding_windows(split_words(text), length)
    ]
    assert [
        ngram.decode() for ngram in tokenized.run_texts(starts, length).to_pylist()
    ] == expected
    hashes = tokenized.run_hashes(starts, length).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@hypothesis_settings
@given(edge_case_texts)
def test_punctuation_can_separate_words(texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    counts = split(texts, NOT_SPACE_OR_PUNCTUATION).counts
    assert counts.tolist() == [len(split_words(text, pattern)) for text in texts]


@hypothesis_settings
@given(edge_case_texts, st.integers(1, 3), st.integers(0, 6))
def test_minimiser_is_lowest_hash_ngram_in_each_window(texts, length, max_offset):
    tokenized = split(texts)
    windows, minimisers = tokenized.minimisers(length, length + max_offset)
    assert windows.tolist() == tokenized.windows(length + max_offset).tolist()
    for start, minimiser in zip(windows, minimisers):
        hashes = tokenized.run_hashes(np.arange(start, start + max_offset + 1), length)
        assert minimiser == start + np.argmin(hashes >> 32)


def test_removing_spans_preserves_remaining_case_and_whitespace():
    tokenized = split(["other", "  One\ttwo É\nfour  five "])
    assert tokenized.without(1, [(1, 2), (4, 5)]).decode() == "  One\tÉ\nfour  "


def test_batches_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "fgh", "ijklm", "n"])
    batches = [texts[row_slice].to_pylist() for row_slice in pieces(texts, 8)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[:-1]) <= 8 for batch in batches)

import random

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_covered_positions,
    documents,
    generate_words,
    text,
    split_words,
)
from tests.support import collect_multiset, get_sample_folder
from tillroll.llm import queries
from tillroll.llm.suffix_dedup import find_repeats, remove_duplicate_substrings


@pytest.mark.parametrize(
    "session, bucket_suffixes", [("spark", 10**6), ("cluster", 25)]
)
def test_repeats_match_brute_force_for_sorted_and_oversized_buckets(
    request, session, bucket_suffixes
):
    # Use a two-word vocabulary so that nearly all suffixes have partial matches on either side.
    rng = random.Random(1)
    texts = [text(rng.choices("ab", k=rng.randint(5, 45))) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "z " * 400,
        "Z\n" * 30,
        *[text(generate_words(1, 40))] * 60,
    ]
    texts += [
        text(
            generate_words(2, 150_000),
            generate_words(1, 40)[7:19],
            generate_words(3, 9),
        )
    ]
    texts = dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    docs_df = documents(request.getfixturevalue(session), texts)
    spans = find_repeats(docs_df, 12, bucket_suffixes).collect()
    assert get_covered_positions(spans, texts) == corpora.find_repeated_positions(
        texts, 12
    )


def test_finds_matches_around_frequent_passage_across_chunks(spark):
    # Surround the passage with a small vocabulary so that matches extend past it by varying lengths.
    rng = random.Random(2)
    passage = generate_words(1, 44)
    texts = {
        doc_id: text(
            rng.choices("abc", k=12), passage, rng.choices("abc", k=rng.randint(0, 12))
        )
        for doc_id in range(500)
    }
    texts |= {500 + source_id: texts[source_id] for source_id in range(20)}
    texts |= {600: "z " * 900, 601: "z " * 50}
    spans = find_repeats(documents(spark, texts), bucket_suffixes=8).collect()
    assert get_covered_positions(spans, texts) == corpora.find_repeated_positions(
        texts, 50
    )


def test_removes_only_duplicates_of_at_least_50_words_from_later_documents(spark):
    passage = generate_words(1, 50)
    prefix = generate_words(2, 7)
    suffix = generate_words(3, 4)
    original = text(passage, passage)
    too_short = text(passage[1:])
    rows = [
        (1, original),
        (1, original),
        (2, text(prefix, passage, suffix)),
        (3, too_short),
    ]
    rows += [(4, text(passage)), (None, original), (5, None)]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows))
    result_df = remove_duplicate_substrings(docs_df)
    expected = [
        (1, original),
        (2, text(prefix, suffix)),
        (3, too_short),
        (None, original),
        (5, None),
    ]
    assert result_df.columns == docs_df.columns
    assert collect_multiset(result_df) == {
        (n, content, content and len(content), *CONFLICTING_COLUMNS): 1
        for n, content in expected
    }


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    texts = dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    repeated = corpora.find_repeated_positions(texts, 50)
    rows = queries.verbatim_repeats_removed(spark, folder).collect()
    assert {row.doc_id: row.removed_words for row in rows} == {
        n: len(repeated[n]) for n in texts
    }
    for doc_id, deduped_text, removed_words, _ in rows:
        words = enumerate(split_words(texts[doc_id]))
        assert split_words(deduped_text) == [
            word for pos, word in words if pos not in repeated[doc_id]
        ]
        assert removed_words or deduped_text == texts[doc_id]

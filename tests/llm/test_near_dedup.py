import random
from itertools import combinations

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    replace_words,
    text,
    split_words,
)
from tests.support import collect_multiset, get_sample_folder
from tillroll.llm import near_dedup, queries
from tillroll.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)


def brute_force_components(texts, threshold_pct):
    words_by_doc = {doc_id: split_words(content) for doc_id, content in texts.items()}
    shingles = {
        doc_id: set(corpora.sliding_windows(words, min(len(words), 5))) - {()}
        for doc_id, words in words_by_doc.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted([components[left_id], components[right_id]])
            if min_label < max_label:
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return {
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        ): 1
        for doc_id in texts
    }


def assign_random_ids(texts):
    return dict(zip(random.Random(0).sample(range(-5000, 5000), len(texts)), texts))


def test_components_match_brute_force_at_and_near_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\tb  c",
        "a b c d",
        "la " * 50,
        "la " * 6,
    ]
    for seed in range(150):
        words = generate_words(seed, 104)
        texts += [text(words), text(words[: 89 - seed % 2])]
    chain_words = generate_words(-1, 400)
    long_doc_words = generate_words(-200, 120_000)
    texts += [text(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts = assign_random_ids(
        [
            *texts,
            text(long_doc_words),
            text(long_doc_words[:110_000]),
            text(long_doc_words[:60_000]),
        ]
    )
    components_df = near_duplicate_components(
        documents(spark, texts), SimilarityConfig(0.85)
    )
    assert collect_multiset(components_df) == brute_force_components(texts, 85)


def test_splitting_or_chunking_large_nodes_preserves_components(cluster):
    rng = random.Random(3)
    base_words = generate_words(1, 120)
    boilerplate = generate_words(2, 60)
    texts = [text(base_words)] * 60
    texts += [
        text(replace_words(base_words, rng.sample(range(120), 1 + n % 3), n))
        for n in range(150)
    ]
    for seed in range(10, 130):
        words = boilerplate + generate_words(seed, 50)
        texts += [text(words), text(words[:-8])]
    texts = assign_random_ids(texts)
    components_df = near_duplicate_components(
        documents(cluster, texts), SimilarityConfig(0.85, leaf_size=12)
    )
    assert collect_multiset(components_df) == brute_force_components(texts, 85)


def test_dissimilar_first_document_does_not_trigger_quadratic_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup, "_stray_tiles", lambda *_: pytest.fail("There are no strays")
    )
    base_words = generate_words(1, 400)
    texts = {
        0: text(base_words[:320]),
        **{doc_id: text(base_words, [f"own{doc_id}"]) for doc_id in range(1, 200)},
    }
    components_df = near_duplicate_components(
        documents(spark, texts), SimilarityConfig(0.85, leaf_size=12)
    )
    assert collect_multiset(components_df, "component_id") == {(0,): 1, (1,): 199}


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    words = generate_words(1, 100)
    expected_rows = [
        (1, text(words[:-3])),
        (None, text(words)),
        (3, None),
        (4, None),
        (5, "b"),
    ]
    rows = [*expected_rows, expected_rows[0], (2, text(words)), (5, "a")]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert collect_multiset(result) == {
        (doc_id, content, content and len(content), *CONFLICTING_COLUMNS): 1
        for doc_id, content in expected_rows
    }


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityConfig(recall=0.9).trees
        < SimilarityConfig().trees
        < SimilarityConfig(recall=0.99999).trees
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=80)


def test_near_duplicate_groups_match_sql_on_sample_data(spark):
    result = queries.near_duplicate_groups(spark, get_sample_folder("sf0.01"))
    corpora.assert_matches_sql(
        result, queries.NEAR_DUPLICATE_GROUPS_SQL, get_sample_folder("sf0.01")
    )

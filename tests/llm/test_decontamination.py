import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text,
    sliding_windows,
)
from tests.support import collect_multiset, get_sample_folder, table
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import decontaminate, find_contamination
from tillroll.llm.words import TokenizedTexts

BENCHMARK_SCHEMA = "item_id long, text string"
LONG = generate_words(1, 30)
OTHER = generate_words(2, 12)
BENCHMARK_ITEMS = [
    (9, text(LONG)),
    (10, text(LONG[5:20])),
    (10, text(LONG[5:20])),
    (11, "Two, words!"),
]
BENCHMARK_ITEMS += [(None, text(OTHER)), (12, None), (13, " ... "), (14, "one")]


def words_of(content):
    return corpora.split_words(content, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(content):
    words = words_of(content)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        length = min(len(words_of(item_text)), 10)
        item_windows = set(sliding_windows(words_of(item_text), length)) - {()}
        for start, window in enumerate(sliding_windows(words, length)):
            if window in item_windows:
                matched_positions.update(range(start, start + length))
                item_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(item_ids)),
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 1_500])
def test_contamination_matches_brute_force_with_one_or_multiple_shards(
    spark, shard_bytes
):
    rng = random.Random(0)
    fragments = [
        LONG[:9],
        LONG[3:13],
        LONG[10:],
        OTHER,
        ["TWO", "-", "words"],
        ["two"],
        ["words"],
    ]
    texts = [
        text(*rng.choices([*fragments, generate_words(seed, 5)], k=4))
        for seed in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        text(generate_words(3, 200_000), LONG),
        text(LONG[:5]),
        text(LONG[5:10]),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, text(LONG))]
    contamination_df = find_contamination(
        documents(spark, rows),
        table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        shard_bytes=shard_bytes,
    )
    assert Counter(
        (
            doc_id,
            n_words,
            n_matched,
            tuple(pos for span in spans for pos in range(*span)),
            tuple(item_ids),
        )
        for doc_id, n_words, n_matched, spans, item_ids in contamination_df.collect()
    ) == Counter(
        (doc_id, *brute_force_contamination(content)) for doc_id, content in rows
    )


def test_hash_collision_is_not_a_match():
    words = TokenizedTexts(pa.array(["red fox"]))
    colliding_entry = {
        "hash": words.run_hashes(np.array([0]), 2).view(np.int64),
        "length": [2],
        "item_ids": [["1"]],
    }
    for window, expected_count in [(b"red fox", 1), (b"old dog", 0)]:
        index = decontamination._build_window_index(
            pa.table({**colliding_entry, "words": [window]})
        )
        assert (
            len(decontamination._find_occurrences(words, 2, index)[0]) == expected_count
        )


def test_removes_documents_or_spans_depending_on_threshold(spark):
    texts = {
        1: "Clean text.",
        2: "Before: two WORDS; after it.",
        3: "two words",
        4: None,
    }
    docs = corpora.with_conflicting_columns(documents(spark, texts))
    benchmark = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    clean_rows = {
        (1, texts[1], 11, *CONFLICTING_COLUMNS),
        (4, None, None, *CONFLICTING_COLUMNS),
    }
    assert decontaminate(docs, benchmark).columns == docs.columns
    for threshold in (0, 0.3):
        assert (
            set(collect_multiset(decontaminate(docs, benchmark, threshold)))
            == clean_rows
        )
    decontaminated_row = (2, "Before: after it.", 17, *CONFLICTING_COLUMNS)
    assert set(collect_multiset(decontaminate(docs, benchmark, 1))) == clean_rows | {
        decontaminated_row
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    contamination_df = find_contamination(
        documents(spark, {1: "a b"}), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert contamination_df.collect() == [(1, 2, 0, [], [])]


def test_benchmark_overlap_matches_sql_on_sample_data_without_shuffle(spark):
    result = queries.benchmark_overlap(spark, get_sample_folder("sf0.01"))
    assert "Exchange" not in corpora.get_executed_plan(result)
    corpora.assert_matches_sql(
        result, queries.BENCHMARK_OVERLAP_SQL, get_sample_folder("sf0.01")
    )

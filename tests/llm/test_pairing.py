import numpy as np
import pytest

from tests.support import table
from tillroll.llm import pairing
from tillroll.llm.batches import argsort_by_keys, expand_runs, expand_runs_in_chunks
from tillroll.llm.passage_rule import PassageConfig

FRAGMENT_SCHEMA = (
    "doc_id long, source_id long, position int, source_position int, length int, "
    "turn int, turns int"
)


@pytest.mark.parametrize("bound", [3, 2**31, 2**63 - 1])
def test_argsort_orders_rows_by_keys_of_any_bit_width(bound):
    keys = np.random.default_rng(1).choice([-bound - 1, -1, 0, 2, bound], (4, 500))
    assert keys.T[argsort_by_keys(*keys)].tolist() == sorted(keys.T.tolist())


def test_large_run_is_expanded_in_bounded_chunks():
    counts = np.array([0, 3, 0, 0, 25, 0, 7, 0])
    chunks = list(expand_runs_in_chunks(counts, 7))
    assert [len(run_indices) for run_indices, _ in chunks] == [7] * 5
    assert np.array_equal(np.hstack(chunks), expand_runs(counts))


@pytest.mark.parametrize("comparisons", [1, 200, 10**9])
def test_finds_all_pairs_regardless_of_bucket_size(spark, monkeypatch, comparisons):
    # Synthetic fragments: the same two 10-word lines, starting 45 to 59 words apart.
    monkeypatch.setattr(pairing, "_COMPARISONS_PER_BUCKET", comparisons)
    distances = {doc_id: 45 + doc_id % 15 for doc_id in range(10, 40)}
    rows = [(doc_id, 1, 0, 45, 10, 0, 1) for doc_id in distances]
    rows += [
        (doc_id, 2, distance, 0, 10, 0, 1) for doc_id, distance in distances.items()
    ]
    removed_spans_df = table(spark, [(30, 0, 80)], "doc_id long, start int, end int")
    pairs = pairing.all_partners(
        table(spark, rows, FRAGMENT_SCHEMA), removed_spans_df, PassageConfig(), 8
    ).collect()
    matches = [
        (row.doc_id, row.source_id, *match)
        for row in pairs
        for match in zip(row.seeds[::2], row.seeds[1::2], row.lengths)
    ]
    assert sorted(matches) == [
        (doc_id, source_id, *match)
        for doc_id, distance in distances.items()
        for source_id, source_distance in distances.items()
        if source_id < doc_id != 30
        and (min(distance, source_distance) + 10)
        / (max(distance, source_distance) + 10)
        >= 0.8
        for match in [(0, 0, 10), (distance, source_distance, 10)]
    ]

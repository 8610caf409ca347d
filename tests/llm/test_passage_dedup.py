import random
from itertools import pairwise

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_covered_positions,
    documents,
    generate_words,
    replace_words,
    text,
)
from tests.support import collect_multiset, get_sample_folder, table
from tillroll.llm import passage_dedup, queries
from tillroll.llm.chaining import GAP_COST, Aligner, Alignment, chain_matches
from tillroll.llm.passage_dedup import find_similar_passages, remove_similar_passages
from tillroll.llm.screening import MatchPrefilter, build_outlines, promising

PASSAGE = generate_words(1, 300)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def gap(earlier, later):
    skipped = later.start - earlier.end, later.source_start - earlier.source_end
    return GAP_COST * sum(skipped) if min(skipped) >= 0 else float("inf")


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_chaining(seed):
    rng = random.Random(seed)
    anchors = {
        (rng.randrange(99), rng.randrange(99), rng.randint(1, 12)) for _ in range(60)
    }
    matches = sorted(
        Alignment(a, a + size, b, b + size, size) for a, b, size in anchors
    )
    best = {}
    for match in matches:
        best[match] = match.matched + max(
            [0, *(best[prev] - gap(prev, match) for prev in best)]
        )
    first, *others = chain_matches(matches)
    score = sum(match.matched for match in first) - sum(
        gap(*pair) for pair in pairwise(first)
    )
    assert score == max(best.values())
    assert sorted(sum(others, first)) == matches


@pytest.mark.parametrize("seed", range(20))
def test_alignments_are_valid_and_meet_identity_threshold(seed):
    rng = random.Random(seed)
    source = [rng.randrange(1000) for _ in range(150)]
    edits = [
        rng.choices([[word], [], [-1], [word, -2]], [27, 1, 1, 1])[0] for word in source
    ]
    target = [-3] * 20 + sum(edits, []) + [-4] * 20
    source_index = {
        window: pos for pos, window in enumerate(corpora.sliding_windows(source, 6))
    }
    windows = enumerate(corpora.sliding_windows(target, 6))
    seeds = [
        (pos, source_index[window]) for pos, window in windows if window in source_index
    ]
    (match,) = Aligner(target, source, 0.8, 8).passages(seeds, 50)
    target_span = target[match.start : match.end]
    source_span = source[match.source_start : match.source_end]
    assert edit_distance(target_span, source_span) <= match.edits <= match.matched / 4
    assert len(target_span) >= 125 and not {-3, -4} & set(target_span)


def test_finds_edited_passages_and_excludes_surrounding_text(cluster):
    rng = random.Random(2)
    filler = generate_words(9, 20)
    edited = replace_words(PASSAGE, range(15, 290, 18), 0)
    shifted = PASSAGE[:100] + ["put", "in"] + PASSAGE[100:200] + PASSAGE[203:]
    texts = {
        -5: text(generate_words(2, 40), PASSAGE, generate_words(3, 40)),
        1: text(generate_words(4, 10), edited, generate_words(5, 30)),
        2: text(shifted),
        3: text(PASSAGE[200:], filler, PASSAGE[:100]),
        4: text(PASSAGE[:49], filler, PASSAGE[100:149]),
        5: text(replace_words(PASSAGE, [pos for pos in range(300) if pos % 15 > 9], 1)),
        6: text(generate_words(6, 150_000), PASSAGE[:60]),
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    expected = {doc_id: set() for doc_id in texts}
    expected |= {
        1: set(range(10, 310)),
        2: set(range(299)),
        3: {*range(100), *range(120, 220)},
    }
    expected[6] = set(range(150_000, 150_060))
    for doc_id in range(100, 400):
        near_duplicate = replace_words(PASSAGE[:90], [rng.randint(10, 80)], doc_id)
        texts[doc_id] = text(generate_words(doc_id, 5), near_duplicate)
        # The match extends to the preceding word if an earlier copy happens to share that word.
        is_shared = any(
            generate_words(n, 5)[4] == generate_words(doc_id, 5)[4]
            for n in range(100, doc_id)
        )
        expected[doc_id] = set(range(4 if is_shared else 5, 95))
    passages = find_similar_passages(documents(cluster, texts)).collect()
    assert get_covered_positions(passages, texts) == expected
    assert len(passages) < 2 * len(texts)
    assert all(row.source_id < row.doc_id and row.identity >= 0.8 for row in passages)


def test_finds_passage_when_earlier_fragments_contain_all_seeds(spark):
    texts = {start: text(PASSAGE[start : start + 40]) for start in range(0, 50, 10)}
    texts |= {100: text(PASSAGE[:80]), 101: text(generate_words(2, 3), PASSAGE[:80])}
    passages_df = find_similar_passages(documents(spark, texts))
    assert collect_multiset(passages_df) == {(101, 3, 83, 100, 1.0): 1}


def test_finds_edited_copies_when_earlier_fragments_contain_all_seeds(spark):
    # Synthetic lines. The edits at their boundary remove every seed unique to the full passage.
    head, tail = PASSAGE[:40], PASSAGE[40:80]
    texts = {1: text(head), 2: text(tail), 100: text(head, tail)}
    texts |= {n: text(head, generate_words(n, 12), tail) for n in range(10, 15)}
    texts |= {n: text(replace_words(head + tail, [39, 40], n)) for n in range(101, 105)}
    passages = find_similar_passages(documents(spark, texts)).collect()
    assert get_covered_positions(passages, texts) == {
        n: set(range(80 if n > 100 else 0)) for n in texts
    }


def test_finds_copies_down_to_min_identity_regardless_of_edit_positions(spark):
    # Synthetic edits: evenly spaced, with no five consecutive unchanged words, and random.
    edits = [(1000, range(7, 990, 8)), (999, range(4, 999, 5))]
    edits += [(50, [3, 7, 12, 17, 22, 27, 32, 37, 42, 46])]
    edits += [(50, random.Random(seed).sample(range(1, 49), 10)) for seed in range(40)]
    texts, expected = {}, {}
    for source_id, (length, positions) in enumerate(edits):
        source = generate_words(source_id, length)
        copy_id = 100 + source_id
        texts |= {
            source_id: text(source),
            copy_id: text(
                generate_words(copy_id, 9), replace_words(source, positions, 0)
            ),
        }
        expected |= {source_id: set(), copy_id: set(range(9, 9 + length))}
    assert (
        get_covered_positions(
            find_similar_passages(documents(spark, texts)).collect(), texts
        )
        == expected
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    original = text(PASSAGE, PASSAGE)
    suffix = text(generate_words(2, 5))
    rows = [
        (1, original),
        (1, original),
        (2, f"{text(PASSAGE)} {suffix}"),
        (3, original),
        (None, original),
    ]
    rows += [(4, None), (5, "la " * 3000), (6, "la " * 2000)]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, original),
        (2, suffix),
        (None, original),
        (4, None),
        (5, "la " * 3000),
    ]
    result_df = remove_similar_passages(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_multiset(result_df) == {
        (n, content, content and len(content), *CONFLICTING_COLUMNS): 1
        for n, content in expected
    }


def test_sample_dedup_removes_shared_ngrams_and_preserves_unique_documents(spark):
    folder = get_sample_folder("sf0.01")
    texts = dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    repeated = corpora.find_repeated_positions(texts, 8)
    doc_id_by_window = {}
    rows = queries.similar_passages_removed(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, deduped_text, _, spans in rows:
        assert deduped_text == texts[doc_id] or len(repeated[doc_id]) >= 8
        words = corpora.split_words(texts[doc_id])
        bounds = [0, *sum(map(list, spans), []), None]
        for start, end in zip(bounds[::2], bounds[1::2]):
            for window in corpora.sliding_windows(words[start:end], 50):
                assert doc_id_by_window.setdefault(window, doc_id) == doc_id


@pytest.fixture
def aligned(monkeypatch):
    """Capture the matches for which text is fetched and aligned."""
    captured = []
    original_aligned = passage_dedup._aligned

    def spy_aligned(matches_df, *args):
        captured.extend(matches_df.collect())
        return original_aligned(matches_df, *args)

    monkeypatch.setattr(passage_dedup, "_aligned", spy_aligned)
    return captured


def test_skips_alignment_for_common_phrases_and_redundant_repeat_matches(
    spark, aligned
):
    # Synthetic texts: a shared phrase in unrelated documents, and a single repeated word.
    texts = {
        n: text(generate_words(n, 70), PASSAGE[:6], generate_words(n + 100, 70))
        for n in range(10, 50)
    }
    texts |= {100: "la " * 2000, 101: "la " * 2000}
    passages = find_similar_passages(documents(spark, texts)).collect()
    assert get_covered_positions(passages, texts) == {
        n: set(range(2000 if n == 101 else 0)) for n in texts
    }
    assert {match.doc_id for match in aligned} == {101} and len(aligned) < 200


def test_prefilter_has_no_false_negatives(spark):
    # Synthetic copies with substitutions, deletions and insertions, some at a section boundary.
    rng = random.Random(3)
    texts = {}
    matches = []
    true_matches = set()
    for source_id in range(200):
        source = generate_words(source_id, 80)
        edits = [
            rng.choices([[word], [], ["x"], [word, "y"]], [14, 1, 1, 1])[0]
            for word in source
        ]
        prefix = generate_words(source_id + 1000, rng.choice([0, 2010])) + sum(
            edits[:38], []
        )
        target = prefix + source[38:42] + sum(edits[42:], [])
        texts |= {source_id: text(source), source_id + 1000: text(target)}
        matches.append((source_id + 1000, source_id, len(prefix), 38, 4))
        if Aligner(target, source, 0.8, 8).passages([(len(prefix), 38)], 50):
            true_matches.add(matches[-1])
    schema = (
        "doc_id long, source_id long, position int, source_position int, length int"
    )
    prefilter = MatchPrefilter(50, 0.8, 8)
    outlines_df = build_outlines(documents(spark, texts), prefilter)
    assert len(true_matches) > 100
    assert true_matches <= set(
        collect_multiset(
            promising(table(spark, matches, schema), outlines_df, prefilter)
        )
    )


def test_identical_repeats_share_a_source_and_shifted_matches_are_grouped(
    spark, aligned
):
    # Synthetic texts: runs of one repeated word, then documents where the run is interrupted.
    texts = {n: "la " * 120 for n in range(20)}
    texts |= {
        n: text(["la"] * 60, generate_words(n, 15), ["la"] * 20)
        for n in range(100, 120)
    }
    passages = find_similar_passages(documents(spark, texts)).collect()
    lengths = {n: 60 if n >= 100 else 120 for n in texts} | {0: 0}
    assert get_covered_positions(passages, texts) == {
        n: set(range(lengths[n])) for n in texts
    }
    # Document 0 is the source for the seed, and document 1 is the first with fragment pairs.
    assert {match.source_id for match in aligned if match.source_id < 100} == {0, 1}
    doc_pairs = [
        (match.doc_id, match.source_id) for match in aligned if match.source_id >= 100
    ]
    assert len(doc_pairs) <= 2 * len(set(doc_pairs))


def test_longer_repeat_is_used_as_source_despite_earlier_shorter_repeat(spark):
    # Synthetic texts. Only document 3 has a repeat long enough to match document 4.
    texts = {
        1: "la " * 30,
        2: text(["la"] * 20, generate_words(2, 14), ["la"] * 20),
        3: "la " * 70,
    }
    texts[4] = text(["la"] * 28, generate_words(4, 2), ["la"] * 28)
    passages = find_similar_passages(documents(spark, texts)).collect()
    assert get_covered_positions(passages, texts) == {
        n: set(range(58 if n == 4 else 0)) for n in texts
    }


def test_reuses_wavefronts_across_seeds_in_a_repeat(monkeypatch):
    calls, wavefront = [], Aligner._wavefront
    monkeypatch.setattr(
        Aligner, "_wavefront", lambda *args: calls.append(1) or wavefront(*args)
    )
    source = [1] * 9 + [0] * 20 + [2] * 5 + [0] * 17 + [3] * 20
    seeds = [(pos, 9) for pos in range(200, 10_000, 50)]
    assert Aligner([0] * 10_200, source, 0.8, 8).passages(seeds, 50) == []
    assert 0 < len(calls) <= 4

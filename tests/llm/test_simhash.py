import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    replace_words,
    text,
)
from tests.support import collect_multiset, table
from tillroll.llm import simhash

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits):
    return bits - 2**64 if bits >> 63 else bits


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_simhash(content):
    words, votes = corpora.split_words((content or "").lower()), [0] * 64
    for shingle, weight in Counter(
        tuple(words[i : i + 3]) for i in range(len(words))
    ).items():
        hashed = 42
        for word in shingle:
            hashed = xxhash.xxh64_intdigest(word.encode(), hashed)
        votes = [
            vote + (weight if hashed >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_fingerprints_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        text(generate_words(1, 70_000, 5)),
        *(text(generate_words(n, n)) for n in range(2, 30)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "other text"), (None, "no id")]
    fingerprints_df = simhash.compute_fingerprints(
        corpora.with_conflicting_columns(documents(spark, rows))
    )
    assert not re.search(
        "Python|Arrow|Pandas", corpora.get_executed_plan(fingerprints_df)
    )
    assert collect_multiset(fingerprints_df) == {
        (doc_id, brute_force_simhash(content)): 1 for doc_id, content in rows
    }


def test_similarity_decreases_with_edit_size(spark):
    words = generate_words(1, 2000)
    versions = [
        words,
        replace_words(words, [7], 0),
        words[:1400] + generate_words(2, 600),
        generate_words(3, 2000),
    ]
    fingerprints_df = simhash.compute_fingerprints(
        documents(spark, enumerate(map(text, versions)))
    )
    fingerprint_col = F.col("fingerprint")
    original_hash = brute_force_simhash(text(words))
    similarity_col = simhash.hamming_similarity(fingerprint_col, F.lit(original_hash))
    result_df = fingerprints_df.orderBy("doc_id").select(
        similarity_col, simhash.to_hex(fingerprint_col)
    )
    (identical, hex_hash), (edited, _), (rewritten, _), (unrelated, _) = (
        result_df.collect()
    )
    assert 1 == identical >= edited > 0.95 > rewritten > unrelated
    assert hex_hash == f"{original_hash % 2**64:016x}"


@pytest.mark.parametrize(
    "session, radius, chunk", [("spark", 3, 256), ("cluster", 5, 7)]
)
def test_finds_all_fingerprints_within_hamming_radius(request, session, radius, chunk):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64)] * 4]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    ]
    fingerprints = dict(
        enumerate(to_signed_int64(rng.choice(centres) ^ mask) for mask in masks)
    )
    fingerprints_df = table(
        request.getfixturevalue(session), list(fingerprints.items()), FINGERPRINT_SCHEMA
    )

    pairs = [
        (*pair, distance(*pair))
        for pair in combinations(sorted({*fingerprints.values()}), 2)
    ]
    expected = {pair: 1 for pair in pairs if pair[2] <= radius}
    assert (
        collect_multiset(simhash.find_near_pairs(fingerprints_df, radius, chunk))
        == expected
    )
    neighbours = {
        n: [
            m
            for m in fingerprints
            if distance(fingerprints[n], fingerprints[m]) <= radius
        ]
        for n in fingerprints
    }
    expected = {
        (n, fingerprints[n], len(neighbours[n]) - 1, neighbours[n][0]): 1
        for n in fingerprints
    }
    assert (
        collect_multiset(simhash.with_neighbours(fingerprints_df, radius, chunk))
        == expected
    )


def test_handles_empty_input(spark):
    assert simhash.with_neighbours(
        simhash.compute_fingerprints(documents(spark, []))
    ).isEmpty()

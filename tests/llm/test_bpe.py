import base64
import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, text
from tests.support import collect_multiset, get_sample_folder, table
from tillroll.llm import bpe, queries

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda content: encoding.encode_ordinary(content or "")


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), "rb"
    ) as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return make_reference_encoder(ranks)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, expected_ids):
    rng = random.Random(1)
    fragments = [*" \n\t\r\0\x1c\x85\u00a0\u2581\ufeff\ufffd'sé中٣²\u0301\U0001f381"]
    fragments += ["'ll", "  ", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "<unk> <|endoftext|>",
        " " * 5000 + "a",
        text(generate_words(1, 100_000)),
    ]
    rows = [*enumerate(texts), (None, "again"), (None, "again")]
    vocabulary = queries.load_multilingual_vocabulary()
    docs = documents(spark, rows).withColumns(
        {"token_ids": F.lit(0), "decoded": F.lit(0)}
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(result) == len(rows)
    for _, content, token_ids, decoded in result:
        assert (
            token_ids == expected_ids(content) and decoded == (content or "").encode()
        )


def test_merges_follow_rank_order_with_non_contiguous_ranks(spark):
    ranks = {**BYTE_RANKS, b"bc": 300, b"ab": 400, b"aa": 500, b"abc": 700, b"xyz": 900}
    texts = ["abcd", "aaa", "abab", "xyz", "xyzz"]
    encoded_df = bpe.encode(
        documents(spark, enumerate(texts)), bpe.Vocabulary.from_ranks(ranks)
    )
    token_ids = [row.token_ids for row in encoded_df.orderBy("doc_id").collect()]
    assert token_ids == list(map(make_reference_encoder(ranks), texts))
    assert token_ids[:2] == [[700, ord("d")], [500, ord("a")]]


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(spark):
    cases = [
        ([0xC3], b"\xc3"),
        ([], b""),
        (None, b""),
        ([256], None),
        ([-1], None),
        ([None], None),
    ]
    tokens_df = table(spark, cases, "token_ids array<int>, expected binary")
    decoded = bpe.decode(tokens_df, bpe.Vocabulary.from_ranks(BYTE_RANKS)).collect()
    assert [row.decoded for row in decoded] == [row.expected for row in decoded]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_token_digests_match_reference_on_sample_data(spark, expected_ids):
    def compute_digests(content):
        token_ids = expected_ids(content)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), content.encode()
        return len(token_ids), *(hashlib.sha256(data).hexdigest() for data in payloads)

    folder = get_sample_folder("sf0.01")
    docs = queries.read_table(spark, folder, "documents").collect()
    expected = {(doc.doc_id, *compute_digests(doc.text)): 1 for doc in docs}
    assert collect_multiset(queries.token_digests(spark, folder)) == expected

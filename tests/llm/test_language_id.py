import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from tests.support import collect_multiset, get_sample_folder, table
from tillroll.llm import queries
from tillroll.llm.language_id import (
    LanguageModel,
    compute_code_lengths,
    identify_languages,
    filter_by_language,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"
ORDER = 3
# Syllables used to generate text in two synthetic languages.
SYLLABLES = {"aa": ["ka", "ki", "to", " ", "é"], "bb": ["ka", "lu", "ot", " ", "ñ"]}


def generate_sentence(language, seed, length=80):
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=length))


TRAINING_ROWS = [
    (language, generate_sentence(language, seed))
    for language in SYLLABLES
    for seed in range(9)
]


def get_context_byte_pairs(content):
    data = b"\xff" * ORDER + content.encode()
    return [(data[pos - ORDER : pos], data[pos]) for pos in range(ORDER, len(data))]


def reference_code_length(language, content):
    tree, bits = defaultdict(Counter), 0
    for training_text in (
        training_text for label, training_text in TRAINING_ROWS if label == language
    ):
        for context, byte in get_context_byte_pairs(training_text):
            for backoff in range(ORDER + 1):
                tree[context[backoff:]][byte] += 1
    for context, byte in get_context_byte_pairs(content):
        excluded = set()
        for backoff in range(ORDER + 1):
            counts = {
                b: n for b, n in tree[context[backoff:]].items() if b not in excluded
            }
            if counts:
                escape_count = len(counts)
                bits -= math.log2(
                    counts.get(byte, escape_count)
                    / (sum(counts.values()) + escape_count)
                )
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, (None, "kakaka"), ("aa", None), ("aa", ""), ("cc", "")]
    return LanguageModel.train(table(spark, rows, LABELLED_TEXT_SCHEMA), ORDER)


def test_code_lengths_match_reference_model(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 ?!",
        "k",
        "kalu",
        "kito xyz",
        generate_sentence("aa", 20),
        generate_sentence("bb", 21),
    ]
    rows = [*enumerate(texts), (None, "kalu"), (None, "kalu")]
    predictions_df = identify_languages(
        documents(spark, rows).withColumn("SCORE", F.lit("old")), model
    )
    assert predictions_df.count() == len(rows)
    for _, content, language, score, bits_per_byte in predictions_df.collect():
        if not any(map(str.isalpha, content or "")):
            assert (language, score, bits_per_byte) == ("und", 0, None)
            continue
        (best_bits, best_language), (runner_up_bits, _) = sorted(
            (reference_code_length(lang, content), lang) for lang in SYLLABLES
        )
        assert language == best_language
        assert bits_per_byte == pytest.approx(best_bits / len(content.encode()))
        assert score == pytest.approx(1 / (1 + 2 ** (best_bits - runner_up_bits)))


@pytest.mark.parametrize("max_grams", [10**6, 400])
def test_bounded_model_probabilities_sum_to_one_per_context(spark, max_grams):
    bounded_model = LanguageModel.train(
        table(spark, TRAINING_ROWS, LABELLED_TEXT_SCHEMA), ORDER, max_grams
    )
    assert 0 < bounded_model.counts.num_rows <= max_grams
    for context in (b"kak", b"zka", b"zzz", b"\xff\xff\xff"):
        ngrams = np.arange(256) << 8 * ORDER | int.from_bytes(context, "little")
        for tree in bounded_model.trees():
            assert np.exp2(-compute_code_lengths(tree, ngrams)).sum() == pytest.approx(
                1
            )


def test_model_at_exact_ngram_limit_is_not_pruned(spark, model):
    bounded_model = LanguageModel.train(
        table(spark, TRAINING_ROWS, LABELLED_TEXT_SCHEMA), ORDER, model.counts.num_rows
    )
    assert bounded_model.counts.num_rows == model.counts.num_rows


def test_pruning_preserves_code_length_of_retained_ngram(spark):
    pruned_model = LanguageModel.train(
        table(spark, [("aa", "abababababacad")], LABELLED_TEXT_SCHEMA), 1, 4
    )
    assert pruned_model.counts.num_rows == 4
    (bits,) = compute_code_lengths(
        pruned_model.trees()[0], np.array([int.from_bytes(b"ab", "little")])
    )
    assert bits == pytest.approx(-math.log2(5 / (7 + 3)))


def test_reloaded_model_filters_to_requested_languages(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    texts = {
        1: generate_sentence("aa", 30),
        2: generate_sentence("bb", 31),
        3: "42",
        4: None,
    }
    docs = corpora.with_conflicting_columns(documents(spark, texts))
    assert set(collect_multiset(filter_by_language(docs, loaded_model), "doc_id")) == {
        (1,),
        (2,),
    }
    filtered_df = filter_by_language(docs, loaded_model, ["bb"])
    assert collect_multiset(filtered_df) == {
        (2, texts[2], len(texts[2]), *CONFLICTING_COLUMNS): 1
    }


def test_filters_out_unknown_languages(spark, model):
    # Synthetic sentences with a script or spelling that is absent from the training data.
    texts = {
        1: "Это совсем другой язык",
        2: "Why sphinxes judge very dry verbs",
        3: "a",
    }
    texts |= {
        seed: generate_sentence("aa" if seed % 2 else "bb", seed)
        for seed in range(40, 60)
    }
    retained_rows = filter_by_language(documents(spark, texts), model).collect()
    assert {row.doc_id for row in retained_rows} == texts.keys() - {1, 2}


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = LanguageModel.train(table(spark, [], LABELLED_TEXT_SCHEMA))
    docs = documents(spark, {1: "word", 2: "42"})
    assert collect_multiset(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert collect_multiset(filter_by_language(docs, empty_model)) == {(1, "word"): 1}


def test_held_out_accuracy_on_sample_data(spark):
    folder = get_sample_folder("sf0.01")
    labels = dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, folder).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )

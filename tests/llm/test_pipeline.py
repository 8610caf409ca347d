import pytest
from pyspark.sql.types import DataType

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_words, replace_words, text
from tests.support import collect_multiset, write_parquet
from tests.test_lost_executors import losing_executors
from tillroll.llm.queries import read_table
from tillroll.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
ORIGINAL = generate_words(1, 300)
LEAK = generate_words(2, 15)
OWN = generate_words(3, 200)
TEXTS = {
    1: text(ORIGINAL),
    2: "1234 ... 5678",
    3: None,
    4: text(replace_words(ORIGINAL, [9], 0)),
    5: text(replace_words(ORIGINAL[:100], [40], 1), OWN),
    6: text(generate_words(4, 80), LEAK),
    7: text(generate_words(5, 60_000)),
    None: text(generate_words(6, 20)),
}


def write_data_folder(folder, rows):
    write_parquet(folder / "documents.parquet", rows, DataType.fromDDL(DOCUMENT_SCHEMA))
    benchmark_schema = DataType.fromDDL("item_id long, text string")
    write_parquet(folder / "benchmark.parquet", [(1, text(LEAK))], benchmark_schema)
    return str(folder)


@pytest.fixture
def folder(spark, tmp_path):
    rows = [
        (n, content, None if n == 7 else "xx", None) for n, content in TEXTS.items()
    ]
    return write_data_folder(tmp_path, [*rows, rows[0]])


def test_each_stage_produces_expected_output_under_executor_loss(spark, folder):
    docs_df = corpora.with_conflicting_columns(read_table(spark, folder, "documents"))
    input_dtypes, remaining_ids = docs_df.dtypes, []
    with losing_executors(spark, seconds_apart=4):
        for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
            docs_df = materialize(stage(spark, docs_df, folder))
            assert docs_df.dtypes == input_dtypes
            remaining_ids.append(
                {row.doc_id for row in docs_df.collect()} - {1, 5, 7, None}
            )
    assert remaining_ids == [{4, 6}, {6}, {6}, set()]
    expected = {1: TEXTS[1], 5: text(OWN), 7: TEXTS[7], None: TEXTS[None]}
    assert collect_multiset(docs_df.drop("lang", "source")) == {
        (doc_id, content, len(content), *CONFLICTING_COLUMNS): 1
        for doc_id, content in expected.items()
    }
    token_rows = corpus_pipeline.tokenize(spark, docs_df, folder).collect()
    assert {
        row.doc_id for row in token_rows if row.round_trip and row.n_tokens
    } == expected.keys()


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]

"""Convert raw documents to token IDs for training: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing
``documents`` and ``benchmark``. All stages except the last preserve the input columns, including
any extra ones. Empty input produces empty output, and long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.language_id import LanguageModel, filter_by_language
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.passage_dedup import remove_similar_passages
from tillroll.llm.queries import load_multilingual_vocabulary, read_table
from tillroll.session import start_session
from tillroll.sources.scratch import materialized, release_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop texts that no model compresses.

    Null texts, texts without letters and texts in an unseen script are dropped. An unseen language
    spelled like a known one may pass. A null ``lang`` only excludes a row from training.
    """
    return filter_by_language(docs, LanguageModel.train(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group (80% similarity on five-word shingles).

    For duplicate IDs, the text that sorts last is kept. Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words with an exact or near match in a lower-ID document.

    Updates ``n_chars`` and drops documents left empty. Rows with a null ID or text are kept.
    """
    return remove_similar_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and count; ``round_trip`` is true if they decode to its text.

    A null text produces no tokens.
    """
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), load_multilingual_vocabulary(), decode_again=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(PIPELINE_STAGES):
        previous_docs = docs
        docs = materialized(stage)(spark, docs, sf_dir)
        if stage_index:
            release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token table")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )

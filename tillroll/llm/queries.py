"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the Parquet tables ``documents``, ``benchmark`` and ``pages``. Queries
that can be expressed in SQL have a DuckDB equivalent in the constant ``<QUERY>_SQL``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.llm import bpe, warc
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.language_id import LanguageModel, identify_languages
from tillroll.llm.near_dedup import SimilarityConfig, near_duplicate_components
from tillroll.llm.passage_dedup import find_similar_passages
from tillroll.llm.spans import remove_spans_with_stats
from tillroll.llm.suffix_dedup import find_repeats
from tillroll.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillroll.sources.landed import get_table_uri
from tillroll.sources.scratch import create_scratch_location

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_uri(data_dir, table_name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the ``RANK_FILE`` vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT_SQL = _LOWER_SQL.format("coalesce(text, '')")
_WORDS_SQL = rf"regexp_extract_all({_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS_SQL = rf"regexp_extract_all({_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_BARE_WORDS_SQL} AS w FROM benchmark),
windows AS (
    SELECT item, least(len(w), 10) AS n,
        unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS words
    FROM items WHERE len(w) > 0),
docs AS (SELECT doc_id, {_BARE_WORDS_SQL} AS w FROM documents),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS word
    FROM runs JOIN windows USING (n, words))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def verbatim_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that appear verbatim in an earlier document."""
    documents = read_table(spark, data_dir, "documents")
    return remove_spans_with_stats(documents, find_repeats(documents))


def similar_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have a near-duplicate in an earlier document."""
    documents = read_table(spark, data_dir, "documents")
    return remove_spans_with_stats(documents, find_similar_passages(documents))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.train(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and return the archive index."""
    archive_dir = create_scratch_location(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_warc(spark, archive_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_components(documents, SimilarityConfig(threshold=0.85))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM docs WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 85 * (a.n + b.n - c.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token IDs and decoded bytes."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        texts, load_multilingual_vocabulary(), packed=True, decode_again=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
        {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

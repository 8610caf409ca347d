"""Small edge-case corpora and pure Python reference implementations of the operators.

All texts are synthetic test data.
"""

import random
import re

import duckdb
import pyarrow as pa

from tests.support import assert_same_rows, table

DOCUMENT_SCHEMA = "doc_id long, text string"
# Texts with few or no words, unusual separators, or a single very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "ONE",
    "a\u00a0b\x1cc\0d",
    "\U0001f381 É é",
    "x" * 300_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "spans",
    "found",
    "rest",
    "score",
    "count",
    "kept",
    "hub",
    "start",
    "row",
    "a.b`c",
]


def generate_words(seed, length, vocab_size=100_000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(vocab_size)}{'é' * rng.randrange(3)}" for _ in range(length)
    ]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def replace_words(words, positions, seed):
    """Return a copy of ``words`` with new words substituted at the given positions."""
    return [
        f"new{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def documents(spark, texts):
    """Create a DataFrame from an ID-to-text mapping or from ``(doc_id, text)`` rows."""
    return table(
        spark,
        list(texts.items() if isinstance(texts, dict) else texts),
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    """Add ``n_chars``, plus each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    column_exprs = [
        f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    ]
    return df.selectExpr("*", "bigint(length(text)) AS n_chars", *column_exprs)


def split_words(content, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (content or "").encode().lower().decode())


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def find_repeated_positions(texts, length):
    """Return each document's word positions in windows that also occur in a lower-ID document."""
    seen, repeated = set(), {}
    for doc_id in sorted(texts):
        windows = sliding_windows(split_words(texts[doc_id]), length)
        starts = [start for start, window in enumerate(windows) if window in seen]
        repeated[doc_id] = {
            start + offset for start in starts for offset in range(length)
        }
        seen.update(windows)
    return repeated


def get_covered_positions(spans, doc_ids):
    """Return the word positions covered by ``spans`` for each document."""
    positions = {doc_id: set() for doc_id in doc_ids}
    for span in spans:
        positions[span.doc_id].update(range(span.start, span.end))
    return positions


def assert_matches_sql(result, sql, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_same_rows(result.toArrow(), pa.table(connection.sql(sql)))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

"""Helpers for joining results back to documents while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.operators.lookup import lookup
from tillroll.operators.membership import build_membership_filter
from tillroll.operators.rows import row_struct
from tillroll.sources.scratch import materialize


def sparse_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a prefiltered inner ``lookup`` against a materialized table that few rows match."""
    return lookup(
        df.filter(build_membership_filter(lookup_df, key)), lookup_df, [key], "inner"
    )


def join_by_doc_id(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two tables that grow with the corpus and have few rows per ``doc_id``.

    Forces a sort-merge join, so both sides are always shuffled. Spark would choose a broadcast
    based on compressed file size, which is a poor estimate of the memory that ids and arrays use.
    """
    return left_df.join(right_df.hint("merge"), "doc_id", how)


def with_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each document's ``text`` to a materialized table that has few rows per ``doc_id``."""
    return join_by_doc_id(
        df, documents.select("doc_id", "text").filter(build_membership_filter(df))
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. Rows with a null id are all kept."""
    counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = counts.filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return documents
    maybe_duplicate = build_membership_filter(materialize(duplicate_ids))
    row = row_struct(documents)
    max_row = F.max_by(row, F.struct("text", row.cast("string"))).alias("row")
    deduplicated = (
        documents.filter(maybe_duplicate).groupBy("doc_id").agg(max_row).select("row.*")
    )
    return documents.filter(~maybe_duplicate).union(deduplicated)


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select ``(doc_id long, text)``, deduplicated by id."""
    return deduplicate_by_doc_id(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    )


def pack_columns(df: DataFrame, *top_level_cols: str) -> DataFrame:
    """Pack all columns except ``top_level_cols`` into a ``rest`` struct to avoid name clashes."""
    packed_cols = [
        named(name).alias(f"column_{idx}")
        for idx, name in enumerate(df.columns)
        if name not in top_level_cols
    ]
    return df.select(
        *top_level_cols, F.struct(*packed_cols or [F.lit(True)]).alias("rest")
    )


def unpack_columns(original_df: DataFrame, *top_level_cols: str) -> dict[str, Column]:
    """Return expressions that restore the columns of ``original_df``, in order.

    The expressions apply to the output of ``pack_columns(original_df, *top_level_cols)``.
    """
    return {
        name: F.col(name if name in top_level_cols else f"rest.column_{idx}").alias(
            name
        )
        for idx, name in enumerate(original_df.columns)
    }

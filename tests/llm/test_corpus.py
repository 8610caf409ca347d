from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import collect_multiset, table
from tillroll.llm.corpus import build_membership_filter, deduplicate_by_doc_id
from tillroll.llm.spans import remove_spans_with_stats, remove_spans

SPAN_SCHEMA = "doc_id long, start int, end int"


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-50_000, 50_000).toDF("doc_id")
    is_member = F.col("doc_id") % 20 == 0
    match_counts = dict(
        ids_df.filter(build_membership_filter(ids_df.filter(is_member)))
        .groupBy(is_member)
        .count()
        .collect()
    )
    assert match_counts[True] == 5_000 and match_counts[False] < 4_000


def test_deduplication_keeps_max_text_per_doc_id(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
        *[(None, "d")] * 2,
    ]
    deduplicated_df = deduplicate_by_doc_id(
        documents(spark, rows).withColumn("tags", F.expr("map('k', 1)"))
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (1, "b"): 1,
        (2, None): 1,
        (3, "c"): 1,
        (None, "d"): 2,
    }


def test_overlapping_and_adjacent_spans_are_merged_and_removed(spark):
    docs = documents(spark, {1: "a b c d e f g", 2: "a b", 3: None})
    spans = table(
        spark, [(1, 1, 3), (1, 2, 3), (1, 3, 4), (1, 6, 7), (2, 0, 2)], SPAN_SCHEMA
    )
    assert sorted(map(tuple, remove_spans_with_stats(docs, spans).collect())) == [
        (1, "a e f ", 4, [(1, 4), (6, 7)]),
        (2, "", 2, [(0, 2)]),
        (3, None, 0, []),
    ]
    assert set(
        collect_multiset(remove_spans(with_conflicting_columns(docs), spans))
    ) == {
        (1, "a e f ", 6, *CONFLICTING_COLUMNS),
        (3, None, None, *CONFLICTING_COLUMNS),
    }

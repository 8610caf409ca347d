"""Tests for skew-handling operators, run across many tasks and checked against plain Python."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_edge_case_folder
from tests.support import assert_matches_sql, collect_multiset, line, table
from tillroll.operators import baskets as basket_operators
from tillroll.operators import lookup as lookups
from tillroll.operators.baskets import find_frequent_itemsets, compute_pair_affinity
from tillroll.operators.components import find_component_roots
from tillroll.operators.lookup import Dimension, fits_broadcast, lookup, lookup_all
from tillroll.operators.quantiles import summarise_distribution, lower_median
from tillroll.operators.rows import expand_copies
from tillroll.operators.running import running_max, running_sums
from tillroll.queries import all_queries, get_query_sql


def max_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    sizes = {"hot": 700, None: 60, "pair": 2, "lone": 1}
    return {
        key: [rng.randint(-40, 300) for _ in range(size)] for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def values(cluster, groups):
    rows = [
        (key, position, value)
        for key in groups
        for position, value in enumerate(groups[key])
    ]
    return table(cluster, rows, "key string, at int, value int")


def test_running_sums(values, groups):
    result_df = running_sums(values, ["key"], ["at"], ["value"])
    assert set(
        collect_multiset(result_df, "key", "at", "value_so_far", "value_total")
    ) == {
        (key, position, cum_sum, sum(groups[key]))
        for key in groups
        for position, cum_sum in enumerate(accumulate(groups[key]))
    }
    assert max_partition_share(result_df) < 0.6


def test_running_max(values, groups):
    result_df = running_max(values, ["key"], ["at"], "value")
    assert set(collect_multiset(result_df, "key", "at", "value_so_far")) == {
        (key, position, cum_max)
        for key in groups
        for position, cum_max in enumerate(accumulate(groups[key], max))
    }


def test_exact_quantiles(values, groups):
    medians = dict(lower_median(values, ["key"], "value", "median").collect())
    assert medians == {key: statistics.median_low(groups[key]) for key in groups}
    for key, *stats in summarise_distribution(
        values, ["key"], "value", {"a": 0.25, "b": 0.99}
    ).collect():
        group = groups[key]
        assert stats == pytest.approx(
            [len(group), np.mean(group), *np.quantile(group, [0.25, 0.99])]
        )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(cluster, values, how):
    dim_df = table(
        cluster, [("hot", 1), ("lone", 2), (None, 3), ("x", 4)], "key string, n int"
    )
    assert collect_multiset(lookup(values, dim_df, ["key"], how)) == collect_multiset(
        values.join(dim_df, "key", how)
    )


def test_lookup_distributes_hot_key_with_mismatched_join_key_types(cluster):
    facts_df = cluster.range(4000).select(
        "id", F.greatest(F.col("id") - 3000, F.lit(0)).alias("key")
    )
    dim_df = cluster.range(1000).select(F.col("id").cast("double").alias("key"))
    joined_df = lookup(facts_df, dim_df, ["key"], "inner")
    assert joined_df.count() == 4000 and max_partition_share(joined_df) < 0.5


def test_lookup_distributes_hot_key_with_duplicate_rows(cluster):
    duplicates_df = cluster.range(4000, numPartitions=40).select(
        F.floor(F.col("id") / 3999).alias("key")
    )
    joined_df = lookup(duplicates_df, cluster.range(2).toDF("key"), ["key"], "semi")
    assert joined_df.count() == 4000 and max_partition_share(joined_df) < 0.5


def test_lookup_all_detects_hot_keys_in_one_scan_without_join(cluster, monkeypatch):
    query_plans = []
    heavy_values = lookups.heavy_values

    def spy_heavy_values(df, *args):
        query_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return heavy_values(df, *args)

    monkeypatch.setattr(lookups, "heavy_values", spy_heavy_values)
    facts_df = cluster.range(4000).selectExpr(
        "least(id, 999) AS a", "greatest(id - 3000, 0) AS b"
    )
    dimension = Dimension.measure(cluster.range(1000), ["id"])
    joined_df = lookup_all(
        facts_df, [dimension.renamed(id="a"), dimension.renamed(id="b")], "inner"
    )
    assert len(query_plans) == 1 and "Join" not in query_plans[0]
    assert joined_df.count() == 4000 and max_partition_share(joined_df) < 0.5


def test_lookup_uses_shuffled_hash_join_when_dimension_fits_task_memory(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    facts_df = session.range(4000).selectExpr("id % 2000 AS key")
    joined_df = lookup(
        facts_df, session.range(1000).selectExpr("id AS key", "id AS found"), ["key"]
    )
    joined_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert collect_multiset(joined_df) == {
        (key, key if key < 1000 else None): 2 for key in range(2000)
    }


def test_broadcast_check_uses_uncompressed_string_size(spark):
    notes_df = spark.range(3000).withColumn("note", F.repeat(F.lit("x"), 4000))
    assert fits_broadcast(notes_df.select("id")) and not fits_broadcast(notes_df)


def test_expand_copies_distributes_large_counts_across_partitions(cluster):
    counts_df = table(
        cluster, [("a", 1001), ("b", 1), ("c", 0)], "key string, copies bigint"
    )
    expanded_df = expand_copies(counts_df, batch=10)
    assert collect_multiset(expanded_df) == Counter(
        [("a", n) for n in range(1, 1002)] + [("b", 1)]
    )
    assert max_partition_share(expanded_df) < 0.3


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((299, n) for n in range(200, 299)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    roots_df = find_component_roots(table(spark, edges, "a int, b int"), "a", "b")
    members = {100: range(101, 160), 200: range(201, 300), 1: [2, 3]}
    assert collect_multiset(roots_df) == {
        (node, root): 1 for root in members for node in members[root]
    }


def make_basket_lines(spark, baskets):
    rows = [
        line(invoice=str(n), stock_code=code)
        for n, basket in enumerate(baskets)
        for code in basket
    ]
    return table(spark, rows + rows[:20])


def test_pair_counts_stay_exact_with_bulk_orders(spark):
    rng = random.Random(4)
    codes = [f"P{n}" for n in range(40)]
    sizes = [40, 38, 30, 25, 20, 20, 15, 12, 9, 9] + [
        rng.randint(1, 6) for _ in range(60)
    ]
    baskets = [sorted(rng.sample(codes, size)) for size in sizes]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    pairs_df = compute_pair_affinity(
        make_basket_lines(spark, baskets), min_orders=5, chunk_size=6
    )
    actual = collect_multiset(pairs_df, "code_a", "code_b", "pair_orders")
    assert actual == {
        (*pair, count): 1 for pair, count in expected.items() if count >= 5
    }


def test_infrequent_bulk_order_pairs_are_not_materialized(spark, monkeypatch):
    row_counts = []
    materialize = basket_operators.materialize

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(basket_operators, "materialize", spy_materialize)
    basket_matrix = np.random.default_rng(1).random((80, 1500)) < 0.07
    baskets = [
        [f"P{code:04d}" for code in np.flatnonzero(basket)] for basket in basket_matrix
    ]
    pair_counts = np.triu(basket_matrix.T.astype(float) @ basket_matrix, 1)
    pairs_df = compute_pair_affinity(
        make_basket_lines(spark, baskets), min_orders=5, chunk_size=50
    )
    assert collect_multiset(pairs_df, "code_a", "code_b", "pair_orders") == {
        (f"P{a:04d}", f"P{b:04d}", pair_counts[a, b]): 1
        for a, b in np.argwhere(pair_counts >= 5)
    }
    assert max(row_counts) == basket_matrix.sum()


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(6)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 6))) for _ in range(92)]
    baskets += [list("abcde")] * 8
    expected = Counter(
        subset
        for b in baskets
        for size in range(1, len(b) + 1)
        for subset in combinations(b, size)
    )
    itemsets = find_frequent_itemsets(
        make_basket_lines(spark, baskets), min_share=0.07, min_orders=2
    ).collect()
    actual = sorted((tuple(row.stock_codes), row.order_count) for row in itemsets)
    assert actual == sorted(item for item in expected.items() if item[1] >= 7)


@pytest.mark.parametrize(
    "name",
    [
        "return_sale_matching",
        "rfm_quintile_scores",
        "product_abc_classes",
        "segment_monthly_kpis",
    ],
)
def test_queries_match_sql_without_broadcast_or_partition_coalescing(
    cluster, tmp_path, name
):
    query = all_queries()[name]
    folder = write_edge_case_folder(tmp_path, seed=1)
    assert_matches_sql(query(cluster, folder), get_query_sql(query), folder)

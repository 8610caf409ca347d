"""Tests that product pair counts are exact and the number of pairs per task stays bounded."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, line, table
from tillroll.operators import baskets as basket_operators
from tillroll.operators.baskets import compute_pair_affinity


@pytest.mark.parametrize("chunk_size", [512, 60])
def test_task_count_scales_with_pair_count(spark, monkeypatch, chunk_size):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    pairs_per_task = []
    materialize = basket_operators.materialize

    def spy_materialize(df):
        if {"pair_orders", "seen"} & set(df.columns) and not pairs_per_task:
            partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
            pairs_per_task.extend(size for _, size in partition_sizes)
        return materialize(df)

    monkeypatch.setattr(basket_operators, "materialize", spy_materialize)
    sales_df = session.range(5000).selectExpr(
        "string(id DIV 100) invoice", "string(id) stock_code"
    )
    pairs_df = compute_pair_affinity(sales_df, min_orders=1, chunk_size=chunk_size)
    assert pairs_df.count() == sum(pairs_per_task) == 50 * 4950
    assert max(pairs_per_task) < 100_000


@pytest.mark.parametrize("chunk_size", [512, 8])
def test_pair_affinity_is_exact_for_best_sellers_and_other_products(
    cluster, monkeypatch, chunk_size
):
    monkeypatch.setattr(basket_operators, "_BEST_SELLERS", 3)
    monkeypatch.setattr(basket_operators, "tasks_for", lambda _: 7)
    rng = random.Random(7)
    codes = ["", *(f"P{n}" for n in range(20))]
    invoices = [None, "", *map(str, range(60))]
    baskets = {
        i: sorted(["BAG", "POST", *rng.sample(codes, rng.randint(0, 6))])
        for i in invoices
    }
    baskets |= {
        f"bulk {size}": sorted(rng.sample(codes, size)) for size in range(12, 20)
    }
    rows = [
        line(invoice=i, stock_code=code)
        for i in baskets
        for code in [*baskets[i], None]
    ]
    pairs_df = compute_pair_affinity(
        table(cluster, rows + rows[:30]), chunk_size=chunk_size
    )

    order_counts = Counter(code for basket in baskets.values() for code in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(basket, 2)
    )
    assert collect_multiset(pairs_df, "code_a", "code_b", "pair_orders", "lift") == {
        (a, b, count, count / order_counts[a] * len(baskets) / order_counts[b]): 1
        for (a, b), count in pair_counts.items()
        if count >= 5
    }


@pytest.mark.parametrize("size", [0, 20])
def test_returns_no_pairs_for_empty_input_or_infrequent_products(spark, size):
    sales_df = table(spark, [line(stock_code=f"P{n}") for n in range(size)])
    assert compute_pair_affinity(sales_df, chunk_size=8).count() == 0

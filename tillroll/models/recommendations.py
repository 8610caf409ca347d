"""Recommend products that a customer has not bought but similar customers have.

Customers are clustered by purchase history, and the full catalog is ranked per cluster. A
customer's top unpurchased products are always within the first ``products + size`` ranks, so the
cost scales with purchases rather than customers times products, and no candidate is missed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of
from tillroll.operators.cleaning import filter_product_lines, filter_dated_lines
from tillroll.operators.lookup import lookup
from tillroll.operators.rows import expand_copies, top_n_per_group
from tillroll.operators.running import number_rows
from tillroll.sources.scratch import materialize, release_materialized

HORIZON_DAYS = 90
PREFERENCE_CLUSTERS = 16
ITERATIONS = 5
# Smooth each cluster's scores with this many average customers to keep small clusters stable.
PRIOR_CUSTOMERS = 100
# Weights are fixed-point integers (millionths), so sums don't depend on aggregation order.
_UNIT = 1_000_000
_PURCHASE_KEYS = ["customer_id", "stock_code"]


def aggregate_product_purchases(sales: DataFrame) -> DataFrame:
    """Return the first and last purchase date per customer and product."""
    grouped = filter_product_lines(filter_dated_lines(sales)).groupBy(*_PURCHASE_KEYS)
    return grouped.agg(
        F.min(day_of()).alias("first_day"), F.max(day_of()).alias("last_day")
    )


def _cluster_by_preference(purchases: DataFrame, k: int, iterations: int) -> DataFrame:
    """Return each customer's spherical k-means cluster (``taste``) and number of ``products``.

    Each product is one dimension. The centres are held in a DataFrame with one row per product, so
    neither the catalog nor a customer's purchases have to fit in a single process's memory.
    """
    counts = materialize(
        purchases.groupBy("customer_id").agg(F.count("*").alias("products"))
    )
    # Initialise the centres from a hash-based sample of customers, weighted by product count.
    uniform = (F.pmod(F.xxhash64("customer_id"), F.lit(_UNIT)) + 1) / (_UNIT + 1)
    seed_rows = counts.orderBy(-F.log(uniform) / F.col("products"), "customer_id").take(
        k
    )
    if not seed_rows:
        return counts.withColumn("taste", F.lit(0))
    position = F.array_position(
        F.lit([row.customer_id for row in seed_rows]), F.col("customer_id")
    )
    assignments = counts.withColumn("taste", position - 1).filter(position > 0)
    previous = counts

    weight = F.ceil(_UNIT / F.sqrt("products"))
    names = [f"taste_{cluster}" for cluster in range(k)]
    sums = [F.sum(F.when(F.col("taste") == n, weight).otherwise(0)) for n in range(k)]
    for _ in range(iterations):
        members = lookup(purchases, assignments, ["customer_id"], "inner")
        centres = materialize(
            members.groupBy("stock_code").agg(*sums).toDF("stock_code", *names)
        )
        norms = centres.agg(*(F.sqrt(F.sum(F.pow(name, 2))) for name in names)).first()
        scales = [_UNIT / (norm or 1) for norm in norms]
        cosines = [
            F.sum(F.ceil(F.col(name) * scale)) for name, scale in zip(names, scales)
        ]
        scored = lookup(purchases, centres, ["stock_code"]).groupBy("customer_id")
        scored = scored.agg(
            F.count("*").alias("products"), F.array(*cosines).alias("cosines")
        )
        nearest = F.coalesce(
            F.array_position("cosines", F.array_max("cosines")) - 1, F.lit(0)
        )
        assignments = materialize(
            scored.select("customer_id", "products", nearest.alias("taste"))
        )
        release_materialized(previous, centres)
        previous = assignments
    return assignments


def _rank_products_by_cluster(
    purchases: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Rank every product within each cluster by smoothed buyer count, as ``place``."""
    joined = lookup(
        purchases, assignments.select("customer_id", "taste"), ["customer_id"], "inner"
    )
    prior_count = F.count("*") * (PRIOR_CUSTOMERS / max(assignments.count(), 1))
    scores = [
        F.count_if(F.col("taste") == cluster) + prior_count for cluster in range(k)
    ]
    scored = (
        joined.groupBy("stock_code")
        .agg(F.array(*scores).alias("votes"))
        .select("stock_code", F.posexplode("votes").alias("taste", "votes"))
    )
    return number_rows(
        scored, ["taste"], [F.desc("votes"), "stock_code"], "place"
    ).drop("votes")


def recommend(
    purchases: DataFrame,
    size: int = 10,
    taste_groups: int = PREFERENCE_CLUSTERS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Recommend ``size`` ranked products per customer.

    ``purchases`` holds materialized ``(customer_id, stock_code)`` pairs. More clusters
    (``taste_groups``) give more personalised results, and more ``iterations`` improve cluster
    quality. The cost is linear in both.
    """
    if min(taste_groups, iterations) < 1:
        raise ValueError("taste_groups and iterations must be at least 1")
    assignments = _cluster_by_preference(purchases, taste_groups, iterations)
    rankings = materialize(
        _rank_products_by_cluster(purchases, assignments, taste_groups)
    )
    max_ranks = assignments.select(
        "customer_id", "taste", (F.col("products") + size).alias("place")
    )
    candidates = lookup(
        expand_copies(max_ranks, "place"), rankings, ["taste", "place"], "inner"
    )
    top_n = top_n_per_group(
        candidates.join(purchases, _PURCHASE_KEYS, "anti"),
        ["customer_id"],
        ["place"],
        size,
    )
    return top_n.select("customer_id", "rank", "stock_code")


def backtest_recommendations(
    purchases: DataFrame, cutoff: date, size: int = 10
) -> DataFrame:
    """Recommend from purchases up to ``cutoff`` and flag the products that were bought later.

    ``purchases`` is the output of ``aggregate_product_purchases``.
    """
    is_train = F.col("first_day") <= cutoff
    recommendations = recommend(
        purchases.filter(is_train).select(*_PURCHASE_KEYS), size
    )
    holdout = purchases.filter(~is_train).select(
        *_PURCHASE_KEYS, F.lit(True).alias("bought_later")
    )
    labelled = recommendations.join(holdout, _PURCHASE_KEYS, "left").fillna(
        {"bought_later": False}
    )
    return labelled.select(*recommendations.columns, "bought_later")

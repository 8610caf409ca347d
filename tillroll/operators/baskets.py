"""Market basket analysis. A basket is the set of stock codes on one invoice."""

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import filter_product_lines
from tillroll.operators.lookup import Dimension, lookup, lookup_all
from tillroll.operators.rows import distinct_rows, tasks_for, top_n_per_group
from tillroll.sources.scratch import materialize, release_materialized

# Baskets with more products than this are bulk orders and are split into chunks of about this size.
CHUNK_SIZE = 512
_SIDES = ("one", "other")
# Number of 64-bit words in the bitmap signature of a product's orders of one kind (bulk or small).
_SIGNATURE_WORDS = 4
_PAIRS_FORMED_PER_TASK = 2_000_000
# This many products yield about 500,000 distinct pairs, which fit in a single task's memory.
_BEST_SELLERS = 1000


def _basket_items(sales: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return materialized distinct ``(invoice, stock_code)`` rows and basket counts by size."""
    items = materialize(
        distinct_rows(filter_product_lines(sales).select("invoice", "stock_code"))
    )
    return items, _count_baskets_by_size(items)


def _basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("invoice").agg(F.count("*").alias("size"))


def _count_baskets_by_size(items: DataFrame) -> dict[int, int]:
    """Return the number of baskets of each size."""
    return dict(_basket_sizes(items).groupBy("size").count().collect())


def _count_pairing_rows(
    baskets_by_size: Mapping[int, int], max_products: float = math.inf
) -> int:
    """Count items plus pairs across baskets, capping each basket at ``max_products``."""
    sizes = baskets_by_size.items()
    return sum(
        count * math.comb(min(size, max_products) + 1, 2) for size, count in sizes
    )


def _find_frequent_products(items: DataFrame, min_orders: int) -> DataFrame:
    """Materialize products in at least ``min_orders`` baskets, with IDs by descending ``orders``."""
    counts = items.groupBy("stock_code").agg(F.count("*").alias("orders"))
    frequent = counts.filter(F.col("orders") >= min_orders).orderBy(
        F.desc("orders"), "stock_code"
    )
    return materialize(frequent.withColumn("product", F.monotonically_increasing_id()))


def compute_pair_affinity(
    sales: DataFrame, min_orders: int = 5, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute confidence and lift for product pairs that share at least ``min_orders`` baskets.

    Counts are exact and include every basket. Infrequent products are filtered out first, and large
    baskets are paired chunk by chunk in separate tasks. ``_count_pairs_with_bulk`` prunes their
    infrequent pairs before they are shuffled or materialized. Parallelism scales with pair count.
    """
    all_items, baskets_by_size = _basket_items(sales)
    num_baskets = sum(baskets_by_size.values())
    rows = _count_pairing_rows(baskets_by_size, chunk_size)
    products = _find_frequent_products(all_items, min_orders)
    best_sellers = products.orderBy("product").limit(_BEST_SELLERS)
    max_best_seller_id = best_sellers.agg(F.max("product")).first()[0] or 0
    # Pairs of integer IDs are much cheaper to aggregate than pairs of stock code strings.
    product_ids = products.select("stock_code", "product")
    items = lookup(all_items, product_ids, ["stock_code"], "inner").select(
        "invoice", "product"
    )
    bulk_orders = None
    if max(baskets_by_size, default=0) > chunk_size:
        bulk_orders = materialize(
            _basket_sizes(items).filter(F.col("size") > chunk_size)
        )
    if bulk_orders is None or bulk_orders.isEmpty():
        members = items.withColumns({"chunks": F.lit(1), "member": F.col("product")})
        counts = _aggregate_pairs(
            _basket_pairs(members, rows), rows, max_best_seller_id, F.count("*")
        )
    else:
        counts = _count_pairs_with_bulk(
            items, bulk_orders, min_orders, chunk_size, rows, max_best_seller_id
        )

    frequent = counts.toDF(*_SIDES, "pair_orders").filter(
        F.col("pair_orders") >= min_orders
    )
    details = products.select(
        "product", F.struct("stock_code", "orders").alias("details")
    )
    pairs = _join_product_column(materialize(frequent), details, "details")
    a = F.least("one_details", "other_details")
    b = F.greatest("one_details", "other_details")
    a_to_b = F.col("pair_orders") / a["orders"]
    b_to_a = F.col("pair_orders") / b["orders"]
    return pairs.select(
        a["stock_code"].alias("code_a"),
        b["stock_code"].alias("code_b"),
        "pair_orders",
        a["orders"].alias("orders_a"),
        b["orders"].alias("orders_b"),
        a_to_b.alias("confidence_a_to_b"),
        b_to_a.alias("confidence_b_to_a"),
        (a_to_b * num_baskets / b["orders"]).alias("lift"),
    )


def _join_product_column(
    pairs: DataFrame, products: DataFrame, column: str
) -> DataFrame:
    """Join a product ``column`` to materialized pairs as ``one_<column>`` and ``other_<column>``."""
    dimension = Dimension.measure(products.select("product", column), ["product"])
    aliases = [
        dimension.renamed(product=side, **{column: f"{side}_{column}"})
        for side in _SIDES
    ]
    return lookup_all(pairs, aliases)


def _basket_pairs(items: DataFrame, rows: int) -> DataFrame:
    """Generate all ``member`` pairs per basket. Filter or aggregate the result immediately.

    ``rows`` is the estimate from ``_count_pairing_rows`` and determines the partition count. A task
    processes at most two of a basket's ``chunks`` at a time.
    """
    own_chunk = F.col("own")
    paired_chunk = F.col("facing")
    member = F.col("member")
    replicated = items.select(
        "invoice",
        "chunks",
        member,
        F.pmod(F.xxhash64("product"), F.col("chunks")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("facing"),
    ).withColumns(
        {
            "low": F.least(own_chunk, paired_chunk),
            "high": F.greatest(own_chunk, paired_chunk),
        }
    )
    num_partitions = max(math.ceil(rows / _PAIRS_FORMED_PER_TASK), 2)
    repartitioned = replicated.repartition(num_partitions, "invoice", "low", "high")
    chunk_pairs = repartitioned.groupBy("invoice", "chunks", "low", "high").agg(
        F.collect_list(F.when(own_chunk <= paired_chunk, member)).alias("in_low"),
        F.collect_list(F.when(own_chunk > paired_chunk, member)).alias("in_high"),
    )
    later_in_chunk = F.slice("in_low", F.col("pos") + 2, F.size("in_low"))
    right_items = F.when(F.col("low") == F.col("high"), later_in_chunk).otherwise(
        F.col("in_high")
    )
    exploded = chunk_pairs.select("*", F.posexplode("in_low").alias("pos", "one"))
    return exploded.select("chunks", "one", F.explode(right_items).alias("other"))


def _aggregate_pairs(
    occurrences: DataFrame, rows: int, max_best_seller_id: int, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over the co-occurrences of each product ID pair, lower ID first.

    Most pairs are rare, so map-side aggregation would buffer and then spill nearly every pair a
    task generates. They are repartitioned first, with the partition count derived from ``rows``.
    Pairs of two best sellers (IDs up to ``max_best_seller_id``) have few distinct keys and could
    cause skew, so they are aggregated map-side.
    """
    pairs = occurrences.withColumns(
        {"one": F.least(*_SIDES), "other": F.greatest(*_SIDES)}
    )
    is_popular = F.col("other") <= max_best_seller_id
    num_partitions = tasks_for(rows)
    # A product's pairs compress well in the same partition. Every best seller outsells that
    # product, so it only needs salting when there are more partitions than best sellers.
    salt = F.col("one") % math.ceil(num_partitions / _BEST_SELLERS)
    salted = (
        pairs.filter(~is_popular)
        .withColumn("part", salt)
        .repartition(num_partitions, "other", "part")
    )
    rare_pairs = salted.groupBy(*_SIDES, "part").agg(*aggregates).drop("part")
    return rare_pairs.union(pairs.filter(is_popular).groupBy(*_SIDES).agg(*aggregates))


def _order_signatures(sized_items: DataFrame) -> DataFrame:
    """Compute counts and hashed bitmap signatures of each product's ``bulk`` and ``small`` orders."""
    bit = F.pmod(F.xxhash64("invoice"), F.lit(64 * _SIGNATURE_WORDS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    fields = []
    for kind, is_of_kind in {
        "bulk": F.isnotnull("size"),
        "small": F.isnull("size"),
    }.items():
        fields.append(F.count_if(is_of_kind).alias(kind))
        for word in range(_SIGNATURE_WORDS):
            word_mask = F.when(
                is_of_kind & (F.shiftright(bit, 6) == word), mask
            ).otherwise(0)
            fields.append(F.bit_or(word_mask).alias(f"{kind}_{word}"))
    return sized_items.groupBy("product").agg(
        F.struct("product", *fields).alias("member")
    )


def _shared_orders_upper_bound(kind: str) -> Column:
    """Bound a pair's shared orders: each bit set in only one signature implies an unshared order."""

    def compute_bound(side: str, other: str) -> Column:
        words = (f"{kind}_{word}" for word in range(_SIGNATURE_WORDS))
        unshared = " + ".join(
            f"bit_count({side}.{word} & ~{other}.{word})" for word in words
        )
        return F.col(f"{side}.{kind}") - F.expr(unshared)

    return F.least(compute_bound(*_SIDES), compute_bound(*reversed(_SIDES)))


def _count_pairs_with_bulk(
    items: DataFrame,
    bulk_orders: DataFrame,
    min_orders: int,
    chunk_size: int,
    small_rows: int,
    max_best_seller_id: int,
) -> DataFrame:
    """Return exact counts for a superset of the pairs that reach ``min_orders``.

    Prefix filtering skips each product's ``min_orders - 1`` largest bulk orders, so an invoice
    listing the whole catalog generates no pairs. A frequent pair still co-occurs in its smallest
    shared basket. Pairs ruled out by their signatures are pruned before the shuffle, and the
    skipped orders are looked up only for the remaining candidates.
    """
    sized_items = materialize(lookup(items, bulk_orders, ["invoice"]))
    bulk_items = sized_items.filter(F.col("size").isNotNull())
    largest = top_n_per_group(
        bulk_items, ["product"], [F.desc("size"), "invoice"], min_orders - 1
    )
    skipped_orders = largest.groupBy("product").agg(
        F.collect_list("invoice").alias("sat_out")
    )
    products = materialize(
        _order_signatures(sized_items).join(skipped_orders, "product", "left")
    )
    prefix_items = lookup(sized_items, products, ["product"]).filter(
        ~F.array_contains("sat_out", F.col("invoice")).eqNullSafe(True)
    )
    num_chunks = F.coalesce(F.ceil(F.col("size") / chunk_size), F.lit(1))
    rows = small_rows + _count_pairing_rows(
        _count_baskets_by_size(prefix_items.dropna(subset="size"))
    )
    product_ids = [F.col(f"{side}.product").alias(side) for side in _SIDES]
    occurrences = (
        _basket_pairs(prefix_items.withColumn("chunks", num_chunks), rows)
        .filter(
            _shared_orders_upper_bound("bulk") + _shared_orders_upper_bound("small")
            >= min_orders
        )
        .select(
            *product_ids,
            "chunks",
            _shared_orders_upper_bound("bulk").alias("most_bulk"),
        )
    )
    max_uncounted = F.max("most_bulk") - F.count_if(F.col("chunks") > 1)
    candidates = materialize(
        _aggregate_pairs(
            occurrences,
            rows,
            max_best_seller_id,
            F.count("*"),
            F.least(max_uncounted, F.lit(min_orders - 1)),
        )
        .toDF(*_SIDES, "seen", "unseen")
        .filter(F.col("seen") + F.col("unseen") >= min_orders)
    )

    unverified = _join_product_column(
        candidates.filter(F.col("unseen") > 0), products, "sat_out"
    )
    skipped = F.array_distinct(
        F.flatten(F.array_compact(F.array("one_sat_out", "other_sat_out")))
    )
    probes = materialize(
        unverified.select(*_SIDES, F.explode(skipped).alias("invoice"))
    )
    bulk_dim = Dimension.measure(
        bulk_items.select("invoice", "product"), ["invoice", "product"]
    )
    matches = lookup_all(
        probes, [bulk_dim.renamed(product=side) for side in _SIDES], "semi"
    )
    counts = candidates.drop("unseen").union(matches.select(*_SIDES, F.lit(1)))
    return counts.groupBy(*_SIDES).sum("seen")


def find_frequent_itemsets(
    sales: DataFrame, min_share: float = 0.005, min_orders: int = 10
) -> DataFrame:
    """Find itemsets of any size with at least ``min_share`` support and ``min_orders`` baskets.

    Itemsets grow by one product per pass, using only products known to be frequent with all but
    the itemset's last member. Support is counted with a regular aggregation, whereas MLlib's
    FP-growth would load every basket containing a best seller into a single task's memory.
    """
    items, baskets_by_size = _basket_items(sales)
    num_baskets = sum(baskets_by_size.values())
    min_count = max(min_orders, math.ceil(Fraction(str(min_share)) * num_baskets))
    products = _find_frequent_products(items, min_count)
    # Sort by ascending frequency so that the prefixes being extended occur in few baskets.
    sorted_codes = F.sort_array(F.collect_list(F.struct("orders", "stock_code")))[
        "stock_code"
    ]
    frontier = (
        lookup(items, products, ["stock_code"], "inner")
        .groupBy("invoice")
        .agg(sorted_codes.alias("options"))
        .select(F.array().cast("array<string>").alias("members"), "options")
    )
    results = [products.select(F.array("stock_code").alias("members"), "orders")]
    frontier = materialize(frontier.filter(F.size("options") > 1))
    while True:
        extended = _extend_itemsets(frontier)
        extensions = materialize(
            extended.select("members", F.explode("options").alias("stock_code"))
            .groupBy("members", "stock_code")
            .agg(F.count("*").alias("orders"))
            .filter(F.col("orders") >= min_count)
        )
        if extensions.isEmpty():
            release_materialized(items, frontier, extensions)
            break
        itemset = F.array_append("members", F.col("stock_code")).alias("members")
        results.append(extensions.select(itemset, "orders"))
        frequent = extensions.groupBy("members").agg(
            F.collect_list("stock_code").alias("frequent")
        )
        pruned = lookup(extended, frequent, ["members"], "inner").select(
            "members", F.array_intersect("options", "frequent").alias("options")
        )
        previous = frontier
        frontier = materialize(pruned.filter(F.size("options") > 1))
        release_materialized(previous)
    return reduce(DataFrame.unionByName, results).select(
        F.sort_array("members").alias("stock_codes"),
        F.size("members").alias("set_size"),
        F.col("orders").alias("order_count"),
        F.try_divide("orders", F.lit(num_baskets)).alias("support"),
    )


def _extend_itemsets(frontier: DataFrame) -> DataFrame:
    """Extend each itemset by each candidate but the last, keeping later ones as its ``options``."""
    all_but_last = F.slice("options", 1, F.size("options") - 1)
    return frontier.select(
        "*", F.posexplode(all_but_last).alias("pos", "added")
    ).select(
        F.array_append("members", F.col("added")).alias("members"),
        F.slice("options", F.col("pos") + 2, F.size("options")).alias("options"),
    )

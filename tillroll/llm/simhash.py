"""SimHash fingerprinting and near-duplicate search using only native Spark expressions.

A document's terms are its lowercased word n-grams, weighted by frequency. Each of the 64
fingerprint bits is set by a majority vote over that bit of the term hashes (Charikar, 2002).
Fingerprints within a Hamming radius match exactly on some of their blocks, so one table per
combination of blocks finds all such pairs (Manku, Jain and Das Sarma, 2007).

Null or blank text has fingerprint 0. Rows with the same ``doc_id`` and ``text`` count as one
document; rows with null or duplicate IDs are distinguished by text. Other columns are ignored.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
FINGERPRINTS_PER_CHUNK = 256
_HALF_BITS = FINGERPRINT_BITS // 2


def compute_fingerprints(documents: DataFrame, ngram_size: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each full text. Only aggregated votes are shuffled."""
    words = F.array_remove(F.split(F.lower("text"), r"\s"), "")
    tokenized = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), words.alias("words")
    )
    # Trailing n-grams are shorter, so even a single-word text produces a term.
    shifted = [
        F.slice("words", shift + 1, F.array_size("words")).alias(f"word_{shift}")
        for shift in range(ngram_size)
    ]
    terms = tokenized.select(
        "doc_id", "version", F.inline_outer(F.arrays_zip(*shifted))
    )
    term_hash = F.when(F.col("word_0").isNull(), 0).otherwise(
        F.xxhash64(*terms.columns[2:])
    )
    hashed = terms.select("doc_id", "version", term_hash.alias("hash"))

    # Each sum packs the vote counts for two bits into its lower and upper halves.
    sum_exprs = [
        f"sum((hash >> {bit}) & {2**_HALF_BITS + 1}) AS tally_{bit}"
        for bit in range(_HALF_BITS)
    ]
    votes = hashed.groupBy("doc_id", "version").agg(
        F.count("*").alias("weight"), *map(F.expr, sum_exprs)
    )
    set_counts = [
        f"(tally_{bit % _HALF_BITS} >> {bit - bit % _HALF_BITS}) & {2**_HALF_BITS - 1}"
        for bit in range(FINGERPRINT_BITS)
    ]
    majority_bits = [
        f"if(2 * ({set_count}) > weight, '1', '0')"
        for set_count in reversed(set_counts)
    ]
    bit_string = F.expr(f"concat({', '.join(majority_bits)})")
    return votes.select(
        "doc_id", F.conv(bit_string, 2, -10).cast("long").alias("fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    chunk_size: int = FINGERPRINTS_PER_CHUNK,
) -> DataFrame:
    """Return ``(fingerprint, other, distance)`` for distinct fingerprints within ``radius``.

    ``fingerprints`` is the materialized output of ``compute_fingerprints`` and can be used to map
    the pairs back to documents.
    """
    neighbours = _find_neighbours(
        _aggregate_by_fingerprint(fingerprints), radius, chunk_size
    )
    pairs = neighbours.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    )
    left, right = F.col("fingerprint"), F.col("other")
    return pairs.filter(left < right).withColumn(
        "distance", hamming_distance(left, right)
    )


def with_neighbours(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    chunk_size: int = FINGERPRINTS_PER_CHUNK,
) -> DataFrame:
    """Add ``n_near`` and ``first_near_id`` to each document's ID and fingerprint.

    ``n_near`` counts the other documents within ``radius``, and ``first_near_id`` is the smallest
    ID among those and the document itself.

    ``fingerprints`` is the materialized output of ``compute_fingerprints``. Neighbours are
    aggregated locally so the row count is not quadratic in the size of a near-duplicate cluster.
    """
    distinct_fingerprints = _aggregate_by_fingerprint(fingerprints)
    neighbour_stats = _find_neighbours(
        distinct_fingerprints, radius, chunk_size
    ).select(
        "fingerprint",
        F.aggregate("near.documents", F.lit(0).cast("long"), lambda acc, x: acc + x),
        F.array_min("near.first_id"),
    )
    totals = distinct_fingerprints.union(neighbour_stats).groupBy("fingerprint")
    totals = totals.agg(
        (F.sum("documents") - 1).alias("n_near"), F.min("first_id").alias("first")
    )
    near_duplicates = materialize(totals.filter(F.col("n_near") > 0))
    return lookup(
        fingerprints.select("doc_id", "fingerprint"), near_duplicates, ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.coalesce("first", "doc_id").alias("first_near_id"),
    )


def build_table_masks(radius: int) -> list[int]:
    """Return the key bitmask for each table, selecting three of ``radius + 3`` blocks.

    Masking out the other bits gives the same grouping as permuting these blocks to the front.
    """
    if not 0 <= radius <= FINGERPRINT_BITS - 3:
        raise ValueError(f"radius must be between 0 and {FINGERPRINT_BITS - 3}")
    boundaries = [FINGERPRINT_BITS * i // (radius + 3) for i in range(radius + 4)]
    blocks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, 3)]
    return [
        mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _aggregate_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("documents"), F.min("doc_id").alias("first_id")
    return materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))


def _find_neighbours(
    distinct_fingerprints: DataFrame, radius: int, chunk_size: int
) -> DataFrame:
    """Return ``(fingerprint, near)`` rows that together list each neighbour exactly once.

    Buckets are split into chunks, and each pair of chunks is compared in its own task. A
    fingerprint pair is emitted only for the first table in which it shares a bucket.
    """
    masks = F.array(*(F.lit(mask).cast("long") for mask in build_table_masks(radius)))
    tables = distinct_fingerprints.select(
        "*", F.posexplode(masks).alias("table", "mask")
    )
    entries = tables.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucket_keys = ["table", "key"]
    bucket_sizes = entries.groupBy(*bucket_keys).count().filter(F.col("count") > 1)
    shared_buckets = materialize(
        bucket_sizes.select(
            *bucket_keys, F.ceil(F.col("count") / chunk_size).alias("chunks")
        )
    )
    chunks = materialize(
        lookup(entries, shared_buckets, bucket_keys, "inner")
        .groupBy(
            *bucket_keys,
            "chunks",
            F.pmod(F.xxhash64("fingerprint"), "chunks").alias("own"),
        )
        .agg(F.collect_list(F.struct(*distinct_fingerprints.columns)).alias("members"))
    )
    replicated = chunks.select(
        *bucket_keys,
        "own",
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)),
        "members",
    )
    chunk_pairs = replicated.toDF(*bucket_keys, "row", "column", "members").join(
        replicated.toDF(*bucket_keys, "column", "row", "others"),
        [*bucket_keys, "row", "column"],
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = F.col("fingerprint").bitwiseXOR(candidate["fingerprint"])
        earlier_masks = F.slice(masks, 1, F.col("table"))
        is_new = F.forall(earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0)
        return F.bit_count(diff_bits).between(1, radius) & is_new

    members = chunk_pairs.select(
        "table", "others", F.explode("members.fingerprint").alias("fingerprint")
    )
    neighbours = F.explode(F.array(F.filter("others", is_new_neighbour))).alias("near")
    return members.select("fingerprint", neighbours).filter(F.size("near") > 0)

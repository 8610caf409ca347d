"""Near-duplicate document detection using a Chosen Path set similarity join.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join"
(2018). Each tree node partitions its documents by a node-specific sample of their MinHash tokens.
Large nodes are split recursively, small ones are compared exhaustively on the full shingle sets,
and enough independent trees are built to reach the target recall.

Candidate pairs are never materialized as rows. Identical sets are deduplicated before the trees
are built, and each comparison returns only the edges needed to connect its components.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set holds the
64-bit hashes of its distinct ``shingle_words``-grams; a shorter text is a single shingle. Null and
blank texts have an empty set and, like rows with a null id, never match. Rows that share an id are
treated as one document, represented by the maximum text value. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    get_group_offsets,
    map_groups,
    pieces,
    build_struct_array,
    make_text_udf,
    with_struct_fields,
)
from tillroll.llm.corpus import (
    select_ids_and_texts,
    join_by_doc_id,
    deduplicate_by_doc_id,
    sparse_lookup,
    with_texts,
)
from tillroll.llm.words import TokenizedTexts, mix64
from tillroll.operators.components import find_component_roots
from tillroll.operators.lookup import lookup
from tillroll.operators.membership import build_membership_filter
from tillroll.operators.rows import expand_copies
from tillroll.sources.scratch import materialize, materialized

SIGNATURE_TOKENS = 128
_MOST_TREES = 1_000
# Nodes shrink by roughly 3x or more per level, so no corpus exceeds this tree depth.
_DEEPEST_LEVEL = 24
_CHUNK_SHINGLES = 1_000_000
_MATRIX_CELLS = 4_000_000
_TEXT_COPIES_PER_TASK = 1_000
_TILE_KEYS = ["hub", "chunk", "stray_chunk"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. A
    pair exactly at the threshold is found with a probability of at least ``recall``, regardless of
    tree depth. Nodes of up to ``leaf_size`` sets are compared without further splitting.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be between 0.2 and 1, and recall between 0 and 1"
            )

    @property
    def tokens_per_branch(self) -> int:
        """The most tokens a matching pair shares with probability >= 0.5, clamped to 1-8."""
        return max(
            [1, *(tokens for tokens in range(1, 9) if self.threshold**tokens >= 0.5)]
        )

    @property
    def branches(self) -> int:
        """Splits per large node, chosen so a matching pair is expected to collide 2.5 times."""
        return math.ceil(2.5 / self.threshold**self.tokens_per_branch)

    @property
    def trees(self) -> int:
        """The minimum number of trees that achieves ``recall``, allowing for MinHash variance."""
        size = SIGNATURE_TOKENS
        similarity = self.threshold
        n_equal = np.arange(size + 1)
        coefficients = np.array([float(math.comb(size, tokens)) for tokens in n_equal])
        pmf = coefficients * similarity**n_equal * (1 - similarity) ** (size - n_equal)
        collision_prob = (n_equal / size) ** self.tokens_per_branch
        miss_prob = np.zeros(size + 1)
        for _ in range(_DEEPEST_LEVEL):
            miss_prob = 1 - collision_prob * (1 - miss_prob**self.branches)
        for n_trees in range(1, _MOST_TREES + 1):
            if pmf @ miss_prob**n_trees <= 1 - self.recall:
                return n_trees
        raise ValueError(
            f"{SIGNATURE_TOKENS} minwise tokens can't give a recall of {self.recall}"
        )


@materialized
def near_duplicate_components(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component; ``kept`` marks that document.
    """
    texts = select_ids_and_texts(documents)
    sketches = materialize(
        with_struct_fields(texts, _compute_minhash_sketch(rule.shingle_words)).drop(
            "text"
        )
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    duplicates = materialize(_copies(valid_sketches.select("doc_id", "set_key")))
    roots = _find_component_roots(
        _build_tree_leaves(_anti_join_by_doc_id(valid_sketches, duplicates), rule),
        texts,
        rule,
    )
    duplicate_roots = lookup(
        duplicates, roots.toDF("original", "root"), ["original"]
    ).select("doc_id", F.coalesce("root", "original").alias("root"))
    component_id = F.coalesce("root", "doc_id")
    return join_by_doc_id(sketches, duplicate_roots.union(roots), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the smallest id in each component, with all its columns."""
    duplicates = near_duplicate_components(documents, rule).filter(~F.col("kept"))
    return _anti_join_by_doc_id(deduplicate_by_doc_id(documents), duplicates)


def _anti_join_by_doc_id(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join on ``doc_id``, prefiltering so that most non-matching rows skip the shuffle."""
    might_match = build_membership_filter(excluded)
    false_positives = join_by_doc_id(
        rows.filter(might_match), excluded.select("doc_id"), "anti"
    )
    return rows.filter(~might_match).unionByName(false_positives)


def _copies(keys: DataFrame) -> DataFrame:
    """Map each ``doc_id`` with a duplicate shingle set to the earliest such id, ``original``."""
    groups = keys.groupBy("set_key").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    originals = materialize(groups.filter(F.col("n") > 1).drop("n"))
    members = lookup(keys, originals, ["set_key"], "inner")
    return members.filter(F.col("doc_id") != F.col("original")).drop("set_key")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts)
    starts, lengths = words.shingles(shingle_words)
    boundaries = np.searchsorted(starts, words.first[1:-1])
    sorted_hashes = map(
        np.sort, np.split(words.run_hashes(starts, lengths), boundaries)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _compute_minhash_sketch(shingle_words: int) -> Column:
    """Compute each text's shingle count, 128-bit shingle set hash and MinHash signature."""
    permutations = (
        mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def compute_sketch(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, shingle_words)
        sizes = np.array([len(hashes) for hashes in sets])
        shingles = np.concatenate(sets)
        non_empty = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        shingles32 = shingles.astype(np.uint32)
        keys = np.zeros((len(sets), 2), "<u8")
        keys[non_empty, 0] = np.add.reduceat(shingles, starts)
        keys[non_empty, 1] = np.add.reduceat(mix64(shingles), starts)
        signatures = np.zeros((len(sets), SIGNATURE_TOKENS), np.uint32)
        for column, multiplier in enumerate(permutations):
            signatures[non_empty, column] = np.minimum.reduceat(
                shingles32 * multiplier, starts
            )
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * SIGNATURE_TOKENS
        return build_struct_array(
            n_shingles=sizes,
            set_key=pa.array([key.tobytes() for key in keys], pa.binary()),
            signature=pa.ListArray.from_arrays(
                offsets, signatures.view(np.int32).ravel()
            ),
        )

    return make_text_udf(
        compute_sketch, "n_shingles long, set_key binary, signature array<int>"
    )("text")


@materialized
def _build_tree_leaves(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build all trees level by level and return their leaves as ``(hub, doc_id, n_shingles)``.

    ``hub`` is the smallest document id in a leaf. Leaves with the same hub are merged, because
    near-duplicates collide in most trees. A large node that barely shrinks when split consists of
    near-duplicates that further splits would not separate, so it also becomes a leaf.
    """

    def extend_path_hash(path_hash: Column, _: Column) -> Column:
        token_idx = F.pmod(path_hash, F.lit(SIGNATURE_TOKENS)).cast("int")
        return F.xxhash64(path_hash, F.get("signature", token_idx))

    steps = F.sequence(F.lit(1), F.lit(rule.tokens_per_branch))
    child = F.aggregate(steps, F.xxhash64("node", "branch"), extend_path_hash).alias(
        "node"
    )
    size = F.count("*")
    # Splitting is only worthwhile if it at least halves the number of pairs left to compare.
    has_shrunk = size * math.sqrt(2 * rule.branches) <= F.max("size")
    should_split = (size > rule.leaf_size) & has_shrunk

    frontier = sets.withColumns({"node": F.lit(0), "size": F.lit(2**62)})
    leaves, fan_out = [], rule.trees
    while True:
        branched = frontier.withColumn(
            "branch", F.explode(F.sequence(F.lit(1), F.lit(fan_out)))
        )
        members = materialize(branched.select(child, "size", "doc_id", "n_shingles"))
        nodes = members.groupBy("node").agg(
            size.alias("size"),
            F.min("doc_id").alias("hub"),
            should_split.alias("inner"),
        )
        nodes = materialize(nodes.filter(F.col("size") > 1))
        assignments = materialize(sparse_lookup(members.drop("size"), nodes, "node"))
        leaves.append(
            assignments.filter(~F.col("inner")).select("hub", "doc_id", "n_shingles")
        )
        if nodes.filter(F.col("inner")).isEmpty():
            return reduce(DataFrame.union, leaves).distinct()
        to_split = assignments.filter(F.col("inner"))
        frontier = join_by_doc_id(
            to_split,
            sets.select("doc_id", "signature").filter(
                build_membership_filter(to_split)
            ),
        )
        fan_out = rule.branches


def _find_component_roots(
    leaves: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root)`` for the same components as an all-pairs comparison of each leaf.

    A leaf too large for one task is split into chunks, with the hub replicated to each. This
    connects most of a large near-duplicate cluster in linear time. Only the outliers, which fall
    outside their leaf's largest component, are then compared with every chunk.
    """
    chunk_counts = leaves.groupBy("hub").agg(_chunk_count(rule).alias("chunks"))
    large_leaves = materialize(chunk_counts.filter(F.col("chunks") > 1))
    if large_leaves.isEmpty():
        return _compare_tiles(_assign_tile(with_texts(leaves, texts)), rule)

    leaf_docs = materialize(lookup(leaves, large_leaves, ["hub"]))
    small_leaf_tiles = _assign_tile(
        with_texts(leaf_docs.filter(F.col("chunks").isNull()), texts)
    )
    large_leaf_docs = materialize(
        with_texts(leaf_docs.filter(F.col("chunks").isNotNull()), texts)
    )
    is_hub = F.col("doc_id") == F.col("hub")
    hub_tiles = _assign_tile(
        _replicate_to_chunks("chunks", large_leaf_docs.filter(is_hub)), F.col("chunks")
    )
    members = large_leaf_docs.filter(~is_hub)
    roots = _compare_tiles(
        small_leaf_tiles.union(hub_tiles).union(
            _assign_tile(members, _assign_chunk("chunks"))
        ),
        rule,
    )

    labelled = join_by_doc_id(members, roots.toDF("doc_id", "root"), "left")
    labelled = materialize(labelled.withColumn("root", F.coalesce("root", "doc_id")))
    component_sizes = labelled.groupBy("hub", "root").count()
    largest = component_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    outliers = materialize(
        lookup(labelled, materialize(largest), ["hub", "root"], "anti")
    )
    if outliers.isEmpty():
        return roots
    merged_roots = _compare_tiles(_stray_tiles(outliers, labelled, rule), rule)
    remapped = lookup(roots, merged_roots.toDF("root", "new_root"), ["root"])
    return remapped.select("node", F.coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


def _chunk_count(rule: SimilarityConfig) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / rule.leaf_size, F.sum("n_shingles") / _CHUNK_SHINGLES)
    )


def _assign_chunk(chunks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(chunks)) + 1


def _replicate_to_chunks(chunks: str, rows: DataFrame) -> DataFrame:
    return expand_copies(rows, chunks, _TEXT_COPIES_PER_TASK)


def _assign_tile(
    rows: DataFrame,
    chunk: Column | int = 0,
    outlier_chunk: Column | int = 0,
    node: str = "doc_id",
) -> DataFrame:
    chunk_cols = (F.lit(chunk_id).cast("long") for chunk_id in (chunk, outlier_chunk))
    return rows.select("hub", *chunk_cols, node, "text").toDF(
        *_TILE_KEYS, "node", "text"
    )


def _stray_tiles(
    outliers: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Pair each outlier chunk with every chunk of its leaf, using component roots as node ids."""
    counts = materialize(
        outliers.groupBy("hub").agg(_chunk_count(rule).alias("stray_chunks"))
    )
    outlier_replicas = _replicate_to_chunks(
        "chunks", lookup(outliers, counts, ["hub"], "inner")
    )
    member_replicas = _replicate_to_chunks(
        "stray_chunks", lookup(members, counts, ["hub"], "inner")
    )
    return _assign_tile(
        outlier_replicas, F.col("chunks"), _assign_chunk("stray_chunks"), "root"
    ).union(
        _assign_tile(
            member_replicas, _assign_chunk("chunks"), F.col("stray_chunks"), "root"
        )
    )


def _compare_tiles(tiles: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compare texts within each tile and return the connected components as ``(node, root)``."""
    threshold = Fraction(rule.threshold).limit_denominator()

    def find_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch["text"]
        shingle_words = rule.shingle_words
        sets = [
            hashes
            for part in pieces(texts)
            for hashes in _build_shingle_sets(texts[part], shingle_words)
        ]
        roots = np.concatenate(
            [
                start
                + _label_components(_build_adjacency_matrix(sets[start:end], threshold))
                for start, end in pairwise(get_group_offsets(batch, _TILE_KEYS))
            ]
        )
        yield pa.record_batch(
            {"node": batch["node"], "first": batch["node"].take(roots)}
        )

    edges = map_groups(tiles, _TILE_KEYS, ["node"], find_edges, "node long, first long")
    return find_component_roots(edges, "node", "first")


def _build_adjacency_matrix(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity meets the threshold.

    Intersection sizes come from multiplying the incidence matrix by its transpose.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    set_idx = set_idx[is_shared]

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    n_cols = int(col_idx.max(initial=-1)) + 1
    block_width = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_cols, block_width):
        block = slice(*np.searchsorted(col_idx, [start, start + block_width]))
        incidence = np.zeros((len(sets), min(block_width, n_cols - start)), np.float32)
        incidence[set_idx[block], col_idx[block] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]

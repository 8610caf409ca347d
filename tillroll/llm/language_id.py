"""Language identification using prediction by partial matching (PPM).

Each language has a tree of contexts of up to ``order`` bytes, with counts of the bytes that follow
them. A byte is encoded in the longest context in which it was observed. Each longer context first
emits an escape, with the probability given by Moffat's method C, and its bytes are then excluded
from the shorter ones. Counts are frozen after training, so a text's code length is an exact sum
that is independent of other texts. The prediction is the language with the shortest code length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import explode_records
from tillroll.llm.batches import (
    map_batches,
    counts_to_offsets,
    pieces,
    build_struct_array,
    to_utf8_bytes,
    make_text_udf,
    with_struct_fields,
)
from tillroll.llm.corpus import pack_columns, unpack_columns
from tillroll.sources.scratch import materialize

UNDETERMINED = "und"
# An n-gram packs a byte and its context into one integer, with the newest byte most significant.
_MAX_ORDER = 6
# Padding prepended to every text. This byte never occurs in UTF-8.
_START_PADDING = b"\xff" * 7
_CHUNK_BYTES = 2 * 1024**2
# Tolerance for very short texts, which cannot amortize the cost of one rare letter.
_SPARE_BITS = 32
_GRAM_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class LanguageModel:
    """Frozen n-gram counts ``(lang, depth, gram, count)``, where ``depth`` is the context length.

    A pruned model also has ``pruned``: the weight reassigned to the escape of the n-gram's context.
    """

    counts: pa.Table

    @classmethod
    def train(
        cls, documents: DataFrame, order: int = 4, max_grams: int = 2_000_000
    ) -> "LanguageModel":
        """Count byte n-grams over the full ``text`` of every document that has a ``lang``.

        If there are more than ``max_grams`` n-grams, those rarest in their language are pruned
        and their weight is reassigned to the escape of their context. Null and empty texts are
        ignored; duplicate rows are counted each time they occur.
        """
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
        labelled = documents.select("lang", "text").dropna()
        partial_counts = map_batches(
            labelled,
            lambda batch: _count_grams(batch, order),
            "lang string, gram long, count long",
        )
        total = F.sum("count").alias("count")
        max_order_counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(total)
        )
        suffixes = explode_records(
            {"depth": depth, "gram": F.shiftright("gram", 8 * (order - depth))}
            for depth in range(order + 1)
        )
        grams = max_order_counts.select("lang", suffixes, "count").groupBy(
            "lang", "depth", "gram"
        )
        counts = materialize(grams.agg(total))
        if counts.count() > max_grams:
            counts = _keep_top_grams(counts, max_grams)
        return cls(counts.toArrow())

    def save(self, spark: SparkSession, uri: str) -> None:
        """Write the counts to a new Parquet table."""
        spark.createDataFrame(self.counts).write.parquet(uri)

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(uri).toArrow())

    @property
    def languages(self) -> list[str]:
        """The languages the model was trained on, in alphabetical order."""
        return sorted(pc.unique(self.counts["lang"]).to_pylist())

    def trees(self) -> list[list[dict]]:
        """Build each language's context tree as a list of levels, starting at the root."""
        order = pc.max(self.counts["depth"]).as_py()
        return [
            _build_context_tree(self.counts.filter(pc.field("lang") == language), order)
            for language in self.languages
        ]


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed over each full ``text``.

    The score is the language's probability, given equal priors; ties are broken alphabetically.
    Null texts, texts without letters, and all texts under an empty model get ``und`` with a score
    of 0. Only ``text`` is read, and existing columns with the three output names are replaced.
    """
    return with_struct_fields(
        documents, _predict_language(documents.sparkSession, model)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the documents in one of ``languages`` (default: any in the model), unchanged.

    The score only compares the model's languages, so a text must also encode within
    ``max_bits_per_byte``, by default its uncompressed size. This rejects unseen scripts, but an
    unseen language with spelling similar to a known one can still pass.

    An empty model rejects only texts that contain no letters.
    """
    predictions = identify_languages(pack_columns(documents, "text"), model)
    is_allowed = F.col("lang_pred").isin(
        model.languages if languages is None else list(languages)
    )
    fits_model = (F.col("bits_per_byte") - max_bits_per_byte) * F.octet_length(
        "text"
    ) <= _SPARE_BITS
    is_accepted = (
        is_allowed & fits_model & (F.col("score") >= min_score)
        if model.languages
        else F.lit(True)
    )
    has_letter = F.col("bits_per_byte").isNotNull()
    return predictions.filter(has_letter & is_accepted).select(
        *unpack_columns(documents, "text").values()
    )


def _extract_grams(texts: list[bytes], order: int) -> np.ndarray:
    """Return the n-gram ending at each byte of the texts."""
    data = _START_PADDING + _START_PADDING.join(texts) + b" "
    byte_windows = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    starts = counts_to_offsets([len(text) + len(_START_PADDING) for text in texts])[
        1:-1
    ]
    padding_idx = (starts[:, None] - 1 - np.arange(len(_START_PADDING))).ravel()
    return np.delete(byte_windows >> 8 * (7 - order), padding_idx).view(np.int64)


def _count_grams(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    for language in pc.unique(batch["lang"]):
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        for chunk in pieces(texts, _CHUNK_BYTES):
            grams, counts = np.unique(
                _extract_grams(to_utf8_bytes(texts[chunk]), order), return_counts=True
            )
            labels = pa.repeat(language, len(grams))
            yield pa.record_batch({"lang": labels, "gram": grams, "count": counts})


def _keep_top_grams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep up to ``max_grams`` n-grams with the highest relative frequency in their language.

    Ties are kept or pruned together, so the suffixes of a retained n-gram are retained too.
    """
    sizes = (
        counts.filter(F.col("depth") == 0)
        .groupBy("lang")
        .agg(F.sum("count").alias("size"))
    )
    frequencies = counts.join(sizes, "lang").withColumn(
        "share", F.col("count") / F.col("size")
    )
    cutoff, remaining = 0.0, max_grams
    for cutoff, n_grams in sorted(
        frequencies.groupBy("share").count().collect(), reverse=True
    ):
        if (remaining := remaining - n_grams) < 0:
            break
    above_cutoff = F.col("share") > cutoff
    context_window = Window.partitionBy(
        "lang", "depth", F.expr("gram % shiftleft(1L, 8 * depth)")
    )
    # A pruned byte contributes its count, plus the 1 it added to the escape as a distinct symbol.
    pruned_weight = F.sum(F.when(above_cutoff, 0).otherwise(F.col("count") + 1)).over(
        context_window
    )
    return (
        frequencies.withColumn("pruned", pruned_weight)
        .filter(above_cutoff)
        .drop("size", "share")
    )


def _build_context_tree(counts: pa.Table, order: int) -> list[dict]:
    """Build one level per depth: sorted n-grams with counts, and sorted contexts with totals.

    ``excluded`` is the total count of a context's bytes in its parent, which is one byte shorter.
    """
    levels = []
    for depth in range(order + 1):
        level = counts.filter(pc.field("depth") == depth).sort_by("gram")
        grams = level["gram"].to_numpy()
        gram_counts = level["count"].to_numpy()
        contexts, context_idx = np.unique(grams % 256**depth, return_inverse=True)
        if levels:
            parent_counts = levels[-1]["counts"][
                np.searchsorted(levels[-1]["grams"], grams >> 8)
            ]
        else:
            parent_counts = np.ones(len(grams))
        pruned = np.zeros(len(contexts))
        if "pruned" in level.column_names:
            pruned[context_idx] = level["pruned"].to_numpy()
        levels.append(
            {
                "grams": np.append(grams, _GRAM_SENTINEL),
                "counts": gram_counts,
                "contexts": np.append(contexts, _GRAM_SENTINEL),
                "totals": np.bincount(context_idx, gram_counts),
                "kinds": np.bincount(context_idx),
                "excluded": np.bincount(context_idx, parent_counts),
                "pruned": pruned,
            }
        )
    return levels


def compute_code_lengths(tree: list[dict], grams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each full-length n-gram's last byte, given its context."""
    probability = np.ones(len(grams))
    is_pending = np.ones(len(grams), np.bool_)
    excluded_count, excluded_symbols = np.zeros((2, len(grams)))
    for depth, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(is_pending)
        gram = grams[rows] >> 8 * (len(tree) - 1 - depth)
        context = gram & (256**depth - 1)
        node = np.searchsorted(level["contexts"], context)
        has_context = level["contexts"][node] == context
        rows = rows[has_context]
        gram = gram[has_context]
        node = node[has_context]

        entry = np.searchsorted(level["grams"], gram)
        has_gram = level["grams"][entry] == gram
        # A context whose bytes are all excluded escapes with probability 1.
        weight = np.maximum(
            level["kinds"][node] - excluded_symbols[rows] + level["pruned"][node], 1
        )
        total_weight = level["totals"][node] - excluded_count[rows] + weight
        weight[has_gram] = level["counts"][entry[has_gram]]
        probability[rows] *= weight / total_weight
        is_pending[rows[has_gram]] = False
        excluded_count[rows], excluded_symbols[rows] = (
            level["excluded"][node],
            level["kinds"][node],
        )
    probability[is_pending] /= 256 - excluded_symbols[is_pending]
    return -np.log2(probability)


def _compute_text_code_lengths(
    texts: list[bytes], trees: list[list[dict]]
) -> np.ndarray:
    """Return each non-empty text's code length per language, scoring each distinct n-gram once."""
    grams = pa.array(_extract_grams(texts, len(trees[0]) - 1)).dictionary_encode()
    # Lookups are much faster when the n-grams are sorted.
    distinct, rank = np.unique(grams.dictionary.to_numpy(), return_inverse=True)
    gram_idx = rank[grams.indices.to_numpy()]
    starts = counts_to_offsets([len(text) for text in texts])[:-1]
    return np.column_stack(
        [
            np.add.reduceat(compute_code_lengths(tree, distinct)[gram_idx], starts)
            for tree in trees
        ]
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED])
    trees = spark.sparkContext.broadcast(model.trees())

    def predict_language(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        label_idx = np.full(len(texts), len(labels) - 1)
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), 8.0)
        if len(rows) and trees.value:
            utf8_texts = to_utf8_bytes(texts.take(rows))
            bits = _compute_text_code_lengths(utf8_texts, trees.value)
            min_bits = bits.min(axis=1)
            label_idx[rows] = bits.argmin(axis=1)
            score[rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[rows] = min_bits / [len(text) for text in utf8_texts]
        return build_struct_array(
            lang_pred=labels.take(label_idx),
            score=score,
            bits_per_byte=pc.if_else(has_letter, bits_per_byte, None),
        )

    schema = "lang_pred string, score double, bits_per_byte double"
    return make_text_udf(predict_language, schema, _CHUNK_BYTES)("text")

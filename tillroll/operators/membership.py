"""Approximate membership filtering: find rows that may match another table without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 32
# The size of a Spark bitmap and the maximum number of bitmaps per filter: 32 MiB in total.
_PAGE_BITS = 32_768
_MAX_PAGES = 8_192


def build_membership_filter(keys_df: DataFrame, key: str = "doc_id") -> Column:
    """Build a single-hash Bloom filter predicate from an integer ``key`` in a materialized table.

    Filtering with it avoids shuffling most non-matching rows, with no false negatives. The bitmap
    size is capped, so beyond a few million keys the false positive rate rises until all values
    pass. Nulls never pass.
    """
    row_count = keys_df.count()
    has_key = F.col(key).isNotNull()
    if row_count > _MAX_PAGES * _PAGE_BITS:
        return has_key
    num_pages = min(row_count * _BITS_PER_KEY // _PAGE_BITS + 1, _MAX_PAGES)
    bit_index = F.pmod(
        F.xxhash64(F.col(key).cast("long")), F.lit(num_pages * _PAGE_BITS)
    ).cast("int")
    all_pages = keys_df.sparkSession.range(num_pages, numPartitions=1).select(
        "id", F.lit(0)
    )
    set_bits = all_pages.union(
        keys_df.select(F.floor(bit_index / _PAGE_BITS), bit_index % _PAGE_BITS)
    )
    hex_words = F.regexp_extract_all(
        F.hex(F.bitmap_construct_agg("bit")), F.lit(".{16}"), 0
    )
    words = F.transform(
        hex_words, lambda hex_word: F.conv(hex_word, 16, -10).cast("long")
    )
    page_bitmaps = (
        set_bits.toDF("page", "bit").groupBy("page").agg(words.alias("longs"))
    )
    bitmap = F.flatten(F.sort_array(F.collect_list(F.struct("page", "longs")))["longs"])
    # Swap the byte order: bitmaps index their bytes from the left, and longs from the right.
    bit_offset = bit_index.bitwiseAND(63).bitwiseXOR(56)
    return has_key & (
        F.getbit(
            F.get(page_bitmaps.agg(bitmap).scalar(), F.shiftright(bit_index, 6)),
            bit_offset,
        )
        == 1
    )

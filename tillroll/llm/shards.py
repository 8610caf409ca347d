"""Probe rows against a broadcast index, sharding the index if it is too large for one pass."""

import math
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import with_struct_fields
from tillroll.sources.scratch import materialize

SHARD_BYTES = 128 * 1024**2


def probe_in_shards(
    df: DataFrame,
    entries: DataFrame,
    entry_bytes: Column,
    build_index: Callable[[pa.Table], Any],
    probe: Callable[[Broadcast], Column],
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``found``, an array with the result of ``probe`` for each index shard.

    The distinct ``entries`` are sized and hash-partitioned into shards of about ``shard_bytes``.
    ``build_index`` converts each shard to plain data, which is broadcast. One shard is usually
    enough, in which case ``df`` is neither shuffled nor materialized. Otherwise it is materialized
    between passes so that no process holds two shards at once.
    """
    sc = df.sparkSession.sparkContext
    entries = materialize(entries)
    n_shards = max(
        math.ceil((entries.agg(F.sum(entry_bytes)).first()[0] or 0) / shard_bytes), 1
    )
    entry_shard = F.pmod(F.xxhash64(*entries.columns), F.lit(n_shards))
    for shard in range(n_shards):
        index = sc.broadcast(
            build_index(entries.filter(entry_shard == shard).toArrow())
        )
        results = (
            F.array_append("found", probe(index)) if shard else F.array(probe(index))
        )
        df = with_struct_fields(df, F.struct(results.alias("found")))
        if shard < n_shards - 1:
            df = materialize(df)
            index.destroy()
    return df

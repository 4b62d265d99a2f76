"""Shuffle a corpus into shards: scatter to memory-sized buckets, then shuffle each bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnlens.llm.batches import free_name, stored


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash of ``key`` is largest.

    With one more shard a row either stays or moves to the new one.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def shuffled_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text", seed: int = 0,
                    bucket_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, written to the shared folder in that order.

    ``key`` and the number of shards alone decide the shard (null keys share
    one).  First pass: a seeded hash of key and text scatters a shard's rows
    over buckets of about ``bucket_bytes``.  Second pass: each bucket is put
    in a Fisher-Yates order and written.  Buckets follow one another, so slots
    run from 0 without gaps.  Equal rows in the same bucket are
    interchangeable.  Columns named shard or slot are replaced.
    """
    rows = docs.drop("shard", "slot")
    in_bucket, start_at = free_name(rows, "bucket"), free_name(rows, "start")
    total = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(total // (shards * bucket_bytes)) + 1
    scattered = rows.select("*", shard_of(F.col(key), shards, seed).alias("shard"),
                            F.pmod(F.xxhash64(F.lit(~seed), key, text), F.lit(buckets)).cast("int").alias(in_bucket))
    # Where each bucket begins is known before the texts move; the join and the grouping then share one shuffle.
    before = Window.partitionBy("shard").orderBy(in_bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("shard", in_bucket).count().select(
        "shard", in_bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start_at))
    placed = scattered.join(starts, ["shard", in_bucket]).select(*scattered.columns, start_at)
    schema = StructType([*placed.schema.fields, StructField("slot", LongType())])

    def shuffle(group: pa.Table) -> pa.Table:
        shard, bucket = group.column("shard")[0].as_py(), group.column(in_bucket)[0].as_py()
        # A fixed starting order makes a repeated task write the same order.
        start = pc.sort_indices(group.select([key, text]), sort_keys=[(key, "ascending"), (text, "ascending")]).to_numpy()
        place = np.empty(len(start), np.int64)
        place[start] = np.random.default_rng([seed, shard, bucket]).permutation(len(start))
        slot = place + group.column(start_at)[0].as_py()
        return group.append_column("slot", pa.array(slot)).take(pa.array(np.argsort(place)))

    written = stored(placed.groupBy("shard", in_bucket).applyInArrow(shuffle, schema), "shards")
    return written.select(*rows.columns, "shard", "slot")

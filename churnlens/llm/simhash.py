"""SimHash near-duplicate groups.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints at few
differing bits are found through the bit counts of 32 two-bit segments: the
Manhattan distance of two count vectors is never more than the number of
differing bits, so a grid over the counts brings every such pair together, and
only pairs within that bound are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from churnlens.llm.batches import add_columns, stored
from churnlens.llm.graph import components

#: Lower bit of each two-bit segment.
LOW = 0x5555555555555555
#: Blocks of segments that must agree for two fingerprints to share a grid cell.
AGREE = 3


def fingerprint(text: str | None, words: int = 3) -> int:
    """Bit b is set if it is set in over half of the shingles' XXH64 (seed 42)."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` (long).  Null and blank texts get zero."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_columns(docs, text, [StructField("fingerprint", LongType())], compute)


def segment_counts(x):
    """Bits set in each two-bit segment (0 to 2), packed in the segment's own place."""
    high, low = (x >> 1) & LOW, x & LOW
    return (high & low) << 1 | (high ^ low)


def manhattan(a, b, ones=int.bit_count):
    """Manhattan distance of two packed count vectors."""
    x = a ^ b
    return ones(x & LOW) + 2 * ones((x >> 1) & ~x & LOW)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cells(max_bits: int) -> Column:
    """The grid cells of a fingerprint: its counts in every choice of AGREE blocks.

    With AGREE blocks more than the bits that may differ, some choice holds
    no difference.
    """
    high, low = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(LOW)), F.col("fingerprint").bitwiseAND(F.lit(LOW))
    counts = F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))
    blocks = np.array_split(np.arange(32), max_bits + AGREE)
    masks = [sum(3 << (2 * int(s)) for b in chosen for s in b) for chosen in combinations(blocks, AGREE)]
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)])


def _linked(found: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits``; as few as hold the group together."""
    if len(found) == 2:
        a, b = (x & 0xFFFFFFFFFFFFFFFF for x in found)
        near = manhattan(segment_counts(a), segment_counts(b)) <= max_bits and (a ^ b).bit_count() <= max_bits
        return [(found[0], found[1])] if near else []
    left, links = np.array(found, np.int64).view(np.uint64), []
    counts = segment_counts(left)
    while len(left):
        todo, left, counts = [(left[0], counts[0])], left[1:], counts[1:]
        while todo and len(left):
            x, count = todo.pop()
            near = manhattan(counts, count, np.bitwise_count) <= max_bits
            near[near] = np.bitwise_count(left[near] ^ x) <= max_bits
            links += [(int(x.view(np.int64)), int(y)) for y in left[near].view(np.int64)]
            todo += zip(left[near], counts[near])
            left, counts = left[~near], counts[~near]
    return links


def links(prints: DataFrame, max_bits: int = 3, limit: int = 10_000) -> DataFrame:
    """(a, b): links between the distinct ``fingerprint`` values of ``prints``, enough to connect every group.

    A cell of over ``limit`` fingerprints is dealt out to tasks that each
    compare two parts of it, so no task holds more than about twice ``limit``.
    """
    cells = prints.select("fingerprint", F.explode(_cells(max_bits)).alias("cell"))
    large = cells.groupBy("cell").count().where(F.col("count") > limit).select("cell", F.ceil(F.col("count") / limit).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda j: F.struct(F.least(part, j).alias("i"), F.greatest(part, j).alias("j"))))
    groups = (cells.join(large, "cell", "left").select("fingerprint", "cell", F.explode(pairs).alias("pair"))
              .groupBy("cell", "pair").agg(F.collect_list("fingerprint").alias("found")).where(F.size("found") > 1).select("found"))

    def run(batches):
        for batch in batches:
            out = [link for found in batch.column(0).to_pylist() for link in _linked(found, max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = 3, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id of the group; groups are closed over
    links of at most ``max_bits`` differing bits.  Rows without doc_id count
    as members, and a group of such rows alone has no component_id.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), words=words).drop("text"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")

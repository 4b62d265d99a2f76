"""Find where texts repeat: anchors picked by content, counted over the corpus.

Every window of a text has an anchor, the one of its pieces with the smallest
hash.  Equal windows have equal anchors, so a window can repeat only where its
anchor's piece does, and few pieces have to be counted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.batches import slices, stored

#: Low bits of a sort key that hold a position; the others hold the hash.
PLACE = (1 << 28) - 1
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Text bytes that are searched at a time.
STEP = 4 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    out = x >> np.uint64(32)
    out ^= x
    out *= MIX
    out ^= out >> np.uint64(29)
    return out


def window_anchors(pieces: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest (then first) piece among each ``span`` successive ones."""
    least = (pieces & ~np.uint64(PLACE)) | np.arange(len(pieces), dtype=np.uint64)
    size = 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    return (least & np.uint64(PLACE)).astype(np.int64)


def inside(ends: np.ndarray, length: int) -> np.ndarray:
    """For places 0 to ends[-1]: does a run of ``length`` from here stay in the same text?"""
    size = np.diff(ends, prepend=0)
    return np.repeat(ends, size) - np.arange(ends[-1] if len(ends) else 0) >= length


def run_ends(flag: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last entries of the runs of ``flag``; ``linked`` says which entries may go on with the one before."""
    more = flag & linked & np.concatenate([[False], flag[:-1]])
    return np.flatnonzero(flag & ~more), np.flatnonzero(flag & ~np.append(more[1:], False))


def covered(first: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``n`` places from ``first`` on."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(first + n, minlength=size + 1))[:size] > 0


def alive_places(part: pa.RecordBatch, begin: np.ndarray, size: int) -> np.ndarray:
    """Which places of a batch's texts, put end to end, ``repeated_anchors`` names; text i starts at ``begin[i]``."""
    at = part.column("anchors")
    first = np.repeat(begin, pc.list_value_length(at).to_numpy()) + at.flatten().to_numpy()
    return covered(first, part.column("sizes").flatten().to_numpy(), size)


def repeated_anchors(docs: DataFrame, units: Callable, window: int, piece: int) -> DataFrame:
    """(key, anchors, sizes): where the texts of ``docs`` (key, text) have anchors whose piece occurs again.

    All anchors in the ``sizes[i]`` places from ``anchors[i]`` on do.
    ``units(texts, piece)`` gives the texts' piece hashes and ends, in words or
    bytes.  Repeats within a batch are settled there.  All but one of them are
    dealt out freely, a row for each run, so a passage that most documents hold
    does not pile up.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", STEP):
                pieces, ends = units(part.column("text"), piece)
                if len(pieces) < window - piece + 1:
                    continue
                anchors = window_anchors(pieces, window - piece + 1)
                at = np.unique(anchors[inside(ends, window)[:len(anchors)]])
                text = np.searchsorted(ends, at, "right")
                found, key = pieces[at], part.column("key").to_numpy()[text]
                _, first, inverse, count = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                known = count[inverse] > 1
                spare = known & (first[inverse] != np.arange(len(at)))
                first, last = run_ends(spare, np.diff(text, prepend=-1) == 0)
                found[first] = mixed(key[first].view(np.uint64) + at[first].astype(np.uint64))
                size = known.astype(np.int32)
                size[first] = at[last] - at[first] + 1
                place = (at - np.concatenate([[0], ends])[text]).astype(np.int32)
                spare[first] = False
                yield pa.RecordBatch.from_arrays([pa.array(c[~spare]) for c in (found.view(np.int64), key, place, size)],
                                                 names=["piece", "key", "at", "size"])

    found = docs.select("key", "text").mapInArrow(run, "piece long, key long, at int, size int")
    return settled_runs(found, F.count("*").over(Window.partitionBy("piece")) > 1, "anchors", "sizes")


def settled_runs(found: DataFrame, again: Column, at: str, size: str) -> DataFrame:
    """(key, ``at``, ``size``): for each key, the runs of ``found`` (key, at, size).

    Rows of size 0 are single places that count only where ``again`` holds.
    """
    runs = found.select("key", "at", F.when(again, F.greatest("size", F.lit(1))).otherwise(F.col("size")).alias("size"))
    # Both lists of a group are filled row by row, so they have the same order.
    return runs.where("size > 0").groupBy("key").agg(F.collect_list("at").alias(at), F.collect_list("size").alias(size))


def keyed(docs: DataFrame) -> DataFrame:
    """(key, doc_id, text); rows that are equal share a key, and with it their result."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row for each key of ``docs`` (key, doc_id, text).

    Searches start from these, as each copy would meet the places of all others.
    Only rows that have copies are shuffled.
    """
    again = stored(docs.groupBy("key").count().where("count > 1").select("key"), "copied-rows")
    if again.isEmpty():
        return docs
    return docs.join(again, "key", "left_anti").unionByName(docs.join(again, "key", "left_semi").dropDuplicates(["key"]))

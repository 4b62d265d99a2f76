"""Remove passages of words that an earlier document already has.

Windows are looked at level by level: only windows of half the length that
repeat in the corpus are extended to the full length and compared again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.anchors import STEP, alive_places, covered, inside, keyed, mixed, repeated_anchors, run_ends, settled_runs, window_anchors, without_copies
from churnlens.llm.batches import slices


def word_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``length`` words from each word on, and where each text's words end."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = words.flatten()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(filled)])[np.cumsum(pc.list_value_length(words).to_numpy())]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    word = names[coded.indices.to_numpy()] if len(names) else names
    n = max(len(word) - length + 1, 0)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = mixed(found + word[i:n + i])
    return found, ends


def remove_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space.  A word goes if a window of
    ``words`` words that covers it also starts in a document with a smaller
    doc_id (null ids count as the largest).  ``kept`` joins the other words by
    blanks.  Windows are judged on the texts as they come in.
    """
    docs, half = keyed(docs), (words + 1) // 2
    single = without_copies(docs)
    again = repeated_anchors(single, word_windows, words, half)

    def windows(batches):
        for batch in batches:
            for part in slices(batch, "text", STEP):
                pieces, ends = word_windows(part.column("text"), half)
                begin = np.concatenate([[0], ends])[:-1]
                alive = alive_places(part, begin, len(pieces) + words)
                anchors = window_anchors(pieces, words - half + 1)
                at = np.flatnonzero(alive[anchors] & inside(ends, words)[:len(anchors)])
                # The full window is its first and its last half.
                found = mixed(mixed(pieces[at]) + pieces[at + words - half])
                text = np.searchsorted(ends, at, "right")
                key, doc = part.column("key").to_numpy()[text], pc.fill_null(part.column("doc_id"), np.iinfo(np.int64).max).to_numpy()[text]
                _, inverse = np.unique(found, return_inverse=True)
                least = np.full(inverse.max(initial=-1) + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, inverse, doc)
                known = least[inverse] < doc
                first, last = run_ends(known, (np.diff(at, prepend=-2) == 1) & (np.diff(text, prepend=-1) == 0))
                # The others travel as runs of windows with the same anchor: equal windows have equal ones.
                alone = np.flatnonzero(~known)
                run = np.flatnonzero((np.diff(at[alone], prepend=-2) != 1) | (np.diff(anchors[at[alone]], prepend=-1) != 0))
                row = np.concatenate([alone[run], first])
                piece = np.concatenate([pieces[anchors[at[alone[run]]]], mixed(key[first].view(np.uint64) + at[first].astype(np.uint64))])
                size = np.concatenate([np.zeros(len(run), np.int32), (last - first + 1).astype(np.int32)])
                cuts = np.concatenate([run, np.full(len(first) + 1, len(alone))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in (piece.view(np.int64), key[row], doc[row], (at - begin[text]).astype(np.int32)[row], size)),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(found[alone].view(np.int64)))],
                    names=["piece", "key", "doc", "at", "size", "found"])

    runs = single.join(again, "key").mapInArrow(windows, "piece long, key long, doc long, at int, size int, found array<long>")
    # Dealt out by anchor, so that the windows are first taken apart behind the shuffle.
    found = runs.repartition("piece").select("*", F.posexplode_outer("found").alias("step", "window")).select(
        "piece", "window", "key", "doc", "size", (F.col("at") + F.coalesce("step", F.lit(0))).alias("at"))
    starts = settled_runs(found, F.min("doc").over(Window.partitionBy("piece", "window")) < F.col("doc"), "starts", "sizes")

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, at, size in zip(part.column("text").to_pylist(), part.column("starts"), part.column("sizes")):
                    own = (text or "").encode().split()
                    n = len(own)
                    if at.is_valid:
                        gone = covered(at.values.to_numpy(), size.values.to_numpy() + words - 1, n)
                        own = [own[i] for i in np.flatnonzero(~gone)]
                    rows.append((n, n - len(own), b" ".join(own)))
                total, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                                 names=["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(starts, "key", "left").select("doc_id", "text", "starts", "sizes").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")

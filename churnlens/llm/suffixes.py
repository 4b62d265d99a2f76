"""Remove byte strings that an earlier place of the corpus already has.

Places are sorted by the text that follows them, and neighbours in that order
are compared.  Only text around repeated anchors is sorted.  It is dealt to
buckets by anchor, so that equal strings share a bucket, and each bucket's
suffixes are put in order by the difference-cover algorithm.  Strings around an
anchor that would fill a bucket by itself are dealt out one by one, by content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.anchors import STEP, alive_places, inside, keyed, mixed, repeated_anchors, window_anchors, without_copies
from churnlens.llm.batches import slices

PIECE = 32
#: Corpus bytes for each bucket; what repeats of them is sorted at a time.
BUCKET_BYTES = 2 << 20
#: Crowded anchors are found in every SAMPLE-th block of BLOCK characters; only the dealing depends on it.
SAMPLE, BLOCK = 16, 1 << 16


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """For each place, how many suffixes come before its own, judged on at least ``depth`` symbols.

    Triples at places not divisible by 3 are sorted and named; the names make
    a text of two thirds the length whose ranks are found in the same way.
    The other places follow from their first symbol and the next rank.
    Suffixes that agree that far may share a rank.
    """
    n = len(text)
    s = np.concatenate([text, np.zeros(6, np.int64)])
    sample = np.concatenate([np.arange(1, n + 2, 3), np.arange(2, n + 2, 3)])
    base = int(s.max(initial=0)) + 1
    # Triples of symbols fit in one number unless there are very many different ones.
    pair = s[sample] * base + s[sample + 1]
    name, count = _names((pair if base < 1 << 21 else _names(pair)[0]) * base + s[sample + 2])
    if count < len(sample) and depth > 3:
        # Names are over zero, so the gap of zeros ends the first half's suffixes.
        first = (n + 3) // 3
        gap = np.concatenate([name[:first] + 1, np.zeros(3, np.int64), name[first:] + 1])
        ranks = suffix_ranks(gap, -(-depth // 3) + 1)
        name = np.concatenate([ranks[:first], ranks[first + 3:]])
    rank = np.zeros(n + 6, np.int64)
    rank[sample] = name + 1
    top = int(rank.max()) + 1
    zero, one, two = (np.arange(r, n, 3) for r in range(3))
    pairs = s[:n + 4] * base + s[1:n + 5]
    if base * base * top >= 2 ** 63:
        pairs, _ = _names(pairs)
    by_one, by_two = (lambda i: s[i] * top + rank[i + 1]), (lambda i: pairs[i] * top + rank[i + 2])
    zero_one, one_zero = _below(by_one(zero), by_one(one))
    zero_two, two_zero = _below(by_two(zero), by_two(two))
    # Ranks are small numbers, so those below each are counted without sorting.
    sampled = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate([rank[one], rank[two]]), minlength=top))])
    out = np.empty(n, np.int64)
    out[zero] = _below(by_one(zero))[0] + zero_one + zero_two
    out[one] = sampled[rank[one]] + one_zero
    out[two] = sampled[rank[two]] + two_zero
    return out


def _names(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Each key's place among the distinct keys, and their number."""
    order = np.argsort(keys)
    new = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    name = np.empty(len(keys), np.int64)
    name[order] = new
    return name, int(new[-1]) + 1


def _below(keys: np.ndarray, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``keys`` how many ``others`` (by default themselves) are smaller, and the other way round."""
    order = np.argsort(keys)
    order_too = order if others is None else np.argsort(others)
    one, two = keys[order], (keys if others is None else others)[order_too]
    below, below_too = np.empty(len(one), np.int64), np.empty(len(two), np.int64)
    # Looking up sorted keys in sorted keys is fast.
    below[order], below_too[order_too] = np.searchsorted(two, one), np.searchsorted(one, two)
    return below, below_too


def byte_pieces(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``length`` bytes (a power of two) from each byte on, and where each text ends."""
    return _piece_hashes(_joined(texts), length), np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)


def _piece_hashes(data: np.ndarray, length: int) -> np.ndarray:
    found, size = mixed(np.arange(1, 257, dtype=np.uint64))[data], 1
    while size < length:
        both = found[:max(len(found) - size, 0)] * np.uint64(3)
        both += found[size:]
        found, size = mixed(both), size * 2
    return found


def _joined(texts: pa.Array) -> np.ndarray:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0, 0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)


def _runs(anchors: np.ndarray, at: np.ndarray, alone: np.ndarray | bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of windows ``at`` with the same anchor; those marked ``alone`` are runs of one."""
    # One text's runs don't reach the next.
    new = np.flatnonzero((np.diff(anchors[at], prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1) | alone)
    return at[new], at[np.append(new[1:], len(at)) - 1]


def crowded_anchors(docs: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Anchor pieces whose text fills a bucket by itself, and the bytes of all their windows taken singly."""
    sample, block, bound = SAMPLE, BLOCK, BUCKET_BYTES

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", STEP * sample):
                keys, texts = part.column("key").to_pylist(), part.column("text").to_pylist()
                blocks = pa.array([t[b:b + block] for k, t in zip(keys, texts) if t for b in range(k % sample * block, len(t), sample * block)], pa.string())
                pieces, ends = byte_pieces(blocks, PIECE)
                if len(pieces) < length - PIECE + 1:
                    continue
                anchors, data = window_anchors(pieces, length - PIECE + 1), _joined(blocks).tobytes()
                at = np.flatnonzero(inside(ends, length)[:len(anchors)])
                if not len(at):
                    continue
                start, last = _runs(anchors, at)
                distinct = {data[a:b + length]: i for i, (a, b) in enumerate(zip(start.tolist(), last.tolist()))}
                one = np.fromiter(distinct.values(), np.int64)
                found, inverse = np.unique(pieces[anchors[start[one]]], return_inverse=True)
                n = np.bincount(inverse, last[one] - start[one] + 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(n + np.bincount(inverse) * (length - 1))],
                                                 names=["piece", "n", "size"])

    sizes = docs.select("key", "text").mapInArrow(run, "piece long, n long, size long").groupBy("piece").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
    found = sizes.where(F.col("size") * sample > bound).select("piece", "n").toArrow()
    return np.sort(found.column("piece").to_numpy().view(np.uint64)), sum(found.column("n").to_pylist()) * sample * length


def _with_partner(rows: list[tuple[int, bytes]], length: int) -> list[tuple[int, bytes]]:
    """Those of ``rows`` (row, segment) whose anchor piece another one has; only they can share a string."""
    if len(rows) < 2:
        return []
    begin = np.cumsum([0, *(len(s) for _, s in rows)])[:-1]
    pieces = _piece_hashes(np.frombuffer(b"".join(s for _, s in rows), np.uint8), PIECE)
    anchor = pieces[window_anchors(pieces, length - PIECE + 1)[begin]]
    _, inverse, count = np.unique(anchor, return_inverse=True, return_counts=True)
    return [rows[i] for i in np.flatnonzero(count[inverse] > 1)]


def _repeats(places: np.ndarray, ranks: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """A number for each place, the same for places where the same ``length`` bytes start."""
    order = np.argsort(ranks, kind="stable")
    at = places[order]
    eight = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))
    differs = np.zeros(len(at) - 1, bool)
    for offset in [*range(0, length - 8, 8), length - 8]:
        chunk = eight[at + offset].view(np.uint64)[:, 0]
        differs |= chunk[1:] != chunk[:-1]
    group = np.empty(len(at), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(differs)])
    return group


def dealt_segments(docs: DataFrame, length: int) -> DataFrame:
    """(bucket, key, doc, at, n, segment): text of ``docs`` (key, doc_id, text) that may repeat.

    Each row stands for the ``n`` strings of ``length`` bytes from ``at`` on.
    Equal strings share a bucket; where a string is known to go, there is no segment.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    span = length - PIECE + 1
    crowded, singly = crowded_anchors(docs, length)
    buckets = int((total + singly) // BUCKET_BYTES) + 1
    again = repeated_anchors(docs, byte_pieces, length, PIECE)
    shared = docs.sparkSession.sparkContext.broadcast(crowded)

    def segments(batches):
        for batch in batches:
            for part in slices(batch, "text", STEP):
                pieces, ends = byte_pieces(part.column("text"), PIECE)
                begin, data = np.concatenate([[0], ends])[:-1], _joined(part.column("text")).tobytes()
                alive = alive_places(part, begin, len(pieces) + length)
                anchors = window_anchors(pieces, span)
                at = np.flatnonzero(alive[anchors] & inside(ends, length)[:len(anchors)])
                if not len(at):
                    continue
                start, last = _runs(anchors, at, np.isin(pieces[anchors[at]], shared.value) if len(shared.value) else False)
                text = np.searchsorted(ends, start, "right")
                doc = pc.fill_null(part.column("doc_id"), np.iinfo(np.int64).max).to_numpy()[text]
                key, place, seen, rows = part.column("key").to_numpy()[text], start - begin[text], {}, []
                dealt = pieces[anchors[start]]
                alone = np.flatnonzero(np.isin(dealt, shared.value))
                for offset in [*range(0, length - PIECE, PIECE), length - PIECE]:
                    dealt[alone] = mixed(dealt[alone] * np.uint64(3) + pieces[start[alone] + offset])
                bucket = (dealt % np.uint64(buckets)).astype(np.int64)
                for i in np.lexsort((place, key, doc)).tolist():
                    segment, n = data[start[i]:last[i] + length], last[i] - start[i] + 1
                    first = seen.setdefault(segment, i)
                    if not (doc[first] < doc[i] or key[first] == key[i] and place[first] < place[i]):
                        rows.append((bucket[i], key[i], doc[i], place[i], n, segment))
                    elif rows and rows[-1][5] is None and rows[-1][1] == key[i] and rows[-1][3] + rows[-1][4] == place[i]:
                        rows[-1] = (*rows[-1][:4], rows[-1][4] + n, None)  # goes on with the run before
                    else:
                        rows.append((int(key[i] % buckets), key[i], doc[i], place[i], n, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 5 + (pa.binary(),))],
                                                 names=["bucket", "key", "doc", "at", "n", "segment"])

    return docs.join(again, "key").mapInArrow(segments, "bucket long, key long, doc long, at long, n long, segment binary")


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers
    it also starts earlier: in a document with a smaller doc_id (null ids count
    as the largest), or further ahead in the same one.  ``kept`` is what is
    left, as bytes, since a cut may fall inside a character.  Strings are
    judged on the texts as they come in.
    """
    docs = keyed(docs)

    def compare(group: pa.Table) -> pa.Table:
        key, doc, at, n = (group.column(c).to_numpy() for c in ("key", "doc", "at", "n"))
        ends, found = at + n + length - 1, group.column("segment")
        out = [(key[i], at[i], ends[i]) for i in np.flatnonzero(found.is_null().to_numpy())]
        seen, rows = {}, []
        for i in np.lexsort((at, doc)).tolist():
            if (segment := found[i].as_py()) is None:
                continue
            first = seen.setdefault(segment, i)
            if doc[first] < doc[i] or key[first] == key[i] and at[first] < at[i]:
                out.append((key[i], at[i], ends[i]))
            else:
                rows.append((i, segment))
        rows = _with_partner(rows, length)
        if rows:
            row = np.array([i for i, _ in rows])
            text = np.frombuffer(b"".join(s for _, s in rows) + bytes(8), np.uint8)
            begin = np.cumsum([0, *(len(s) for _, s in rows)])[:-1]
            own = np.repeat(np.arange(len(row)), n[row])
            offset = np.arange(len(own)) - np.repeat(np.cumsum(n[row]) - n[row], n[row])
            places = begin[own] + offset
            same = _repeats(places, suffix_ranks(text.astype(np.int64) + 1, length)[places], text, length)
            start, who, whose = at[row][own] + offset, doc[row][own], key[row][own]
            order = np.lexsort((start, whose, who, same))
            s, d, k = same[order], who[order], whose[order]
            head = np.flatnonzero(np.diff(s, prepend=-1))
            least = np.repeat(d[head], np.diff(np.append(head, len(s))))
            later = np.concatenate([[False], (s[1:] == s[:-1]) & (k[1:] == k[:-1]) & (start[order][1:] > start[order][:-1])])
            gone = np.empty(len(s), bool)
            gone[order] = (least < d) | later
            hit = np.flatnonzero(gone)
            if len(hit):
                cut = (np.diff(hit) != 1) | (np.diff(own[hit]) != 0)
                a, b = hit[np.concatenate([[True], cut])], hit[np.concatenate([cut, [True]])]
                out += zip(whose[a], start[a], start[b] + length)
        columns = list(zip(*out)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["key", "start", "end"])

    spans = (dealt_segments(without_copies(docs), length).groupBy("bucket").applyInArrow(compare, "key long, start long, end long")
             .groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    data, kept, at, runs = (text or "").encode(), [], 0, 0
                    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                        if start > at or not runs:
                            kept.append(data[at:start])
                            runs += 1
                        at = max(at, end)
                    kept = b"".join([*kept, data[at:]])
                    rows.append((len(data), len(data) - len(kept), runs, kept))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),)))],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

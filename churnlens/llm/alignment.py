"""Align the tokens of two tokenizers, and score the links by how many documents hold them.

Every pair of linked ids has, for each block of documents, a bitmap of those
that hold it, and further bitmaps for the binary digits of how often they do.
Counted over all blocks, these give a pair's number of documents, and the
same bitmaps take that score back to the documents.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.batches import slices, stored

#: Text bytes of a block (a single longer text is one), and the most documents that 16-bit places can name.
BLOCK, PLACES = 8 << 20, 1 << 16
#: Text bytes whose groups are written out at a time, and words that are encoded at a time.
STEP, WORDS = 2 << 20, 20_000
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


class Words(NamedTuple):
    """What distinct words become; ``groups`` and the links are listed word by word."""

    valid: np.ndarray
    tokens_a: np.ndarray
    tokens_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: pa.LargeBinaryArray
    first_link: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _encoded(encode: Callable[[list[str]], list[list[int]]], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' ids in a row, and how many each word has."""
    ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(words), WORDS):
        found = encode(words[start:start + WORDS])
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(itertools.chain.from_iterable(found), np.int64, int(sizes[-1].sum())))
    return np.concatenate(ids), np.concatenate(sizes)


def _joined(strings: pa.LargeBinaryArray) -> np.ndarray:
    ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:][:len(strings) + 1]
    return np.frombuffer(strings.buffers()[2], np.uint8)[ends[0]:ends[-1]] if len(strings) else np.zeros(0, np.uint8)


def _places(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` successive numbers from ``first[i]`` on, for each i."""
    return np.arange(sizes.sum()) + np.repeat(first - _ends(sizes)[:-1], sizes)


class Tokenizers:
    """A byte-level BPE and a BPE with byte fallback, each with the bytes of its tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores
        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        # Byte-level entries show printable bytes as they are, and the others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        entries = {i: entry for entry, i in self.a.get_vocab().items()}
        own = [bytes(byte.get(c, 0) for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_a = pa.array(own, pa.large_binary())
        self.bytes_b = pa.array([bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)],
                                pa.large_binary())
        self.blank = self.b.piece_to_id("▁")
        # Without a piece that goes on over a blank, words can be encoded one by one.
        self.by_word = not any(re.search("[^▁]▁", n) for n in names)
        self.size = max(len(own), len(names))
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.size)], pa.large_binary())

    def words(self, texts: pa.Array) -> pa.ListArray:
        """The texts cut before each blank that follows a visible character; that blank is left out.

        No token of either kind reaches over such a place.
        """
        if not self.by_word:
            return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
        odd = pc.match_substring_regex(texts, "^ |[\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}] ")
        if not pc.any(odd).as_py():
            return pc.split_pattern(texts, " ")
        cut = re.compile(f"(?<=[^{SPACE}]) ")
        return pa.array([cut.split(t) if o else t.split(" ") for t, o in zip(texts.to_pylist(), odd.to_pylist())], pa.list_(pa.string()))

    def aligned(self, words: list[str]) -> Words:
        """Tokens, groups and links of each word, taken with a blank before it."""
        a, n_a = _encoded(lambda part: [e.ids for e in self.a.encode_batch_fast([" " + w for w in part], add_special_tokens=False)], words)
        b, n_b = _encoded(lambda part: [ids or [self.blank] for ids in self.b.encode(part, num_threads=1)], words)
        bytes_a, bytes_b = self.bytes_a.take(pa.array(a)), self.bytes_b.take(pa.array(b))
        size_a, size_b = (pc.binary_length(found).to_numpy() for found in (bytes_a, bytes_b))
        total_a, total_b = (np.diff(_ends(size)[_ends(n)]) for size, n in ((size_a, n_a), (size_b, n_b)))
        # Words that the second tokenizer changes are left without tokens.
        valid = total_a == total_b
        keep_a, keep_b = np.repeat(valid, n_a), np.repeat(valid, n_b)
        differs = np.flatnonzero(_joined(bytes_a.filter(pa.array(keep_a))) != _joined(bytes_b.filter(pa.array(keep_b))))
        if len(differs):
            valid[np.flatnonzero(valid)[np.searchsorted(np.cumsum(total_a[valid]), differs, "right")]] = False
            keep_a, keep_b = np.repeat(valid, n_a), np.repeat(valid, n_b)
        a, b, n_a, n_b = a[keep_a], b[keep_b], n_a * valid, n_b * valid

        end_a, end_b = np.cumsum(size_a[keep_a]), np.cumsum(size_b[keep_b])
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        count = int(last_a.sum())
        in_a, in_b = np.bincount(group_a, minlength=count), np.bincount(group_b, minlength=count)
        groups = _ends(last_a)[_ends(n_a)]  # the first group of each word
        links = np.diff(_ends(in_a * in_b)[groups])

        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + _ends(in_b)[group_a]] = a + last_a * self.size
        written[np.arange(len(b)) + _ends(in_a)[group_b + 1]] = b + last_b * 2 * self.size
        text = self.written.take(pa.array(written))
        cuts = np.frombuffer(text.buffers()[1], np.int64)[text.offset:][_ends(n_a + n_b)]
        described = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(cuts), text.buffers()[2]])

        # Ids that a group repeats are paired once, with the product of their numbers.
        (id_a, times_a), (id_b, times_b) = (np.unique(group << 32 | ids, return_counts=True) for group, ids in ((group_a, a), (group_b, b)))
        distinct_b = np.bincount(id_b >> 32, minlength=count)
        partners = distinct_b[id_a >> 32]
        other = _places(_ends(distinct_b)[id_a >> 32], partners)
        pairs = np.repeat(id_a << 32, partners) | id_b[other] & 0xFFFFFFFF
        first = _ends(np.bincount(id_a >> 32, partners, count).astype(np.int64))[groups]
        return Words(valid, n_a, n_b, np.diff(groups), links, described, first, pairs, np.repeat(times_a, partners) * times_b[other])


@cache
def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def bitmaps(places: np.ndarray, sizes: np.ndarray, rows: int) -> pa.BinaryArray:
    """Sets of places below ``rows``, ``sizes[i]`` of them in the i-th, each in its shorter form.

    That is a list of 16-bit numbers, or a byte 1 and a bit for each row; only the second has an odd length.
    """
    full = (rows + 15) // 16 * 2
    ends, data = _ends(sizes), places.astype("<u2").tobytes()
    if not (sizes * 2 > full).any():
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(data)])
    found = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if (end - start) * 2 > full:
            row = np.zeros(full * 8, bool)
            row[places[start:end]] = True
            found.append(b"\1" + np.packbits(row).tobytes())
        else:
            found.append(data[2 * start:2 * end])
    return pa.array(found, pa.binary())


def members(maps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in each of ``bitmaps``, in a row, and which set each is from."""
    sizes = pc.binary_length(maps).to_numpy()
    short = np.flatnonzero(sizes % 2 == 0)
    places = [np.frombuffer(b"".join(maps.take(pa.array(short)).to_pylist()), "<u2").astype(np.int64)]
    whose = [np.repeat(short, sizes[short] // 2)]
    for i in np.flatnonzero(sizes % 2):
        places.append(np.flatnonzero(np.unpackbits(np.frombuffer(maps[int(i)].as_py(), np.uint8)[1:])))
        whose.append(np.full(len(places[-1]), i))
    return np.concatenate(places), np.concatenate(whose)


def _postings(words: Words, doc: np.ndarray, word: np.ndarray, rows: int):
    """(pair, plane, size, docs) for the words of a block: who holds each pair, and the digits of how often beyond once."""
    held, times = np.unique(doc * len(words.valid) + word, return_counts=True)
    doc, word = held // len(words.valid), held % len(words.valid)
    links = np.diff(words.first_link)[word]
    at = _places(words.first_link[word], links)
    names, pair = np.unique(words.pairs, return_inverse=True)
    key = pair[at] * PLACES + np.repeat(doc, links)
    order = np.argsort(key)
    key, times = key[order], (np.repeat(times, links) * words.times[at])[order]
    head = np.flatnonzero(np.diff(key, prepend=-1))
    key, more = key[head], (np.add.reduceat(times, head) if len(head) else times) - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        some = key[more >> plane - 1 & 1 > 0] if plane else key
        found, sizes = np.unique(some // PLACES, return_counts=True)
        yield {"pair": names[found], "plane": np.full(len(found), plane, np.int32), "size": sizes, "docs": bitmaps(some % PLACES, sizes, rows)}


def _documents(words: Words, ends: np.ndarray, word: np.ndarray):
    """(at, n_a, n_b, n_groups, n_links, groups) for a block's documents, whose words end at ``ends``."""
    start = 0
    while start < len(ends):
        first = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, first + STEP // 6)))
        cuts = np.concatenate([[first], ends[start:end]]) - first
        own = word[first:ends[end - 1]]
        text = words.groups.take(pa.array(own))
        at = np.frombuffer(text.buffers()[1], np.int64)[text.offset:][cuts]
        groups = pa.Array.from_buffers(pa.large_binary(), end - start, [None, pa.py_buffer(at), text.buffers()[2]])
        counts = {name: np.diff(_ends(column[own])[cuts]) for name, column in
                  (("n_a", words.tokens_a), ("n_b", words.tokens_b), ("n_groups", words.n_groups), ("n_links", words.n_links))}
        yield {"at": np.arange(start, end), **counts, "groups": pc.utf8_rtrim(groups.cast(pa.large_string()), ";")}
        start = end


def _score(postings: pa.Table) -> pa.Table:
    """Add up the scores of a block's pairs by document."""
    postings = postings.combine_chunks()
    places, whose = members(postings.column("docs").combine_chunks())
    plane, count, best = (postings.column(c).to_numpy() for c in ("plane", "count", "best"))
    weight = (1 << np.maximum(plane - 1, 0))[whose]
    n_best, total = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
    np.add.at(total, places, weight * count[whose])
    np.add.at(n_best, places, weight * best[whose])
    at = np.flatnonzero(total)
    return pa.table({"block": np.full(len(at), postings.column("block")[0].as_py()), "at": at.astype(np.int32), "n_best": n_best[at], "count_sum": total[at]})


def align(docs: DataFrame, byte_level: str, pieces: str, kept: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each row of ``docs`` (doc_id, text).

    ``byte_level`` is the file of a byte-level BPE (A), ``pieces`` that of a
    piece model with byte fallback (B).  Both encode a blank and the text,
    special tokens' names being plain text.  Where tokens of both end, the text is
    cut into groups, and a group's tokens are all linked.  ``groups`` reads
    "a1,a2|b1;a3|b2,b3".  A pair's count is the number of rows that hold it
    linked; ``count_sum`` adds it up over a row's links, and ``n_best`` are
    the links whose count no other pair with the same A id exceeds.

    Texts that are null or empty or that B changes have no tokens: zeros and
    an empty string.  Equal rows are rows of their own.  ``groups`` is several
    times as long as the text; ``kept`` says what to store of it, such as a
    digest.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    own = docs.select("doc_id", "text")
    schema = f"block long, at int, doc_id {own.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, " \
             "groups string, pair long, plane int, size int, docs binary"

    def run(batches):
        tokenizers, block = _tokenizers(*shared.value), TaskContext.get().partitionId() << 32
        shape = None

        def rows(columns: dict, n: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pc.cast(pa.array(columns[f.name]), f.type) if f.name in columns else pa.nulls(n, f.type) for f in shape], schema=shape)

        for batch in batches:
            shape = shape or pa.schema([(name, types.get(name) or batch.schema.field("doc_id").type) for name in names])
            for part in slices(batch, "text", BLOCK):
                for start in range(0, part.num_rows, PLACES):
                    now = part.slice(start, PLACES)
                    filled = pc.fill_null(pc.greater(pc.binary_length(now.column("text")), 0), False)
                    full, cut = np.flatnonzero(filled), tokenizers.words(now.column("text").filter(filled))
                    coded = cut.flatten().dictionary_encode()
                    words, word = tokenizers.aligned(coded.dictionary.to_pylist()), coded.indices.to_numpy()
                    sizes = np.zeros(now.num_rows, np.int64)
                    sizes[full] = pc.list_value_length(cut).to_numpy()
                    doc = np.repeat(np.arange(now.num_rows), sizes)
                    changed = np.bincount(doc, ~words.valid[word], now.num_rows) > 0
                    doc, word = doc[~changed[doc]], word[~changed[doc]]
                    sizes[changed] = 0
                    for found in _documents(words, np.cumsum(sizes), word):
                        n = len(found["at"])
                        ids = now.column("doc_id").slice(int(found["at"][0]), n)
                        yield rows({"block": np.full(n, block), "doc_id": ids, **found}, n)
                    for found in _postings(words, doc, word, now.num_rows):
                        n = len(found["pair"])
                        yield rows({"block": np.full(n, block), **found}, n)
                    block += 1

    types = {"block": pa.int64(), "at": pa.int32(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
             "groups": pa.string(), "pair": pa.int64(), "plane": pa.int32(), "size": pa.int32(), "docs": pa.binary()}
    names = ["block", "at", "doc_id", *list(types)[2:]]
    found = stored(own.mapInArrow(run, schema).withColumn("groups", kept(F.col("groups"))), "alignments")
    postings = found.where("pair is not null")
    # Blocks have no document in common, so the sizes of their bitmaps add up.
    counts = postings.where("plane = 0").groupBy("pair").agg(F.sum("size").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    scored = postings.select("block", "pair", "plane", "docs").join(counts.withColumn("best", (F.col("count") == most).cast("long")), "pair")
    sums = scored.drop("pair").groupBy("block").applyInArrow(_score, "block long, at int, n_best long, count_sum long")
    return (found.where("pair is null").join(sums, ["block", "at"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups"))

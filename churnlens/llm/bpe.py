"""Byte-level BPE encoding and decoding with a given rank file.

Whole pre-tokens that are in the vocabulary are resolved by a minimal perfect
hash; the others are merged with a heap over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import re
import sys
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from churnlens.llm.batches import add_columns

#: Pre-tokens whose ids a worker remembers; further ones are encoded each time.
REMEMBERED = 300_000


def members(kind: str, highest: int) -> list[int]:
    """Code points up to ``highest`` that are letters (L) or numbers (N) for tiktoken, whose Unicode version is not Python's."""
    probe = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, highest + 1))))
    return [ord(c) for c in bytes(probe.encode_ordinary(every)).decode()]


@cache
def split_pattern(highest: int = sys.maxunicode) -> re.Pattern:
    """The vocabulary's split pattern, its letter and number classes written as ranges.

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    It is right for texts without code points over ``highest``; classes within 16 bits match faster.
    """
    def ranges(kind: str) -> str:
        runs = [[c for _, c in run] for _, run in itertools.groupby(enumerate(members(kind, highest)), lambda x: x[1] - x[0])]
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    letter, number = ranges("L"), ranges("N")
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def split(text: str) -> list[str]:
    """The pre-tokens of ``text``, which they add up to."""
    narrow = len(text.encode("utf-16-le")) == 2 * len(text)
    return split_pattern(0xFFFF if narrow else sys.maxunicode).findall(text)


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys in n slots, one probe for each lookup.

    Keys fall into buckets; the fullest buckets first look for a displacement
    that puts all their keys in free slots, and buckets of one key point
    straight at a slot that is left over.
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.buckets = len(keys), len(keys) // 2 + 1
        groups: dict[int, list[int]] = {}
        hashes = [xxhash.xxh64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            groups.setdefault(h % self.buckets, []).append(i)
        self.shift, self.slots = np.zeros(self.buckets, np.int32).tolist(), [-1] * self.n
        ordered = sorted(groups.items(), key=lambda g: -len(g[1]))
        for bucket, members in ordered:
            if len(members) == 1:
                break
            for d in itertools.count():
                at = {self._slot(hashes[i], d) for i in members}
                if len(at) == len(members) and all(self.slots[s] < 0 for s in at):
                    break
            self.shift[bucket] = d
            for i in members:
                self.slots[self._slot(hashes[i], d)] = i
        free = (s for s, i in enumerate(self.slots) if i < 0)
        singles = [(bucket, members[0]) for bucket, members in ordered if len(members) == 1]
        for (bucket, i), slot in zip(singles, list(free)):
            self.shift[bucket], self.slots[slot] = -slot - 1, i

    def _slot(self, h: int, d: int) -> int:
        return ((h ^ (d * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.n

    def index(self, key: bytes) -> int:
        """The index of the only key that ``key`` can be (the caller compares them)."""
        h = xxhash.xxh64_intdigest(key)
        d = self.shift[h % self.buckets]
        return self.slots[-d - 1 if d < 0 else self._slot(h, d)]


class Vocabulary(dict):
    """Token ids of a pre-token (as the bytes of 32-bit numbers), found on first use and remembered."""

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash | None = None):
        super().__init__()
        if not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks, self.tokens, self.ids = ranks, list(ranks), list(ranks.values())
        self.whole = whole or PerfectHash(self.tokens)
        by_id = dict(zip(self.ids, self.tokens))
        self.bytes_of = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.whole)

    def __missing__(self, piece: str) -> bytes:
        key = piece.encode()
        i = self.whole.index(key)
        ids = array("i", [self.ids[i]] if self.tokens[i] == key else self.merged(key)).tobytes()
        if len(self) < REMEMBERED and len(key) < 64:
            self[piece] = ids
        return ids

    def merged(self, key: bytes) -> list[int]:
        """Join the neighbours of the lowest rank, leftmost first, until no pair is a token."""
        ranks, end = self.ranks, len(key)
        part: list[bytes | None] = [key[i:i + 1] for i in range(end)]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, key[i:i + 2]) for i in range(end - 1) if (r := ranks.get(key[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if part[i] is None or j == end or part[i] + part[j] != pair:
                continue
            part[i], part[j] = pair, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (r := ranks.get(joined := pair + part[k])) is not None:
                    heapq.heappush(heap, (r, i, joined))
            if (h := before[i]) >= 0 and (r := ranks.get(joined := part[h] + pair)) is not None:
                heapq.heappush(heap, (r, h, joined))
        return [ranks[p] for p in part if p is not None]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        found = [b"".join(map(self.__getitem__, split(text or ""))) for text in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts' bytes: those of all their tokens in a row, cut where the lists end."""
        tokens = self.bytes_of.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        _, places, data = tokens.buffers()
        cuts = np.frombuffer(places, np.int64)[tokens.offset + ends]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts), data]).cast(pa.binary())


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole text, no special tokens (null text: none)."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(rank_file)))
    field = StructField("token_ids", ArrayType(IntegerType()))
    return add_columns(docs, text, [field], lambda texts: [shared.value.encode(texts.to_pylist())])


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that ``token_ids`` stand for (null ids: none)."""
    shared = tokens.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(rank_file)))
    names = [c for c in tokens.columns if c != "decoded"]
    schema = tokens.select(*names).withColumn("decoded", F.lit(b"").cast(BinaryType())).schema

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, shared.value.decode(part.column("token_ids"))], names=schema.names)

    return tokens.select(*names).mapInArrow(run, schema)

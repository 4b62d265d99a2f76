"""Find benchmark items in documents, with spelling changes up to an edit budget.

An item with a budget of e edits is split into e + 1 pieces: a copy within the
budget leaves at least one piece untouched.  All pieces are searched at once,
and around each hit Myers' bit-parallel algorithm measures the edit distance.
Short items must stand in the text as they are, between word borders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.batches import slices

#: Characters of items that are searched in one pass over the documents.
PASS_CHARS = 8_000_000
#: Word characters, but for scripts without blanks between words (such as Thai, Chinese and Japanese).
IN_WORD = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def normal(text: str | None) -> str:
    """Lower case, every run of white space one blank."""
    return " ".join((text or "").lower().split())


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end) of the best match of ``pattern`` anywhere in ``text``; the first of equals."""
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score, best = full, 0, len(pattern), (len(pattern), 0)
    for end, c in enumerate(text, 1):
        eq = where.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
        if score < best[0]:
            best = (score, end)
    return best


def between_words(text: str, start: int, end: int) -> bool:
    """Does text[start:end] neither start nor end inside a word?"""
    return not any(0 < at < len(text) and IN_WORD.match(text[at - 1]) and IN_WORD.match(text[at]) for at in (start, end))


class Items:
    """Benchmark items with the automaton of all their pieces."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.items, self.error_rate, self.min_chars = items, error_rate, min_chars
        self.budget = [int(len(t) * error_rate) if len(t) >= min_chars else 0 for _, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            n = self.budget[k] + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, a))
        self.found = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.found.add_word(piece, (len(piece), places))
        self.found.make_automaton()

    def __reduce__(self):
        return Items, (self.items, self.error_rate, self.min_chars)

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, distance, start, end) of each item's best copy; positions in the normalised text, start rounded."""
        text, best, stretches = normal(text), {}, {}

        def measure(k: int, low: int, high: int) -> None:
            distance, at = nearest(self.items[k][1], text[low:high])
            if distance <= self.budget[k]:
                found = distance, max(0, low + at - len(self.items[k][1])), low + at
                best[k] = min(best.get(k, found), found)

        for end, (size, places) in self.found.iter(text):
            for k, offset in places:
                begin, slack = end + 1 - size - offset, self.budget[k]
                if len(self.items[k][1]) < self.min_chars:
                    if k not in best and between_words(text, begin, end + 1):
                        best[k] = 0, begin, end + 1
                    continue
                low, high = max(0, begin - slack), begin + len(self.items[k][1]) + slack
                # Hits that overlap make one stretch, which is measured once.
                if (known := stretches.get(k)) and low <= known[1] and high >= known[0]:
                    stretches[k] = min(low, known[0]), max(high, known[1])
                else:
                    if known:
                        measure(k, *known)
                    stretches[k] = low, high
        for k, stretch in stretches.items():
            measure(k, *stretch)
        for k, (distance, start, end) in best.items():
            yield self.items[k][0], distance, start, end


def leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 20) -> DataFrame:
    """(doc_id, item_id, distance, start, end): every benchmark item that a document holds.

    ``distance`` is the number of edits, at most ``error_rate`` of the item's
    length.  Case and runs of white space don't count.  Items of under
    ``min_chars`` characters count only where they stand unchanged between word
    borders.  Null and blank items are left out; equal items are reported one by one.  The
    items are searched PASS_CHARS characters at a time, each time in all documents.
    """
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    passes = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS) + 1
    schema = "doc_id long, item_id long, distance int, start int, end int"
    found = None
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        wanted = [(r.item_id, t) for r in rows if (t := normal(r.text))]
        if not wanted:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(Items(wanted, error_rate, min_chars))

        def run(batches, shared=shared):
            for batch in batches:
                for part in slices(batch, "text"):
                    out = [(d, *m) for d, t in zip(*(c.to_pylist() for c in part.columns)) for m in shared.value.matches(t)]
                    columns = list(zip(*out)) or [()] * 5
                    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                     names=["doc_id", "item_id", "distance", "start", "end"])

        hits = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = hits if found is None else found.union(hits)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)

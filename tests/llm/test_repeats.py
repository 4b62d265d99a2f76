"""Removal of repeated text against direct searches over small corpora."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import suffixes
from churnlens.llm.anchors import keyed, without_copies
from churnlens.llm.passages import remove_repeated_passages
from churnlens.llm.suffixes import remove_repeated_strings, suffix_ranks

SCHEMA = "doc_id long, text string"


def corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, with odd rows among them."""
    rnd = random.Random(seed)
    words = ["ab", "é", "the", "x-1", "ñandú", "of", "一二", "long" * 4]
    text = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", " ", "\n", "  ", "  "]) for _ in range(n))
    shared = [text(60) for _ in range(4)]
    rows = [(i, text(rnd.randrange(60)) + rnd.choice(shared)[rnd.randrange(60):] + text(9) + rnd.choice(shared)) for i in range(40)]
    rows += [(50, rows[3][1]), (51, rows[3][1]), (52, None), (53, ""), (54, "ab " * 200), (55, "  "), (None, rows[5][1]), (7, rows[7][1])]
    rnd.shuffle(rows)
    return rows


def order(doc_id):
    return float("inf") if doc_id is None else doc_id


def test_suffix_ranks_sort_all_suffixes():
    rnd = random.Random(3)
    for n in [1, 2, 3, 4, 5, 30, 200, 500]:
        text = np.array([rnd.randrange(1, 4) for _ in range(n)])
        ranks = suffix_ranks(text, 1 << 20)
        assert np.argsort(ranks).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("seed, bucket_bytes", [(1, suffixes.BUCKET_BYTES), (2, suffixes.BUCKET_BYTES), (1, 1000), (2, 1000)])
def test_repeated_strings(spark, monkeypatch, seed, bucket_bytes):
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(suffixes, "SAMPLE", 1)
    rows, size = corpus(seed), 100
    first: dict[bytes, tuple] = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            place = (order(doc_id), at)
            first[data[at:at + size]] = min(first.get(data[at:at + size], place), place)
    want = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - size + 1):
            if first[data[at:at + size]] < (order(doc_id), at):
                gone.update(range(at, at + size))
        runs = sum(i - 1 not in gone for i in gone)
        want.append((order(doc_id), len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), size).collect()
    assert sorted((order(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)


def test_a_common_line_is_dealt_to_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 50_000)
    rnd = random.Random(5)
    text = lambda: "".join(rnd.choice("abcdefgh ") for _ in range(90))
    rows = [(i, f"{text()}\nAll rights reserved by the authors of this page.\n{text()}") for i in range(4000)]
    found = suffixes.dealt_segments(keyed(spark.createDataFrame(rows, SCHEMA)), 100)
    sizes = [r.size for r in found.groupBy("bucket").agg(F.sum(F.octet_length("segment")).alias("size")).collect()]
    assert sum(sizes) > 4000 * 168 and max(sizes) < 3 * 50_000


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rows, size = corpus(seed), 13
    first: dict[tuple, float] = {}
    split = lambda text: [w.decode() for w in (text or "").encode().split()]
    for doc_id, text in rows:
        words = split(text)
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            first[window] = min(first.get(window, order(doc_id)), order(doc_id))
    want = []
    for doc_id, text in rows:
        words, gone = split(text), set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at:at + size])] < order(doc_id):
                gone.update(range(at, at + size))
        want.append((order(doc_id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), size).collect()
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)


def test_thousands_of_equal_rows(spark):
    rnd = random.Random(6)
    text = " ".join(str(rnd.random()) for _ in range(400))
    docs = spark.createDataFrame([(1, text)] * 4000 + [(2, text), (3, "other")], SCHEMA).repartition(8)
    assert without_copies(keyed(docs)).count() == 3
    words = remove_repeated_passages(docs).groupBy("doc_id", "n_removed").count().collect()
    assert sorted(map(tuple, words)) == [(1, 0, 4000), (2, 400, 1), (3, 0, 1)]
    strings = remove_repeated_strings(docs).groupBy("doc_id", "n_removed").count().collect()
    assert sorted(map(tuple, strings)) == [(1, 0, 4000), (2, len(text), 1), (3, 0, 1)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_strings(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0

"""SimHash groups, exact top-k search and the link graph against direct calculations."""

import random

import pytest
import xxhash

from churnlens.llm.graph import components
from churnlens.llm.nearest import top_k
from churnlens.llm.simhash import _linked, links, near_duplicates

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def roots(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_near_duplicates(spark):
    rnd = random.Random(5)
    base = [[rnd.choice("alpha beta Gamma delta é x y z".split()) + str(rnd.randrange(99)) for _ in range(300)] for _ in range(4)]
    rows = []
    for i in range(60):
        words = list(rnd.choice(base))
        for _ in range(rnd.randrange(4)):
            words[rnd.randrange(300)] = "other"
        rows.append((i + 10, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (10, rows[0][1]), (None, rows[3][1]), (None, "alone here now")]
    prints = {text: plain_fingerprint(text) for _, text in rows}
    root = roots(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for doc_id, text in rows:
        if doc_id is not None:
            r = root[prints[text]]
            least[r] = min(least.get(r, doc_id), doc_id)
    want = sorted(((d, prints[t], least.get(root[prints[t]])) for d, t in rows), key=str)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in got), key=str) == want


@pytest.mark.parametrize("limit", [10_000, 20])
def test_links_connect_what_is_near(spark, limit):
    """A dense group of fingerprints, also when its cells are dealt out to several tasks."""
    rnd = random.Random(2)
    prints = {0} | {sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 6))) for _ in range(300)} | {rnd.getrandbits(64) for _ in range(50)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    nodes = sorted(map(signed, prints))
    found = components(links(spark.createDataFrame([(n,) for n in nodes], "fingerprint long"), limit=limit)).collect()
    want = roots(nodes, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {r.node: r.root for r in found} == {n: r for n, r in want.items() if n != r}


def test_linked_emits_no_more_than_a_tree():
    assert len(_linked([0, 1, 2, 4, 7, 1 << 40], 3)) == 5


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100)], "a long, b long")
    assert {(r.node, r.root) for r in components(chain).collect()} == {(i, 0) for i in range(1, 41)}
    assert components(chain.where("a < 0")).count() == 0


def test_top_k(spark):
    rnd = random.Random(7)
    vectors = [(i, [rnd.randrange(-9, 10) for _ in range(4)]) for i in range(300)]
    vectors += [(5, vectors[5][1]), (5, [1, 2]), (300, []), (301, [10 ** 9] * 4), (302, [0, 0, 0, 0])]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for at, (query_id, query) in enumerate(vectors):
        if query_id % 50 == 0 or query_id in (5, 301):
            scores = sorted((-dot(query, v), i) for j, (i, v) in enumerate(vectors) if j != at)[:10]
            want += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = top_k(df, df.where("vec_id % 50 = 0 or vec_id in (5, 301)")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    few = df.where("vec_id in (1, 2, 3)")
    assert top_k(few, few).count() == 6
    assert top_k(df.where("vec_id < 0"), few).count() == 0
    assert top_k(few, few.where("vec_id < 0")).count() == 0

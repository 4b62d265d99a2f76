"""Token alignment against whole texts encoded by the libraries and linked one by one."""

import collections
import random

import numpy as np
import sentencepiece
import tokenizers

from churnlens.llm import alignment, queries

FILES = queries.rank_file("byte_bpe_50k.json"), queries.rank_file("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string"


def plain(texts):
    """Columns of ``align`` for each text, in order."""
    first, second = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    entry = {i: e for e, i in first.get_vocab().items()}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    found, held = [], collections.Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in entry[i]) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b if (p := second.id_to_piece(i))]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append(None)
            continue
        end_a, end_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        groups, last = [], 0
        for cut in sorted({*end_a} & {*end_b}):
            groups.append(([i for i, e in zip(a, end_a) if last < e <= cut], [i for i, e in zip(b, end_b) if last < e <= cut]))
            last = cut
        links = collections.Counter((x, y) for one, other in groups for x in one for y in other)
        held.update(links.keys())
        found.append((len(a), len(b), groups, links))
    most = collections.Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(0,) * 6 + ("",) if f is None else
            (f[0], f[1], len(f[2]), f[3].total(), sum(n for p, n in f[3].items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in f[3].items()),
             ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in f[2])) for f in found]


def test_links_of_odd_texts(spark):
    rnd = random.Random(2)
    texts = [None, "", " ", "  ", "a", " a", "a ", "a\n  b", "\n x", "x ▁y", "<s> </s> <|endoftext|> <0x41> <unk>", "\x00 \x1c\x1f  z", "　 \x85 q",
             "I'll it's", "😀🏳️‍🌈 ﬁ ｱ ́e", "ab " * 1500, "x" * 5000, "-" * 3000 + " 12345678901", "\xa0" * 50, "一二三四五六。" * 20]
    texts += ["".join(rnd.choice("abc the 's \n\t\x85　²一ñ😀12,.'_  ") for _ in range(rnd.randrange(80))) for _ in range(400)]
    texts += ["the same text"] * 50
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    got = alignment.align(spark.createDataFrame(rows, SCHEMA), *FILES).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *p) for (i, _), p in zip(rows, plain(texts))), key=str)


def test_no_rows(spark):
    assert alignment.align(spark.createDataFrame([], SCHEMA), *FILES).collect() == []
    assert [tuple(r) for r in alignment.align(spark.createDataFrame([(1, None)], SCHEMA), *FILES).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_bitmaps_give_back_their_places():
    sets = [[0], list(range(0, 1000, 3)), [5, 999], list(range(1000)), []]
    maps = alignment.bitmaps(np.concatenate(sets).astype(np.int64), np.array([*map(len, sets)]), 1000)
    places, whose = alignment.members(maps)
    assert [sorted(places[whose == i].tolist()) for i in range(5)] == sets
    assert max(len(m.as_py()) for m in maps) < 130


def test_documents_of_a_folder(spark, tmp_path):
    spark.createDataFrame([(1, "hello world"), (2, None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert got[2].groups_sha256 == "" and len(got[1].groups_sha256) == 64 and got[1].n_links == got[1].n_best == got[1].count_sum

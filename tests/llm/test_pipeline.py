"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def texts(n: int) -> list[str]:
    """Made-up texts that have nothing in common."""
    rnd = random.Random(8)
    return [" ".join("".join(rnd.choice("aeiourtns") for _ in range(6)) for _ in range(60)) for _ in range(n)]


def test_near_duplicates_are_dropped_row_by_row(spark):
    a, b, c, d = texts(4)
    rows = [(5, a), (None, a), (3, a), (None, b), (None, b), (7, c), (7, d), (7, d), (9, c)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame([(*r, "en") for r in rows], SCHEMA), "")
    assert got.columns == ["doc_id", "text", "lang"]
    assert sorted((r.text, r.doc_id) for r in got.collect()) == sorted([(a, 3), (b, None), (c, 7), (d, 7)])


def test_leaks_are_dropped_row_by_row(spark, tmp_path):
    item, a, b = texts(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{a} {item}"), (None, a), (4, f"{b} {item}"), (4, b)]
    got = corpus_pipeline.drop_leaks(spark, spark.createDataFrame([(*r, "en") for r in rows], SCHEMA), str(tmp_path))
    assert sorted((r.text, r.doc_id) for r in got.collect()) == sorted([(a, None), (b, 4)])

"""The hot-key split join equals the plain join, including null and missing keys."""

from __future__ import annotations

from collections import Counter

import pytest

from churnlens.operators.joins import hot_keys, split_hot_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    # One key holds a third of the rows; some keys are null or unknown.
    facts = [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(560)] + \
        [(None, i) for i in range(20)] + [("nope", i) for i in range(5)]
    dim = [("hot", "A")] + [(f"k{i}", f"c{i}") for i in range(35)]
    f = spark.createDataFrame(facts, "key string, v int")
    d = spark.createDataFrame(dim, "key string, owner string")
    assert hot_keys(f, "key", 0.1) == ["hot"]
    got = Counter(map(tuple, split_hot_join(f, d, "key", how, hot_share=0.1).collect()))
    want = Counter(map(tuple, f.join(d, "key", how).collect()))
    assert got == want


def test_no_hot_key_is_plain_join(spark):
    f = spark.createDataFrame([(f"k{i}", i) for i in range(100)], "key string, v int")
    d = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "key string, w int")
    assert split_hot_join(f, d, "key", hot_share=0.5).count() == 50

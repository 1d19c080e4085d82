"""Searching long keyword lists by index against trying every keyword."""

import random

import pytest
from pyspark.sql import functions as F

from trendkit.operators import mentions, pattern_index
from trendkit.plans import mention_reports as MR

ALPHABET = "aab c기차😀é.*"


def made_up_lists(rng):
    texts = [(i, rng.choice("xy"), "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(40)))) for i in range(200)]
    texts += [(200, "x", None), (201, None, "abc"), (202, "z", "abc"), (203, "x", "abc" * 3000), (0, "x", "aab")]
    patterns = {(rng.choice("xy"), "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(1, 7)))) for _ in range(400)}
    return texts, [*sorted(patterns), ("x", ""), ("x", None), (None, "abc")]


@pytest.mark.parametrize("part_bytes", [64_000_000, 5_000])  # small: several passes
def test_found_patterns_equal_trying_all(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(pattern_index, "PART_BYTES", part_bytes)
    texts, patterns = made_up_lists(random.Random(4))
    df = spark.createDataFrame(texts, "post_id long, source string, text string")
    found = pattern_index.find_patterns(df, spark.createDataFrame(patterns, "source string, pattern string"), by=["source"])
    want = sorted((i, s, p) for i, s, t in texts for q, p in patterns if t and p and s and s == q and p in t)
    assert sorted((r.post_id, r.source, r.pattern) for r in found.collect()) == want


def test_long_lists_give_the_same_mentions(spark, sf_small, monkeypatch):
    want = MR.extract_mentions_literal(spark, sf_small).collect()
    monkeypatch.setattr(mentions, "FEW_PATTERNS", 0)
    got = MR.extract_mentions_literal(spark, sf_small)
    assert "_sequence" in got._jdf.queryExecution().toString()
    assert sorted(got.collect()) == sorted(want)


def test_a_long_list_is_not_tried_on_every_text(spark):
    # 100,000 keywords on 20,000 texts would be two thousand million comparisons.
    words = spark.range(100_000).select(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 12).alias("pattern"))
    texts = spark.range(20_000).select("id", F.concat(F.lit("said "), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    found = pattern_index.find_patterns(texts, words).where(F.substring("text", 6, 12) == F.col("pattern"))
    assert found.count() == 20_000


@pytest.mark.parametrize("width", [1, 2, 3])
def test_sequences_overlap_and_come_once(spark, width):
    texts = [None, "", "a", "😀é", "ababab", "a\nb\r\n기차😀😀😀 .*"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select("text", pattern_index.sequences(F.col("text"), width).alias("held"))
    # Built-in functions without a lambda run in generated code.
    assert "lambda" not in found._jdf.queryExecution().toString()
    for text, held in found.collect():
        if text:
            assert held == list(dict.fromkeys(text[i:i + width] for i in range(len(text) - width + 1)))
        else:
            assert not held or held == [""]

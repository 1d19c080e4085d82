"""Overlapping periods and stored author sketches against plain readings."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trendkit.operators import mentions as M
from trendkit.operators.spans import merge_spans, overlaps
from trendkit.plans import mention_reports as MR
from trendkit.sources.tables import read_table

START = dt.datetime(2026, 3, 1)
MINUTE = dt.timedelta(minutes=1)


@pytest.mark.parametrize("width", [600, 86_400])
def test_overlaps_equal_all_pairs(spark, width):
    rng = random.Random(8)

    def made_up(name):
        spans = []
        for i in range(120):
            since = START + rng.randrange(5000) * MINUTE
            spans.append((i, rng.choice("aaab"), since, since + rng.choice([0, 1, 10, 60, 1500]) * MINUTE))
        return spans, spark.createDataFrame(spans, f"{name} int, pattern string, since timestamp, until timestamp")
    (left, left_df), (right, right_df) = made_up("l"), made_up("r")
    want = sorted((i, j, max(a, c), min(b, d)) for i, p, a, b in left for j, q, c, d in right if p == q and max(a, c) < min(b, d))
    got = overlaps(left_df, right_df, ["pattern"], width=width).select("l", "r", "since", "until")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_merged_spans_are_unbroken(spark):
    at = lambda m: START + m * MINUTE
    rows = [("a", at(0), at(5)), ("a", at(5), at(9)), ("a", at(1), at(3)), ("a", at(10), at(12)), ("a", at(11), at(11)), ("b", at(2), at(4))]
    got = merge_spans(spark.createDataFrame(rows, "k string, since timestamp, until timestamp"), ["k"]).collect()
    assert sorted(tuple(r) for r in got) == [("a", at(0), at(9)), ("a", at(10), at(12)), ("b", at(2), at(4))]


def want_equal(got, want):
    return got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-3 for k in want)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_audiences_are_close_to_exact_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    authors, active = defaultdict(set), defaultdict(set)
    for r in MR._daily_mentions(spark, data_dir).select("source", "day", "keyword", "author_id").distinct().collect():
        active[r.source].add(r.day)
        for i in range(3):
            authors[r.source, r.day + dt.timedelta(days=i), r.keyword].add(r.author_id)
    want = {(s, d, a, b): (len(authors[s, d, a] | authors[s, d, b]), len(authors[s, d, a] & authors[s, d, b]))
            for s, d, a in authors if d in active[s] for s2, d2, b in authors if (s, d) == (s2, d2) and a < b}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in MR.keyword_audience_overlap(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, (either, both) in want.items():
        allowed = max(1, 0.08 * either)
        assert abs(got[key][0] - either) <= allowed and abs(got[key][1] - both) <= allowed and got[key][1] <= got[key][0]


def test_large_audiences_stay_within_the_bound(spark):
    ids = spark.range(300_000)
    rows = ids.select(F.lit("s").alias("source"), F.lit(dt.date(2026, 3, 1)).alias("day"), F.col("id").alias("author_id"),
                      F.explode(F.array(F.lit("a"), F.when(F.col("id") % 10 == 0, "b"))).alias("keyword")).where("keyword IS NOT NULL")
    (r,) = M.audience_overlap(M.audience_sketches(rows), days=1).collect()
    assert abs(r.authors_either - 300_000) <= 24_000 and abs(r.authors_both - 30_000) <= 24_000

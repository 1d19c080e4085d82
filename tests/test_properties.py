"""Properties over generated inputs: each example is a batch of cases checked in one Spark job."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendkit.functions.text import csv_field, literal_occurrences
from trendkit.operators import mentions as M
from trendkit.operators import trends
from trendkit.sources import interval_files as I
from trendkit.sources import keyed_csv as K
from trendkit.sources.tables import POSTS, TRACKED_TERMS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
# Small alphabets make overlaps, nesting and repeats likely.
TEXT = st.text(alphabet="ab 기차,\"\t", max_size=24)
PATTERN = st.text(alphabet="ab 기차", min_size=1, max_size=4)
T0 = dt.datetime(2026, 3, 2)


@SETTINGS
@given(st.lists(st.tuples(TEXT, PATTERN), min_size=1, max_size=40))
def test_literal_occurrences_equal_python_count(spark, cases):
    df = spark.createDataFrame(cases, "text string, pattern string")
    got = [r["n"] for r in df.select(literal_occurrences(F.col("text"), F.col("pattern"))
                                     .alias("n")).collect()]
    assert got == [t.count(p) for t, p in cases]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40), st.lists(PATTERN, min_size=1, max_size=5),
       st.integers(min_value=1, max_value=7))
def test_counts_do_not_depend_on_partitioning_and_windows_sum_to_totals(spark, texts, patterns,
                                                                        parts):
    rows = [(i, "east", 1, "en", T0 + dt.timedelta(seconds=i), T0, t)
            for i, t in enumerate(texts)]
    rows += rows[: len(rows) // 3]  # redelivered copies
    posts = spark.createDataFrame(rows, POSTS)
    terms = spark.createDataFrame([(i, "east", i + 1, p, T0) for i, p in enumerate(patterns)],
                                  TRACKED_TERMS)
    want = {}
    for t in texts:
        for p in set(patterns):
            if t.count(p):
                key = p.replace(" ", "")
                want[key] = want.get(key, 0) + t.count(p)
    for frame in (posts.coalesce(1), posts.repartition(parts)):
        pm = M.post_mentions(frame, terms, keep=("ts",))
        got = {r["keyword"]: r["mentions"] for r in M.count_mentions(pm).collect()}
        assert got == want
        windows = trends.windowed_counts(pm, 3).groupBy("keyword") \
                        .agg(F.sum("mentions").alias("m")).collect()
        assert {r["keyword"]: r["m"] for r in windows} == want


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=12), st.integers(min_value=-10**12,
                                                             max_value=10**12)),
                min_size=1, max_size=40))
def test_csv_fields_round_trip_through_the_reader(spark, pairs):
    df = spark.createDataFrame(pairs, "keyword string, mentions long")
    lines = df.select(F.concat(csv_field(F.col("keyword")), F.lit(","),
                               F.col("mentions").cast("string")).alias("line"))
    parsed = K.parse_keyed_lines(lines, "fail").collect()
    got = [(r["key"], int(r["value"])) for r in parsed]
    # A leading U+FEFF is read as a byte-order mark, exactly as in exported files.
    assert got == [(k.removeprefix("\ufeff"), v) for k, v in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["east", "east-news", "west"]),
                          st.integers(min_value=0, max_value=10**6),
                          st.text(alphabet="abc기차.+?", min_size=1, max_size=6),
                          st.integers(min_value=-5, max_value=10**10)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1], r[2])))
def test_interval_lines_round_trip_through_the_reader(spark, rows):
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    lines = spark.createDataFrame([(f"/trend/{s}-{(start + 3 * w) * 1000}/part-00000", f"{k}\t{m}")
                                   for s, w, k, m in rows], "file_path string, line string")
    back = I.interval_counts(I.parse_count_lines(lines, root="/trend")).collect()
    got = sorted((r["source"], r["window_start"], r["keyword"], r["mentions"]) for r in back)
    assert got == sorted((s, T0 + dt.timedelta(seconds=3 * w), k, m) for s, w, k, m in rows)

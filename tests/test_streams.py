"""Streaming jobs: hand-built streams with a late row, restarts between files, and table-derived
streams compared with the batch jobs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trendkit.plans import feed_jobs as FJ
from trendkit.plans import mention_reports as MR
from trendkit.plans import stream_jobs as SJ
from trendkit.plans import totals_jobs as TJ
from trendkit.sinks.batch_log import BatchLog, spans, summed
from trendkit.sinks.interval_table import read_interval_table, write_interval_table
from trendkit.sinks.totals_store import TotalsStore
from trendkit.sources.interval_files import parse_count_lines
from trendkit.sources.tables import POSTS, read_table
from trendkit.streaming.outputs import KeptOnce
from trendkit.streaming.sources import read_stream

T0 = dt.datetime(2024, 1, 1)
# Four landing files of made-up posts on one source; the last holds a row that arrives late.
FILES = [
    [(1, 0, "fox"), (2, 2, "fox fox"), (3, 3, "owl")],
    [(4, 30, "fox")],
    [(5, 31, "owl"), (5, 31, "owl")],
    [(6, 1, "fox")],
]


def _rows(batch, arrival_s=None):
    out = []
    for post_id, sec, text in batch:
        ts = T0 + dt.timedelta(seconds=sec)
        got = T0 + dt.timedelta(seconds=arrival_s if arrival_s is not None else sec + 1)
        out.append((post_id, "east", 7, "en", ts, got, text))
    return out


@pytest.fixture()
def terms(spark):
    return spark.createDataFrame(
        [(1, "east", 1, "fox", T0), (2, "east", 2, "owl", T0)],
        "term_id long, source string, rank int, pattern string, listed_at timestamp")


def _land(spark, folder, i):
    arrival = 40 if i == 3 else None
    spark.createDataFrame(_rows(FILES[i], arrival), POSTS).coalesce(1) \
         .write.mode("append").parquet(folder)


def _run_file_by_file(spark, run):
    """Land one file at a time and restart the job from its folder after each one."""
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="job-")
    result = None
    for i in range(len(FILES)):
        _land(spark, landing, i)
        result = run(read_stream(spark, landing, POSTS), f"{work}/job")
    return result


def _tuples(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_complete_windows_keep_late_rows_across_restarts(spark, terms):
    got = _run_file_by_file(spark, lambda s, f: SJ.run_window_counts(s, terms, f, "3 seconds"))
    assert _tuples(got, ["window_start", "keyword", "mentions"]) == [
        (T0, "fox", 4), (T0 + dt.timedelta(seconds=3), "owl", 1),
        (T0 + dt.timedelta(seconds=30), "fox", 1), (T0 + dt.timedelta(seconds=30), "owl", 1)]


def test_posts_hours_behind_the_newest_still_count(spark, terms):
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="job-")
    for batch in ([(1, 20_000, "fox")], [(2, 0, "fox")], [(3, 10_000, "fox"), (2, 0, "fox")]):
        spark.createDataFrame(_rows(batch), POSTS).coalesce(1).write.mode("append").parquet(landing)
        posts = read_stream(spark, landing, POSTS)
        totals = SJ.run_running_totals(posts, terms, f"{work}/totals")
        unique = SJ.run_dedup_posts(posts, f"{work}/dedup")
        kept = SJ.run_filter_tracked(posts, terms, f"{work}/kept")
        table, _ = SJ.run_ingest_posts(posts, f"{work}/ingest")
    assert _tuples(totals, ["keyword", "mentions"]) == [("fox", 3)]
    for found in (unique, kept, table):
        assert _tuples(found, ["post_id"]) == [(1,), (2,), (3,)]


def test_append_windows_drop_rows_behind_watermark(spark, terms):
    got = _run_file_by_file(spark, lambda s, f: SJ.run_closed_windows(s, terms, f))
    assert _tuples(got, ["window_start", "keyword", "mentions"]) == [
        (T0, "fox", 3), (T0 + dt.timedelta(seconds=3), "owl", 1)]


def test_running_totals_survive_restarts(spark, terms):
    got = _run_file_by_file(spark, lambda s, f: SJ.run_running_totals(s, terms, f))
    assert _tuples(got, ["keyword", "mentions"]) == [("fox", 5), ("owl", 2)]


def test_interval_table_stream_adds_to_its_partitions(spark, terms):
    got = _run_file_by_file(spark, lambda s, f: SJ.run_mention_intervals(s, terms, f))
    assert _tuples(got, ["source", "window_start", "keyword", "mentions"]) == [
        ("east", T0, "fox", 4), ("east", T0 + dt.timedelta(seconds=3), "owl", 1),
        ("east", T0 + dt.timedelta(seconds=30), "fox", 1),
        ("east", T0 + dt.timedelta(seconds=30), "owl", 1)]


def test_interval_table_batches_add_up_and_replace_themselves(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="table-"), "trend")
    schema = "source string, window_start timestamp, keyword string, mentions long"
    day2 = T0 + dt.timedelta(days=1)
    counts = spark.createDataFrame([("east", T0, "a", 2), ("east", T0, "b", 1), ("west", day2, "a", 5)], schema)
    write_interval_table(counts, root)
    write_interval_table(counts, root)
    write_interval_table(spark.createDataFrame([("east", T0, "b", 9)], schema), root, batch=1)
    got = _tuples(read_interval_table(spark, root), ["source", "window_start", "keyword", "mentions"])
    assert got == [("east", T0, "a", 2), ("east", T0, "b", 10), ("west", day2, "a", 5)]


def test_replayed_batches_keep_each_post_once(spark):
    kept = KeptOnce(spark, tempfile.mkdtemp(prefix="kept-") + "/posts", POSTS)
    first, second = (spark.createDataFrame(_rows(b), POSTS) for b in ([(1, 0, "a"), (2, 1, "b")], [(1, 0, "a"), (3, 2, "c")]))
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        added = _tuples(kept.add(batch, batch_id), ["post_id"])
    assert added == [(3,)]
    assert _tuples(kept.rows(), ["post_id"]) == [(1,), (2,), (3,)]
    assert kept.rows().columns == POSTS.fieldNames()


def test_preview_holds_the_largest_counts_of_every_interval(spark):
    terms = spark.createDataFrame([(i, "east", i, f"k{i:02d}", T0) for i in range(12)],
                                  "term_id long, source string, rank int, pattern string, listed_at timestamp")
    texts = [(i, 3 * (i % 2), " ".join(f"k{j:02d}" for j in range(i))) for i in range(1, 13)]
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(_rows(texts), POSTS).write.mode("append").parquet(landing)
    got = SJ.run_preview(read_stream(spark, landing, POSTS), terms, tempfile.mkdtemp(prefix="preview-")).collect()
    for second in (0, 3):
        shown = sorted((r["position"], r["keyword"], r["mentions"]) for r in got
                       if r["window_start"] == T0 + dt.timedelta(seconds=second))
        counts = {f"k{j:02d}": sum(1 for i, s, _ in texts if s == second and i > j) for j in range(12)}
        want = sorted(((-n, k) for k, n in counts.items() if n))[:10]
        assert shown == [(p, k, -n) for p, (n, k) in enumerate(want, 1)]


def test_both_loaders_take_a_count_file_once(spark):
    stored = spark.createDataFrame([("east", "a", 10)], SJ.TOTALS)
    work, landing = tempfile.mkdtemp(prefix="job-"), tempfile.mkdtemp(prefix="lines-")
    schema = "file_path string, line_no int, line string"
    lines = spark.createDataFrame([("/trend/east-3000/part-00000", 1, "a\t5"),
                                   ("/trend/east-3000/part-00000", 2, "broken")], schema)
    lines.write.mode("append").parquet(landing)
    stream = read_stream(spark, landing, lines.schema)
    assert _tuples(SJ.run_interval_files_to_totals(stream, stored, work), ["mentions"]) == [(15,)]
    store = TotalsStore(spark, f"{work}/store")
    assert _tuples(TJ.load_lines_into_store(store, parse_count_lines(lines)), ["mentions"]) == [(15,)]
    assert _tuples(store.rejected_lines(), ["source", "rejected"]) == [("east", 1)]


def test_dedup_and_filter_emit_each_post_once(spark, terms):
    got = _run_file_by_file(spark, lambda s, f: SJ.run_dedup_posts(s, f))
    assert sorted(r["post_id"] for r in got.collect()) == [1, 2, 3, 4, 5, 6]
    kept = _run_file_by_file(spark, lambda s, f: SJ.run_filter_tracked(s, terms, f))
    assert sorted(r["post_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6]


def test_ingest_quarantines_invalid_rows(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = _rows(FILES[0]) + [(None, "east", 7, "en", T0, T0, "x"),
                              (9, None, 7, "en", None, T0, "y"), (1, "east", 7, "en", T0,
                                                                  T0 + dt.timedelta(seconds=1),
                                                                  "fox")]
    spark.createDataFrame(rows, POSTS).write.parquet(landing, mode="append")
    table, quarantine = SJ.run_ingest_posts(read_stream(spark, landing, POSTS),
                                            tempfile.mkdtemp(prefix="ingest-"))
    assert sorted(r["post_id"] for r in table.collect()) == [1, 2, 3]
    assert sorted(r["reason"] for r in quarantine.collect()) == [
        "post_id is missing", "source is missing; ts is missing"]


def test_batch_log_replay_replaces_its_batch(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="log-") + "/out", SJ.TOTALS, summed("mentions"))
    df = spark.createDataFrame([("east", "a", 1)], SJ.TOTALS)
    log.write(df, 0)
    log.write(df, 0)
    log.write(spark.createDataFrame([("east", "a", 3)], SJ.TOTALS), 1)
    assert [tuple(r) for r in log.rows().collect()] == [("east", "a", 4)]


def test_spans_cover_all_batches_in_few_folders():
    for batches in (0, 1, 9, 10, 11, 99, 100, 234, 10_000, 98_765):
        held = [b for first, last in spans(batches) for b in range(first, last + 1)]
        assert held == list(range(batches))
        assert len(list(spans(batches))) == sum(map(int, str(batches)))


def test_many_small_batches_stay_in_few_files(spark):
    folder = tempfile.mkdtemp(prefix="many-")
    log = BatchLog(spark, f"{folder}/log", SJ.TOTALS, summed("mentions"))
    for batch in [*range(100), 99, *range(100, 112)]:  # batch 99, which merges a hundred, is replayed
        log.write(spark.createDataFrame([("east", "a", 1), ("east", f"k{batch % 3}", 1)], SJ.TOTALS).coalesce(1), batch)
    assert log.batches() == 112
    assert len(log.before(112).inputFiles()) <= 8
    assert _tuples(log.rows(), ["keyword", "mentions"]) == [("a", 112), ("k0", 38), ("k1", 37), ("k2", 37)]
    assert _tuples(log.before(100), ["keyword", "mentions"]) == [("a", 100), ("k0", 34), ("k1", 33), ("k2", 33)]


def test_many_batches_of_posts_and_totals(spark):
    folder = tempfile.mkdtemp(prefix="many-")
    kept, store = KeptOnce(spark, f"{folder}/posts", POSTS), TotalsStore(spark, f"{folder}/store")
    for batch in [*range(10), 9, 10, 11]:  # every batch brings a new post and the two before it again
        posts = spark.createDataFrame(_rows([(n, 40_000 * n, "a") for n in range(max(0, batch - 2), batch + 1)]), POSTS)
        assert _tuples(kept.add(posts, batch), ["post_id"]) == [(batch,)]
        store.apply(f"b{batch}", spark.createDataFrame([("east", "a", 1)], SJ.TOTALS))
    assert _tuples(kept.rows(), ["post_id"]) == [(n,) for n in range(12)]
    assert _tuples(store.latest(), ["source", "keyword", "mentions"]) == [("east", "a", 12)]
    assert store.committed("b3") and not store.committed("b12")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_table_streams_equal_batch_jobs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    w = ["source", "window_start", "keyword", "mentions"]
    assert _tuples(SJ.stream_window_mentions_complete(spark, data_dir), w) == \
        _tuples(MR.windowed_mentions_3s(spark, data_dir), w)
    assert _tuples(SJ.stream_interval_table(spark, data_dir), w) == \
        _tuples(MR.windowed_mentions_3s(spark, data_dir), w)
    t = ["source", "keyword", "mentions"]
    assert _tuples(SJ.stream_running_totals(spark, data_dir), t) == \
        _tuples(MR.count_mentions_by_source(spark, data_dir), t)
    ten = SJ.stream_window_mentions_10s(spark, data_dir)
    assert _tuples(ten.groupBy("source", "keyword").agg(F.sum("mentions").alias("mentions")),
                   t) == _tuples(MR.count_mentions_by_source(spark, data_dir), t)
    assert _tuples(SJ.stream_interval_files_to_totals(spark, data_dir), t) == \
        _tuples(TJ.load_interval_folders_into_totals(spark, data_dir), t)
    p = ["post_id", "source", "ts", "text"]
    assert _tuples(SJ.stream_filter_tracked(spark, data_dir), p) == \
        _tuples(MR.filter_tracked_posts(spark, data_dir), p)
    h = ["feed_id", "position", "title", "link", "clock"]
    assert _tuples(SJ.stream_feed_headlines(spark, data_dir), h) == \
        _tuples(FJ.feed_headlines(spark, data_dir), h)
    posts = read_table(spark, data_dir, "posts")
    assert _tuples(SJ.stream_dedup_posts(spark, data_dir), POSTS.fieldNames()) == \
        _tuples(posts.dropDuplicates(["post_id"]), POSTS.fieldNames())


def test_sliding_windows_cover_each_mention_six_times(spark, sf_small):
    slid = SJ.stream_sliding_mentions(spark, sf_small)
    starts = slid.select(F.unix_micros("window_start").alias("us")).collect()
    assert all(r["us"] % 10_000_000 == 0 for r in starts)
    total = slid.agg(F.sum("mentions")).first()[0]
    assert total == 6 * MR.count_mentions_total(spark, sf_small).agg(F.sum("mentions")).first()[0]


def test_table_stream_in_many_files_survives_restarts(spark, sf_small):
    posts = read_table(spark, sf_small, "posts")
    landing = tempfile.mkdtemp(prefix="posts-")
    work = tempfile.mkdtemp(prefix="job-") + "/job"
    terms = read_table(spark, sf_small, "tracked_terms")
    # Files land in arrival order: four consecutive ranges of received_at.
    lo, hi = posts.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    step = (hi - lo) // 4 + 1
    split = posts.withColumn("_k", (F.unix_micros("received_at") - F.lit(lo)) / F.lit(step)).withColumn(
        "_k", F.col("_k").cast("int"))
    got = None
    for k in range(4):
        split.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(landing)
        got = SJ.run_running_totals(read_stream(spark, landing, POSTS, max_files_per_trigger=1),
                                    terms, work)
    t = ["source", "keyword", "mentions"]
    assert _tuples(got, t) == _tuples(MR.count_mentions_by_source(spark, sf_small), t)

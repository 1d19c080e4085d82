"""Joined, alerting and sessionised streams against plain readings of the stored tables."""

import datetime as dt
from collections import defaultdict

import pytest

from trendkit.operators import mentions as M
from trendkit.plans import live_jobs as L
from trendkit.sources.tables import PORTAL_PAGES, POSTS, read_table
from trendkit.streaming.joins import trending_posts
from trendkit.streaming.sources import read_stream

HOUR, UTC = dt.timedelta(hours=1), dt.timezone.utc


def in_files(spark, table, order, schema, folder, parts):
    """Write a table as ``parts`` files in arrival order; yields a stream over those written so far."""
    rows = table.orderBy(order).collect()
    for i in range(parts):
        part = rows[i * len(rows) // parts:(i + 1) * len(rows) // parts]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        yield read_stream(spark, folder, schema, max_files_per_trigger=1)


def plain_sessions(posts):
    by_author = defaultdict(set)
    for p in posts:
        if p.received_at <= p.ts + 6 * HOUR:
            by_author[p.author_id].add((p.ts, p.post_id, p.source))
    found = []
    for author, mine in by_author.items():
        run = []
        for post in sorted(mine):
            if run and post[0] - run[-1][0] > HOUR / 2:
                found.append((author, run[0][0], run[-1][0], len(run), len({p[2] for p in run})))
                run = []
            run.append(post)
        found.append((author, run[0][0], run[-1][0], len(run), len({p[2] for p in run})))
    return sorted(found)


@pytest.mark.parametrize("which,parts", [("sf_small", 1), ("sf_small", 3), ("odd_dir", 1)])
def test_sessions_equal_sorted_posts(spark, request, tmp_path, which, parts):
    table = read_table(spark, request.getfixturevalue(which), "posts")
    for i, posts in enumerate(in_files(spark, table, "received_at", POSTS, f"{tmp_path}/posts", parts)):
        got = L.run_author_sessions(posts, f"{tmp_path}/job", ended=i == parts - 1)
    assert sorted(tuple(r) for r in got.collect()) == plain_sessions(table.collect())


def test_late_post_joins_the_sessions_around_it_and_a_pause_may_last_30_minutes(spark, tmp_path):
    # Made-up posts: the third arrives last and fills the gap between the first two.
    start = dt.datetime(2026, 3, 2, 12)
    at = lambda m, late=0: (start + dt.timedelta(minutes=m), start + dt.timedelta(minutes=m + late))
    rows = [(1, "x", 7, None, *at(0), "a"), (2, "y", 7, None, *at(50), "b"), (3, "x", 7, None, *at(25, 300), "c"),
            (4, "x", 8, None, *at(0), "d"), (5, "x", 8, None, *at(30), "e"), (6, "x", 8, None, *at(61), "f")]
    for i in range(len(rows)):
        spark.createDataFrame(rows[i:i + 1], POSTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/posts")
    got = L.run_author_sessions(read_stream(spark, f"{tmp_path}/posts", POSTS, max_files_per_trigger=1), f"{tmp_path}/job")
    assert sorted((r.author_id, r.posts, r.sources) for r in got.collect()) == [(7, 3, 2), (8, 1, 1), (8, 2, 1)]


def plain_alerts(mentions):
    """Replay of hourly counts per source and keyword."""
    counts = defaultdict(lambda: defaultdict(int))
    for m in mentions:
        if m.received_at <= m.ts + HOUR / 6:
            counts[m.source, m.keyword][m.ts.replace(minute=0, second=0, microsecond=0)] += m.mentions
    found = []
    for key, hours in counts.items():
        run, hour = [], min(hours)
        while hour <= max(hours) + HOUR:
            before = [hours.get(hour - i * HOUR, 0) for i in range(1, 25) if hour - i * HOUR >= min(hours)]
            n = hours.get(hour, 0)
            if before and n >= 5 and n > 3 * sum(before) / len(before):
                run.append((hour, n))
            elif run:
                found.append((*key, run[0][0], run[-1][0] + HOUR, sum(n for _, n in run), max(n for _, n in run)))
                run = []
            hour += HOUR
    return sorted(found)


@pytest.mark.parametrize("which,parts", [("sf_mid", 1), ("sf_mid", 3), ("odd_dir", 1)])
def test_alerts_equal_a_replay(spark, request, tmp_path, which, parts):
    data_dir = request.getfixturevalue(which)
    table, terms = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "tracked_terms")
    for i, posts in enumerate(in_files(spark, table, "received_at", POSTS, f"{tmp_path}/posts", parts)):
        got = L.run_burst_alerts(posts, terms, f"{tmp_path}/job", ended=i == parts - 1)
    want = plain_alerts(M.post_mentions(table, terms, keep=("ts", "received_at")).collect())
    assert want and sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("which,first", [("sf_small", None), ("sf_small", "posts"), ("sf_small", "pages"), ("odd_dir", None)])
def test_trending_posts_equal_the_batch_join_whichever_stream_is_ahead(spark, request, tmp_path, which, first):
    data_dir = request.getfixturevalue(which)
    posts, pages = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "portal_pages")
    sides = {"posts": in_files(spark, posts, "received_at", POSTS, f"{tmp_path}/posts", 2),
             "pages": in_files(spark, pages, "fetched_at", PORTAL_PAGES, f"{tmp_path}/pages", 2)}
    current = {name: next(side) for name, side in sides.items()}
    for name in [first] * bool(first) + ["pages", "posts"]:
        L.run_trending_posts(current["posts"], current["pages"], f"{tmp_path}/job")
        current[name] = next(sides[name], current[name])
    got = L.run_trending_posts(current["posts"], current["pages"], f"{tmp_path}/job").collect()
    want = trending_posts(posts.where(L.in_time(10)), pages).distinct().collect()
    assert want and sorted(got) == sorted(want)


def test_keyword_listed_by_many_pages_matches_a_post_once_up_to_30_minutes_later(spark):
    start = dt.datetime(2026, 3, 2, 10, 20)
    html = "<div class='trend_box'><span class='kw'>snow</span></div>"
    fetched = [start + dt.timedelta(seconds=s) for s in range(0, 1200, 60)]  # in two half hours, the last at 10:39
    pages = spark.createDataFrame([(i, "east", t, "u", html) for i, t in enumerate(fetched)], PORTAL_PAGES)
    micro = dt.timedelta(microseconds=1)
    written = [start - micro, start, fetched[9], fetched[-1] + HOUR / 2, fetched[-1] + HOUR / 2 + micro]
    posts = spark.createDataFrame([(i, "east", 1, "en", t, t, "first snow") for i, t in enumerate(written)], POSTS)
    assert sorted(r.post_id for r in trending_posts(posts, pages).collect()) == [1, 2, 3]

"""Values of reports without reference SQL, against plain readings of the same tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.test_feeds import _docs, _items
from trendkit.operators import trends
from trendkit.plans import mention_reports as MR
from trendkit.plans import reject_jobs as RJ

BOTH = pytest.mark.parametrize("which", ["sf_small", "odd_dir"])


def _rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("FROM ", f"FROM '{data_dir}/").replace("#", ".parquet'")).fetchall()


def _patterns(data_dir):
    found = defaultdict(set)
    for source, pattern in _rows(data_dir, "SELECT source, pattern FROM tracked_terms#"):
        if pattern:
            found[source].add(pattern)
    return found


@BOTH
def test_regex_counts_and_heavy_keywords(spark, request, which):
    data_dir = request.getfixturevalue(which)
    patterns, want = _patterns(data_dir), Counter()
    for _, source, text in _rows(data_dir, "SELECT DISTINCT post_id, source, text FROM posts#"):
        for p in patterns[source]:
            want.update((source, m.group().replace(" ", "")) for m in re.finditer(p, text or ""))
    got = MR.count_mentions_regex_by_source(spark, data_dir).collect()
    assert {(r["source"], r["keyword"]): r["mentions"] for r in got} == want
    totals = Counter()
    for (_, keyword), n in want.items():
        totals[keyword] += n
    heavy = {r["keyword"]: r["mentions_estimate"] for r in MR.approx_heavy_regex_keywords(spark, data_dir).collect()}
    every = sum(want.values())
    assert {k for k, n in totals.items() if n > every / 100} <= heavy.keys()
    assert all(totals[k] >= every / 200 and abs(n - totals[k]) <= every / 200 for k, n in heavy.items())


@BOTH
def test_estimated_authors_and_lateness(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {(r["source"], r["keyword"]): r["authors"] for r in MR.distinct_authors_per_keyword(spark, data_dir).collect()}
    got = {(r["source"], r["keyword"]): r["authors_estimate"]
           for r in MR.approx_distinct_authors_per_keyword(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] == n if n < 100 else abs(got[k] - n) <= n / 20 for k, n in exact.items())
    late = defaultdict(list)
    for _, source, seconds in _rows(data_dir, "SELECT DISTINCT post_id, source, epoch_us(received_at) - epoch_us(ts) FROM posts#"):
        late[source].append(seconds / 1e6)
    for r in MR.approx_lateness_quantiles(spark, data_dir).collect():
        values = sorted(late[r["source"]])
        assert r["posts"] == len(values)
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below = sum(v < r[name] for v in values)
            up_to = sum(v <= r[name] for v in values)
            assert below - 2 <= share * len(values) <= up_to + 2


@BOTH
def test_rejected_and_loaded_records_are_all_records(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    got = RJ.rejected_records(spark, data_dir, out=str(tmp_path / "rejects")).collect()
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == len(got)
    rejected = {(r["input"], r["record"]): (r["reason"], r["raw"]) for r in got}
    want = {}
    for path, no, line in _rows(data_dir, "SELECT file_path, line_no, line FROM count_files#"):
        tokens = line.strip(" \t\r\n\f")
        tokens = re.split("[ \t\r\n\f]+", tokens) if tokens else []
        number = len(tokens) > 1 and re.fullmatch("[+-]?[0-9]+", tokens[1]) and abs(int(tokens[1])) < 2**63
        if re.fullmatch(r"/trend/[^/]+-[0-9]+/[^/]+", path) and not number:
            want["count_files", f"{path}:{no}"] = ("malformed", line)
    for path, no, line in _rows(data_dir, "SELECT file_path, line_no, line FROM board_lines#"):
        if "," not in re.sub(r'(^|,)"(?:[^"]|"")*(?:"|$)', r"\1", line.removeprefix("﻿")):
            want["board_lines", f"{path}:{no}"] = ("malformed", line)
    for feed_id, _, _, body in _docs(data_dir):
        if _items(body) is None:
            want["feed_docs", str(feed_id)] = ("missing" if body is None else "failed", body)
    assert rejected == want


@BOTH
def test_emerging_words(spark, request, which):
    data_dir = request.getfixturevalue(which)
    tracked = {w for ps in _patterns(data_dir).values() for p in ps for w in p.lower().split()}
    authors, days = defaultdict(set), set()
    for source, author, day, text in _rows(data_dir, "SELECT source, author_id, epoch_us(ts) // 86400000000, text FROM posts#"):
        days.add((source, day))
        for w in set((text or "").lower().split()) - tracked:
            authors[source, day, w].add(author)
    ranked = defaultdict(list)
    for (source, day, w), who in authors.items():
        if (source, day - 1) in days:
            before = len(authors.get((source, day - 1, w), ()))
            ranked[source, day].append((-(len(who) + 1) / (before + 1), -len(who), w, before))
    want = {(source, day, i): (w, -n, before) for (source, day), words in ranked.items()
            for i, (_, n, w, before) in enumerate(sorted(words)[:10], 1)}
    got = {(r["source"], r["day"].toordinal() - 719163, r["position"]): (r["word"], r["authors"], r["prev_authors"])
           for r in MR.emerging_words(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("busy_posts", [0, 1, 1000])  # all, some and no authors are busy
def test_emerging_words_of_busy_and_other_authors(spark, monkeypatch, busy_posts):
    monkeypatch.setattr(trends, "BUSY_POSTS", busy_posts)
    day = [dt.datetime(2026, 3, d, 12) for d in (2, 3)]
    posts = [(1, "x", 1, day[0], "Rain"), (2, "x", 1, day[1], "rain\u00a0SUN"), (3, "x", 1, day[1], "sun wind"),
             (3, "x", 1, day[1], "sun wind"), (4, "x", 2, day[1], " sun"), (5, "x", 3, day[1], None), (6, "x", 3, day[1], ""),
             (7, "x", None, day[1], "wind"), (8, None, 4, day[1], "wind"), (9, "y", 5, day[1], "hail")]
    found = trends.emerging_words(spark.createDataFrame(posts, "post_id long, source string, author_id long, ts timestamp, text string"),
                                  spark.createDataFrame([("Hail",), (None,)], "pattern string"))
    # Posts without an author count as one author's.
    assert sorted((r.source, r.position, r.word, r.authors, r.prev_authors) for r in found.collect()) == [
        ("x", 1, "sun", 2, 0), ("x", 2, "wind", 2, 0), ("x", 3, "rain", 1, 1)]

"""Feed flattening against a brute-force reading with the standard XML parser."""

import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from trendkit.plans import feed_jobs as J

CLOCK = re.compile(r"\d\d:\d\d:\d\d")


def _items(body):
    if body is None:
        return None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    if root.tag != "rss" or root.find("channel") is None:
        return None
    out = []
    for item in root.find("channel").findall("item"):
        def text(name):
            el = item.find(name)
            return None if el is None else (el.text or "")
        out.append((text("title"), text("link"), text("description"), text("pubDate")))
    return out


def _docs(data_dir):
    return duckdb.connect().execute(
        f"SELECT feed_id, url, fetched_at, body FROM '{data_dir}/feed_docs.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_items_and_headlines(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = set()
    for fid, _, _, body in _docs(data_dir):
        for pos, it in enumerate(_items(body) or [], 1):
            want.add((fid, pos) + it)
    got = {tuple(r) for r in J.feed_items(spark, data_dir).collect()}
    assert got == want
    heads = {tuple(r) for r in J.feed_headlines(spark, data_dir).collect()}

    def clock(d):
        if d is None:
            return None
        m = CLOCK.search(d)
        return m.group(0) if m else d
    assert heads == {(w[0], w[1], w[2], w[3], clock(w[5])) for w in want if w[1] <= 10}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_parse_report(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {}
    for fid, url, _, body in _docs(data_dir):
        items = _items(body)
        status = "missing" if body is None else "failed" if items is None else \
            "empty" if not items else "ok"
        want[fid] = (url, status, len(items or []), sum(1 for i in items or [] if i[3] is None))
    got = {r["feed_id"]: (r["url"], r["status"], r["items"], r["undated"])
           for r in J.feed_parse_report(spark, data_dir).collect()}
    assert got == want


def test_news_box_is_latest_music_feed(spark, sf_mid):
    docs = [d for d in _docs(sf_mid) if d[1].endswith("/rss/music") and _items(d[3])]
    fid = max(docs, key=lambda d: (d[2], d[0]))[0]
    rows = J.news_headlines_job(spark, sf_mid).collect()
    assert {r["feed_id"] for r in rows} == {fid}
    assert sorted(r["position"] for r in rows) == list(range(1, min(10, len(_items(
        [d for d in docs if d[0] == fid][0][3]))) + 1))

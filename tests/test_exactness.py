"""Parsing and rounding rules against Python's own arithmetic and CSV reader."""

import csv
import random

from trendkit.operators.feeds import parse_feeds
from trendkit.operators.totals import share_of_total
from trendkit.sources.keyed_csv import parse_keyed_lines


def test_shares_equal_whole_number_arithmetic(spark):
    rng = random.Random(1)
    rows = [("a", "x", 2_000), ("a", "y", 3_998_001), ("zero", "x", 0), ("minus", "x", -7), ("minus", "y", 2)]
    rows += [(f"s{i % 20}", f"k{i}", rng.randrange(-(1 << 30), 1 << 40)) for i in range(400)]
    totals = {}
    for source, _, n in rows:
        totals[source] = totals.get(source, 0) + n
    got = share_of_total(spark.createDataFrame(rows, "source string, keyword string, mentions long")).collect()
    assert len(got) == len(rows)
    for r in got:
        total = totals[r.source]
        assert r.percent == ((2000 * r.mentions + total) // (2 * total) / 10 if total else None)


def test_quoted_fields_follow_the_csv_rules(spark):
    rng = random.Random(2)
    fields = ["a", "", "a,b", 'say ""', '"', "x" * 100_000, '"' * 20_000, " 007 ", "é, 기차"]
    lines = [",".join('"' + f.replace('"', '""') + '"' if rng.random() < 0.5 or set(f) & set(',"') else f
                      for f in rng.choices(fields, k=rng.randrange(1, 4))) for _ in range(200)]
    lines += ['"a,b"', '"a,b",1', 'a,"b,c', '"a"b,c', '"a,1']
    got = parse_keyed_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")).collect()
    want = {i: tuple(f[:2]) for i, x in enumerate(lines) for f in csv.reader([x]) if len(f) > 1}
    assert {r.i: (r.key, r.value) for r in got} == want


def test_documents_with_content_after_the_root_fail(spark):
    good = "<rss><channel><item><title><![CDATA[a </rss> b]]></title></item></channel></rss>"
    tails = {"": "ok", " \n<!-- end </rss> --> ": "ok", "text": "failed", "<open>": "failed", good: "failed"}
    docs = spark.createDataFrame([(t, good + t) for t in tails], "tail string, body string")
    assert {r.tail: r.status for r in parse_feeds(docs).select("tail", "status").collect()} == tails

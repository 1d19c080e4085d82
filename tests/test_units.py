"""Small hand-built cases: matching rules, CSV parsing, totals, rounding and prefix lookups."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendkit.operators import charts as C
from trendkit.operators import mentions as M
from trendkit.operators import totals as T
from trendkit.operators import trends
from trendkit.plans.mention_reports import filter_tracked
from trendkit.sinks import text_outputs as out
from trendkit.sources import keyed_csv as K
from trendkit.sources.collections import fit_schema
from trendkit.sources.tables import POSTS, TRACKED_TERMS

T0 = dt.datetime(2026, 3, 2)


def _posts(spark, texts, source="east"):
    rows = [(i + 1, source, 1, "en", T0, T0, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, POSTS)


def _terms(spark, patterns, source="east"):
    rows = [(i + 1, source, i + 1, p, T0) for i, p in enumerate(patterns)]
    return spark.createDataFrame(rows, TRACKED_TERMS)


def _literal(spark, texts, patterns):
    counts = M.count_mentions(M.post_mentions(_posts(spark, texts), _terms(spark, patterns),
                                              keep=()))
    return {r["keyword"]: r["mentions"] for r in counts.collect()}


def _regex(spark, texts, patterns):
    rows = M.extract_regex_mentions(_posts(spark, texts), _terms(spark, patterns)).collect()
    out_ = {}
    for r in rows:
        out_[r["keyword"]] = out_.get(r["keyword"], 0) + 1
    return out_


@pytest.mark.parametrize("texts,patterns,literal,regex", [
    (["aaaaa"], ["aa"], {"aa": 2}, {"aa": 2}),
    (["red fox Red fox redfox"], ["red fox"], {"redfox": 1}, {"redfox": 1}),
    (["a.b axb"], ["a.b"], {"a.b": 1}, {"a.b": 1, "axb": 1}),
    (["C++ CC"], ["C++"], {"C++": 1}, {"C": 1, "CC": 1}),
    (["기차 여행 기차"], ["기차", "기차 여행"], {"기차": 2, "기차여행": 1},
     {"기차": 2, "기차여행": 1}),
    ([None], ["a"], {}, {}),
    (["x"], [None, ""], {}, {}),
])
def test_literal_and_regex_matching(spark, texts, patterns, literal, regex):
    assert _literal(spark, texts, patterns) == literal
    assert _regex(spark, texts, patterns) == regex


def test_invalid_regex_fails_but_literal_counts(spark):
    assert _literal(spark, ["(a"], ["(a"]) == {"(a": 1}
    with pytest.raises(Exception):
        _regex(spark, ["(a"], ["(a"])


def test_each_match_counts_once_whatever_the_partitioning(spark):
    posts = _posts(spark, ["fox", "none", "fox"]).coalesce(1)
    counts = M.count_mentions(M.post_mentions(posts, _terms(spark, ["fox"]), keep=()))
    assert [tuple(r) for r in counts.collect()] == [("fox", 2)]
    spread = _posts(spark, ["fox", "none", "fox"]).repartition(3)
    again = M.count_mentions(M.post_mentions(spread, _terms(spark, ["fox"]), keep=()))
    assert [tuple(r) for r in again.collect()] == [("fox", 2)]


def test_redelivered_posts_and_repeated_patterns_count_once(spark):
    posts = _posts(spark, ["owl owl"]).unionByName(_posts(spark, ["owl owl"]))
    terms = _terms(spark, ["owl", "owl"])
    occ = M.extract_mentions(posts, terms).collect()
    assert sorted(r["occurrence"] for r in occ) == [1, 2]


def test_patterns_apply_only_to_their_own_source(spark):
    posts = _posts(spark, ["neon"], source="west")
    assert M.count_mentions(M.post_mentions(posts, _terms(spark, ["neon"], "east"),
                                            keep=())).count() == 0


def test_filter_ignores_case_but_not_spaces(spark):
    posts = _posts(spark, ["NEON lights", "neonlights", "기차  여행", None])
    kept = filter_tracked(posts, _terms(spark, ["Neon Lights", "기차 여행", " "]))
    # " " matches any text holding a space: posts 1 and 3; "기차 여행" needs its single space.
    assert sorted(r["post_id"] for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("line,key,value", [
    ('"b,c",2', "b,c", "2"),
    ('"i""j",4', 'i"j', "4"),
    ("d,3,x", "d", "3"),
    ("e,", "e", ""),
    ("g,007", "g", "007"),
    ("\ufeffh,1", "h", "1"),
])
def test_csv_lines(spark, line, key, value):
    df = spark.createDataFrame([(line,)], "line string")
    row = K.parse_keyed_lines(df, "drop").first()
    assert (row["key"], row["value"]) == (key, value)


@pytest.mark.parametrize("line", ["f", "", "   "])
def test_malformed_csv_lines(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    assert K.parse_keyed_lines(df, "drop").count() == (1 if "," in line else 0)
    row = K.parse_keyed_lines(df, "sentinel").first()
    assert (row["key"], row["value"]) == ("-1", "1")
    with pytest.raises(Exception):
        K.parse_keyed_lines(df, "fail").collect()


def test_overlap_fixture_with_sentinels(spark):
    left = ["바다,12", "구름,6", "나무,3", "별,3", "호수,1", "", "x"]
    right = ["노을,300", "바람,40", "바다,21", "기차,10", "구름,7", "기차여행,4", "모래,2",
             "별,2", "안개,2", "", "y", "  "]
    lines = spark.createDataFrame([("L", x) for x in left] + [("R", x) for x in right],
                                  "board string, line string")
    for policy, extra in [("drop", 0), ("sentinel", 6)]:
        parsed = K.parse_keyed_lines(lines, policy)
        lhs = parsed.where("board = 'L'").select("key", F.col("value").alias("left_value"))
        rhs = parsed.where("board = 'R'").select("key", F.col("value").alias("right_value"))
        got = sorted(r["line"] for r in out.pair_lines(lhs.join(rhs, "key")).collect())
        want = sorted(["(바다,(12,21))", "(구름,(6,7))", "(별,(3,2))"] + ["(-1,(1,1))"] * extra)
        assert got == want


def test_totals_merge_is_additive_and_64_bit(spark):
    schema = "source string, keyword string, mentions long"
    stored = spark.createDataFrame([("east", "a", 2**31 - 1), ("east", "b", 1)], schema)
    delta = spark.createDataFrame([("east", "a", 5), ("west", "a", 1)], schema)
    one = {tuple(r) for r in T.merge_totals(stored, delta).collect()}
    two = {tuple(r) for r in T.merge_totals(delta, stored).collect()}
    assert one == two == {("east", "a", 2**31 + 4), ("east", "b", 1), ("west", "a", 1)}


def test_leaderboard_breaks_ties_by_keyword(spark):
    totals = spark.createDataFrame([("east", "b", 3), ("east", "a", 3), ("east", "c", 9)],
                                   "source string, keyword string, mentions long")
    rows = T.leaderboard(totals).orderBy("position").collect()
    assert [(r["position"], r["keyword"]) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]


def test_share_rounds_half_up_and_zero_total_is_null(spark):
    totals = spark.createDataFrame([("east", "a", 1), ("east", "b", 7), ("west", "z", 0)],
                                   "source string, keyword string, mentions long")
    got = {r["keyword"]: (r["percent"], r["labelled"]) for r in T.share_of_total(totals).collect()}
    assert got == {"a": (12.5, True), "b": (87.5, True), "z": (None, False)}


def test_prefix_lookup_trims_and_prefers_lowest_rank(spark):
    songs = spark.createDataFrame(
        [("d1", 1, " ab c", "s", 90), ("d2", 2, "x", "s", 80), ("d3", 3, "   ", "s", 70),
         ("d4", 4, None, "s", None), ("d5", 5, "Zz", "s", 10)],
        "doc_id string, rank int, title string, singer string, rating long")
    charts = spark.createDataFrame(
        [(1, "pulse", 7, "abba", "q", T0), (2, "pulse", 3, "abc", "q", T0),
         (3, "pulse", 3, "ab", "q", T0), (4, "pulse", 60, "xylo", "q", T0),
         (5, "wave", 1, "zz", "q", T0)],
        "entry_id long, chart string, rank int, title string, singer string, "
        "scraped_at timestamp")
    got = {(r["doc_id"], r["chart"]): (r["matched_title"], r["chart_rank"], r["score"])
           for r in C.prefix_matches(songs, charts).collect()}
    assert got[("d1", "pulse")] == ("ab", 3, 47)
    assert got[("d2", "pulse")] == ("xylo", 60, -10)
    assert got[("d3", "pulse")] == (None, None, None)
    assert got[("d4", "pulse")] == (None, None, None)
    assert got[("d5", "wave")] == (None, None, None)
    assert len(got) == 15


def test_rank_numbers_are_dense_and_total(spark):
    rows = [(f"d{i}", None, f"t{i % 7}", f"s{i % 3}", (i % 5) * 10 if i % 11 else None)
            for i in range(200)]
    songs = spark.createDataFrame(rows, "doc_id string, rank int, title string, singer string, "
                                        "rating long").repartition(7)
    ranked = C.rank_by_rating(songs).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 201))
    key = sorted(rows, key=lambda r: (r[4] is None, -(r[4] or 0), r[2], r[3], r[0]))
    by_doc = {r["doc_id"]: r["rank"] for r in ranked}
    assert [by_doc[r[0]] for r in key] == list(range(1, 201))


def test_bursts_compare_with_trailing_day(spark):
    # hour 0: 2 mentions, hour 1: none, hour 2: 6, hour 30: 5 (the day before it is empty).
    rows = [(i, "east", T0 + dt.timedelta(hours=h), "fox", "fox", 1)
            for i, h in enumerate([0, 0, 2, 2, 2, 2, 2, 2, 30, 30, 30, 30, 30])]
    mentions = spark.createDataFrame(rows, "post_id long, source string, ts timestamp, "
                                           "pattern string, keyword string, mentions int")
    got = {r["hour"]: (r["mentions"], r["baseline"], r["burst"])
           for r in trends.bursts(mentions).collect()}
    assert got == {T0: (2, 0.0, False), T0 + dt.timedelta(hours=2): (6, 2 / 24, True),
                   T0 + dt.timedelta(hours=30): (5, 0.0, True)}


def test_heavy_keywords_are_near_their_true_counts(spark):
    # 3 heavy keys among 20,000 light ones, more than the sketch tracks.
    exact = {"h1": 9000, "h2": 4000, "h3": 1500}
    rows = [(k,) for k, n in exact.items() for _ in range(n)] + [(f"k{i}",) for i in range(20_000) for _ in range(1 + i % 3)]
    df = spark.createDataFrame(rows, "keyword string").repartition(6)
    got = {r["keyword"]: r["mentions_estimate"] for r in trends.heavy_keywords(df, fraction=0.02).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.005 * len(rows) for k, n in exact.items())


def test_regex_lists_of_any_length_are_checked_first(spark):
    posts = _posts(spark, ["k17 k4999 x", "a.b"])
    many = _terms(spark, [f"k{i}" for i in range(4_500)] + [f"k{i}$|x" for i in range(500)])
    got = M.extract_regex_mentions(posts, many).groupBy("keyword").count().collect()
    assert {r["keyword"]: r["count"] for r in got} == {"k1": 1, "k17": 1, "k4": 1, "k49": 1, "k499": 1, "x": 500}
    with pytest.raises(Exception):
        M.regex_matches(posts, _terms(spark, ["(a"], source="west"))


def test_values_that_change_with_their_type_are_rejected(spark):
    raw = spark.createDataFrame([("a", 3.0, "5"), ("b", 3.7, "5"), ("c", None, "x"), (None, 1.0, "1")],
                                "doc_id string, rating double, rank string")
    good, bad = fit_schema(raw, StructType.fromDDL("doc_id string, rank int, rating long"), "doc_id")
    assert [tuple(r) for r in good.collect()] == [("a", 5, 3)]
    assert {r["doc_id"]: r["reason"] for r in bad.collect()} == {
        "b": "rating does not fit bigint", "c": "rank does not fit int", None: "doc_id is missing"}


def test_leaderboard_files_read_back_in_order(spark, tmp_path):
    rows = [("east" if i % 3 else "we st", f'k,"{i}', i % 50) for i in range(300)]
    board = T.leaderboard(spark.createDataFrame(rows, "source string, keyword string, mentions long"))
    out.write_leaderboard_csv(out.leaderboard_lines(board), str(tmp_path / "board"))
    for source in ("east", "we st"):
        folder = tmp_path / "board" / f"source={source}"
        got = [tuple(r) for part in sorted(folder.glob("part-*")) for r in csv.reader(part.open(encoding="utf-8"))]
        want = sorted(((k, m) for s, k, m in rows if s == source), key=lambda r: (-r[1], r[0]))
        assert got == [(k, str(m)) for k, m in want]
    out.write_leaderboard_csv(out.leaderboard_lines(board.where("false")), str(tmp_path / "none"))
    assert [part.read_text() for part in (tmp_path / "none").glob("part-*")] == [""]


def test_totals_store_replays_add_nothing(spark, tmp_path):
    from trendkit.plans.totals_jobs import load_lines_into_store
    from trendkit.sinks.totals_store import TotalsStore
    from trendkit.sources.interval_files import parse_count_lines

    store = TotalsStore(spark, str(tmp_path / "store"))
    schema = "source string, keyword string, mentions long"
    store.apply("seed", spark.createDataFrame([("east", "a", 10)], schema))
    store.apply("b1", spark.createDataFrame([("east", "a", 1), ("west", "b", 2)], schema))
    store.apply("b1", spark.createDataFrame([("east", "a", 1), ("west", "b", 2)], schema))
    assert store.committed("b1") and not store.committed("b2")
    lines = spark.createDataFrame([("/trend/east-1000/part-00000", "a\t5"),
                                   ("/trend/east-1000/part-00000", "broken"),
                                   ("/trend/data/east-1000/part-00000", "a\t7")],
                                  "file_path string, line string")
    parsed = parse_count_lines(lines, root="/trend")
    load_lines_into_store(store, parsed)
    again = load_lines_into_store(store, parsed)
    assert {tuple(r) for r in again.collect()} == {("east", "a", 16), ("west", "b", 2)}
    assert [r["file"] for r in store.loaded_files().collect()] == ["east-1000/part-00000"]

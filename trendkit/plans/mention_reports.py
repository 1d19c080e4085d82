"""Keyword-mention jobs over the post table and the tracked keyword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendkit.functions.text import utc_day
from trendkit.operators import mentions as M
from trendkit.operators import posts as P
from trendkit.operators import trends as T
from trendkit.scratch import run_folder, written
from trendkit.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "tracked_terms")


def _post_mentions(spark: SparkSession, data_dir: str, keep=("author_id", "lang", "ts")):
    posts, terms = _inputs(spark, data_dir)
    return M.post_mentions(posts, terms, keep=keep)


def _daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _post_mentions(spark, data_dir).withColumn("day", utc_day(F.col("ts")))


def mentions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and authors for every combination of source, language, day and keyword."""
    return M.mentions_cube(_daily_mentions(spark, data_dir))


def keyword_audience_overlap(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Authors that two keywords reach and share over three days, estimated from stored daily sketches.

    The sketches are kept in ``out`` or a new run folder, and can answer for other spans of days.
    """
    sketches = written(M.audience_sketches(_daily_mentions(spark, data_dir)), out or run_folder(spark, "audiences"))
    return M.audience_overlap(sketches)


def organic_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked keywords of each source, ranked with every copied message counted once."""
    return M.organic_leaderboard(*_inputs(spark, data_dir))


def count_mentions_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each keyword is mentioned over all posts and sources."""
    return M.count_mentions(_post_mentions(spark, data_dir, keep=()))


def count_mentions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each keyword per source (the flagship report)."""
    return M.count_mentions(_post_mentions(spark, data_dir, keep=()), by=["source"])


def extract_mentions_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every literal mention, one row each, numbered within its post and pattern."""
    posts, terms = _inputs(spark, data_dir)
    return M.extract_mentions(posts, terms)


def extract_mentions_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regular-expression match of each tracked pattern, keyed by matched text."""
    posts, terms = _inputs(spark, data_dir)
    return M.extract_regex_mentions(posts, terms)


def count_mentions_regex_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex-mode counts per source, keyed by the matched text (one pattern can give several keys)."""
    posts, terms = _inputs(spark, data_dir)
    rm = M.regex_matches(posts, terms)
    return (rm.select("source", F.explode("matches").alias("m"))
            .groupBy("source", M.keyword_of(F.col("m")).alias("keyword"))
            .agg(F.count("*").alias("mentions")))


def approx_heavy_regex_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched keywords of regex-mode counting that hold a large share of all matches."""
    posts, terms = _inputs(spark, data_dir)
    rm = M.regex_matches(posts, terms)
    counts = (rm.select(F.explode("matches").alias("m"))
              .select(M.keyword_of(F.col("m")).alias("keyword"), F.lit(1).alias("mentions")))
    return T.heavy_keywords(counts)


def windowed_mentions_3s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per source and keyword in 3-second tumbling windows of creation time."""
    return T.windowed_counts(_post_mentions(spark, data_dir, keep=("ts",)), 3)


def mentions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mention series per source and keyword."""
    return T.hourly_series(_post_mentions(spark, data_dir, keep=("ts",)))


def hour_over_hour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each keyword's hourly mentions against the previous hour."""
    return T.hour_over_hour(_post_mentions(spark, data_dir, keep=("ts",)))


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mentions per source and keyword against their trailing 24-hour mean, with a flag
    for hours that jump above three times it (and at least five mentions)."""
    return T.bursts(_post_mentions(spark, data_dir, keep=("ts",)))


def mentions_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per post language and keyword, summed over sources (null language kept)."""
    return M.count_mentions(_post_mentions(spark, data_dir, keep=("lang",)), by=["lang"])


def keyword_first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mention of each keyword per source: when, by which post, and the total."""
    return T.first_mentions(_post_mentions(spark, data_dir, keep=("ts",)))


def distinct_authors_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per source and keyword, and the loudest author's share."""
    return T.author_spread(_post_mentions(spark, data_dir, keep=("author_id",)))


def approx_distinct_authors_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct authors per source and keyword."""
    return T.approx_authors(_post_mentions(spark, data_dir, keep=("author_id",)))


def top_authors_by_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with most mentions in each source."""
    return T.top_authors(_post_mentions(spark, data_dir, keep=("author_id",)))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning both keywords of a pair, per source."""
    return T.cooccurrence(_post_mentions(spark, data_dir, keep=()))


def tracked_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked keyword with its mention count, including unmentioned ones."""
    posts, terms = _inputs(spark, data_dir)
    counts = M.count_mentions(M.post_mentions(posts, terms, keep=()), by=["source"])
    return T.term_coverage(terms, counts)


def filter_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts containing any of their source's keywords, ignoring case."""
    posts, terms = _inputs(spark, data_dir)
    return filter_tracked(posts, terms)


def filter_tracked(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct posts whose lower-cased text contains a lower-cased pattern of their source.

    Only kept posts reach the de-duplication shuffle.
    """
    return M.keep_tracked(posts.select("post_id", "source", "ts", "text"), terms) \
            .dropDuplicates(["post_id"])


def emerging_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten untracked words per source and day that most authors take up since the day before."""
    return T.emerging_words(*_inputs(spark, data_dir))


def posts_per_source_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly post volume per source with distinct authors and blank posts."""
    return P.posts_per_source_hour(read_table(spark, data_dir, "posts"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late posts arrive per source."""
    return P.late_arrival_report(read_table(spark, data_dir, "posts"))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile arrival lateness per source."""
    return P.lateness_quantiles(read_table(spark, data_dir, "posts"))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the reports
# above return. A post row is distinct per post_id because redelivered rows are exact copies, and
# the occurrence count uses the same left-to-right, non-overlapping rule as the jobs.
MENTION_ROWS_SQL = """
WITH p AS (
  SELECT DISTINCT source, pattern, replace(pattern, ' ', '') AS keyword
  FROM tracked_terms WHERE pattern IS NOT NULL AND pattern <> ''),
d AS (SELECT DISTINCT post_id, source, author_id, lang, ts, received_at, text FROM posts),
m AS (
  SELECT d.post_id, d.source, d.author_id, d.lang, d.ts, p.pattern, p.keyword,
         CAST((length(d.text) - length(replace(d.text, p.pattern, ''))) // length(p.pattern)
              AS BIGINT) AS n
  FROM d JOIN p ON d.source = p.source
  WHERE d.text IS NOT NULL AND strpos(d.text, p.pattern) > 0)
"""

MENTIONS_CUBE_SQL = MENTION_ROWS_SQL + """
, g AS (SELECT source, lang, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, keyword, author_id, n FROM m)
SELECT CAST(grouping_id(source, lang, day, keyword) AS INTEGER) AS level, source, lang, day, keyword,
       CAST(sum(n) AS BIGINT) AS mentions, count(DISTINCT author_id) AS authors
FROM g GROUP BY CUBE (source, lang, day, keyword) HAVING count(*) > 0
"""

ORGANIC_LEADERBOARD_SQL = MENTION_ROWS_SQL + r"""
, firsts AS (
  SELECT arg_min(post_id, (ts, post_id)) AS post_id
  FROM posts WHERE text IS NOT NULL GROUP BY source, regexp_replace(text, '[0-9\s\x0B\x{85}\pZ]', '', 'g')),
t AS (SELECT source, keyword, CAST(sum(n) AS BIGINT) AS mentions,
             CAST(coalesce(sum(n) FILTER (post_id IN (SELECT post_id FROM firsts)), 0) AS BIGINT) AS organic_mentions
      FROM m GROUP BY source, keyword)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY organic_mentions DESC, keyword) AS INTEGER) AS position,
       keyword, organic_mentions, mentions FROM t
"""

COUNT_MENTIONS_TOTAL_SQL = MENTION_ROWS_SQL + """
SELECT keyword, CAST(sum(n) AS BIGINT) AS mentions FROM m GROUP BY keyword
"""

COUNT_MENTIONS_BY_SOURCE_SQL = MENTION_ROWS_SQL + """
SELECT source, keyword, CAST(sum(n) AS BIGINT) AS mentions FROM m GROUP BY source, keyword
"""

EXTRACT_MENTIONS_LITERAL_SQL = MENTION_ROWS_SQL + """
SELECT post_id, source, pattern, keyword, CAST(o AS INTEGER) AS occurrence
FROM m, range(1, n + 1) AS r(o)
"""

WINDOWED_MENTIONS_3S_SQL = MENTION_ROWS_SQL + """
SELECT source, to_timestamp(floor(epoch_us(ts) / 3000000) * 3) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 3000000) * 3 + 3) AS window_end,
       keyword, CAST(sum(n) AS BIGINT) AS mentions
FROM m GROUP BY ALL
"""

MENTIONS_BY_HOUR_SQL = MENTION_ROWS_SQL + """
SELECT source, keyword, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(DISTINCT post_id) AS posts, CAST(sum(n) AS BIGINT) AS mentions
FROM m GROUP BY ALL
"""

HOUR_OVER_HOUR_CHANGE_SQL = MENTION_ROWS_SQL + """
, h AS (
  SELECT source, keyword, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
         CAST(sum(n) AS BIGINT) AS mentions
  FROM m GROUP BY ALL)
SELECT h.source, h.keyword, h.hour, h.mentions,
       CAST(coalesce(p.mentions, 0) AS BIGINT) AS prev_mentions,
       CAST(h.mentions - coalesce(p.mentions, 0) AS BIGINT) AS delta
FROM h LEFT JOIN h AS p
  ON p.source = h.source AND p.keyword = h.keyword AND p.hour = h.hour - INTERVAL 1 HOUR
"""

KEYWORD_BURSTS_SQL = MENTION_ROWS_SQL + """
, h AS (
  SELECT source, keyword, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
         CAST(sum(n) AS BIGINT) AS mentions
  FROM m GROUP BY ALL),
b AS (
  SELECT h.*, coalesce(sum(mentions) OVER (
           PARTITION BY source, keyword ORDER BY epoch(hour)
           RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS baseline
  FROM h)
SELECT source, keyword, hour, mentions, CAST(baseline AS DOUBLE) AS baseline,
       mentions >= 5 AND mentions > baseline * 3 AS burst
FROM b
"""

MENTIONS_BY_LANG_SQL = MENTION_ROWS_SQL + """
SELECT lang, keyword, CAST(sum(n) AS BIGINT) AS mentions FROM m GROUP BY lang, keyword
"""

KEYWORD_FIRST_MENTION_SQL = MENTION_ROWS_SQL + """
SELECT source, keyword, min(ts) AS first_ts, arg_min(post_id, (ts, post_id)) AS first_post_id,
       CAST(sum(n) AS BIGINT) AS mentions
FROM m GROUP BY source, keyword
"""

DISTINCT_AUTHORS_PER_KEYWORD_SQL = MENTION_ROWS_SQL + """
, a AS (SELECT source, keyword, author_id, sum(n) AS k FROM m GROUP BY ALL)
SELECT source, keyword, count(*) AS authors, CAST(sum(k) AS BIGINT) AS mentions,
       CAST(max(k) AS DOUBLE) / CAST(sum(k) AS DOUBLE) AS top_author_share
FROM a GROUP BY source, keyword
"""

TOP_AUTHORS_BY_MENTIONS_SQL = MENTION_ROWS_SQL + """
, a AS (SELECT source, author_id, CAST(sum(n) AS BIGINT) AS mentions,
               count(DISTINCT post_id) AS posts FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY mentions DESC, author_id)
                AS position FROM a)
SELECT source, CAST(position AS INTEGER) AS position, author_id, mentions, posts
FROM r WHERE position <= 10
"""

KEYWORD_COOCCURRENCE_SQL = MENTION_ROWS_SQL + """
, k AS (SELECT DISTINCT source, post_id, keyword FROM m)
SELECT a.source, a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS posts
FROM k AS a JOIN k AS b
  ON a.source = b.source AND a.post_id = b.post_id AND a.keyword < b.keyword
GROUP BY ALL
"""

TRACKED_TERM_COVERAGE_SQL = MENTION_ROWS_SQL + """
, t AS (SELECT source, replace(pattern, ' ', '') AS keyword, min(rank) AS best_rank
        FROM tracked_terms WHERE pattern IS NOT NULL AND pattern <> '' GROUP BY ALL),
c AS (SELECT source, keyword, sum(n) AS mentions FROM m GROUP BY ALL)
SELECT t.source, t.keyword, t.best_rank, CAST(coalesce(c.mentions, 0) AS BIGINT) AS mentions,
       coalesce(c.mentions, 0) = 0 AS unmentioned
FROM t LEFT JOIN c USING (source, keyword)
"""

FILTER_TRACKED_POSTS_SQL = """
WITH d AS (SELECT DISTINCT post_id, source, ts, text FROM posts)
SELECT post_id, source, ts, text FROM d
WHERE EXISTS (SELECT 1 FROM tracked_terms t
              WHERE t.source = d.source AND t.pattern IS NOT NULL AND t.pattern <> ''
                AND strpos(lower(d.text), lower(t.pattern)) > 0)
"""

POSTS_PER_SOURCE_HOUR_SQL = """
WITH d AS (SELECT DISTINCT post_id, source, author_id, ts, text FROM posts)
SELECT source, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS posts, count(DISTINCT author_id) AS authors,
       CAST(sum(CASE WHEN text IS NULL OR regexp_matches(text, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*$') THEN 1 ELSE 0 END) AS BIGINT) AS blank
FROM d GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT post_id, source,
                  (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS lateness FROM posts)
SELECT source, count(*) AS posts, count(*) FILTER (WHERE lateness > 5) AS late_5s,
       count(*) FILTER (WHERE lateness > 60) AS late_60s, CAST(max(lateness) AS DOUBLE) AS max_lateness_s
FROM d GROUP BY source
"""

EMERGING_WORDS_SQL = r"""
WITH u AS (SELECT DISTINCT source, CAST(ts AS DATE) AS day, author_id,
                  unnest(string_split_regex(lower(text), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
           FROM posts),
k AS (SELECT DISTINCT unnest(string_split_regex(lower(pattern), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
      FROM tracked_terms),
a AS (SELECT source, day, word, count(*) AS authors FROM u
      WHERE word <> '' AND word NOT IN (SELECT word FROM k WHERE word IS NOT NULL) GROUP BY ALL),
j AS (SELECT a.*, coalesce(b.authors, 0) AS prev_authors,
             (a.authors + 1) / (coalesce(b.authors, 0) + 1) AS surge
      FROM a LEFT JOIN a AS b ON b.source = a.source AND b.word = a.word AND b.day + 1 = a.day
      WHERE (a.source, a.day - 1) IN (SELECT (source, CAST(ts AS DATE)) FROM posts)),
r AS (SELECT *, row_number() OVER (PARTITION BY source, day ORDER BY surge DESC, authors DESC, word) AS position FROM j)
SELECT source, day, CAST(position AS INTEGER) AS position, word, authors, prev_authors, surge FROM r WHERE position <= 10
"""

"""Song rating and outside-chart comparison jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendkit.operators import charts as C
from trendkit.operators.ranking import shared_places
from trendkit.scratch import run_folder, written
from trendkit.sources.collections import read_collection
from trendkit.sources.tables import SONG_RATINGS, read_table, table_path


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_ratings")


def _charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_entries")


def load_rating_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The rating store as typed rows; documents that do not fit the schema are written, with a
    reason, to ``out`` or a new run folder."""
    accepted, rejected = read_collection(spark, table_path(data_dir, "song_ratings"),
                                         SONG_RATINGS, key="doc_id")
    written(rejected, out or run_folder(spark, "rejected-songs"))
    return accepted


def rank_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ranks 1..n by rating for all songs (stored ranks discarded)."""
    ranked = C.rank_by_rating(_songs(spark, data_dir))
    return ranked.select("doc_id", "rank", "title", "singer", "rating")


def song_rating_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and percentiles of all rated songs, equal for equal ratings."""
    rated = _songs(spark, data_dir).where("rating IS NOT NULL").select("doc_id", "title", "singer", "rating")
    return shared_places(rated, "rating")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our songs and those of the outside charts as one list, whatever their spelling."""
    return C.song_catalog(_songs(spark, data_dir), _charts(spark, data_dir))


def rank_by_rating_per_singer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks 1..n by rating within each singer."""
    ranked = C.rank_by_rating(_songs(spark, data_dir), per=["singer"])
    return ranked.select("doc_id", "rank", "title", "singer", "rating")


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated songs for the dashboard table."""
    return C.top_rated(_songs(spark, data_dir), 10).select("rank", "title", "singer", "rating")


def chart_prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the five best songs looked up on every outside chart by title prefix."""
    top = C.top_rated(_songs(spark, data_dir), 5)
    matched = C.prefix_matches(top, _charts(spark, data_dir), few=True)
    return matched.select("rank", "title", "chart", "matched_title", "chart_rank")


def compare_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best songs with their score on each outside chart and their own rating."""
    cmp = C.compare_charts(_songs(spark, data_dir), _charts(spark, data_dir), 10)
    return cmp.select("rank", "title", *C.CHARTS, "rating")


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON bar-chart series for the five best songs: chart scores, then the rating."""
    cmp = C.compare_charts(_songs(spark, data_dir), _charts(spark, data_dir), 5)
    values = [F.col(n) for n in C.CHARTS] + [F.col("rating")]
    return cmp.select("rank", C.series_json(F.col("title"), values).alias("series_json"))


def chart_comparison_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: top five songs scored on the pulse and wave charts, with series JSON."""
    names = ("pulse", "wave")
    cmp = C.compare_charts(_songs(spark, data_dir), _charts(spark, data_dir), 5, names)
    return cmp.select("rank", "title", "singer", "rating",
                      F.col("pulse").alias("pulse_score"), F.col("wave").alias("wave_score"),
                      C.series_json(F.col("title"), [F.col("pulse"), F.col("wave"),
                                                     F.col("rating")]).alias("series_json"))


def prefix_lookup_all_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated song matched to its best entry on each outside chart."""
    matched = C.prefix_matches(_songs(spark, data_dir), _charts(spark, data_dir))
    return matched.select("doc_id", "chart", "matched_title", "chart_rank", "score")


def chart_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's history on each outside chart across all scrapes."""
    return C.title_history(_charts(spark, data_dir))


def chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each song moved on each outside chart since the chart's previous scrape."""
    return C.chart_moves(_charts(spark, data_dir))


def chart_ranks_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charted song's rank beside the ranks it held on the other charts at that moment."""
    return C.ranks_side_by_side(_charts(spark, data_dir))


def singer_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singers ranked by the total rating of their songs."""
    return C.singer_totals(_songs(spark, data_dir))


SONG_ORDER_SQL = "rating DESC NULLS LAST, title ASC NULLS LAST, singer ASC NULLS LAST, doc_id"

# Reference SQL (DuckDB) for the chart jobs. Prefix matching is stated directly with
# starts_with over all entries, the definition the equi-join on exploded prefixes implements.
_PREFIX_MATCH_SQL = """
c AS (SELECT * FROM (VALUES ('pulse', 1), ('wave', 2), ('echo', 3)) AS t(chart, ord)),
sp AS (SELECT s.*, c.chart,
              nullif(regexp_replace(substring(s.title, 1, 3), '^\\s+|\\s+$', '', 'g'), '') AS prefix
       FROM s, c),
mt AS (SELECT sp.*, e.rank AS erank, e.title AS etitle,
              row_number() OVER (PARTITION BY sp.doc_id, sp.chart ORDER BY e.rank, e.title) AS k
       FROM sp LEFT JOIN chart_entries e
         ON e.chart = sp.chart AND sp.prefix IS NOT NULL AND starts_with(e.title, sp.prefix)),
best AS (SELECT * EXCLUDE (k) FROM mt WHERE k = 1)
"""

TOP_RATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {SONG_ORDER_SQL}) AS INTEGER) AS rank,
       title, singer, rating
FROM song_ratings ORDER BY {SONG_ORDER_SQL} LIMIT 10
"""

RANK_BY_RATING_SQL = f"""
SELECT doc_id, CAST(row_number() OVER (ORDER BY {SONG_ORDER_SQL}) AS INTEGER) AS rank,
       title, singer, rating FROM song_ratings
"""

RANK_BY_RATING_PER_SINGER_SQL = f"""
SELECT doc_id,
       CAST(row_number() OVER (PARTITION BY singer ORDER BY {SONG_ORDER_SQL}) AS INTEGER) AS rank,
       title, singer, rating FROM song_ratings
"""

CHART_PREFIX_LOOKUP_SQL = f"""
WITH s AS (SELECT *, CAST(row_number() OVER (ORDER BY {SONG_ORDER_SQL}) AS INTEGER) AS r
           FROM song_ratings ORDER BY {SONG_ORDER_SQL} LIMIT 5),
{_PREFIX_MATCH_SQL}
SELECT r AS rank, title, chart, etitle AS matched_title, erank AS chart_rank FROM best
"""

COMPARE_CHARTS_SQL = f"""
WITH s AS (SELECT *, CAST(row_number() OVER (ORDER BY {SONG_ORDER_SQL}) AS INTEGER) AS r
           FROM song_ratings ORDER BY {SONG_ORDER_SQL} LIMIT 10),
{_PREFIX_MATCH_SQL}
SELECT r AS rank, any_value(title) AS title,
       CAST(max(CASE WHEN chart = 'pulse' THEN 50 - erank END) AS INTEGER) AS pulse,
       CAST(max(CASE WHEN chart = 'wave' THEN 50 - erank END) AS INTEGER) AS wave,
       CAST(max(CASE WHEN chart = 'echo' THEN 50 - erank END) AS INTEGER) AS echo,
       any_value(rating) AS rating
FROM best GROUP BY r
"""

PREFIX_LOOKUP_ALL_SONGS_SQL = f"""
WITH s AS (SELECT * FROM song_ratings),
{_PREFIX_MATCH_SQL}
SELECT doc_id, chart, etitle AS matched_title, erank AS chart_rank,
       CAST(50 - erank AS INTEGER) AS score FROM best
"""

CHART_TITLE_HISTORY_SQL = """
SELECT chart, title, min(rank) AS best_rank, count(DISTINCT scraped_at) AS scrapes,
       count(*) AS entries, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM chart_entries GROUP BY chart, title
"""

CHART_MOVES_SQL = """
WITH s AS (SELECT chart, scraped_at, title, singer, min(rank) AS rank FROM chart_entries GROUP BY ALL),
t AS (SELECT chart, scraped_at, lag(scraped_at) OVER (PARTITION BY chart ORDER BY scraped_at) AS before
      FROM (SELECT DISTINCT chart, scraped_at FROM chart_entries)),
n AS (SELECT s.* FROM t JOIN s ON s.chart = t.chart AND s.scraped_at = t.scraped_at WHERE before IS NOT NULL),
p AS (SELECT s.* REPLACE (t.scraped_at AS scraped_at) FROM t JOIN s ON s.chart = t.chart AND s.scraped_at = t.before)
SELECT coalesce(n.chart, p.chart) AS chart, coalesce(n.scraped_at, p.scraped_at) AS scraped_at,
       coalesce(n.title, p.title) AS title, coalesce(n.singer, p.singer) AS singer,
       n.rank AS rank, p.rank AS prev_rank, p.rank - n.rank AS change
FROM n FULL JOIN p ON n.chart = p.chart AND n.scraped_at = p.scraped_at AND n.title = p.title
                  AND n.singer IS NOT DISTINCT FROM p.singer
"""

CHART_RANKS_SIDE_BY_SIDE_SQL = """
WITH s AS (SELECT chart, scraped_at, title, singer, min(rank) AS rank FROM chart_entries GROUP BY ALL),
t AS (SELECT DISTINCT chart, scraped_at FROM chart_entries),
c AS (SELECT t.chart, t.scraped_at,
             (SELECT max(scraped_at) FROM t AS o WHERE o.chart = 'pulse' AND o.scraped_at <= t.scraped_at) AS pulse_at,
             (SELECT max(scraped_at) FROM t AS o WHERE o.chart = 'wave' AND o.scraped_at <= t.scraped_at) AS wave_at,
             (SELECT max(scraped_at) FROM t AS o WHERE o.chart = 'echo' AND o.scraped_at <= t.scraped_at) AS echo_at
      FROM t)
SELECT s.chart, s.scraped_at, s.title, s.singer, p.rank AS pulse, w.rank AS wave, e.rank AS echo
FROM s JOIN c USING (chart, scraped_at)
LEFT JOIN s AS p ON p.chart = 'pulse' AND p.scraped_at = pulse_at AND p.title = s.title
                AND p.singer IS NOT DISTINCT FROM s.singer
LEFT JOIN s AS w ON w.chart = 'wave' AND w.scraped_at = wave_at AND w.title = s.title
                AND w.singer IS NOT DISTINCT FROM s.singer
LEFT JOIN s AS e ON e.chart = 'echo' AND e.scraped_at = echo_at AND e.title = s.title
                AND e.singer IS NOT DISTINCT FROM s.singer
"""

SONG_CATALOG_SQL = r"""
WITH r AS (SELECT title, singer, 1 AS stored, rating, NULL AS chart, NULL AS rank FROM song_ratings
           UNION ALL SELECT title, singer, 0, NULL, chart, rank FROM chart_entries),
p AS (SELECT * REPLACE (trim(regexp_replace(lower(title), '[\s\x0B\x{85}\pZ]+', ' ', 'g')) AS title,
                        trim(regexp_replace(lower(singer), '[\s\x0B\x{85}\pZ]+', ' ', 'g')) AS singer) FROM r),
t AS (SELECT * REPLACE (regexp_replace(title, '( ?(\(remix\)|\(feat\.[^()]*\)))+$', '') AS title) FROM p)
SELECT title, singer, CAST(sum(stored) AS BIGINT) AS documents, max(rating) AS rating,
       min(rank) FILTER (chart = 'pulse') AS pulse, min(rank) FILTER (chart = 'wave') AS wave,
       min(rank) FILTER (chart = 'echo') AS echo
FROM t WHERE title <> '' GROUP BY title, singer
"""

SONG_RATING_PLACES_SQL = """
SELECT doc_id, title, singer, rating, rank() OVER w AS place, dense_rank() OVER w AS tier, percent_rank() OVER w AS percentile
FROM song_ratings WHERE rating IS NOT NULL WINDOW w AS (ORDER BY rating DESC)
"""

SINGER_RATING_TOTALS_SQL = """
WITH t AS (SELECT singer, count(*) AS songs, count(rating) AS rated,
                  CAST(coalesce(sum(rating), 0) AS BIGINT) AS total_rating
           FROM song_ratings GROUP BY singer)
SELECT CAST(row_number() OVER (ORDER BY total_rating DESC, singer) AS INTEGER) AS position,
       singer, songs, rated, total_rating FROM t
"""

LOAD_RATING_STORE_SQL = "SELECT doc_id, rank, title, singer, rating FROM song_ratings"

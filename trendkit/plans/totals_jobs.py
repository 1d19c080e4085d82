"""Running-totals, interval-folder and leaderboard exchange jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendkit.functions.text import keyword_of
from trendkit.operators import mentions as M
from trendkit.operators import totals as T
from trendkit.operators import trends
from trendkit.plans.mention_reports import MENTION_ROWS_SQL
from trendkit.scratch import run_folder
from trendkit.sinks import interval_table as IT
from trendkit.sinks import text_outputs as files
from trendkit.sinks.totals_store import TotalsStore
from trendkit.sources import interval_files as I
from trendkit.sources import keyed_csv as K
from trendkit.sources.tables import read_table

# Folder of the interval count layout inside stored file paths.
TREND_ROOT = "/trend"


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.stored_totals(read_table(spark, data_dir, "saved_totals"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's stored keyword totals ranked from most to least mentioned."""
    return T.leaderboard(_stored(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored keyword's one-decimal percentage of its source's mentions."""
    return T.share_of_total(_stored(spark, data_dir))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords held by both the east and the west store, totals side by side."""
    totals = _stored(spark, data_dir)
    return T.side_by_side(totals.where(F.col("source") == "east"),
                          totals.where(F.col("source") == "west"))


def source_keyword_overlap_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that any two sources both hold in the totals store, totals side by side."""
    return T.shared_keywords(_stored(spark, data_dir))


def write_leaderboard_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export each source's stored totals as a headerless keyword,count CSV, largest first.

    Returns the written lines (source, position, line); the files are in ``out``, or in a new
    run folder.
    """
    lines = files.leaderboard_lines(T.leaderboard(_stored(spark, data_dir)))
    files.write_leaderboard_csv(lines, out or run_folder(spark, "leaderboards"))
    return lines


def read_interval_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored interval count lines read back into typed counts, bad lines dropped."""
    lines = read_table(spark, data_dir, "count_files")
    return I.interval_counts(I.parse_count_lines(lines, root=TREND_ROOT))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords whose stored total is missing, extra or different from the saved interval counts."""
    return T.disagreements(_stored(spark, data_dir), read_interval_folders(spark, data_dir))


def load_lines_into_store(store: TotalsStore, parsed: DataFrame, batch_id: str | None = None,
                          stream: str | None = None) -> DataFrame:
    """Fold the interval lines of files not loaded before into the store as one change.

    Malformed lines are dropped and counted per source in the store. The batch is named by its
    files unless ``batch_id`` is given. A stream passes the beginning of its own batch ids, as
    the lines of one file may reach it in several batches.
    """
    known = store.loaded_files(besides=stream)
    fresh = (parsed.where("in_layout").withColumn("file", I.file_key(parsed))
             .join(known, "file", "left_anti"))
    loaded = fresh.select("file").distinct()
    if batch_id is None:
        digest = loaded.agg(F.count("*"), F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()
        if not digest[0]:
            return store.latest()
        batch_id = f"files:{digest[0]}:{digest[1]}"
    valid = F.coalesce("valid", F.lit(False))
    deltas = fresh.where(valid).groupBy("source", "keyword").agg(F.sum("mentions").alias("mentions"))
    rejects = fresh.where(~valid).groupBy("source").agg(F.count("*").alias("rejected"))
    return store.apply(batch_id, deltas, loaded, rejects)


def load_interval_folders_into_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stored totals plus every valid interval line, added up in a totals store.

    ``out`` names a lasting totals store; without it the store is a new run folder.
    """
    store = TotalsStore(spark, out or run_folder(spark, "totals"))
    store.apply("seed", _stored(spark, data_dir))
    return load_lines_into_store(
        store, I.parse_count_lines(read_table(spark, data_dir, "count_files"), root=TREND_ROOT))


def export_leaderboards(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merged totals of every source exported as headerless key,count CSVs, largest first."""
    board = T.leaderboard(load_interval_folders_into_totals(spark, data_dir))
    files.write_leaderboard_csv(files.leaderboard_lines(board), out or run_folder(spark, "exports"))
    return board


def merge_post_mentions_into_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fresh per-source mention counts added to the stored totals.

    The batch is named by its posts, so a lasting store (``out``) takes the same posts once.
    """
    posts, terms = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "tracked_terms")
    deltas = M.count_mentions(M.post_mentions(posts, terms, keep=()), by=["source"])
    store = TotalsStore(spark, out or run_folder(spark, "totals"))
    store.apply("seed", _stored(spark, data_dir))
    digest = posts.agg(F.count("*"), F.sum(F.xxhash64("post_id").cast("decimal(38,0)"))).first()
    return store.apply(f"posts:{digest[0]}:{digest[1]}", deltas)


def _board_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "board_lines")
    return lines.withColumn("board", K.board_of(F.col("file_path")))


def read_keyed_csv_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard CSV lines parsed into key and value strings, malformed lines dropped."""
    parsed = K.parse_keyed_lines(_board_lines(spark, data_dir), on_malformed="drop")
    return parsed.select("file_path", "line_no", "board", "key", "value")


def read_keyed_csv_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard CSV lines parsed with the sentinel policy: malformed lines become (-1, 1)."""
    parsed = K.parse_keyed_lines(_board_lines(spark, data_dir), on_malformed="sentinel")
    return parsed.select("file_path", "line_no", "board", "key", "value")


def leaderboard_keyword_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keywords of the exported leaderboards posts still mention, and when they last did."""
    keywords = (read_keyed_csv_drop(spark, data_dir).select("board", keyword_of(F.col("key")).alias("keyword"))
                .where("keyword <> ''").distinct())
    return M.keyword_activity(read_table(spark, data_dir, "posts"), keywords)


def _pairs(parsed: DataFrame, left: str, right: str) -> DataFrame:
    lhs = parsed.where(F.col("board") == left).select("key", F.col("value").alias("left_value"))
    rhs = parsed.where(F.col("board") == right).select("key", F.col("value").alias("right_value"))
    return lhs.join(rhs, "key")


def board_overlap_pairs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """East and west leaderboard exports joined on keyword and written as tuple lines.

    Returns the joined rows (key, left_value, right_value); the lines are in ``out``, or in a new
    run folder.
    """
    parsed = K.parse_keyed_lines(_board_lines(spark, data_dir), on_malformed="drop")
    joined = _pairs(parsed, "east", "west")
    files.write_pair_text(files.pair_lines(joined), out or run_folder(spark, "pairs"))
    return joined


def write_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-second mention counts written as a Parquet table partitioned by source and day (the
    layout for long-running deployments), read back."""
    posts, terms = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "tracked_terms")
    counts = trends.windowed_counts(M.post_mentions(posts, terms, keep=("ts",)), 3)
    root = run_folder(spark, "interval-table")
    IT.write_interval_table(counts, root)
    return IT.read_interval_table(spark, root)


# Reference SQL (DuckDB) for the totals and exchange jobs.
STORED_TOTALS_SQL = """
WITH t AS (SELECT source, rankdata AS keyword, CAST(sum(coalesce(count, 0)) AS BIGINT) AS mentions
           FROM saved_totals GROUP BY ALL)
"""

LEADERBOARD_SQL = STORED_TOTALS_SQL + """
SELECT source,
       CAST(row_number() OVER (PARTITION BY source ORDER BY mentions DESC, keyword) AS INTEGER)
         AS position, keyword, mentions
FROM t
"""

SOURCE_KEYWORD_OVERLAP_ALL_PAIRS_SQL = STORED_TOTALS_SQL + """
SELECT l.source AS left_source, r.source AS right_source, l.keyword AS key,
       l.mentions AS left_value, r.mentions AS right_value
FROM t AS l JOIN t AS r ON l.keyword = r.keyword AND l.source < r.source
"""

SHARE_OF_TOTAL_SQL = STORED_TOTALS_SQL + """
, s AS (SELECT source, sum(mentions) AS total FROM t GROUP BY source)
SELECT t.source, t.keyword, t.mentions,
       CASE WHEN s.total = 0 THEN NULL
            ELSE CAST(floor((2000 * t.mentions + s.total) / (2 * s.total)) AS DOUBLE) / 10 END
         AS percent,
       t.mentions * 100 > s.total AS labelled
FROM t JOIN s USING (source)
"""

KEYWORD_OVERLAP_SQL = STORED_TOTALS_SQL + """
SELECT l.keyword AS key, l.mentions AS left_value, r.mentions AS right_value
FROM t AS l JOIN t AS r ON l.keyword = r.keyword AND l.source = 'east' AND r.source = 'west'
"""

WRITE_LEADERBOARD_CSV_SQL = STORED_TOTALS_SQL + """
SELECT source,
       CAST(row_number() OVER (PARTITION BY source ORDER BY mentions DESC, keyword) AS INTEGER)
         AS position,
       CASE WHEN regexp_matches(keyword, '[,"\\r\\n]')
            THEN '"' || replace(keyword, '"', '""') || '"' ELSE keyword END
         || ',' || CAST(mentions AS VARCHAR) AS line
FROM t
"""

INTERVAL_LINES_SQL = """
WITH f AS (
  SELECT file_path, line_no, line,
         regexp_extract(file_path, '^/trend/([^/]+)-([0-9]+)/[^/_.][^/]*$', 1) AS source,
         TRY_CAST(regexp_extract(file_path, '^/trend/([^/]+)-([0-9]+)/[^/_.][^/]*$', 2) AS BIGINT)
           AS window_ms,
         regexp_split_to_array(
           regexp_replace(line, '^[ \\t\\r\\n\\f]+|[ \\t\\r\\n\\f]+$', '', 'g'),
           '[ \\t\\r\\n\\f]+') AS tok
  FROM count_files
  WHERE regexp_matches(file_path, '^/trend/([^/]+)-([0-9]+)/[^/_.][^/]*$')),
v AS (
  SELECT source, window_ms, tok[1] AS keyword, TRY_CAST(tok[2] AS BIGINT) AS mentions
  FROM f
  WHERE len(tok) >= 2 AND tok[1] <> '' AND regexp_matches(tok[2], '^[+-]?[0-9]+$')
    AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL AND window_ms IS NOT NULL)
"""

READ_INTERVAL_FOLDERS_SQL = INTERVAL_LINES_SQL + """
SELECT source, make_timestamp(window_ms * 1000) AS window_start, keyword,
       CAST(sum(mentions) AS BIGINT) AS mentions
FROM v GROUP BY ALL
"""

RECONCILE_TOTALS_SQL = INTERVAL_LINES_SQL + """
, r AS (SELECT source, keyword, CAST(sum(mentions) AS BIGINT) AS replayed FROM v GROUP BY ALL),
s AS (SELECT source, rankdata AS keyword, CAST(sum(coalesce(count, 0)) AS BIGINT) AS stored FROM saved_totals GROUP BY ALL)
SELECT source, keyword, CASE WHEN stored IS NULL THEN 'missing' WHEN replayed IS NULL THEN 'extra' ELSE 'different' END AS status,
       stored, replayed
FROM r FULL JOIN s USING (source, keyword) WHERE stored IS DISTINCT FROM replayed
"""

_MERGED_TOTALS_SQL = INTERVAL_LINES_SQL + """
, u AS (SELECT source, keyword, mentions FROM v
        UNION ALL
        SELECT source, rankdata, coalesce(count, 0) FROM saved_totals),
m AS (SELECT source, keyword, CAST(sum(mentions) AS BIGINT) AS mentions FROM u GROUP BY ALL)
"""

LOAD_INTERVAL_FOLDERS_INTO_TOTALS_SQL = _MERGED_TOTALS_SQL + """
SELECT source, keyword, mentions FROM m
"""

EXPORT_LEADERBOARDS_SQL = _MERGED_TOTALS_SQL + """
SELECT source,
       CAST(row_number() OVER (PARTITION BY source ORDER BY mentions DESC, keyword) AS INTEGER)
         AS position, keyword, mentions
FROM m
"""

BOARD_LINES_SQL = """
WITH b AS (
  SELECT file_path, line_no, regexp_extract(file_path, '(?:^|/)exports/([^/]+)/', 1) AS board,
         regexp_replace(line, '^\\x{FEFF}', '') AS t
  FROM board_lines),
p AS (
  SELECT *, regexp_matches(t, '(?s)^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)(?:,.*)?$') AS ok,
         regexp_extract(t, '(?s)^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)(?:,.*)?$', 1) AS k,
         regexp_extract(t, '(?s)^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)(?:,.*)?$', 2) AS v
  FROM b),
q AS (
  SELECT file_path, line_no, board, ok,
         CASE WHEN regexp_matches(k, '(?s)^".*"$') THEN replace(k[2:-2], '""', '"') ELSE k END AS key,
         CASE WHEN regexp_matches(v, '(?s)^".*"$') THEN replace(v[2:-2], '""', '"') ELSE v END AS value
  FROM p)
"""

READ_KEYED_CSV_DROP_SQL = BOARD_LINES_SQL + """
SELECT file_path, line_no, board, key, value FROM q WHERE ok
"""

READ_KEYED_CSV_SENTINEL_SQL = BOARD_LINES_SQL + """
SELECT file_path, line_no, board, CASE WHEN ok THEN key ELSE '-1' END AS key,
       CASE WHEN ok THEN value ELSE '1' END AS value
FROM q
"""

BOARD_OVERLAP_PAIRS_SQL = BOARD_LINES_SQL + """
SELECT l.key, l.value AS left_value, r.value AS right_value
FROM q AS l JOIN q AS r ON l.key = r.key AND l.ok AND r.ok AND l.board = 'east' AND r.board = 'west'
"""

LEADERBOARD_KEYWORD_ACTIVITY_SQL = BOARD_LINES_SQL + """,
k AS (SELECT DISTINCT board, replace(key, ' ', '') AS keyword FROM q WHERE ok AND replace(key, ' ', '') <> ''),
t AS (SELECT DISTINCT post_id, source, ts, replace(text, ' ', '') AS text FROM posts)
SELECT board, keyword, count(post_id) AS posts, max(ts) AS last_mentioned
FROM k LEFT JOIN t ON source = board AND contains(text, keyword)
GROUP BY ALL
"""

WRITE_INTERVAL_TABLE_SQL = MENTION_ROWS_SQL + """
SELECT source, to_timestamp(floor(epoch_us(ts) / 3000000) * 3) AS window_start, keyword,
       CAST(sum(n) AS BIGINT) AS mentions
FROM m GROUP BY ALL
"""

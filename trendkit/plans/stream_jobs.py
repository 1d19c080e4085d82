"""Streaming jobs: each reads its input as a file stream, runs until caught up, and returns
what its sink holds.

Every job keeps its checkpoint and outputs under one folder. The ``run_*`` functions take that
folder (and the input stream) as arguments, so a job stopped at any point and started again
with the same folder continues where it left off; the ``(spark, data_dir)`` jobs give each run
a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from trendkit.operators import feeds as N
from trendkit.operators import mentions as M
from trendkit.operators.totals import stored_totals
from trendkit.plans.totals_jobs import TREND_ROOT, WRITE_INTERVAL_TABLE_SQL, load_lines_into_store
from trendkit.scratch import run_folder
from trendkit.sinks.batch_log import BatchLog, summed
from trendkit.sinks.interval_table import read_interval_table, write_interval_table
from trendkit.sinks.totals_store import TotalsStore
from trendkit.sources import interval_files as I
from trendkit.sources.tables import POSTS, read_table
from trendkit.streaming import mentions as S
from trendkit.streaming.outputs import KeptOnce, read_parquet_or_empty, run_until_caught_up
from trendkit.streaming.sources import table_stream

MENTIONS = StructType([StructField("post_id", LongType()), StructField("source", StringType()),
                       StructField("ts", TimestampType()), StructField("pattern", StringType()),
                       StructField("keyword", StringType()), StructField("mentions", IntegerType())])
WINDOW_COUNTS = StructType([StructField("source", StringType()),
                            StructField("window_start", TimestampType()),
                            StructField("keyword", StringType()),
                            StructField("mentions", LongType())])
TOTALS = StructType([StructField("source", StringType()), StructField("keyword", StringType()),
                     StructField("mentions", LongType())])
KEPT_POSTS = StructType([f for f in POSTS.fields if f.name in ("post_id", "source", "ts", "text")])
HEADLINES = StructType([StructField("feed_id", LongType()), StructField("position", IntegerType()),
                        StructField("title", StringType()), StructField("link", StringType()),
                        StructField("clock", StringType())])
QUARANTINE = StructType(POSTS.fields + [StructField("reason", StringType())])
PREVIEW = StructType([StructField("batch", LongType()), StructField("position", IntegerType()),
                      StructField("source", StringType()),
                      StructField("window_start", TimestampType()),
                      StructField("keyword", StringType()), StructField("mentions", LongType())])

# Reference SQL (DuckDB) for the streamed interval table: the 3-second counts of the batch jobs.
STREAM_INTERVAL_TABLE_SQL = WRITE_INTERVAL_TABLE_SQL


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "posts")


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_terms")


# ---------------------------------------------------------------- windowed and running counts

def _fold_mentions(posts: DataFrame, terms: DataFrame, folder: str,
                   fold: Callable[[DataFrame, int], None]) -> None:
    """Call ``fold`` with the mentions that each micro-batch adds, and its batch id.

    Posts are matched first, so only small rows (no text) are compared with earlier ones. The
    mentions themselves stay in ``<folder>/mentions``.
    """
    kept = KeptOnce(posts.sparkSession, f"{folder}/mentions", MENTIONS, key=("post_id", "pattern"))
    patterns = M.tracked_patterns(terms)

    def each(batch: DataFrame, batch_id: int) -> None:
        fold(kept.add(M.match_posts(batch, patterns), batch_id), batch_id)

    run_until_caught_up(posts.select("post_id", "source", "ts", "text").writeStream.foreachBatch(each),
                        f"{folder}/checkpoint")


def run_window_counts(posts: DataFrame, terms: DataFrame, folder: str, duration: str,
                      slide: str | None = None) -> DataFrame:
    """Mentions per source, event-time window and keyword over a post stream.

    Each batch writes what it adds to any window, so late rows count, the result equals the
    batch definition, and no window is held in memory.
    """
    log = BatchLog(posts.sparkSession, f"{folder}/counts", WINDOW_COUNTS, summed("mentions"))
    _fold_mentions(posts, terms, folder,
                   lambda new, batch_id: log.write(S.window_counts(new, duration, slide), batch_id))
    return log.rows()


def stream_window_mentions_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-second window counts over the stream: every window and late row kept."""
    return run_window_counts(_posts(spark, data_dir), _terms(spark, data_dir),
                             run_folder(spark, "windows-3s"), "3 seconds")


def stream_window_mentions_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second window counts over the stream (late rows included)."""
    return run_window_counts(_posts(spark, data_dir), _terms(spark, data_dir),
                             run_folder(spark, "windows-10s"), "10 seconds")


def stream_sliding_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows sliding every ten seconds, for smoothed trend curves."""
    return run_window_counts(_posts(spark, data_dir), _terms(spark, data_dir),
                             run_folder(spark, "sliding"), "60 seconds", slide="10 seconds")


def run_closed_windows(posts: DataFrame, terms: DataFrame, folder: str,
                       duration: str = "3 seconds", delay: str = "5 seconds") -> DataFrame:
    """Append mode: each closed window is written once to a Parquet file sink; rows later than
    the watermark ``delay`` are dropped, and the newest still-open windows are not yet out."""
    counts = S.closed_window_counts(posts, terms, duration, delay).drop("window_end")
    run_until_caught_up(counts.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{folder}/windows"), f"{folder}/checkpoint")
    return read_parquet_or_empty(posts.sparkSession, f"{folder}/windows", WINDOW_COUNTS)


def stream_window_mentions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 3-second windows emitted once each, with a 5-second watermark."""
    return run_closed_windows(_posts(spark, data_dir), _terms(spark, data_dir),
                              run_folder(spark, "closed-windows"))


def run_running_totals(posts: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """All-time totals per source and keyword; each batch writes what it adds."""
    log = BatchLog(posts.sparkSession, f"{folder}/totals", TOTALS, summed("mentions"))
    _fold_mentions(posts, terms, folder,
                   lambda new, batch_id: log.write(M.count_mentions(new, by=["source"]), batch_id))
    return log.rows()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mention totals per source and keyword from the post stream."""
    return run_running_totals(_posts(spark, data_dir), _terms(spark, data_dir),
                              run_folder(spark, "running-totals"))


def run_mention_intervals(posts: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """3-second window counts kept as a Parquet table by source and day while the stream runs.

    Each batch adds its own counts to the partitions it touches (late rows included), and a
    replayed batch replaces them. Returns the table.
    """
    root = f"{folder}/trend"
    _fold_mentions(posts, terms, folder, lambda new, batch_id: write_interval_table(
        S.window_counts(new, "3 seconds"), root, batch_id))
    return read_interval_table(posts.sparkSession, root)


def stream_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts into 3-second window counts kept as a Parquet table partitioned by source
    and day, each batch adding to the partitions it touches."""
    return run_mention_intervals(_posts(spark, data_dir), _terms(spark, data_dir),
                                 run_folder(spark, "interval-table-stream"))


def run_preview(posts: DataFrame, terms: DataFrame, folder: str, n: int = 10) -> DataFrame:
    """Print the first ``n`` (keyword, count) pairs of the newest interval while the stream runs.

    The first pairs of every interval, largest count first, are kept with the batch that counted
    them: batch_id, position and the pair's window. A batch that catches up on many intervals
    prints only its newest.
    """
    log = BatchLog(posts.sparkSession, f"{folder}/preview", PREVIEW)
    order = Window.partitionBy("window_start").orderBy(F.desc("mentions"), "source", "keyword")

    def show(new: DataFrame, batch_id: int) -> None:
        first = (S.window_counts(new, "3 seconds").withColumn("position", F.row_number().over(order))
                 .where(F.col("position") <= n).withColumn("batch", F.lit(batch_id).cast("long")))
        log.write(first, batch_id)
        (log.before(batch_id + 1).where(F.col("batch") == batch_id).orderBy(F.desc("window_start"), "position")
         .select("window_start", "source", "keyword", "mentions").limit(n)).show(n, truncate=False)

    _fold_mentions(posts, terms, folder, show)
    return log.rows().withColumnRenamed("batch", "batch_id")


def preview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the first ten (keyword, count) pairs of each interval, printed as they come."""
    return run_preview(_posts(spark, data_dir), _terms(spark, data_dir),
                       run_folder(spark, "preview"))


# ---------------------------------------------------------------- row-level streams

def run_dedup_posts(posts: DataFrame, folder: str) -> DataFrame:
    """Each post_id once, all columns unchanged, in whatever order posts arrive."""
    kept = KeptOnce(posts.sparkSession, f"{folder}/posts", POSTS)
    run_until_caught_up(posts.writeStream.foreachBatch(kept.add), f"{folder}/checkpoint")
    return kept.rows()


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post stream with redelivered rows dropped."""
    return run_dedup_posts(_posts(spark, data_dir), run_folder(spark, "dedup"))


def run_filter_tracked(posts: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """Copy posts containing a tracked pattern of their source (ignoring case) to a folder."""
    kept = KeptOnce(posts.sparkSession, f"{folder}/posts", KEPT_POSTS)
    tracked = M.keep_tracked(posts.select("post_id", "source", "ts", "text"), terms)
    run_until_caught_up(tracked.writeStream.foreachBatch(kept.add), f"{folder}/checkpoint")
    return kept.rows()


def stream_filter_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously copy posts that mention their source's tracked keywords."""
    return run_filter_tracked(_posts(spark, data_dir), _terms(spark, data_dir),
                              run_folder(spark, "tracked-posts"))


def validation_reason(df: DataFrame) -> F.Column:
    """Why a post row is invalid (null post_id, source or ts), or null for a valid row."""
    problems = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing"))
                for c in ("post_id", "source", "ts")]
    reason = F.concat_ws("; ", *problems)
    return F.when(reason != "", reason)


def run_ingest_posts(posts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Validate a landing stream of posts into a de-duplicated table and a quarantine.

    Valid rows are kept once per post_id (however late they arrive) in ``posts``; invalid ones
    go, with their reason, to ``quarantine``. Returns (table, quarantine).
    """
    kept = KeptOnce(posts.sparkSession, f"{folder}/posts", POSTS)
    quarantine = BatchLog(posts.sparkSession, f"{folder}/quarantine", QUARANTINE)

    def sort_out(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", validation_reason(batch))
        quarantine.write(checked.where(F.col("reason").isNotNull()), batch_id)
        kept.add(checked.where(F.col("reason").isNull()), batch_id)

    run_until_caught_up(posts.writeStream.foreachBatch(sort_out), f"{folder}/checkpoint")
    return kept.rows(), quarantine.rows()


def ingest_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing post files validated into a de-duplicated posts table (quarantine kept aside)."""
    table, _quarantine = run_ingest_posts(_posts(spark, data_dir), run_folder(spark, "ingest"))
    return table


def run_feed_headlines(feeds: DataFrame, folder: str, n: int = 10) -> DataFrame:
    """Headlines of each feed document as it arrives (stateless, Parquet file sink)."""
    heads = N.headlines(N.feed_items(feeds), n).select(*HEADLINES.fieldNames())
    run_until_caught_up(heads.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{folder}/headlines"), f"{folder}/checkpoint")
    return read_parquet_or_empty(feeds.sparkSession, f"{folder}/headlines", HEADLINES)


def stream_feed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines for each fetched feed document as fetches arrive."""
    return run_feed_headlines(table_stream(spark, data_dir, "feed_docs"),
                              run_folder(spark, "feed-headlines"))


# ---------------------------------------------------------------- interval files into totals

def run_interval_files_to_totals(lines: DataFrame, stored: DataFrame, folder: str,
                                 root: str = TREND_ROOT) -> DataFrame:
    """Fold interval count lines into a totals store as they land, one change per batch.

    The store is seeded once with ``stored`` totals. A replayed batch adds nothing, nor do files
    that another load has put into the store; malformed lines are dropped and counted there.
    """
    store = TotalsStore(lines.sparkSession, f"{folder}/store")
    store.apply("seed", stored)
    checkpoint = f"{folder}/checkpoint"

    def fold(batch: DataFrame, batch_id: int) -> None:
        load_lines_into_store(store, I.parse_count_lines(batch, root=root), f"{checkpoint}:{batch_id}",
                              stream=f"{checkpoint}:")

    run_until_caught_up(lines.writeStream.foreachBatch(fold), checkpoint)
    return store.latest()


def stream_interval_files_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval count files folded into the totals store as they land, each exactly once."""
    lines = table_stream(spark, data_dir, "count_files")
    stored = stored_totals(read_table(spark, data_dir, "saved_totals"))
    return run_interval_files_to_totals(lines, stored, run_folder(spark, "stream-totals"))

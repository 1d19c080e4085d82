"""Streams that remember: posts joined with current keyword lists, burst alerts and sessions.

Each job reads its input as a stream, keeps its state and output under one folder and, started
again with that folder, goes on without repeating a row. ``run_*`` functions take the streams and
the folder; the ``(spark, data_dir)`` jobs use a new folder and end their stream when it has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from trendkit.operators import mentions as M
from trendkit.scratch import run_folder
from trendkit.sources.tables import POSTS, read_table
from trendkit.streaming.bursts import burst_alerts
from trendkit.streaming.endings import run_to_the_end, with_end
from trendkit.streaming.joins import TrendingJoin, arrivals
from trendkit.streaming.outputs import KeptOnce, read_parquet_or_empty, run_until_caught_up
from trendkit.streaming.sources import table_stream

TRENDING = StructType([StructField("post_id", LongType()), StructField("pattern", StringType()),
                       StructField("source", StringType()), StructField("ts", TimestampType()),
                       StructField("text", StringType())])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def in_time(minutes: int) -> F.Column:
    """True for posts that arrive at most ``minutes`` after they were written."""
    return F.col("received_at") <= F.col("ts") + F.make_dt_interval(mins=F.lit(minutes))


def run_trending_posts(posts: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Posts that mention a keyword their portal listed in the last 30 minutes, each pair once."""
    spark = posts.sparkSession
    kept = KeptOnce(spark, f"{folder}/found", TRENDING, key=("post_id", "pattern"))
    join = TrendingJoin(spark, f"{folder}/arrived")
    run_until_caught_up(arrivals(posts.where(in_time(10)), pages).writeStream.foreachBatch(
        lambda batch, batch_id: kept.add(join.add(batch, batch_id), batch_id)), f"{folder}/progress")
    return kept.rows()


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that mention a keyword their portal listed in the last 30 minutes, as both arrive."""
    return run_trending_posts(table_stream(spark, data_dir, "posts"), table_stream(spark, data_dir, "portal_pages"),
                              run_folder(spark, "trending-posts"))


def _run(found: DataFrame, folder: str, ended: bool) -> DataFrame:
    writer = found.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/found")
    if ended:
        run_to_the_end(found.sparkSession, writer, folder, POSTS, "ts")
    else:
        run_until_caught_up(writer, f"{folder}/checkpoint")
    return read_parquet_or_empty(found.sparkSession, f"{folder}/found", found.schema)


def run_burst_alerts(posts: DataFrame, terms: DataFrame, folder: str, ended: bool = True) -> DataFrame:
    """One alert per run of hours in which a keyword's mentions burst, written when the run is over.

    Posts that arrive more than 10 minutes late do not count. ``ended`` closes the alerts still open.
    """
    spark = posts.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # timers and several states per key need it
    try:
        timely = with_end(posts, folder, "ts", "1 hour").where(in_time(10)).select("post_id", "source", "ts", "text")
        found = (M.match_posts(timely, M.tracked_patterns(terms)).select("post_id", "source", "ts", "pattern", "keyword", "mentions")
                 .dropDuplicatesWithinWatermark(["post_id", "pattern"]))
        return _run(burst_alerts(found), folder, ended)
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per burst of a tracked keyword, from its first busy hour to its last."""
    return run_burst_alerts(table_stream(spark, data_dir, "posts"), read_table(spark, data_dir, "tracked_terms"),
                            run_folder(spark, "burst-alerts"))


def run_author_sessions(posts: DataFrame, folder: str, ended: bool = True) -> DataFrame:
    """Runs of an author's posts with pauses of at most 30 minutes, written when they are over.

    Posts may arrive up to 6 hours late, and join the sessions around them. ``ended`` closes the
    sessions still open.
    """
    timely = (with_end(posts, folder, "ts", "7 hours").where(in_time(360)).select("post_id", "author_id", "source", "ts")
              .dropDuplicatesWithinWatermark(["post_id"]))
    found = (timely.groupBy("author_id", F.session_window("ts", "30 minutes").alias("session"))
             .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("posts"),
                  F.size(F.collect_set("source")).cast("long").alias("sources")).drop("session"))
    return _run(found, folder, ended)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts in sessions that end after a pause of more than 30 minutes."""
    return run_author_sessions(table_stream(spark, data_dir, "posts"), run_folder(spark, "author-sessions"))

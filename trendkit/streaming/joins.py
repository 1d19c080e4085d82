"""Two streams joined on time: posts and the keyword lists that were current when they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from trendkit.operators.pages import source_keyword_lists
from trendkit.operators.sizing import broadcast_if_small
from trendkit.sinks.batch_log import BatchLog

# A post has post_id and text; a listed keyword has pattern. ``time`` is when it was written or fetched.
ARRIVED = StructType([StructField("batch", LongType()), StructField("source", StringType()), StructField("time", TimestampType()),
                      StructField("post_id", LongType()), StructField("text", StringType()), StructField("pattern", StringType())])


def listed_patterns(pages: DataFrame) -> DataFrame:
    """source, fetched_at and pattern of every keyword that a page lists. Works on streams."""
    return (source_keyword_lists(pages.select("page_id", "source", "fetched_at", "html")).where("pattern <> ''")
            .select("source", "fetched_at", "pattern"))


def match_listed(posts: DataFrame, listed: DataFrame, minutes: int = 30) -> DataFrame:
    """Posts with each pattern that their source listed in the last ``minutes``, once however many pages did.

    In each period of that length, a pattern counts for posts from its first listing in it, and for
    those that are not too long after its last listing in the period before. These two times stand for all its
    listings, so that more pages with the same keywords mean no more comparisons.
    """
    width = minutes * 60
    span = lambda time: F.floor(F.unix_seconds(time) / width)
    time = F.col("fetched_at")
    current = (listed.select("source", "pattern", F.explode(F.array(
                   F.struct(span(time).alias("span"), time.alias("since"), F.lit(None).cast("timestamp").alias("until")),
                   F.struct((span(time) + 1).alias("span"), F.lit(None).cast("timestamp").alias("since"),
                            (time + F.make_dt_interval(mins=F.lit(minutes))).alias("until")))).alias("_in"))
               .groupBy(F.col("source").alias("of_source"), F.col("_in.span").alias("of_span"), "pattern")
               .agg(F.min("_in.since").alias("since"), F.max("_in.until").alias("until")))
    said = posts.select("post_id", "source", "ts", "text", span("ts").alias("span"))
    return said.join(broadcast_if_small(current), F.expr("""
        source = of_source AND span = of_span AND (ts >= since OR ts <= until) AND contains(text, pattern)""")).select(
        "post_id", "pattern", "source", "ts", "text")


def trending_posts(posts: DataFrame, pages: DataFrame, minutes: int = 30) -> DataFrame:
    """Stored posts with each pattern that a page of their source listed in the last ``minutes``.

    Columns: post_id, pattern, source, ts, text.
    """
    return match_listed(posts, listed_patterns(pages), minutes)


def arrivals(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Both streams as one, of posts with a text and of listed patterns."""
    said = posts.where("text IS NOT NULL").select("source", F.col("ts").alias("time"), "post_id", "text")
    return said.unionByName(listed_patterns(pages).withColumnRenamed("fetched_at", "time"), allowMissingColumns=True)


class TrendingJoin:
    """Matches what arrives with all that arrived before, so that either stream may run ahead of the other.

    Posts and listed patterns are kept in a log under ``root``. A replayed batch replaces what it wrote before.
    """

    def __init__(self, spark: SparkSession, root: str, minutes: int = 30):
        self.log, self.minutes = BatchLog(spark, root, ARRIVED), minutes

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The matches of which at least one side is in this batch of ``arrivals``."""
        self.log.write(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        both, new = self.log.before(batch_id + 1), F.col("batch") == batch_id
        posts = both.where("text IS NOT NULL").withColumnRenamed("time", "ts")
        listed = both.where("pattern IS NOT NULL").withColumnRenamed("time", "fetched_at")
        found = match_listed(posts.where(new), self._near(listed, "fetched_at", posts.where(new), "ts"), self.minutes)
        if not batch_id:
            return found
        waiting = self._near(posts.where(~new), "ts", listed.where(new), "fetched_at")
        return found.unionByName(match_listed(waiting, listed.where(new), self.minutes))

    def _near(self, rows: DataFrame, time: str, others: DataFrame, other_time: str) -> DataFrame:
        """The ``rows`` close enough in time to any of ``others``; files of other times are skipped."""
        reach = self.minutes * 60_000_000
        first, last = others.agg(F.min(F.unix_micros(other_time)), F.max(F.unix_micros(other_time))).first()
        if first is None:
            return rows.limit(0)
        return rows.where(F.col(time).between(F.timestamp_micros(F.lit(first - reach)), F.timestamp_micros(F.lit(last + reach))))

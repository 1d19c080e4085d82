"""Post-level reports that need no keyword matching: volume, lateness and redelivery handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendkit.functions.text import UNICODE_SPACE, floor_time


def distinct_posts(posts: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Project to ``cols`` (which must produce ``post_id``) first, then drop redelivered copies.

    Projecting before the de-duplication keeps long texts out of the shuffle whenever the
    caller only needs derived values.
    """
    return posts.select(*cols).dropDuplicates(["post_id"])


def lateness_seconds(received: Column, created: Column) -> Column:
    """Arrival lateness in seconds as a double, exact to the microsecond (may be negative)."""
    return (F.unix_micros(received) - F.unix_micros(created)).cast("double") / F.lit(1_000_000.0)


def is_blank(text: Column) -> Column:
    """True for null text and text of only Unicode white space."""
    return text.isNull() | text.rlike(f"^{UNICODE_SPACE}*$")


def posts_per_source_hour(posts: DataFrame) -> DataFrame:
    """Hourly volume per source: posts, distinct authors and blank posts."""
    base = distinct_posts(posts, ["post_id", "source", "author_id",
                                  floor_time(F.col("ts"), 3600).alias("hour"),
                                  is_blank(F.col("text")).alias("blank")])
    return (base.groupBy("source", "hour")
            .agg(F.count("*").alias("posts"),
                 F.count_distinct("author_id").alias("authors"),
                 F.sum(F.col("blank").cast("long")).alias("blank")))


def late_arrival_report(posts: DataFrame) -> DataFrame:
    """Per source: posts, how many arrive more than 5 s and 60 s late, and the worst lateness."""
    base = distinct_posts(posts, ["post_id", "source",
                                  lateness_seconds(F.col("received_at"), F.col("ts"))
                                  .alias("lateness")])
    late = F.col("lateness")
    return (base.groupBy("source")
            .agg(F.count("*").alias("posts"),
                 F.count_if(late > 5).alias("late_5s"),
                 F.count_if(late > 60).alias("late_60s"),
                 F.max(late).alias("max_lateness_s")))


def lateness_quantiles(posts: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate lateness quantiles per source (rank error at most 1/accuracy of n).

    ``percentile_approx`` keeps a bounded summary per group, merged across tasks, so a hot
    source costs no more memory than a small one.
    """
    base = distinct_posts(posts, ["post_id", "source",
                                  lateness_seconds(F.col("received_at"), F.col("ts"))
                                  .alias("lateness")])
    q = F.percentile_approx("lateness", list(quantiles), accuracy)
    agg = base.groupBy("source").agg(F.count("*").alias("posts"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select("source", "posts", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])

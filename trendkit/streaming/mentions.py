"""Windowed counts of mentions, for batches of new mentions and for streams with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendkit.operators.mentions import match_posts, tracked_patterns


def window_counts(mentions: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Mentions per source, event-time window of ``ts`` (aligned to the epoch) and keyword.

    Columns: source, window_start, window_end, keyword, mentions.
    """
    window = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    counted = (mentions.groupBy("source", window.alias("w"), "keyword")
               .agg(F.sum("mentions").alias("mentions")))
    return counted.select("source", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "keyword",
                          F.col("mentions").cast("long").alias("mentions"))


def closed_window_counts(posts: DataFrame, terms: DataFrame, duration: str = "3 seconds",
                         delay: str = "5 seconds") -> DataFrame:
    """Window counts for append mode: each window is emitted once, when the watermark on ``ts``
    passes its end, and rows later than ``delay`` behind the newest ``ts`` are dropped."""
    watermarked = posts.select("post_id", "source", "ts", "text").withWatermark("ts", delay)
    matched = match_posts(watermarked, tracked_patterns(terms))
    unique = (matched.select("post_id", "source", "ts", "pattern", "keyword", "mentions")
              .dropDuplicatesWithinWatermark(["post_id", "pattern"]))
    return window_counts(unique, duration)

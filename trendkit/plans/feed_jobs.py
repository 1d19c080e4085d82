"""News feed jobs: items, headlines, parse reports and keyword hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendkit.operators import feeds as N
from trendkit.operators.pages import listing_times
from trendkit.operators.trends import daily_digest
from trendkit.plans.page_jobs import ranked_lists, scrape_trending_keywords
from trendkit.scratch import run_folder, written
from trendkit.sources.tables import read_table

MUSIC_FEED_SUFFIX = "/rss/music"


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_docs")


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched RSS document flattened to one row per item, in feed order."""
    return N.feed_items(_feeds(spark, data_dir)).select(
        "feed_id", "position", "title", "link", "description", "pub_date")


def feed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten items of every fetched feed with their time of day."""
    return N.headlines(N.feed_items(_feeds(spark, data_dir))).select(
        "feed_id", "position", "title", "link", "clock")


def feed_parse_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per fetched document: whether it parsed, its item count and undated items.

    The report is kept in ``out`` or a new run folder, with the bodies of failed documents.
    """
    return written(N.parse_report(_feeds(spark, data_dir)), out or run_folder(spark, "feed-report")).drop("body")


def news_headlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's news box: first ten items of the latest music feed that has items."""
    feeds = _feeds(spark, data_dir).where(F.col("url").endswith(MUSIC_FEED_SUFFIX))
    return N.headlines(N.latest_feed_items(feeds)).select(
        "feed_id", "position", "title", "link", "pub_date", "clock")


def news_unique_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct news link once, with when it was first and last seen."""
    return N.unique_items(N.feed_items(_feeds(spark, data_dir))).select(
        "link", "title", "fetches", "first_fetched", "last_fetched")


def news_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct news links whose headline contains each tracked keyword."""
    items = N.feed_items(_feeds(spark, data_dir)).where(F.col("link").isNotNull()).select("link", "title")
    patterns = read_table(spark, data_dir, "tracked_terms").select("pattern").distinct()
    return N.titles_holding(items, patterns).groupBy("pattern").agg(F.count_distinct("link").alias("items"))


def news_behind_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """News stories whose headline carries a keyword that a source's latest page lists."""
    listed = (scrape_trending_keywords(spark, data_dir).groupBy("source", "pattern")
              .agg(F.min("rank").alias("rank")))
    return N.titles_holding(news_unique_items(spark, data_dir), listed).select(
        "source", "rank", "pattern", "link", "title", "first_fetched")


def news_before_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a story's keyword already trended on each portal when the story appeared, or got there later."""
    times = listing_times(read_table(spark, data_dir, "portal_pages")).where("until IS NULL OR until > since")
    stories = news_unique_items(spark, data_dir).select("link", "title", "first_fetched")
    return N.stories_before_trends(stories, ranked_lists(spark, data_dir), times)


def daily_trend_digest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each portal's ten most widely mentioned keywords of every day, with their moves, ranks and news.

    The digest is kept as a table in ``out`` or a new run folder.
    """
    digest = daily_digest(ranked_lists(spark, data_dir), read_table(spark, data_dir, "posts"), news_unique_items(spark, data_dir))
    return written(digest, out or run_folder(spark, "trend-digest"))

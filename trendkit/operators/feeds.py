"""News feeds: RSS documents flattened into items, headlines and parse reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendkit.functions.text import clock_of
from trendkit.operators.as_of import as_of_join
from trendkit.operators.pattern_index import find_patterns

ITEM_FIELDS = ("title", "link", "description", "pubDate")
RSS_SCHEMA = ("channel struct<item: array<struct<title: string, link: string, "
              "description: string, pubDate: string>>>, _corrupt_record string")
# Reader options: keep text exactly (no trimming), and flag documents that do not parse.
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
               "columnNameOfCorruptRecord": "_corrupt_record"}
# The document element must be <rss>, after an optional declaration, comments or doctype.
RSS_ROOT = r"(?s)^\uFEFF?\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<rss[\s/>]"

# Parts whose content is not markup, and what may stand from the first end tag on.
UNMARKED = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
RSS_END = r"^</rss\s*>\s*$"


def parse_feeds(feeds: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` (missing, failed, empty, ok) and ``items`` (array of item structs)."""
    doc = F.from_xml(F.col(body), RSS_SCHEMA, XML_OPTIONS)
    parsed = feeds.withColumn("_doc", doc)
    markup = F.regexp_replace(body, UNMARKED, "")
    ended = F.substring(markup, F.greatest(F.locate("</rss", markup), F.lit(1)), F.length(markup))
    channel_ok = (F.col(body).rlike(RSS_ROOT) & ended.rlike(RSS_END) & F.col("_doc._corrupt_record").isNull()
                  & F.col("_doc.channel").isNotNull())
    items = F.when(channel_ok, F.coalesce(F.col("_doc.channel.item"),
                                          F.array().cast(f"array<struct<{_item_ddl()}>>")))
    status = (F.when(F.col(body).isNull(), F.lit("missing"))
              .when(~channel_ok, F.lit("failed"))
              .when(F.size(items) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return parsed.withColumn("items", items).withColumn("status", status).drop("_doc")


def _item_ddl() -> str:
    return ", ".join(f"{f}: string" for f in ITEM_FIELDS)


def _exploded(parsed: DataFrame) -> DataFrame:
    exploded = parsed.select("feed_id", "url", "fetched_at",
                             F.posexplode("items").alias("_pos", "_item"))
    return exploded.select("feed_id", "url", "fetched_at",
                           (F.col("_pos") + 1).cast("int").alias("position"),
                           F.col("_item.title").alias("title"), F.col("_item.link").alias("link"),
                           F.col("_item.description").alias("description"),
                           F.col("_item.pubDate").alias("pub_date"))


def feed_items(feeds: DataFrame) -> DataFrame:
    """One row per item of every parsed feed, position from 1 in document order."""
    return _exploded(parse_feeds(feeds).where(F.col("status") == "ok"))


def latest_feed_items(feeds: DataFrame) -> DataFrame:
    """The items of the newest feed that has any (ties by larger feed_id).

    Each task keeps its newest document, so every feed is parsed once.
    """
    parsed = parse_feeds(feeds).where(F.col("status") == "ok")
    newest = parsed.agg(F.max_by(F.struct("feed_id", "url", "fetched_at", "items"),
                                 F.struct("fetched_at", "feed_id")).alias("d"))
    return _exploded(newest.where(F.col("d").isNotNull()).select("d.*"))


def titles_holding(items: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pairs of an item and a pattern that its title contains literally, with the columns of both.

    Keyword lists may be of any length. Null titles and empty patterns match nothing.
    """
    return find_patterns(items, patterns, text="title")


def headlines(items: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` items of each feed (feed order, not date order) with their clock time."""
    return items.where(F.col("position") <= n).withColumn("clock", clock_of(F.col("pub_date")))


def parse_report(feeds: DataFrame) -> DataFrame:
    """Per document: status, item count, items without a pubDate, and the body if it failed."""
    parsed = parse_feeds(feeds)
    ok = F.col("status") == "ok"
    items = F.when(ok, F.size("items")).otherwise(F.lit(0)).cast("int")
    undated = F.when(ok, F.size(F.filter("items", lambda x: x["pubDate"].isNull()))) \
               .otherwise(F.lit(0)).cast("int")
    return parsed.select("feed_id", "url", "status", items.alias("items"), undated.alias("undated"),
                         F.when(F.col("status") == "failed", F.col("body")).alias("body"))


def unique_items(items: DataFrame) -> DataFrame:
    """Each distinct link once: fetches holding it, first and last fetch, earliest title."""
    linked = items.where(F.col("link").isNotNull())
    first: Column = F.min_by("title", F.struct("fetched_at", "feed_id", "position"))
    return (linked.groupBy("link")
            .agg(first.alias("title"), F.count_distinct("feed_id").alias("fetches"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched")))


def stories_before_trends(stories: DataFrame, lists: DataFrame, times: DataFrame) -> DataFrame:
    """Stories whose title holds a pattern that a source lists at any time, and whether it did so then.

    ``stories`` has link, title and first_fetched; ``lists`` page_id, source, pattern and rank, once per
    page and pattern; ``times`` the (page_id, source, since) of the pages that were ever current.
    ``rank_then`` is the pattern's rank on the list current at first_fetched; without one,
    ``listed_later`` is when the source first listed it after that.
    """
    listed = times.join(lists.drop("source"), "page_id")
    pairs = find_patterns(stories, listed.select("source", "pattern").distinct(), text="title").drop("title")
    current = times.select("source", "page_id", F.col("since").alias("first_fetched"))
    now = as_of_join(pairs, current, ["source"], "first_fetched", ["page_id"])
    ranked = now.join(lists.select("page_id", "pattern", F.col("rank").alias("rank_then")), ["page_id", "pattern"], "left")
    coming = listed.select("source", "pattern", F.col("since").alias("first_fetched"), F.col("since").alias("next"))
    found = as_of_join(ranked.drop("page_id"), coming, ["source", "pattern"], "first_fetched", ["next"], later=True)
    return found.select("source", "pattern", "link", "first_fetched", "rank_then",
                        F.when(F.col("rank_then").isNull(), F.col("next")).alias("listed_later"))

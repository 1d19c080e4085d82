"""Reports derived from per-post mentions: windows, hourly series, authors, co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendkit.functions.text import UNICODE_SPACE, floor_time, utc_day
from trendkit.operators.mentions import count_mentions, match_posts, tracked_patterns
from trendkit.operators.pattern_index import find_patterns
from trendkit.operators.sizing import broadcast_if_small
from trendkit.scratch import checkpoint_root

# Up to this many texts of one author, source and day are joined to one.
BUSY_POSTS = 1000


def windowed_counts(mentions: DataFrame, seconds: int) -> DataFrame:
    """Mentions per source, tumbling window of ``ts`` (aligned to the epoch) and keyword."""
    start = floor_time(F.col("ts"), seconds)
    counted = count_mentions(mentions.withColumn("window_start", start),
                             by=["source", "window_start"])
    return counted.select("source", "window_start",
                          (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS"))
                          .alias("window_end"),
                          "keyword", "mentions")


def hourly_series(mentions: DataFrame) -> DataFrame:
    """Per source, keyword and UTC hour: distinct posts with a mention and the mention count."""
    hour = floor_time(F.col("ts"), 3600)
    per_post = (mentions.withColumn("hour", hour)
                .groupBy("source", "keyword", "hour", "post_id")
                .agg(F.sum("mentions").alias("mentions")))
    return (per_post.groupBy("source", "keyword", "hour")
            .agg(F.count("*").alias("posts"), F.sum("mentions").cast("long").alias("mentions")))


def hour_over_hour(mentions: DataFrame) -> DataFrame:
    """Hourly mentions with the previous hour's count (0 when that hour had none)."""
    hourly = count_mentions(mentions.withColumn("hour", floor_time(F.col("ts"), 3600)),
                            by=["source", "hour"])
    w = Window.partitionBy("source", "keyword").orderBy("hour")
    prev_hour = F.lag("hour").over(w)
    prev_count = F.lag("mentions").over(w)
    one_hour = F.expr("INTERVAL 1 HOURS")
    prev = F.when(prev_hour == F.col("hour") - one_hour, prev_count).otherwise(F.lit(0)).cast("long")
    return (hourly.withColumn("prev_mentions", prev)
            .select("source", "keyword", "hour", "mentions", "prev_mentions",
                    (F.col("mentions") - F.col("prev_mentions")).alias("delta")))


def bursts(mentions: DataFrame, factor: float = 3.0, min_mentions: int = 5,
           baseline_hours: int = 24) -> DataFrame:
    """Hourly mentions against the mean of the ``baseline_hours`` hours before, per source and
    keyword; an hour is a burst when it has at least ``min_mentions`` and more than ``factor``
    times that mean (hours without mentions count as zero).

    The baseline is a range frame over epoch seconds inside each (source, keyword) series, so
    a series is one window partition of at most one row per hour.
    """
    hourly = count_mentions(mentions.withColumn("hour", floor_time(F.col("ts"), 3600)),
                            by=["source", "hour"])
    span = baseline_hours * 3600
    w = (Window.partitionBy("source", "keyword").orderBy(F.unix_seconds("hour"))
         .rangeBetween(-span, -1))
    baseline = (F.coalesce(F.sum("mentions").over(w), F.lit(0)).cast("double")
                / F.lit(float(baseline_hours)))
    with_base = hourly.withColumn("baseline", baseline)
    burst = (F.col("mentions") >= min_mentions) & (F.col("mentions") > F.col("baseline") * factor)
    return with_base.select("source", "keyword", "hour", "mentions", "baseline",
                            burst.alias("burst"))


def first_mentions(mentions: DataFrame) -> DataFrame:
    """When and by which post each keyword was first mentioned per source, and its total."""
    first = F.min(F.struct("ts", "post_id"))
    agg = (mentions.groupBy("source", "keyword")
           .agg(first.alias("f"), F.sum("mentions").cast("long").alias("mentions")))
    return agg.select("source", "keyword", F.col("f.ts").alias("first_ts"),
                      F.col("f.post_id").alias("first_post_id"), "mentions")


def author_spread(mentions: DataFrame) -> DataFrame:
    """Distinct authors per source and keyword, with the loudest author's share of mentions.

    Author totals are combined first (partial aggregation absorbs a hot author), then rolled up.
    """
    per_author = (mentions.groupBy("source", "keyword", "author_id")
                  .agg(F.sum("mentions").alias("m")))
    return (per_author.groupBy("source", "keyword")
            .agg(F.count("*").alias("authors"),
                 F.sum("m").cast("long").alias("mentions"),
                 F.max("m").alias("top"))
            .select("source", "keyword", "authors", "mentions",
                    (F.col("top") / F.col("mentions")).alias("top_author_share")))


def approx_authors(mentions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per source and keyword from an HLL sketch of 2^lg_config_k
    slots: a few KB per group whatever the stream length, exact while a sketch is still in its
    small-set mode."""
    sketch = F.hll_sketch_agg("author_id", lg_config_k)
    return (mentions.groupBy("source", "keyword")
            .agg(F.hll_sketch_estimate(sketch).alias("authors_estimate")))


def top_authors(mentions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most mentions per source (ties by author_id).

    ``row_number`` with a ``<= k`` filter plans as a window group limit, which trims each task's
    rows to k per source before the shuffle, so a hot source sends only k rows per task.
    """
    per_post = (mentions.groupBy("source", "author_id", "post_id")
                .agg(F.sum("mentions").alias("m")))
    per_author = (per_post.groupBy("source", "author_id")
                  .agg(F.sum("m").cast("long").alias("mentions"), F.count("*").alias("posts")))
    w = Window.partitionBy("source").orderBy(F.desc("mentions"), F.asc("author_id"))
    return (per_author.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("source", F.col("position").cast("int").alias("position"), "author_id",
                    "mentions", "posts"))


def cooccurrence(mentions: DataFrame) -> DataFrame:
    """Posts mentioning both keywords of each unordered pair, per source.

    A post's keyword set is bounded by its source's tracked list, so the pairs generated per
    post are bounded too; pair counts are combined map-side before the final shuffle.
    """
    per_post = (mentions.groupBy("source", "post_id")
                .agg(F.array_sort(F.collect_set("keyword")).alias("kws"))
                .where(F.size("kws") > 1))
    pairs = F.expr("flatten(transform(kws, (a, i) -> transform(slice(kws, i + 2, size(kws) - i - 1),"
                   " b -> named_struct('keyword_a', a, 'keyword_b', b))))")
    return (per_post.select("source", F.explode(pairs).alias("p"))
            .groupBy("source", "p.keyword_a", "p.keyword_b")
            .agg(F.count("*").alias("posts")))


def term_coverage(terms: DataFrame, counts_by_source: DataFrame) -> DataFrame:
    """Every tracked keyword of every source with its mention count, zero included."""
    listed = (tracked_patterns(terms).groupBy("source", "keyword")
              .agg(F.min("rank").alias("best_rank")))
    joined = listed.join(counts_by_source, ["source", "keyword"], "left")
    mentions = F.coalesce(F.col("mentions"), F.lit(0)).cast("long")
    return joined.select("source", "keyword", "best_rank", mentions.alias("mentions"),
                         (mentions == 0).alias("unmentioned"))


def heavy_keywords(keywords: DataFrame, fraction: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Keywords holding more than ``fraction`` of all rows of a ``keyword`` column.

    One frequent-items sketch of ``tracked`` keywords is kept per task and merged, so memory and
    shuffle stay bounded however many distinct keywords there are. With 10,000 of them an
    estimate is off by less than 0.1 % of all rows.
    """
    most = int(1 / fraction) + 1
    top = keywords.agg(F.count("keyword").alias("n"),
                       F.expr(f"approx_top_k(keyword, {most}, {tracked})").alias("top"))
    return (top.select("n", F.explode("top").alias("t")).where(F.col("t.count") > F.col("n") * F.lit(fraction))
            .select(F.col("t.item").alias("keyword"), F.col("t.count").cast("long").alias("mentions_estimate")))


def emerging_words(posts: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` untracked words per source and UTC day whose number of authors grows most.

    Words are runs without Unicode white space in lower case; words of any tracked pattern are
    left out. ``surge`` is (authors + 1) / (authors of the day before + 1). Days without posts of
    the source on the day before give no rows. Each task keeps its ``k`` best words per source
    and day before they are shuffled for the final order.

    An author's texts of a day are joined before they are split, so that a task holds texts and not
    the far more rows of author and word. Authors with more than ``BUSY_POSTS`` posts a day would make
    one text too long; their few distinct words are found row by row.
    """
    def words(text: str):
        return F.explode(F.array_distinct(F.filter(F.split(F.lower(text), f"{UNICODE_SPACE}+"), lambda w: w != "")))

    day = utc_day(F.col("ts"))
    tracked = terms.select(words("pattern").alias("word")).distinct()
    author = ["source", "day", "author_id"]
    said = posts.select("source", day.alias("day"), "author_id", "text")
    # Broadcast without counting them first: there is at most one in BUSY_POSTS posts.
    busy = F.broadcast(said.groupBy(*author).count().where(F.col("count") > BUSY_POSTS).drop("count"))
    joined = (said.join(busy, author, "left_anti").groupBy(*author)
              .agg(F.concat_ws(" ", F.collect_set("text")).alias("text")).select("source", "day", words("text").alias("word")))
    single = said.join(busy, author, "left_semi").select(*author, words("text").alias("word")).distinct().drop("author_id")
    used = joined.unionByName(single).join(broadcast_if_small(tracked), "word", "left_anti")
    daily = used.groupBy("source", "day", "word").agg(F.count("*").alias("authors"))
    none = F.lit(0).cast("long")
    # Each count stands for its own day and, as the earlier one, for the next.
    stands = F.array(F.struct("day", "authors", none.alias("prev_authors")),
                     F.struct(F.date_add("day", 1).alias("day"), none.alias("authors"),
                              F.col("authors").alias("prev_authors")))
    both = (daily.select("source", "word", F.explode(stands).alias("s")).groupBy("source", "s.day", "word")
            .agg(F.sum("s.authors").alias("authors"), F.sum("s.prev_authors").alias("prev_authors"))
            .where(F.col("authors") > 0))
    followed = posts.select("source", F.date_add(day, 1).alias("day")).distinct()
    surge = (F.col("authors") + 1) / (F.col("prev_authors") + 1)
    order = Window.partitionBy("source", "day").orderBy(F.desc("surge"), F.desc("authors"), F.asc("word"))
    return (both.join(broadcast_if_small(followed), ["source", "day"], "left_semi").withColumn("surge", surge)
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("source", "day", "position", "word", "authors", "prev_authors", "surge"))


def daily_digest(lists: DataFrame, posts: DataFrame, stories: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` keywords of each source and UTC day that most authors mention, of those its portal listed then.

    ``lists`` has source, fetched_at, pattern and rank; ``stories`` title and first_fetched. Ties go by
    mentions, then by pattern. Columns: source, day, position, pattern, authors, mentions,
    prev_position (in the digest of the day before), best_rank (on the day's pages) and stories (with
    the pattern in their title, first seen that day).
    """
    day = ["source", "day"]
    listed = (lists.groupBy("source", utc_day(F.col("fetched_at")).alias("day"), "pattern")
              .agg(F.min("rank").alias("best_rank")))
    told = (match_posts(posts.select("post_id", "source", "author_id", "text", utc_day(F.col("ts")).alias("day")),
                        listed.withColumn("keyword", F.col("pattern")), by=day)
            .select("post_id", *day, "author_id", "pattern", "mentions").dropDuplicates(["post_id", "pattern"])
            .groupBy(*day, "pattern").agg(F.count_distinct("author_id").alias("authors"), F.sum("mentions").alias("mentions")))
    order = Window.partitionBy(*day).orderBy(F.col("authors").desc(), F.col("mentions").desc(), "pattern")
    top = told.withColumn("position", F.row_number().over(order)).where(F.col("position") <= size)
    checkpoint_root(posts.sparkSession)
    top = top.join(listed, [*day, "pattern"]).checkpoint()

    before = top.select("source", F.date_add("day", 1).alias("day"), "pattern", F.col("position").alias("prev_position"))
    told_by = (find_patterns(stories.select("title", utc_day(F.col("first_fetched")).alias("day")),
                             top.select("day", "pattern").distinct(), text="title", by=["day"])
               .groupBy("day", "pattern").agg(F.count("*").alias("stories")))
    return (top.join(before, [*day, "pattern"], "left").join(told_by, ["day", "pattern"], "left")
            .select(*day, "position", "pattern", "authors", "mentions", "prev_position", "best_rank",
                    F.coalesce("stories", F.lit(0)).cast("long").alias("stories")))

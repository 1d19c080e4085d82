"""Mention extraction and counting.

A *mention* is one non-overlapping, left-to-right, case-sensitive occurrence of a tracked pattern
in the text of a post of the same source. The counting key (``keyword``) is the pattern with every
U+0020 removed, so different patterns may share a key and nested patterns count separately.

Redelivered posts (rows repeating a ``post_id``) are exact copies. Instead of de-duplicating the
whole post table (a shuffle of every text), matching runs first as a narrow stage and only the
small ``(post_id, pattern, count)`` rows of matched posts are shuffled for de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendkit.functions.text import UNICODE_SPACE, keyword_of, literal_occurrences
from trendkit.operators.pattern_index import find_patterns
from trendkit.operators.ranking import number_rows
from trendkit.operators.sizing import broadcast_if_small

# A pattern without any of these characters matches exactly its own text.
METACHARACTERS = r"[\\^$.|?*+()\[\]{}]"
# Up to this many patterns, trying each on every post of its source costs less than an index.
FEW_PATTERNS = 2000
# 2^13 hashes a sketch: a standard error of about 1.1 % of the authors in either of two.
SKETCH_BITS = 13


def tracked_patterns(terms: DataFrame) -> DataFrame:
    """Usable patterns: one row per source and distinct non-null, non-empty pattern.

    Columns: source, pattern, keyword, rank (the pattern's best rank in the source's list).
    """
    return (terms
            .where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))
            .groupBy("source", "pattern")
            .agg(F.min("rank").alias("rank"))
            .withColumn("keyword", keyword_of(F.col("pattern"))))


def match_posts(posts: DataFrame, patterns: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Literal matching of every post row against its own source's patterns (no de-duplication).

    ``by`` names the columns in which a post and a pattern must agree.

    The pattern list is broadcast, so the join runs map-side and a hot source never concentrates
    in one task; a long list is searched by an index of rare character sequences. Returns the
    post columns plus pattern, keyword and ``mentions`` (>= 1); posts without a match give no row.
    """
    text, pattern = F.col("text"), F.col("pattern")
    wanted = patterns.select(*by, "pattern", "keyword")
    if wanted.limit(FEW_PATTERNS + 1).count() <= FEW_PATTERNS:
        found = posts.join(F.broadcast(wanted), list(by)).where(text.contains(pattern))
    else:
        found = find_patterns(posts, wanted, by=by)
    return found.withColumn("mentions", literal_occurrences(text, pattern))


def post_mentions(posts: DataFrame, terms: DataFrame,
                  keep: Sequence[str] = ("author_id", "lang", "ts")) -> DataFrame:
    """One row per distinct post and pattern it mentions.

    Columns: post_id, source, *keep, pattern, keyword, mentions (occurrences in that post).
    """
    cols = ["post_id", "source", *keep, "text"]
    matched = match_posts(posts.select(*cols), tracked_patterns(terms))
    return (matched
            .select("post_id", "source", *keep, "pattern", "keyword", "mentions")
            .dropDuplicates(["post_id", "pattern"]))


def keep_tracked(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Posts whose lower-cased text contains a lower-cased non-empty pattern of their source.

    A broadcast left-semi join: each post is tested map-side against its source's patterns and
    kept at most once, whatever the number of matching patterns. Works on streams as well.
    """
    pats = (terms.where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))
            .select(F.col("source").alias("p_source"), F.lower("pattern").alias("lp")).distinct())
    cond = (posts["source"] == F.col("p_source")) & F.lower(posts["text"]).contains(F.col("lp"))
    return posts.join(broadcast_if_small(pats), cond, "left_semi")


def extract_mentions(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per literal mention, numbered by ``occurrence`` within its post and pattern."""
    pm = post_mentions(posts, terms, keep=())
    return pm.select("post_id", "source", "pattern", "keyword",
                     F.explode(F.sequence(F.lit(1), F.col("mentions"))).alias("occurrence"))


def count_mentions(mentions: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Sum mentions per ``by`` and keyword; a keyword with no mention has no row.

    The aggregation is partial per task before the shuffle, so hot keywords or sources are
    combined map-side.
    """
    return (mentions.groupBy(*by, "keyword")
            .agg(F.sum("mentions").cast("long").alias("mentions")))


def regex_matches(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Regex-mode matching: every pattern is an unescaped Java regular expression.

    One row per distinct post and pattern with at least one match: post_id, source, pattern,
    matches (array of matched texts in order). Patterns without metacharacters are matched as
    plain text, so only real expressions are compiled. An invalid pattern fails the job, also
    when its source has no posts: every expression is tried on an empty text first.
    """
    text, pattern, is_regex = F.col("text"), F.col("pattern"), F.col("is_regex")
    pats = tracked_patterns(terms).select("source", "pattern", pattern.rlike(METACHARACTERS).alias("is_regex"))
    pats.where(is_regex).agg(F.sum(F.size(F.regexp_extract_all(F.lit(""), pattern, 0)))).collect()
    matches = (F.when(is_regex, F.regexp_extract_all(text, pattern, 0))
               .otherwise(F.array_repeat(pattern, literal_occurrences(text, pattern))))
    return (posts.select("post_id", "source", "text").join(broadcast_if_small(pats), "source")
            .where(is_regex | text.contains(pattern))
            .select("post_id", "source", "pattern", matches.alias("matches"))
            .where(F.size("matches") > 0).dropDuplicates(["post_id", "pattern"]))


def extract_regex_mentions(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per regex match: post_id, source, pattern, keyword (match without U+0020),
    occurrence (1-based within post and pattern)."""
    rm = regex_matches(posts, terms)
    return (rm.select("post_id", "source", "pattern", F.posexplode("matches").alias("pos", "m"))
            .select("post_id", "source", "pattern", keyword_of(F.col("m")).alias("keyword"),
                    (F.col("pos") + 1).cast("int").alias("occurrence")))


def keyword_activity(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """How many posts mention each keyword of a board, and when the last one was created.

    ``keywords`` has distinct (board, keyword) without spaces; spaces in texts are ignored too.
    Posts count for the board named like their source, each post_id once; a keyword nobody
    mentions has 0 posts. Boards may hold any number of keywords. Copies of a post are dropped before
    the search, so that a task counts by keyword and never holds the far more pairs of post and keyword.
    """
    texts = (posts.select("post_id", "source", "ts", "text").repartition("post_id").dropDuplicates(["post_id"])
             .select(F.col("source").alias("board"), "ts", keyword_of(F.col("text")).alias("text")))
    found = (find_patterns(texts, keywords.withColumnRenamed("keyword", "pattern"), by=["board"])
             .groupBy("board", F.col("pattern").alias("keyword")).agg(F.count("*").alias("posts"), F.max("ts").alias("last_mentioned")))
    return keywords.join(found, ["board", "keyword"], "left").select(
        "board", "keyword", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"), "last_mentioned")


def organic_leaderboard(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Each source's keywords ranked by the mentions in first posts of a message, so copies don't count.

    Posts of a source carry one message if their texts differ only in digits and white space; the
    earliest is organic. Columns: source, position, keyword, organic_mentions and all mentions.
    Messages are compared by a 128-bit hash. Mentions are added up per message before they meet
    its first post, so a campaign of any size is one row in that join.
    """
    message = F.unhex(F.md5(F.regexp_replace("text", rf"[0-9]|{UNICODE_SPACE}", "")))
    marked = posts.withColumn("message", message)
    post = F.struct("ts", "post_id")
    firsts = (marked.where("message IS NOT NULL").groupBy(F.col("source").alias("of_source"), F.col("message").alias("of_message"))
              .agg(F.min(post).alias("first")))
    told = (post_mentions(marked, terms, keep=("ts", "message")).groupBy("source", "message", "pattern", "keyword")
            .agg(F.sum("mentions").alias("mentions"), F.min(F.struct("ts", "post_id", "mentions")).alias("earliest")))
    organic = (F.col("earliest.post_id") == F.col("first.post_id")).cast("int") * F.col("earliest.mentions")
    board = (told.join(firsts, (F.col("source") == F.col("of_source")) & (F.col("message") == F.col("of_message")))
             .groupBy("source", "keyword").agg(F.sum(organic).alias("organic_mentions"), F.sum("mentions").alias("mentions")))
    return number_rows(board, [F.col("organic_mentions").desc(), F.col("keyword").asc()], ["source"], "position")


def mentions_cube(mentions: DataFrame, by: Sequence[str] = ("source", "lang", "day", "keyword")) -> DataFrame:
    """Mentions and distinct authors for every subset of ``by``, in one pass.

    ``level`` adds up 8, 4, 2 and 1 for the columns that are totalled, from the first to the last, so
    that a null value and a total stay apart. Each author's mentions are added up before the
    groups are multiplied.
    """
    per_author = mentions.groupBy(*by, "author_id").agg(F.sum("mentions").alias("mentions"))
    return (per_author.cube(*by).agg(F.grouping_id().cast("int").alias("level"), F.sum("mentions").alias("mentions"),
                                     F.count_distinct("author_id").alias("authors"))
            .select("level", *by, "mentions", "authors"))


def audience_sketches(mentions: DataFrame) -> DataFrame:
    """A theta sketch of the authors of each source, keyword and day: some kilobytes, however many they are."""
    return (mentions.groupBy("source", "keyword", "day")
            .agg(F.theta_sketch_agg("author_id", SKETCH_BITS).alias("authors")))


def audience_overlap(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Estimated authors that two keywords of a source reach in ``days`` days up to each day, and share.

    Works on stored ``audience_sketches`` alone. A day counts if the source has any mention on it.
    """
    active = sketches.select("source", F.col("day").alias("on")).distinct()
    spread = sketches.withColumn("on", F.explode(F.array(*[F.date_add("day", i) for i in range(days)])))
    reach = (spread.join(active, ["source", "on"]).groupBy("source", "on", "keyword")
             .agg(F.theta_union_agg("authors", SKETCH_BITS).alias("authors")))
    other = reach.select("source", "on", F.col("keyword").alias("keyword_b"), F.col("authors").alias("authors_b"))
    either = F.theta_sketch_estimate(F.theta_union("authors", "authors_b", SKETCH_BITS))
    both = F.theta_sketch_estimate(F.theta_intersection("authors", "authors_b"))
    return (reach.join(other, ["source", "on"]).where(F.col("keyword") < F.col("keyword_b"))
            .select("source", F.col("on").alias("day"), F.col("keyword").alias("keyword_a"), "keyword_b",
                    either.alias("authors_either"), F.least(both, either).alias("authors_both")))

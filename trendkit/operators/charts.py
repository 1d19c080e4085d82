"""Song ranking and comparison with outside charts.

Songs are ordered by rating (descending, nulls last), then title and singer (code-point order,
nulls last), then doc_id, so every ranking is total and reproducible. A song is found on an
outside chart by the first three code points of its title, trimmed: the chart entry (over all
scrapes) whose title starts with that prefix, lowest rank first, then title.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendkit.functions.text import plain_spaces, title_prefix
from trendkit.operators.as_of import as_of_join
from trendkit.operators.ranking import number_rows

# The outside charts, in the order their scores are reported.
CHARTS = ("pulse", "wave", "echo")
# A chart position is turned into points as BASE minus the rank, without clamping.
SCORE_BASE = 50
PREFIX_WIDTH = 3
# What may follow a title without making it another song, in lower case.
VERSION_MARKS = r"( ?(\(remix\)|\(feat\.[^()]*\)))+$"


def song_order() -> list[Column]:
    return [F.col("rating").desc_nulls_last(), F.col("title").asc_nulls_last(),
            F.col("singer").asc_nulls_last(), F.col("doc_id").asc_nulls_last()]


def top_rated(songs: DataFrame, k: int) -> DataFrame:
    """The k best songs, numbered 1..k (a distributed top-k: each task keeps only k rows)."""
    top = songs.orderBy(*song_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*song_order())).cast("int"))


def rank_by_rating(songs: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Fresh ranks 1..n by rating over all songs, or within each ``per`` group."""
    return number_rows(songs.drop("rank"), song_order(), partition_by=per, name="rank")


def best_entry_by_prefix(charts: DataFrame, width: int = PREFIX_WIDTH,
                         wanted: DataFrame | None = None) -> DataFrame:
    """For each chart and every title prefix of 1..width code points, the best entry.

    Columns: chart, prefix, chart_rank, matched_title. Exploding prefixes turns the prefix
    test into an equi-join, and the per-prefix minimum is combined map-side. ``wanted``, a
    handful of rows with a ``prefix``, is sent to the chart scan, so that nothing else is shuffled.
    """
    titled = charts.where(F.char_length("title") > 0)
    lens = F.sequence(F.lit(1), F.least(F.lit(width), F.char_length("title")))
    exploded = (titled.select("chart", "rank", "title", F.explode(lens).alias("n"))
                .select("chart", "rank", "title", F.expr("substring(title, 1, n)").alias("prefix")))
    if wanted is not None:
        exploded = exploded.join(F.broadcast(wanted.select("prefix")), "prefix", "left_semi")
    best = exploded.groupBy("chart", "prefix").agg(F.min(F.struct("rank", "title")).alias("b"))
    return best.select("chart", "prefix", F.col("b.rank").alias("chart_rank"),
                       F.col("b.title").alias("matched_title"))


def prefix_matches(songs: DataFrame, charts: DataFrame, names: Sequence[str] = CHARTS,
                   base: int = SCORE_BASE, few: bool = False) -> DataFrame:
    """One row per song and chart: the song's columns plus chart, matched_title, chart_rank
    and score (base - chart_rank); all null on a miss, a null title or an empty prefix.

    Set ``few`` when ``songs`` is a top-k: the songs then go to the charts, not the other way.
    """
    prefix = F.nullif(title_prefix(F.col("title"), PREFIX_WIDTH), F.lit(""))
    grid = (songs.withColumn("chart", F.explode(F.array(*[F.lit(n) for n in names])))
            .withColumn("_prefix", prefix))
    best = best_entry_by_prefix(charts.where(F.col("chart").isin(list(names))),
                                wanted=songs.select(prefix.alias("prefix")) if few else None)
    best = best.withColumnRenamed("chart", "_chart")
    cond = (grid["chart"] == best["_chart"]) & (grid["_prefix"] == best["prefix"])
    joined = grid.join(F.broadcast(best) if few else best, cond, "left")
    return (joined.drop("_chart", "prefix", "_prefix")
            .withColumn("score", (F.lit(base) - F.col("chart_rank")).cast("int")))


def compare_charts(songs: DataFrame, charts: DataFrame, k: int,
                   names: Sequence[str] = CHARTS) -> DataFrame:
    """The k best songs, one row each, with one score column per chart."""
    top = top_rated(songs, k)
    matched = prefix_matches(top, charts, names, few=True)
    scores = [F.max(F.when(F.col("chart") == n, F.col("score"))).alias(n) for n in names]
    return (matched.groupBy("rank", "title", "singer", "rating").agg(*scores))


def series_json(name: Column, values: Sequence[Column]) -> Column:
    """JSON text {"name": ..., "data": [...]} with nulls written as JSON null."""
    data = F.array(*[v.cast("long") for v in values])
    return F.to_json(F.struct(name.alias("name"), data.alias("data")),
                     {"ignoreNullFields": "false"})


def title_history(charts: DataFrame) -> DataFrame:
    """Per chart and exact title: best rank, distinct scrapes, entries, first and last seen."""
    return (charts.groupBy("chart", "title")
            .agg(F.min("rank").alias("best_rank"),
                 F.count_distinct("scraped_at").alias("scrapes"),
                 F.count("*").alias("entries"),
                 F.min("scraped_at").alias("first_seen"),
                 F.max("scraped_at").alias("last_seen")))


def singer_totals(songs: DataFrame) -> DataFrame:
    """Per singer: songs, rated songs and total rating, numbered by total (ties by singer)."""
    per = (songs.groupBy("singer")
           .agg(F.count("*").alias("songs"), F.count("rating").alias("rated"),
                F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("total_rating")))
    numbered = number_rows(per, [F.col("total_rating").desc(), F.col("singer").asc_nulls_last()],
                           name="position")
    return numbered.select("position", "singer", "songs", "rated", "total_rating")


def chart_moves(charts: DataFrame) -> DataFrame:
    """How each song's rank changed on each chart from one scrape to the next.

    A song is a title with a singer (a null singer is one of its own); its smallest rank in a
    scrape counts. One row per scrape but the first of a chart, and song in it or in the one
    before: ``rank`` is null for a drop-out, ``prev_rank`` for a new entry.
    """
    scrapes = number_rows(charts.select("chart", "scraped_at").distinct(), [F.col("scraped_at").asc()],
                          partition_by=["chart"], name="scrape")
    placed = (charts.groupBy("chart", "scraped_at", "title", "singer").agg(F.min("rank").alias("rank"))
              .join(scrapes, ["chart", "scraped_at"]))
    none = F.lit(None).cast("int")
    # Each place stands in its own scrape and, as the earlier one, in the next.
    stands = F.array(F.struct("scrape", "rank", none.alias("prev_rank")),
                     F.struct((F.col("scrape") + 1).alias("scrape"), none.alias("rank"),
                              F.col("rank").alias("prev_rank")))
    moves = (placed.select("chart", "title", "singer", F.explode(stands).alias("s"))
             .groupBy("chart", "s.scrape", "title", "singer")
             .agg(F.max("s.rank").alias("rank"), F.max("s.prev_rank").alias("prev_rank")))
    return (moves.join(scrapes.where(F.col("scrape") > 1), ["chart", "scrape"])
            .select("chart", "scraped_at", "title", "singer", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("change")))


def ranks_side_by_side(charts: DataFrame, names: Sequence[str] = CHARTS) -> DataFrame:
    """Per scrape and song in it, the ranks that the song held on all charts at that moment.

    A chart's ranks hold from one scrape to the next. A rank is null where the chart's latest scrape
    does not have the song, or where there is none yet. Only the few scrape times are matched by
    time; places then meet them on equal keys.
    """
    ranks = charts.groupBy("chart", "scraped_at", "title", "singer").agg(F.min("rank").alias("rank"))
    scrapes = charts.select("chart", "scraped_at").distinct()
    asked = scrapes.select(F.col("chart").alias("of_chart"), "scraped_at",
                           F.explode(F.array_distinct(F.array(*map(F.lit, names), "chart"))).alias("chart"))
    current = as_of_join(asked, scrapes.withColumn("current", F.col("scraped_at")), ["chart"], "scraped_at", ["current"])
    held = (current.withColumnRenamed("scraped_at", "at")
            .join(ranks.withColumnRenamed("scraped_at", "current"), ["chart", "current"]))
    return (held.groupBy(F.col("of_chart").alias("chart"), F.col("at").alias("scraped_at"), "title", "singer")
            .agg(F.bool_or(F.col("chart") == F.col("of_chart")).alias("listed"),
                 *[F.max(F.when(F.col("chart") == name, F.col("rank"))).alias(name) for name in names])
            .where("listed").drop("listed"))


def song_catalog(songs: DataFrame, charts: DataFrame, names: Sequence[str] = CHARTS) -> DataFrame:
    """Every song once, however the rating store and the outside charts spell it.

    Titles and singers are compared in lower case with plain spaces, titles also without the remix
    and guest marks at their end. A null singer is one of its own; rows without a title are left
    out. Columns: title, singer, documents and best rating of the store, best rank on each chart.
    """
    none = F.lit(None)
    rows = (songs.select("title", "singer", F.lit(1).alias("stored"), F.col("rating").cast("long").alias("rating"),
                         none.cast("string").alias("chart"), none.cast("int").alias("rank"))
            .unionByName(charts.select("title", "singer", F.lit(0).alias("stored"), none.cast("long").alias("rating"),
                                       "chart", "rank")))
    title = F.regexp_replace(plain_spaces(F.lower("title")), VERSION_MARKS, "")
    return (rows.withColumn("title", title).withColumn("singer", plain_spaces(F.lower("singer"))).where("title <> ''")
            .groupBy("title", "singer")
            .agg(F.sum("stored").alias("documents"), F.max("rating").alias("rating"),
                 *[F.min(F.when(F.col("chart") == name, F.col("rank"))).alias(name) for name in names]))

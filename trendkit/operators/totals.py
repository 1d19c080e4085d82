"""Running totals per source and keyword: stored documents, merges, leaderboards and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendkit.operators.ranking import number_rows
from trendkit.operators.sizing import broadcast_if_small

TOTALS_COLUMNS = ("source", "keyword", "mentions")


def stored_totals(saved: DataFrame) -> DataFrame:
    """Totals from stored documents: repeated (source, rankdata) documents add up, null counts
    add 0."""
    return (saved.groupBy("source", F.col("rankdata").alias("keyword"))
            .agg(F.sum(F.coalesce(F.col("count"), F.lit(0))).cast("long").alias("mentions")))


def merge_totals(totals: DataFrame, *deltas: DataFrame) -> DataFrame:
    """Additive upsert: one row per source and keyword of any input, counts summed as 64-bit."""
    merged = totals.select(*TOTALS_COLUMNS)
    for d in deltas:
        merged = merged.unionByName(d.select(*TOTALS_COLUMNS))
    return (merged.groupBy("source", "keyword")
            .agg(F.sum("mentions").cast("long").alias("mentions")))


def leaderboard(totals: DataFrame) -> DataFrame:
    """Number each source's keywords by mentions (descending), ties by keyword.

    Uses range-partitioned numbering, so a source with most of the keys spans many tasks.
    """
    ranked = number_rows(totals.select(*TOTALS_COLUMNS),
                         [F.col("mentions").desc_nulls_last(), F.col("keyword").asc_nulls_last()],
                         partition_by=["source"], name="position")
    return ranked.select("source", "position", "keyword", "mentions")


def share_of_total(totals: DataFrame) -> DataFrame:
    """Each keyword's share of its source's mentions as a one-decimal percentage.

    percent = floor((2000 * mentions + total) / (2 * total)) / 10, in integer arithmetic so the
    rounding is exact; null for a zero total. ``labelled`` marks shares above 1 %.
    """
    per_source = totals.groupBy("source").agg(F.sum("mentions").cast("long").alias("total"))
    joined = totals.join(broadcast_if_small(per_source), "source")
    m, t = F.col("mentions"), F.col("total")
    # floor(a / b) of whole numbers: without the remainder the division is exact.
    wide = lambda c: c.cast("decimal(30,0)")
    sign = F.when(t < 0, -1).otherwise(1)
    num, den = (F.lit(2000) * wide(m) + wide(t)) * sign, F.lit(2) * wide(t) * sign
    tenths = (num - F.pmod(num, F.nullif(den, F.lit(0)))) / F.nullif(den, F.lit(0))
    percent = F.when(t != 0, tenths.cast("double") / F.lit(10.0))
    return joined.select("source", "keyword", "mentions", percent.alias("percent"),
                         (m * F.lit(100) > t).alias("labelled"))


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keys held by both totals, with the two counts: (key, left_value, right_value)."""
    lhs = left.select(F.col("keyword").alias("key"), F.col("mentions").alias("left_value"))
    rhs = right.select(F.col("keyword").alias("key"), F.col("mentions").alias("right_value"))
    return lhs.join(rhs, "key")


def shared_keywords(totals: DataFrame) -> DataFrame:
    """Keywords that two sources hold, once per pair of sources, with the two counts."""
    left = totals.select(F.col("source").alias("left_source"), F.col("keyword").alias("key"),
                         F.col("mentions").alias("left_value"))
    right = totals.select(F.col("source").alias("right_source"), F.col("keyword").alias("key"),
                          F.col("mentions").alias("right_value"))
    return (left.join(right, "key").where(F.col("left_source") < F.col("right_source"))
            .select("left_source", "right_source", "key", "left_value", "right_value"))


def disagreements(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Keywords on which two totals disagree: missing in the stored one, extra there, or different.

    Both totals are stacked and grouped, which compares null keys too and splits busy sources. A
    total that a side does not hold is null.
    """
    none = F.lit(None).cast("long")
    both = stored.select("source", "keyword", F.col("mentions").alias("stored"), none.alias("replayed")).unionByName(
        replayed.select("source", "keyword", none.alias("stored"), F.col("mentions").alias("replayed")))
    sums = both.groupBy("source", "keyword").agg(F.sum("stored").alias("stored"), F.sum("replayed").alias("replayed"))
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("replayed").isNull(), "extra")
              .when(F.col("stored") != F.col("replayed"), "different"))
    return sums.select("source", "keyword", status.alias("status"), "stored", "replayed").where(F.col("status").isNotNull())

"""Periods of time: merging those that touch, and finding when two sets of them overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def merge_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unbroken periods (``by``, since, until) from periods that touch or overlap; empty ones are left out."""
    earlier = Window.partitionBy(*by).orderBy("since", "until")
    reached = F.max("until").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.where("until > since").withColumn("_new", (reached.isNull() | (F.col("since") > reached)).cast("int"))
    return (starts.withColumn("_run", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "_run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_run"))


def _bin(time: Column, width: int) -> Column:
    return F.floor(F.unix_micros(time) / (width * 1_000_000))


def overlaps(left: DataFrame, right: DataFrame, by: Sequence[str], condition: Column | None = None,
             width: int = HOUR) -> DataFrame:
    """Pairs of periods that overlap for longer than nothing, each once, with the overlap as since and until.

    Both sides have ``by`` (equal in a pair), since and until, and otherwise different column names;
    ``condition`` may limit the pairs. Periods meet in bins of ``width`` seconds, and a pair counts
    in the bin where its overlap starts, so that a busy key is spread over time.
    """
    last = lambda until: F.timestamp_micros(F.unix_micros(until) - 1)
    binned = lambda df: df.where("until > since").withColumn(
        "_bin", F.explode(F.sequence(_bin(F.col("since"), width), _bin(last("until"), width))))
    other = binned(right).withColumnsRenamed({"since": "_since", "until": "_until"})
    start, end = F.greatest("since", "_since"), F.least("until", "_until")
    met = (binned(left).join(other, [*by, "_bin"]).where((start < end) & (F.col("_bin") == _bin(start, width))))
    met = met if condition is None else met.where(condition)
    return met.withColumns({"since": start, "until": end}).drop("_bin", "_since", "_until")

"""Row numbering over a total order without funnelling a whole group into one task.

``row_number()`` over a window puts every row of a window partition in one task: the whole
table when there is no partition key, or a whole hot group. Here rows are range-partitioned on
(group keys, order), so a large group spans many tasks; each task numbers its rows locally and
the per-task counts (one row per task and group) give each task's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendkit.operators.sizing import broadcast_if_small
from trendkit.scratch import checkpoint_root

# Distinct values that are summed up in one task by shared_places.
TIER_BLOCK = 100_000


def number_rows(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``partition_by`` group.

    ``order`` must be a total order (end it with a unique column) so numbers are reproducible.
    The numbered rows are checkpointed once to the session's checkpoint folder, so the counts
    and the rows are read from the same materialised partitioning.
    """
    keys = list(partition_by)
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*[F.col(k).asc_nulls_last() for k in keys], *order)
              .sortWithinPartitions(*[F.col(k).asc_nulls_last() for k in keys], *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = (ranged.groupBy("_pid", *keys)
             .agg(F.count("*").alias("_n"), F.min("_mid").alias("_first")))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select("_pid", *[F.col(k).alias(f"_k_{k}") for k in keys], "_before", "_first")
    stats = broadcast_if_small(stats.checkpoint(eager=True))
    cond = reduce(lambda a, b: a & b,
                  [ranged["_pid"] == stats["_pid"]]
                  + [ranged[k].eqNullSafe(stats[f"_k_{k}"]) for k in keys])
    joined = ranged.join(stats, cond)
    number = (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("int")
    return joined.select(*[ranged[c] for c in df.columns], number.alias(name))


def shared_places(df: DataFrame, value: str) -> DataFrame:
    """Add place, tier and percentile by ``value``, highest first, equal for equal values.

    ``place`` is 1 plus the rows with a higher value, ``tier`` 1 plus the distinct higher values and
    ``percentile`` the share of the other rows that are higher (0 for a single row). Only distinct
    values are sorted, in blocks, so a value that most rows share costs nothing extra.
    """
    counts = number_rows(df.groupBy(value).agg(F.count("*").alias("_n")), [F.col(value).desc_nulls_last()], name="tier")
    block = F.floor(F.col("tier") / TIER_BLOCK)
    in_block = Window.partitionBy("_block").orderBy("tier").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_block", block).withColumn("_inside", F.coalesce(F.sum("_n").over(in_block), F.lit(0)))
    before = Window.orderBy("_of_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy(F.col("_block").alias("_of_block")).agg(F.sum("_n").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))))
    placed = counts.join(blocks, F.col("_block") == F.col("_of_block")).select(
        F.col(value).alias("_value"), "tier", (F.col("_before") + F.col("_inside")).alias("_higher"))
    others = df.count() - 1
    return df.join(placed, df[value].eqNullSafe(F.col("_value"))).select(
        *[df[c] for c in df.columns], (F.col("_higher") + 1).alias("place"), F.col("tier").cast("long").alias("tier"),
        (F.col("_higher") / F.lit(max(others, 1))).alias("percentile"))

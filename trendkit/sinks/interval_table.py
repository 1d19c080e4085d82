"""Interval counts as a Parquet table partitioned by source and UTC day.

The text layout makes one folder per source and 3-second interval, 28,800 folders per source
and day, so writing and listing it is dominated by file system calls. This layout holds the
same rows (source, window_start, keyword, mentions) by source and day: a week of six sources is
42 partitions, and reads prune by source and day. Below a day, each batch of counts has its own
folder. Batches add up when the table is read, and writing one again replaces it, so late counts
and replays need no rewriting of older files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType,
                               TimestampType)

from trendkit.functions.text import utc_day

INTERVAL_TABLE = StructType([StructField("window_start", TimestampType()),
                             StructField("keyword", StringType()),
                             StructField("mentions", LongType()),
                             StructField("source", StringType()),
                             StructField("day", DateType()),
                             StructField("batch", LongType())])


def write_interval_table(counts: DataFrame, root: str, batch: int = 0) -> None:
    """Write (source, window_start, keyword, mentions) under ``root`` as the counts of ``batch``."""
    rows = counts.select("window_start", "keyword", F.col("mentions").cast("long"), "source",
                         utc_day(F.col("window_start")).alias("day"), F.lit(batch).cast("long").alias("batch"))
    # By hour as well, so that one busy source's day is not a single task's work.
    (rows.repartition("source", "day", F.hour("window_start")).sortWithinPartitions("source", "day", "batch", "window_start", "keyword")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "day", "batch").parquet(root))


def read_interval_table(spark, root: str) -> DataFrame:
    """The counts of an interval table: (source, window_start, keyword, mentions)."""
    try:
        table = spark.read.schema(INTERVAL_TABLE).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        table = spark.createDataFrame([], INTERVAL_TABLE)
    return table.groupBy("source", "window_start", "keyword").agg(F.sum("mentions").alias("mentions"))

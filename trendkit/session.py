"""Session construction for command-line use and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "trendkit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time zone (window and hour boundaries are defined in UTC), adaptive
    execution with skew-join splitting, and Arrow for the HTML UDF.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    # Listing a folder-per-interval tree runs as a Spark job; without a bound it starts one
    # task per folder, which costs more than the listing itself.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(max(8, spark.sparkContext.defaultParallelism * 4)))
    return spark

"""Replay-safe outputs of streaming queries and a helper that runs a query until caught up.

``foreachBatch`` may run a micro-batch more than once (after a failure between writing the
output and committing the batch). Every output here is therefore written under a name derived
from the batch id with overwrite semantics, so a replay replaces its own earlier attempt and
never adds to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from trendkit.functions.text import utc_day
from trendkit.sinks.batch_log import BatchLog, is_missing


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``, process everything available now, then stop.

    Restarting with the same checkpoint continues after the last committed batch, so input
    that was already processed is not processed again.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet rows under ``path``, or no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


class KeptOnce:
    """Stream rows kept once per ``key``, as one Parquet folder per micro-batch.

    Copies of a post share their ts, so a batch is compared only with the keys of the days it
    touches. Those keys are in a log of their own, which stays in few folders however many batches
    there were. Posts may arrive in any order and however late, nothing is held in memory between
    batches, and a replayed batch ignores and replaces what it wrote before.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str] = ("post_id",)):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, list(key)
        days = StructType([*(schema[name] for name in self.key), StructField("day", DateType())])
        # In order of days, so that a batch skips the files of all other days.
        self.seen = BatchLog(spark, f"{self.root}/keys", days, lambda keys: keys.repartitionByRange(
            "day", *self.key).sortWithinPartitions("day"))

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Keep the rows of ``batch`` that no earlier batch had, and return them."""
        rows = (batch.select(*self.schema.fieldNames()).dropDuplicates(self.key)
                .withColumn("day", utc_day(F.col("ts"))).persist())
        first, last = rows.agg(F.min("day"), F.max("day")).first()
        touched = F.col("day").isNull() | F.col("day").between(F.lit(first), F.lit(last))
        earlier = self.seen.before(batch_id).where(touched).select(*self.key)
        path = f"{self.root}/rows/batch={batch_id}"
        rows.join(earlier, self.key, "left_anti").select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        rows.unpersist()
        new = self.spark.read.schema(self.schema).parquet(path)
        self.seen.write(new.withColumn("day", utc_day(F.col("ts"))), batch_id)
        return new

    def rows(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.root}/rows", self.schema).select(*self.schema.fieldNames())

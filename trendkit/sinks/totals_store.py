"""A replay-safe store of running totals that grows by what each batch adds.

Four logs of batches lie under the store's root:

* ``totals``   what each batch adds per source and keyword
* ``loaded``   count files folded in by each batch (for loads of interval files)
* ``rejects``  malformed lines per source that each batch dropped
* ``commits``  the id of each batch

A batch counts once its id is in ``commits``, which is written last, so what a failed batch left is
replaced by the next. Applying an id that is already there changes nothing, which makes streaming
replays and repeated loads harmless. One job at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trendkit.operators.totals import TOTALS_COLUMNS, merge_totals
from trendkit.sinks.batch_log import BatchLog, summed

TOTALS_SCHEMA = StructType([StructField("source", StringType()),
                            StructField("keyword", StringType()),
                            StructField("mentions", LongType())])
LOADED_SCHEMA = StructType([StructField("file", StringType()), StructField("batch_id", StringType())])
REJECTS_SCHEMA = StructType([StructField("source", StringType()), StructField("rejected", LongType())])
COMMITS_SCHEMA = StructType([StructField("batch_id", StringType())])


class TotalsStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self._totals = BatchLog(spark, f"{root}/totals", TOTALS_SCHEMA, merge_totals)
        self._loaded = BatchLog(spark, f"{root}/loaded", LOADED_SCHEMA)
        self._rejects = BatchLog(spark, f"{root}/rejects", REJECTS_SCHEMA, summed("rejected"))
        self._commits = BatchLog(spark, f"{root}/commits", COMMITS_SCHEMA)

    def committed(self, batch_id: str) -> bool:
        return not self._commits.rows().where(F.col("batch_id") == F.lit(batch_id)).isEmpty()

    def latest(self) -> DataFrame:
        """The totals of all committed batches (empty before the first)."""
        return self._totals.before(self._commits.batches())

    def loaded_files(self, besides: str | None = None) -> DataFrame:
        """Count files folded into the totals, without those of batches whose id starts with ``besides``: (file)."""
        files = self._loaded.before(self._commits.batches())
        return (files if besides is None else files.where(~F.col("batch_id").startswith(besides))).select("file")

    def rejected_lines(self) -> DataFrame:
        """Malformed lines that all loads dropped, per source: (source, rejected)."""
        return self._rejects.before(self._commits.batches())

    def apply(self, batch_id: str, deltas: DataFrame, files: DataFrame | None = None,
              rejects: DataFrame | None = None) -> DataFrame:
        """Add ``deltas`` to the totals, once per ``batch_id``, and return the totals.

        ``files`` and ``rejects`` are recorded with them.
        """
        if not self.committed(batch_id):
            number = self._commits.batches()
            none = self.spark.createDataFrame([], "file string, source string, rejected long")
            self._totals.write(merge_totals(deltas.select(*TOTALS_COLUMNS)), number)
            self._loaded.write((none if files is None else files).withColumn("batch_id", F.lit(batch_id)), number)
            self._rejects.write(none if rejects is None else rejects, number)
            self._commits.write(self.spark.createDataFrame([(batch_id,)], COMMITS_SCHEMA).coalesce(1), number)
        return self.latest()

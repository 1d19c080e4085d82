"""Streams that can be told to end, so that their last windows, sessions and alerts are closed.

A watermark closes what lies behind it, but what is open when posts stop coming stays open. Beside
its input, such a stream therefore watches a folder for an end marker: a row without values and
with a time far ahead, which moves the watermark past everything that came before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from trendkit.streaming.outputs import run_until_caught_up
from trendkit.streaming.sources import read_stream

END = dt.datetime(2200, 1, 1)


def _mark(spark: SparkSession, folder: str, schema: StructType, time: str, rows: int) -> None:
    marker = tuple(END if name == time else None for name in schema.fieldNames())
    spark.createDataFrame([marker] * rows, schema).write.mode("append").parquet(f"{folder}/end")


def with_end(stream: DataFrame, folder: str, time: str, delay: str) -> DataFrame:
    """``stream`` with a watermark ``delay`` behind ``time``, listening for the marker in ``folder``."""
    _mark(stream.sparkSession, folder, stream.schema, time, 0)
    marked = (stream.unionByName(read_stream(stream.sparkSession, f"{folder}/end", stream.schema))
              .withWatermark(time, delay))
    # Values depend on the time, or the optimizer would drop the marker before the watermark sees it.
    before = F.col(time) < F.lit(END)
    return marked.select(*[c if c == time else F.when(before, F.col(c)).alias(c) for c in stream.columns]).where(before)


def run_to_the_end(spark: SparkSession, writer: DataStreamWriter, folder: str, schema: StructType, time: str) -> None:
    """Process everything available, then end the stream. A stream that has ended takes no more rows."""
    run_until_caught_up(writer, f"{folder}/checkpoint")
    _mark(spark, folder, schema, time, 1)
    run_until_caught_up(writer, f"{folder}/checkpoint")

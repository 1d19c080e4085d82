"""Streams over landing folders of files with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendkit.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``folder`` as a stream with an explicit schema (never inferred).

    ``glob`` restricts the file names (a file stream always watches a folder, so one file of a
    folder is picked by its name); ``max_files_per_trigger`` bounds the size of a micro-batch.
    Files are taken in modification-time order, each exactly once per checkpoint.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table ``<data_dir>/<name>.parquet`` read as a stream with its fixed schema.

    The table is either one file (watched through its folder and a name filter) or a folder
    of part files (watched directly).
    """
    path = table_path(data_dir, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return read_stream(spark, data_dir, SCHEMAS[name], glob=f"{name}.parquet",
                           max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)

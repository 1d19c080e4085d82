"""Intermediate tables in the shared folder, and plain file access from tasks."""

from __future__ import annotations

import re

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from trendkit.scratch import run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cuts lineage with files every executor can see, so a lost executor costs only its own tasks.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a folder URI and the folder's path in it.

    ``file:`` URIs and plain paths are local (on a cluster: a mounted share); others, such as
    ``hdfs:`` or ``s3:``, need the client library that Arrow uses for them.
    """
    if re.match(r"file:|/", folder):
        return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return pafs.FileSystem.from_uri(folder)

"""Typed access to the stored tables of a trend-tracking deployment.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet`` and is read with an explicit
schema, never an inferred one, so a drifting file fails loudly instead of changing a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSTS = _schema(("post_id", LongType()), ("source", StringType()), ("author_id", LongType()),
                ("lang", StringType()), ("ts", TimestampType()),
                ("received_at", TimestampType()), ("text", StringType()))
TRACKED_TERMS = _schema(("term_id", LongType()), ("source", StringType()), ("rank", IntegerType()),
                        ("pattern", StringType()), ("listed_at", TimestampType()))
PORTAL_PAGES = _schema(("page_id", LongType()), ("source", StringType()),
                       ("fetched_at", TimestampType()), ("url", StringType()),
                       ("html", StringType()))
COUNT_FILES = _schema(("file_path", StringType()), ("line_no", IntegerType()),
                      ("line", StringType()))
SAVED_TOTALS = _schema(("doc_id", StringType()), ("source", StringType()),
                       ("rankdata", StringType()), ("count", LongType()),
                       ("updated_at", TimestampType()))
BOARD_LINES = _schema(("file_path", StringType()), ("line_no", IntegerType()),
                      ("line", StringType()))
SONG_RATINGS = _schema(("doc_id", StringType()), ("rank", IntegerType()), ("title", StringType()),
                       ("singer", StringType()), ("rating", LongType()))
CHART_ENTRIES = _schema(("entry_id", LongType()), ("chart", StringType()), ("rank", IntegerType()),
                        ("title", StringType()), ("singer", StringType()),
                        ("scraped_at", TimestampType()))
FEED_DOCS = _schema(("feed_id", LongType()), ("url", StringType()),
                    ("fetched_at", TimestampType()), ("body", StringType()))

SCHEMAS: dict[str, StructType] = {
    "posts": POSTS,
    "tracked_terms": TRACKED_TERMS,
    "portal_pages": PORTAL_PAGES,
    "count_files": COUNT_FILES,
    "saved_totals": SAVED_TOTALS,
    "board_lines": BOARD_LINES,
    "song_ratings": SONG_RATINGS,
    "chart_entries": CHART_ENTRIES,
    "feed_docs": FEED_DOCS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

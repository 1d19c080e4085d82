"""Interval count folders: ``<root>/<source>-<epoch ms>/part-*`` text files of ``keyword<TAB>count``.

The folder name holds the source (everything before the last hyphen, so ``east-news`` is a
source of its own) and the interval start in epoch milliseconds. Folders nested deeper, such as
``<root>/data/...`` written by other jobs, and files whose names start with ``_`` or ``.`` are
not part of the layout. Spark's partitioned writer produces ``<root>/interval=<source>-<ms>/``,
which is read as the same layout.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Token separators of a count line: space, tab, CR, LF and form feed.
LINE_WS = "[ \t\r\n\f]"
INTEGER = r"^[+-]?[0-9]+$"


def _folder_regex(root: str) -> str:
    path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).rstrip("/").lstrip("/")
    return (r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(path)
            + r"/(?:interval=)?([^/]+)-([0-9]+)/[^/_.][^/]*$")


def parse_count_lines(lines: DataFrame, root: str = "/trend", path_col: str = "file_path",
                      line_col: str = "line") -> DataFrame:
    """Parse lines of interval files into typed rows with a validity flag.

    Returns the input columns plus: in_layout (the path belongs to the layout), source,
    window_ms, keyword, mentions and valid (in the layout, and the line holds a keyword and a
    signed base-10 64-bit count as its first two tokens; further tokens are ignored).
    """
    rx = _folder_regex(root)
    path = F.col(path_col)
    in_layout = path.rlike(rx)
    source = F.regexp_extract(path, rx, 1)
    window_ms = F.regexp_extract(path, rx, 2).try_cast("long")
    trimmed = F.regexp_replace(F.col(line_col), f"^{LINE_WS}+|{LINE_WS}+$", "")
    tokens = F.split(trimmed, f"{LINE_WS}+")
    keyword = F.get(tokens, 0)
    count_text = F.get(tokens, 1)
    count = F.when(count_text.rlike(INTEGER), count_text.try_cast("long"))
    valid = in_layout & window_ms.isNotNull() & (keyword != "") & count.isNotNull()
    return lines.select("*", in_layout.alias("in_layout"), source.alias("source"),
                        window_ms.alias("window_ms"), keyword.alias("keyword"),
                        count.alias("mentions"), valid.alias("valid"))


def interval_counts(parsed: DataFrame) -> DataFrame:
    """Valid lines summed per source, interval start and keyword (repeats and negatives kept)."""
    return (parsed.where("valid")
            .groupBy("source", F.timestamp_millis("window_ms").alias("window_start"), "keyword")
            .agg(F.sum("mentions").cast("long").alias("mentions")))


def read_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every text file under ``root``, with their file path.

    One recursive listing of the root replaces a glob that would list each interval folder as
    its own input path; files outside the layout are dropped later by their path.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return (spark.read.option("recursiveFileLookup", "true").text(root)
            .select(path.alias("file_path"), F.col("value").alias("line")))


def read_count_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read an interval folder tree into (source, window_start, keyword, mentions)."""
    return interval_counts(parse_count_lines(read_count_lines(spark, root), root=root))


def file_key(parsed: DataFrame) -> Column:
    """Identity of the file a line came from: source, interval start and file name, wherever the
    tree is stored."""
    return F.concat(F.col("source"), F.lit("-"), F.col("window_ms").cast("string"), F.lit("/"),
                    F.substring_index(parsed["file_path"], "/", -1))

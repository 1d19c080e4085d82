"""Text outputs exchanged with other tools: leaderboard CSVs and pair lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendkit.functions.text import csv_field


def leaderboard_lines(board: DataFrame) -> DataFrame:
    """(source, position, line) with ``line`` = CSV ``keyword,mentions``, standard quoting."""
    return board.select("source", "position",
                        F.concat(csv_field(F.col("keyword")), F.lit(","),
                                 F.col("mentions").cast("string")).alias("line"))


def write_leaderboard_csv(lines: DataFrame, root: str) -> None:
    """Write each source's headerless CSV to ``<root>/source=<name>/``.

    A long leaderboard takes several part files, in position order by file name. Without any
    line, ``root`` holds one empty file.
    """
    if lines.isEmpty():
        lines.select("line").coalesce(1).write.mode("errorifexists").text(root)
        return
    (lines.repartitionByRange("source", "position").sortWithinPartitions("source", "position")
     .select("source", "line").write.mode("errorifexists").partitionBy("source").text(root))


def pair_lines(joined: DataFrame) -> DataFrame:
    """``(key,(left,right))`` text lines with the values inserted verbatim."""
    return joined.select(F.format_string("(%s,(%s,%s))", "key", "left_value", "right_value")
                         .alias("line"))


def write_pair_text(lines: DataFrame, path: str) -> None:
    """Save pair lines as text files; fails if ``path`` already exists."""
    lines.write.mode("errorifexists").text(path)

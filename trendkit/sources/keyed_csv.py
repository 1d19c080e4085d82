"""Headerless two-column CSV lines (``key,value``) parsed into strings.

A field is either double-quoted (may hold commas and doubled quotes, and runs to the line's end if
its quote is never closed) or runs to the next comma. Key and value are kept exactly as written (no trimming, so ``007`` stays). A line with fewer than
two fields is malformed; the caller chooses to drop it, turn it into the sentinel pair
``("-1", "1")`` (kept by older exchange files, where sentinels join each other), or fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Three groups a field: quoted text, what follows the closing quote, and unquoted text. The
# possessive repeat neither backtracks nor recurses, so fields may be of any length.
_FIELD = r'(?:"((?:[^"]|"")*+)(?:"([^,]*)|\z)|((?!")[^,]*))'
KEYED_LINE = r"(?s)^" + _FIELD + "," + _FIELD + r"(?:,.*)?\z"
# The pair a malformed line becomes under the sentinel policy.
SENTINEL_KEY, SENTINEL_VALUE = "-1", "1"
BOM = "\ufeff"


def _line_text(line_col: str) -> Column:
    return F.regexp_replace(F.col(line_col), f"^{BOM}", "")


def _field(text: Column, first_group: int) -> Column:
    quoted, tail, plain = (F.regexp_extract(text, KEYED_LINE, first_group + i) for i in range(3))
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), tail, plain)


def has_two_fields(line_col: str = "line") -> Column:
    """True for a line with a key and a value; false for a malformed or null one."""
    return F.coalesce(_line_text(line_col).rlike(KEYED_LINE), F.lit(False))


def parse_keyed_lines(lines: DataFrame, on_malformed: str = "drop",
                      line_col: str = "line") -> DataFrame:
    """Add ``key`` and ``value`` columns parsed from ``line_col``.

    on_malformed: ``drop`` removes malformed lines, ``sentinel`` gives them ("-1", "1"),
    ``fail`` raises an error on the first one.
    """
    text, ok = _line_text(line_col), has_two_fields(line_col)
    key, value = _field(text, 1), _field(text, 4)
    if on_malformed == "drop":
        return lines.where(ok).withColumn("key", key).withColumn("value", value)
    if on_malformed == "sentinel":
        return (lines.withColumn("key", F.when(ok, key).otherwise(F.lit(SENTINEL_KEY)))
                .withColumn("value", F.when(ok, value).otherwise(F.lit(SENTINEL_VALUE))))
    if on_malformed == "fail":
        guard = F.when(ok, key).otherwise(F.raise_error(F.concat(F.lit("malformed CSV line: "),
                                                                  F.coalesce(text, F.lit("null")))))
        return lines.withColumn("key", guard).withColumn("value", value)
    raise ValueError(f"unknown malformed-line policy: {on_malformed}")


def read_keyed_csv(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """Read CSV text files into (file_path, line, key, value)."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"),
                                         F.col("value").alias("line"))
    return parse_keyed_lines(lines, on_malformed)


def board_of(path: Column) -> Column:
    """Leaderboard name: the folder after ``exports/`` in a path."""
    return F.regexp_extract(path, r"(?:^|/)exports/([^/]+)/", 1)

"""String expressions used by mention matching, CSV handling and feed formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only character removed from a matched keyword: U+0020, nothing else.
SPACE = " "
# Unicode white space, as a Java regex class, for trimming titles.
UNICODE_SPACE = r"(?U)\s"
# White space that separates tokens of an interval count line.
LINE_SPACE = "[ \t\r\n\f]"
# Time of day: two digits, colon, two digits, colon, two digits (not validated).
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"


def keyword_of(col: Column) -> Column:
    """The counting key of a pattern or match: the text with every U+0020 removed."""
    return F.replace(col, F.lit(SPACE), F.lit(""))


def literal_occurrences(text: Column, pattern: Column) -> Column:
    """Number of non-overlapping, left-to-right occurrences of ``pattern`` in ``text``.

    ``replace`` removes occurrences left to right without overlap, and ``char_length`` counts
    code points, so the removed length divided by the pattern length is the count. It stays in
    generated code: no regex is compiled, whatever the pattern holds.
    """
    removed = F.char_length(text) - F.char_length(F.replace(text, pattern, F.lit("")))
    return (removed / F.char_length(pattern)).cast("int")


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def plain_spaces(col: Column) -> Column:
    """Runs of Unicode white space as one space, none at the ends."""
    return F.btrim(F.regexp_replace(col, rf"{UNICODE_SPACE}+", SPACE))


def title_prefix(title: Column, width: int = 3) -> Column:
    """First ``width`` code points of a title with surrounding white space removed."""
    return trim_unicode(F.substring(title, 1, width))


def clock_of(date_text: Column) -> Column:
    """First hh:mm:ss run in a date string, else the string unchanged; null stays null."""
    return F.coalesce(F.regexp_substr(date_text, F.lit(CLOCK_PATTERN)), date_text)


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the Unix epoch, independent of the
    session time zone."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def csv_field(col: Column) -> Column:
    """Render a value as one CSV field: quoted, with inner quotes doubled, exactly when it holds
    a comma, double quote, CR or LF."""
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.rlike('[,"\r\n]'), quoted).otherwise(col)

"""Literal search for keyword lists of any length, by an index of rare character sequences.

Trying every keyword on every text costs their product. Here each keyword is filed under the one
of its character sequences that fewest other keywords share. A text meets only the keywords filed
under a sequence that it holds, and only those are then looked for in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendkit.scratch import checkpoint_root

# Characters of an indexed sequence; shorter keywords are filed under their whole text.
WIDTH = 3
# Keywords are broadcast in parts of at most this size, each with its own pass over the texts.
PART_BYTES = 64_000_000
ROW_BYTES = 100  # what a keyword takes besides its characters


def sequences(text: Column, width: int) -> Column:
    """The distinct sequences of ``width`` characters of a text (none if it is shorter)."""
    if width == 1:
        return F.array_distinct(F.split(text, ""))
    # The look-ahead takes a sequence at every character, so sequences overlap.
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=({'.' * width}))."), 1))


def index_patterns(patterns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """File each pattern under its rarest sequence: the columns of ``patterns``, plus _width and _sequence.

    Null and empty patterns are left out. The result is kept in the checkpoint folder.
    """
    checkpoint_root(patterns.sparkSession)
    width = F.least(F.char_length("pattern"), F.lit(WIDTH))
    each = reduce(lambda rest, n: F.when(width == n, sequences(F.col("pattern"), n)).otherwise(rest),
                  range(1, WIDTH), sequences(F.col("pattern"), WIDTH))
    spread = patterns.select(*by, "pattern", F.explode(each).alias("_sequence")).where(F.col("pattern") != "")
    shared = spread.groupBy(*by, "_sequence").count()
    rarest = (spread.join(shared, [*by, "_sequence"]).groupBy(*by, "pattern")
              .agg(F.min(F.struct("count", "_sequence"))["_sequence"].alias("_sequence")))
    return patterns.join(rarest, [*by, "pattern"]).withColumn("_width", width).checkpoint()


def find_patterns(texts: DataFrame, patterns: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``texts`` with each pattern that their ``text`` column contains, exactly once each.

    ``by`` names columns that must be equal on both sides, such as the source; other columns of the
    two frames must differ in name. Null texts and empty patterns match nothing. Works on streams.
    """
    index = index_patterns(patterns, by)
    widths, size = index.agg(F.collect_set("_width"), F.sum(F.octet_length("pattern") + ROW_BYTES)).first()
    parts = -(-(size or 0) // PART_BYTES) or 1
    held = F.flatten(F.array(*[sequences(F.col(text), n) for n in sorted(widths or [WIDTH])]))
    # Two steps, so that exploding and joining share generated code and texts are not copied per sequence.
    spread = texts.where(F.col(text) != "").withColumn("_all", held).withColumn("_held", F.explode_outer("_all")).drop("_all")

    def search(part: DataFrame) -> DataFrame:
        keys = [F.col(f"_of_{c}") == texts[c] for c in by]
        renamed = part.select(*[F.col(c).alias(f"_of_{c}") if c in by else F.col(c) for c in part.columns])
        found = spread.join(F.broadcast(renamed), reduce(lambda a, b: a & b, keys, F.col("_held") == F.col("_sequence")))
        # A keyword filed under its whole text is found with its sequence.
        return (found.where((F.col("_held") == F.col("pattern")) | F.col(text).contains(F.col("pattern")))
                .drop("_held", "_sequence", "_width", *[f"_of_{c}" for c in by]))

    own = F.pmod(F.xxhash64("pattern"), F.lit(parts))
    return reduce(DataFrame.unionByName, [search(index.where(own == i) if parts > 1 else index) for i in range(parts)])

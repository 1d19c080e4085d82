"""Size checks in front of broadcasts and driver-built plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A keyword list is broadcast to every task; past this many rows it is joined by shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it against ``max_rows``.

    The count runs one small job; above the bound the frame is returned unmarked, and Spark
    falls back to a shuffle join (with adaptive skew splitting) instead of shipping it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

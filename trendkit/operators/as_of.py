"""As-of joins: what was known at a row's own time, or what came next."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def as_of_join(rows: DataFrame, history: DataFrame, by: Sequence[str], at: str, take: Sequence[str],
               later: bool = False, span: int = DAY) -> DataFrame:
    """``rows`` with the ``take`` columns of the last ``history`` row at or before their time ``at``.

    Both frames have the ``by`` columns, which must be equal (null equals null), and ``at``. With
    ``later``, the first history row after that time is taken instead. Of several at one time the
    greatest counts; where there is none, the columns are null. A key's rows are sorted in parts
    of ``span`` seconds, and only each part's last history row is carried into the next parts, so
    that a busy key is spread over many tasks.
    """
    time = F.unix_micros(at) * (-1 if later else 1)
    part = F.floor(time / (span * 1_000_000))
    row_place, history_place = (0, 1) if later else (1, 0)  # which comes first at equal times
    both = rows.select("*", time.alias("_time"), part.alias("_part"), F.lit(row_place).alias("_place")).unionByName(
        history.select(*by, time.alias("_time"), part.alias("_part"), F.lit(history_place).alias("_place"),
                       F.struct(*take).alias("_found")), allowMissingColumns=True)
    within = (Window.partitionBy(*by, "_part").orderBy("_time", "_place", "_found")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = both.withColumn("_near", F.last("_found", ignorenulls=True).over(within)).where(F.col("_place") == row_place)

    last = F.max(F.when(F.col("_found").isNotNull(), F.struct("_time", "_found")))["_found"]
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*by, "_part").agg(last.alias("_last"))
               .select(*[F.col(c).alias(f"_of_{c}") for c in (*by, "_part")],
                       F.last("_last", ignorenulls=True).over(before).alias("_far")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*by, "_part")])
    found = F.coalesce("_near", "_far")
    return near.join(carried, same).select(*rows.columns, *[found[c].alias(c) for c in take])

"""Numbered batches of rows as Parquet folders, merged by tens so that a long log stays cheap to read.

Each batch writes one folder, named by the first and last batch that it holds. Most hold their own
batch alone (``7-7``), every tenth holds ten (``0-9``), every hundredth a hundred (``0-99``), and so
on. The rows of 234 batches are so read from 2 + 3 + 4 folders, and a row is written again once for
each digit of the batch number. A batch written again replaces what it wrote before. Nothing is
removed: folders that a larger one covers are no longer read, and storage rules may expire them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def is_missing(exc: Exception) -> bool:
    """Whether a read failed because nothing was written at its path yet."""
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def spans(batches: int) -> Iterator[tuple[int, int]]:
    """First and last batch of each folder that together hold the first ``batches`` batches."""
    first = 0
    for place in reversed(range(len(str(batches)))):
        for _ in range(batches // 10 ** place % 10):
            yield first, first + 10 ** place - 1
            first += 10 ** place


def summed(value: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that adds up ``value`` over rows equal in all other columns."""
    return lambda rows: rows.groupBy(*(c for c in rows.columns if c != value)).agg(F.sum(value).alias(value))


class BatchLog:
    """A log of batches 0, 1, 2 and so on under ``root``; ``merge`` shrinks the rows of several batches."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as batch number ``batch``, with the earlier batches that its folder takes in."""
        rows = rows.select(*self.schema.fieldNames())
        first, last = list(spans(batch + 1))[-1]
        if first < last:
            rows = self.merge(rows.unionByName(self._read([s for s in spans(batch) if s[0] >= first])))
        rows.write.mode("overwrite").parquet(self._path(first, last))

    def before(self, batch: int) -> DataFrame:
        """Merged rows of the batches before number ``batch``."""
        return self.merge(self._read(list(spans(batch))))

    def rows(self) -> DataFrame:
        """Merged rows of all batches."""
        return self.before(self.batches())

    def batches(self) -> int:
        """How many batches were written, found by looking for a few folders instead of listing all."""
        size, found = 1, 0
        while self._complete(0, 10 * size - 1):
            size *= 10
        while size:
            while self._complete(found, found + size - 1):
                found += size
            size //= 10
        return found

    def _path(self, first: int, last: int) -> str:
        return f"{self.root}/{first}-{last}"

    def _read(self, folders: list[tuple[int, int]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(self._path(*f) for f in folders))

    def _complete(self, first: int, last: int) -> bool:
        try:
            self.spark.read.text(f"{self._path(first, last)}/_SUCCESS")
        except Exception as exc:
            if is_missing(exc):
                return False
            raise
        return True

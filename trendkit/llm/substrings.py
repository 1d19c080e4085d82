"""Removal of passages that occur more than once, by level-wise doubling of windows.

At the first level, windows of half the wanted length are hashed. They need not be looked up at
every position: each full window is stood for by the smallest hash of the half windows inside it
(its seed), which equal windows share. Windows whose seed occurs once are unique and go no
further. The others are extended to the full length. Neighbouring windows with one seed form a
span; where all spans of a seed are equal, so are their windows. Only where spans of one seed
differ, as at the edges of a copied passage, are the full windows hashed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trendkit.llm.storage import saved


class Words:
    """The words of a text (runs without ASCII white space) and hashes of runs of them."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.joined = b" ".join(self.words)
        self.ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1) - 1
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if self.words else self.ends

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hashes of the runs from word ``first`` to word ``last``, both included."""
        cuts = zip(self.starts[first].tolist(), self.ends[last].tolist())
        return np.fromiter((xxh3_64_intdigest(self.joined[a:b]) for a, b in cuts), np.uint64, len(first))


def window_spans(text: str | None, window: int) -> tuple[np.ndarray, ...]:
    """Spans of neighbouring windows with one seed: first window, number, seed hash, span hash."""
    own, half = Words(text), (window + 1) // 2
    count = len(own.words) - window + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    halves = np.arange(len(own.words) - half + 1)
    hashes = own.hashes(halves, halves + half - 1)
    seeds = np.arange(count) + sliding_window_view(hashes, window - half + 1).argmin(axis=1)
    first = np.flatnonzero(np.concatenate(([True], seeds[1:] != seeds[:-1])))
    number = np.diff(np.append(first, count))
    return first, number, hashes[seeds[first]], own.hashes(first, first + number + window - 2)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a repeated window: (doc_id, n_words, n_removed, kept).

    A window is ``window`` consecutive words of one document; it is repeated if the same words
    start anywhere else, in the same document or another. All copies are removed. ``kept`` holds
    the other words joined by one space. Windows are judged on the input. Null, empty and short
    texts lose nothing unless repeated windows cover them; rows that repeat count as copies of
    each other; an empty table gives an empty result; other columns are ignored. ``window`` may
    be up to 120, as the windows of a span are marked in one long.
    """
    if not 2 <= window <= 120:
        raise ValueError("window must be between 2 and 120 words")
    # Rows are told apart by id and text, so that a doubtful id never mixes up two texts.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))

    def spans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [window_spans(t.as_py(), window) for t in part.column(2)]
                rows = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                first, number, seed, span = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array(first.astype(np.int32)), pa.array(number.astype(np.int32)),
                     pa.array(seed.view(np.int64)), pa.array(span.view(np.int64))],
                    names=["row", "first", "number", "seed", "span"])

    spans = saved(texts.mapInArrow(spans_of, "row long, first int, number int, seed long, span long"), "spans")
    # Saved, so that the join deals both sides anew and can split a passage that is everywhere.
    seeds = saved(spans.groupBy("seed").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("differ"))
                  .where("n > 1").drop("n"), "seeds-repeated")
    live = saved(spans.join(seeds, "seed"), "spans-repeated")

    # One example of each differing span, with the number of its copies.
    examples = (live.where("differ").groupBy("seed", "span")
                .agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "number")).alias("at"))
                .groupBy(F.col("at.row").alias("of"))
                .agg(F.collect_list(F.struct("at.first", "at.number", "copies", "seed", "span")).alias("spans")))

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans in zip(batch.column(2), batch.column(3)):
                own = Words(text.as_py())
                first, number, copies, seed, span = (np.array(c) for c in zip(*(s.values() for s in spans.as_py())))
                within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
                start = np.repeat(first, number) + within
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.hashes(start, start + window - 1).view(np.int64)), pa.array(within.astype(np.int32)),
                     *(pa.array(np.repeat(c, number)) for c in (copies, seed, span))],
                    names=["window", "within", "copies", "seed", "span"])

    windows = (texts.join(examples, F.col("row") == F.col("of")).select("row", "doc_id", "text", "spans")
               .mapInArrow(windows_of, "window long, within int, copies long, seed long, span long"))
    windows = saved(windows, "windows")
    # Both saved for the same reason as the seeds: one window or span may be in most texts.
    repeated = saved(windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window"),
                     "windows-repeated")
    partly = saved(windows.join(repeated, "window").groupBy("seed", "span")
                   .agg(F.bit_or(F.expr("shiftleft(1L, within)")).alias("which")), "spans-partly")
    marks = (live.where("not differ").select("row", "first", F.expr("shiftleft(1L, number) - 1").alias("which"))
             .unionByName(live.where("differ").join(partly, ["seed", "span"]).select("row", "first", "which"))
             .groupBy(F.col("row").alias("of")).agg(F.collect_set(F.struct("first", "which")).alias("marks")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, marks in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for first, which in ((m["first"], m["which"]) for m in marks.as_py() or ()):
                    for start in (first + i for i in range(which.bit_length()) if which >> i & 1):
                        change[start] += 1
                        change[start + window] -= 1
                covered = np.cumsum(change)[:-1] > 0
                sizes.append(len(words))
                removed.append(int(covered.sum()))
                kept.append(b" ".join([w for w, gone in zip(words, covered.tolist()) if not gone]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return (texts.join(marks, F.col("row") == F.col("of"), "left").select("doc_id", "text", "marks")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))

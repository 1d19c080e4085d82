"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is wanted the same fractional number of times. The whole part is
given to each; the fractional parts are rounded together: two documents meet, mass moves at
random from one to the other until one of them is decided, and the undecided one meets the next.
Moves keep the expected copies of each document and the words of the pair. Documents are dealt
into bounded chunks by a hash of their id; the one undecided document of each chunk moves up a
reduction tree until one is left. That one is decided by chance, and what it adds or lacks is
made up by smaller documents of its group, so a source ends within a short document of its target.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendkit.llm.storage import saved
from trendkit.operators.ranking import number_rows

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_ROWS = 20_000  # documents rounded together in one group, and chunks that meet in a tree node
EPSILON = 1e-9
ROUNDED = ("doc_id long, source string, size long, source_size long, target double, whole int, "
           "share double, chunk long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeat: int) -> DataFrame:
    """Targets per source: (source, source_size, target, n_docs).

    Sources in code-point order, null last, take ``weights`` in turn and share the words of all
    sources by them. A target stops at ``max_repeat`` times the source's own words, and what it
    leaves is shared by weight among the others until none is above. Each round returns three
    sums to the driver, never the sources.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = number_rows(per, [F.col("source").asc_nulls_last()], name="place")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    ranked = saved(ranked.select("source", "source_size", "n_docs", turn.cast("double").alias("weight")),
                   "mix-sources")
    cap = F.lit(float(max_repeat)) * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    unit, stopped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(unit) > cap
        row = ranked.agg(F.count_if(above), F.sum(F.when(above, cap).otherwise(0.0)),
                         F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if row[0] == stopped or not row[2]:
            break
        stopped, unit = row[0], (total - row[1]) / row[2]
    return ranked.select("source", "source_size", "n_docs",
                         F.least(cap, F.col("weight") * F.lit(unit)).alias("target"))


def _round_chunk(key: tuple, rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Round the shares of one chunk to 0 or 1, all but the last undecided one.

    ``share`` comes back as 0.0, 1.0 or, for the undecided document, a value between. At the
    root of the tree (``last``) that one is decided too.
    """
    rows = rows.sort_values(["doc_id", "size"], ignore_index=True)
    share, size = rows["share"].to_numpy().copy(), rows["size"].to_numpy(dtype=float)
    label = zlib.crc32(repr((key[0], int(key[1]))).encode())
    rng = np.random.default_rng([seed, label, len(rows)])
    order, chance = rng.permutation(len(rows)), rng.random(len(rows) + 1)
    held = -1
    for i, u in zip(order, chance):
        if not EPSILON < share[i] < 1 - EPSILON:
            share[i] = round(share[i])
            continue
        if held < 0:
            held = i
            continue
        ratio = size[i] / size[held]  # a copy of i is worth this many copies of the held one
        up = min(1 - share[i], share[held] / ratio)
        down = min(share[i], (1 - share[held]) / ratio)
        step = up if u * (up + down) < down else -down
        share[i] += step
        share[held] -= step * ratio
        done_i, done_held = (not EPSILON < share[k] < 1 - EPSILON for k in (i, held))
        if done_i:
            share[i] = round(share[i])
        if done_held:
            share[held] = round(share[held])
            held = -1 if done_i else i
    if last and held >= 0:
        taken = float(chance[-1] < share[held])
        excess = (taken - share[held]) * size[held]
        share[held] = taken
        for i in np.argsort(-size, kind="stable"):
            if i != held and 0 < size[i] < 2 * abs(excess) and share[i] == (excess > 0):
                excess += size[i] if share[i] == 0 else -size[i]
                share[i] = 1 - share[i]
    rows["share"] = share
    return rows


def _chunk_rounder(seed: int, last: bool):
    def round_group(key, rows):
        return _round_chunk(key, rows, seed, last)
    return round_group


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3,
                seed: int = 17) -> DataFrame:
    """Copies of each document in the mix: doc_id, source, size, source_size, target, copies.

    ``docs`` has doc_id, text and source; other columns are ignored. Size is the number of words
    (runs without ASCII white space; null text: 0). Documents without words get no copy. The
    result depends on ids, sizes and ``seed`` alone, so reruns and retried tasks agree; equal
    rows that repeat are rounded one by one. An empty table gives an empty result.
    """
    sizes = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, max_repeat)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (sizes.withColumnRenamed("source", "own")
              .join(targets, F.col("own").eqNullSafe(F.col("source")))
              .withColumn("rate", rate)
              .withColumn("whole", F.floor(F.col("rate") + EPSILON).cast("int")))
    chunks = F.ceil(F.col("n_docs") / CHUNK_ROWS)
    open_rows = joined.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole")).otherwise(0).alias("whole"),
        F.when(F.col("size") > 0, F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
        .otherwise(0.0).alias("share"),
        F.pmod(F.xxhash64("doc_id"), chunks).alias("chunk"))
    n_chunks = -(-(targets.agg(F.max("n_docs")).first()[0] or 1) // CHUNK_ROWS)
    settled, level = None, 0
    while True:
        last = n_chunks == 1
        rounded = saved(open_rows.groupBy("source", "chunk")
                        .applyInPandas(_chunk_rounder(seed + level, last), ROUNDED), f"mix-level-{level}")
        done = rounded.where(F.col("share").isin(0.0, 1.0))
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        open_rows = (rounded.where(~F.col("share").isin(0.0, 1.0))
                     .withColumn("chunk", F.floor(F.col("chunk") / CHUNK_ROWS)))
        n_chunks, level = -(-n_chunks // CHUNK_ROWS), level + 1
    return settled.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("whole") + F.col("share")).cast("long").alias("copies"))

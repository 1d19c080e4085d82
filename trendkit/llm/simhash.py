"""SimHash near-duplicate groups, with pivot distance tables for the distance search.

Fingerprints within ``max_bits`` of each other must agree on all but ``max_bits`` of the blocks
that their 64 bits are cut into, so they meet in a bucket that shares the other blocks. Within a
bucket, the Hamming distances to a table of reference fingerprints (pivots) are computed once
per fingerprint. By the triangle inequality, two fingerprints whose distances to any pivot
differ by more than ``max_bits`` cannot be linked; the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendkit.llm.components import connected_components
from trendkit.llm.storage import saved

HASH_SEED = 42
BUCKET_BLOCKS = 5  # blocks of the bucket keys; all but max_bits of them are shared
FINE_BLOCKS = 8  # blocks that split a bucket of more than MAX_SWEEP fingerprints further
MAX_SWEEP = 20_000
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 24, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if more than half of the shingle hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased; shingles count as often as they
    occur. A text of fewer words is one shingle; null or no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in zip(starts, last)],
                             repeat(HASH_SEED)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def block_masks(blocks: int, differing: int) -> list[int]:
    """Bit masks of all choices of ``blocks - differing`` blocks out of ``blocks``."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - differing)]


def _settle(root: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := root[root], root):
        root = up
    return root


def _sweep(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of positions that join all linked fingerprints of each bucket, as a spanning forest.

    Each bucket is ordered by the distance to the first pivot and compared with itself at growing
    offsets; a row leaves as soon as that distance has grown by more than ``max_bits``.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    root, found = np.arange(len(keys)), []
    active, offset = np.arange(len(keys)), 0
    while True:
        offset += 1
        active = active[:np.searchsorted(active, len(keys) - offset)]
        other = active + offset
        near = (keys[other] == keys[active]) & (table[other, 0] - table[active, 0] <= max_bits)
        active = active[near]
        if not len(active):
            break
        a = active[root[active] != root[active + offset]]
        a = a[np.abs(table[a] - table[a + offset]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + offset]) <= max_bits]
        for i in a.tolist():
            x, y = i, i + offset
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                found.append((i, i + offset))
        if len(a):
            root = _settle(root)
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return order[pairs]


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Positions of linked fingerprints in sorted buckets; large buckets are split by finer keys.

    The finer keys share ``FINE_BLOCKS - max_bits`` blocks, so no linked pair of the bucket is lost.
    """
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    large = np.repeat(sizes > MAX_SWEEP, sizes)
    several = np.flatnonzero(np.repeat(sizes > 1, sizes) & ~large)
    pairs = [several[_sweep(keys[several], prints[several], max_bits)]]
    for start, size in zip(starts[sizes > MAX_SWEEP], sizes[sizes > MAX_SWEEP]):
        own = prints[start:start + size]
        for mask in block_masks(FINE_BLOCKS, max_bits):
            pairs.append(start + _sweep(own & np.uint64(mask), own, max_bits))
    return np.concatenate(pairs)


def simhash_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits): the fingerprint of each whole text as a signed long."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))],
                names=["doc_id", "bits"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(convert, "doc_id long, bits long"))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between representatives of distinct fingerprints (rep, bits).

    They connect every pair within ``max_bits``, directly or through others of their bucket; no
    group of pairs is written out in full. Buckets hold distinct fingerprints only.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        def links(keys, bits, reps):
            pairs = bucket_links(keys, bits.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(reps[pairs[:, 0]]), pa.array(reps[pairs[:, 1]])],
                                              names=["a", "b"])
        for batch in batches:
            rest = [np.concatenate((r, c.to_numpy(zero_copy_only=False))) for r, c in zip(rest, batch.columns)]
            whole = np.searchsorted(rest[0], rest[0][-1]) if len(rest[0]) else 0
            if whole >= 50_000:  # the last bucket may go on in the next batch
                yield links(*(r[:whole] for r in rest))
                rest = [r[whole:] for r in rest]
        if len(rest[0]):
            yield links(*rest)

    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(BUCKET_BLOCKS, max_bits)]
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m)))
                               for i, m in enumerate(masks)]))
    keyed = prints.select(keys.alias("bucket"), "bits", "rep")
    return (keyed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(link, "a long, b long").distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate groups of whole texts: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 lower-case hex digits. Documents whose fingerprints differ in at most
    ``max_bits`` bits are linked, and ``component_id`` is the smallest doc_id reachable over
    links (its own if there is none). Equal fingerprints, that of empty and null texts included,
    are one node with its smallest doc_id. Rows that repeat come back as often; an empty table
    gives an empty result; other columns are ignored.
    """
    prints = saved(simhash_fingerprints(docs, shingle_words), "simhash")
    nodes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("rep")), "simhash-distinct")
    members = connected_components(fingerprint_links(nodes, max_bits))
    groups = (nodes.join(members, nodes["rep"] == members["node"], "left")
              .select(F.col("bits").alias("node_bits"), F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(groups, prints["bits"] == groups["node_bits"])
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))

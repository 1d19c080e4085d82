"""MinHash near-duplicate groups, with an LSH forest for the candidates.

A text's signature is sorted in several orders, each starting at another place of it. Texts that
share a long prefix in an order are near each other there, and a region of one prefix is taken
deeper where it is crowded and left shallow where it is not. Within a region, signatures tell which
texts may be linked. Groups of texts that may be linked are then compared on their full shingle
sets. Only spanning links leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendkit.llm.components import connected_components
from trendkit.llm.storage import saved

HASH_SEED = 42
VALUES = 64  # minima in a signature, 16 bits each
ORDERS = 16
DEPTH = VALUES // ORDERS  # least common prefix of a region; two texts 85 % alike share one in all but 1 of 10^5 cases
REGION_TEXTS = 4096  # texts compared in one region; larger regions are taken deeper
# Equal values of 64 that make two texts worth comparing in full: five deviations below 85 %.
ALIKE = 40
BLOCK_TEXTS = 1024  # texts and shingles of a group whose full sets one task compares
BLOCK_SHINGLES = 2_000_000
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``words`` words, A-Z lower-cased.

    Words are runs without ASCII white space. Fewer words are one shingle; no words give none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Upper 16 bits of the least hash under each multiplier, after mixing."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[at:at + 4096, None] * MULTIPLIERS).min(axis=0))
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype("<u2")


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, content, signature) of every whole text; ``content`` names its set."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "content", "signature"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(convert, "doc_id long, n_shingles long, content binary, signature binary"))


def spanning_links(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list, list]:
    """Links that join all connected members of a group, each found from one nearer the start.

    ``linked(i, others)`` tells which of the positions ``others`` are linked with ``i``. A member
    found once is not looked for again, so a dense group costs little more than its size.
    """
    a, b, rest = [], [], np.arange(len(ids))
    while len(rest):
        open_members, rest = [int(rest[0])], rest[1:]
        while open_members and len(rest):
            i = open_members.pop()
            hit = linked(i, rest)
            found, rest = rest[hit], rest[~hit]
            a.extend([int(ids[i])] * len(found))
            b.extend(ids[found].tolist())
            open_members.extend(found.tolist())
    return a, b


def by_group(keys: int, links: Callable[[list[np.ndarray | pa.Array]], tuple[list, list]]):
    """An Arrow function that applies ``links`` to each run of rows with equal first ``keys`` columns."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def finished():
            table = pa.Table.from_batches(held).combine_chunks()
            a, b = links([c.chunk(0) for c in table.columns[keys:]])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
            changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            starts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
            for start, stop in zip(starts, starts[1:]):
                key = tuple(c[start] for c in columns)
                if held and key != current:
                    if sum(map(len, held)) > 1:
                        yield finished()
                    held = []
                held.append(batch.slice(start, stop - start))
                current = key
        if sum(map(len, held)) > 1:
            yield finished()
    return convert


def _signature_links(percent: int):
    def links(columns):
        ids, sizes = (c.to_numpy() for c in columns[:2])
        values = np.frombuffer(b"".join(columns[2].to_pylist()), "<u2").reshape(-1, VALUES)

        def alike(i, others):
            short, long = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
            near = 100 * short >= percent * long
            near[near] = (values[others[near]] == values[i]).sum(axis=1) >= ALIKE
            return near
        return spanning_links(ids, alike)
    return links


def regions(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regions of the forest with two texts or more, and links of texts with one whole signature.

    ``sets`` has rep and signature. Returns (region, rep), with at most ``REGION_TEXTS`` texts in a
    region, and (a, b) for those that no depth tells apart.
    """
    twice, width = F.concat("signature", "signature"), 2 * VALUES // ORDERS
    rows = sets.select("rep", "signature", F.explode(F.array(*map(F.lit, range(ORDERS)))).alias("order"))
    found, depth = None, DEPTH
    while True:
        prefix = F.substr(twice, F.col("order") * width + 1, F.lit(2 * depth))
        keyed = saved(rows.select("rep", "order", F.xxhash64("order", prefix).alias("region")), "forest")
        sizes = keyed.groupBy("region").agg(F.count("*").alias("texts"), F.min("rep").alias("least")).where("texts > 1")
        sized = saved(keyed.join(sizes.withColumnRenamed("region", "of_region"), F.col("region") == F.col("of_region")),
                      "forest")
        small = sized.where(F.col("texts") <= REGION_TEXTS).select("region", "rep")
        found = small if found is None else found.unionByName(small)
        large = sized.where(F.col("texts") > REGION_TEXTS)
        if depth == VALUES or large.isEmpty():
            return found, large.where("rep <> least").select(F.col("least").alias("a"), F.col("rep").alias("b"))
        again = large.select(F.col("rep").alias("large_rep"), "order")
        rows = again.join(sets, F.col("large_rep") == F.col("rep")).select("rep", "signature", "order")
        depth *= 2


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the texts whose signatures allow a link, from (rep, n_shingles, signature)."""
    region, same = regions(sets)
    rows = (region.withColumnRenamed("rep", "member").join(sets, F.col("member") == F.col("rep"))
            .select("region", "rep", "n_shingles", "signature"))
    links = (rows.repartition("region").sortWithinPartitions("region", "signature")
             .mapInArrow(by_group(1, _signature_links(percent)), "a long, b long"))
    return connected_components(links.unionByName(same))


def _set_links(percent: int):
    def links(columns):
        ids, sizes = columns[0].to_numpy(), columns[1].value_lengths().to_numpy().astype(np.int64)
        _, shingle, held = np.unique(columns[1].flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(len(ids)), sizes), held[shingle] > 1
        number = np.cumsum(held > 1) - 1  # shingles of one text alone are in no intersection
        owner, shingle = owner[common], number[shingle[common]]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        shared = np.zeros((len(ids), len(ids)), np.float64 if sizes.max() >> 24 else np.float32)
        for at in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
            part = slice(*np.searchsorted(shingle, (at, at + 4096)))
            holds = np.zeros((len(ids), 4096), shared.dtype)
            holds[owner[part], shingle[part] - at] = 1
            shared += holds @ holds.T

        def alike(i, others):
            both = shared[i, others].astype(np.int64)
            return 100 * both >= percent * (sizes[i] + sizes[others] - both)
        return spanning_links(ids, alike)
    return links


def confirmed_links(docs: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all texts of a candidate group whose full sets are alike enough.

    ``groups`` has node, component and n_shingles. A group is cut into blocks, and each two blocks
    meet in one task, so that its size is bounded and every pair is looked at.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words).view(np.int64) for text in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.list_(pa.int64()))],
                                             names=["component", "low", "high", "node", "hashes"])

    blocks = groups.groupBy(F.col("component").alias("of_group")).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tiled = (groups.join(blocks, F.col("component") == F.col("of_group"))
             .select("component", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("component", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (texts.join(tiled.hint("merge"), F.col("doc_id") == F.col("node"))
            .select("component", "low", "high", "node", "text")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node")
            .mapInArrow(convert, "component long, low long, high long, node long, hashes array<long>")
            .mapInArrow(by_group(3, _set_links(percent)), "a long, b long"))


def minhash_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of whole texts: (doc_id, n_shingles, component_id).

    Texts are linked if their shingle sets share at least ``percent`` of their union, which is
    confirmed on the full sets. ``component_id`` is the smallest doc_id reachable over links (its
    own if there is none). Texts with equal sets are one node; null texts and those without words
    have no set and are linked with nothing. Rows that repeat a doc_id come back as often and count
    by their largest set; an empty table gives an empty result; other columns are ignored.
    """
    all_docs = saved(sketches(docs, shingle_words), "minhash")
    sets = saved(all_docs.where("n_shingles > 0").groupBy("content", "n_shingles")
                 .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "minhash-sets")
    near = candidate_groups(sets.select("rep", "n_shingles", "signature"), percent)
    near = saved(near.join(sets.select("rep", "n_shingles"), F.col("node") == F.col("rep")).drop("rep"), "minhash-near")
    members = connected_components(confirmed_links(docs, near, shingle_words, percent))
    groups = (sets.join(members, F.col("rep") == F.col("node"), "left")
              .select(F.col("content").alias("of_content"), F.coalesce("component", "rep").alias("group_id")))
    return (all_docs.join(groups, (F.col("content") == F.col("of_content")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")))

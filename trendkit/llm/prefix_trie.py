"""Prefix trie of conversations, built from vertical bitmaps.

Conversations are dealt into shards of bounded size. In a shard, an index maps every (position,
turn) to the set of conversations that hold it, one bit each. The trie is walked depth first: the
conversations of a node intersected with the postings of the next position are its children, the
bits that are set are counted, and those that end there are listed. The parts of a node from all
shards are then added up. Sums over subtrees need no walk: each node belongs to its smallest
conversation, whose turns lead to all of its ancestors, so every turn passes on what its
conversation owns from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendkit.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 64  # positions of a conversation in one shard; longer ones go on in the next
NODE_PART = ("id_a long, id_b long, parent_a long, parent_b long, depth long, conv_id long, n_convs long, "
             "words long, ends array<long>")
TURN = ("position", "key_a", "key_b", "words", "id_a", "id_b", "parent_a", "parent_b", "last")


def turn_keys(conversations: DataFrame) -> DataFrame:
    """Compact turns in order: conv_id, position (from 1), key_a, key_b (128 bits of hash), words.

    Turns are ordered by ``turn``, null first, then by role and hash. Null roles and texts count as
    empty, rows that repeat as turns of their own. Rows without conv_id and other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("key_a"), F.xxhash64(F.lit(2), role, text).alias("key_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "key_a", "key_b")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("position"), "key_a", "key_b", "words")


def _bits(value: int) -> np.ndarray:
    """Positions of the bits that are set, in ascending order."""
    raw = np.frombuffer(value.to_bytes(value.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The trie nodes of one shard, each with the conversations that end there."""
    rows = rows.sort_values(["position", "conv_id"])
    convs, bit = np.unique(rows["conv_id"].to_numpy(), return_inverse=True)
    first = int(rows["position"].iloc[0])
    postings: dict[tuple, int] = {}  # (position, turn) -> conversations
    turn_of: dict[tuple, tuple] = {}  # (position, conversation) -> turn, words, node and its parent
    entries: dict[tuple, int] = {}  # nodes at the shard's first position
    held, ending = {}, {}
    for i, at, key_a, key_b, words, id_a, id_b, parent_a, parent_b, last in zip(
            bit.tolist(), *(rows[c].tolist() for c in TURN)):
        turn, own = (at, key_a, key_b), 1 << i
        postings[turn] = postings.get(turn, 0) | own
        turn_of[at, i] = turn, words, (id_a, id_b, parent_a, parent_b)
        held[at] = held.get(at, 0) | own
        if last:
            ending[at] = ending.get(at, 0) | own
        if at == first:
            entries[id_a, id_b] = entries.get((id_a, id_b), 0) | own
    nodes = []
    open_nodes = [(first, members) for members in entries.values()]
    while open_nodes:
        at, members = open_nodes.pop()
        least = (members & -members).bit_length() - 1
        _, words, ids = turn_of[at, least]
        ends = convs[_bits(members & ending.get(at, 0))]
        nodes.append((*ids, at, int(convs[least]), members.bit_count(), words, ends))
        rest = members & held.get(at + 1, 0)
        while rest:
            turn = turn_of[at + 1, (rest & -rest).bit_length() - 1][0]
            child = rest & postings[turn]
            open_nodes.append((at + 1, child))
            rest ^= child
    return pd.DataFrame(nodes, columns=[field.split()[0] for field in NODE_PART.split(", ")])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows sorted by node and id."""
    node, digest = None, None

    def finished():
        return pa.RecordBatch.from_pydict({"end_a": [node[0]], "end_b": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        id_a, id_b, convs = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        starts = np.flatnonzero(np.concatenate(([True], (id_a[1:] != id_a[:-1]) | (id_b[1:] != id_b[:-1]))))
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(convs)] if len(convs) else []):
            ids = ",".join(map(str, convs[start:stop].tolist())).encode()
            if node == (id_a[start], id_b[start]):
                digest.update(b"," + ids)
                continue
            if node:
                yield finished()
            node, digest = (id_a[start], id_b[start]), hashlib.sha256(ids)
    if node:
        yield finished()


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Nodes of the trie of all conversations, from their compact turns.

    ``turns`` has conv_id, position, key_a, key_b and words; positions of a conversation count from
    1 without gaps, and a row with position 0 stands for the conversation itself, so that one
    without turns is counted too. Per node: conv_id (its smallest conversation), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes below it,
    itself included), saved_tokens (words of its subtree's turns that need no second encoding) and
    ends_sha256 (of the ids that end there, ascending, comma-joined). The text of a node's last turn
    is turn ``depth`` of ``conv_id``. An empty table gives no node.
    """
    along = Window.partitionBy("conv_id").orderBy("position")
    at = F.col("position")
    step = lambda key: F.when(at == 0, F.lit(0)).otherwise(F.xxhash64(at, key))
    steps = turns.select(
        "conv_id", "position", "key_a", "key_b", "words", F.lead("position").over(along).isNull().alias("last"),
        F.bit_xor(step("key_a")).over(along).alias("id_a"), F.bit_xor(step("key_b")).over(along).alias("id_b"))
    steps = saved(steps.withColumn("parent_a", F.col("id_a").bitwiseXOR(step("key_a")))
                  .withColumn("parent_b", F.col("id_b").bitwiseXOR(step("key_b"))), "trie-turns")
    shards = -(-steps.where(at == 0).count() // SHARD_CONVERSATIONS) or 1
    parts = (steps.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"),
                           F.floor(at / SHARD_TURNS).alias("part"))
             .applyInPandas(shard_nodes, NODE_PART))
    parts = saved(parts, "trie-parts")
    nodes = saved(parts.groupBy("id_a", "id_b").agg(
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.first("words").alias("words"), F.sum(F.size("ends")).alias("n_ends")), "trie-nodes")

    # A node's smallest conversation owns it; its turns carry the node's values to all ancestors.
    none = F.lit(0).cast("long")
    owned = nodes.select("conv_id", F.col("depth").alias("position"), F.lit(None).cast("long").alias("id_a"),
                         F.lit(None).cast("long").alias("id_b"), F.lit(1).cast("long").alias("own"),
                         (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    carried = steps.select("conv_id", "position", "id_a", "id_b", none.alias("own"), none.alias("leaf"),
                           none.alias("saved")).unionByName(owned)
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("position"))
    below = upwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (carried.select("id_a", "id_b", F.sum("leaf").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved"),
                           F.sum("own").over(upwards.rangeBetween(-1, -1)).alias("children"))
            .where(F.col("id_a").isNotNull())
            .groupBy(F.col("id_a").alias("sum_a"), F.col("id_b").alias("sum_b"))
            .agg(F.coalesce(F.sum("children"), none).alias("n_children"), F.sum("leaves").alias("n_leaves"),
                 F.sum("saved").alias("saved_tokens")))

    ends = (parts.select("id_a", "id_b", F.explode("ends").alias("conv_id")).repartition("id_a", "id_b")
            .sortWithinPartitions("id_a", "id_b", "conv_id")
            .mapInArrow(_digest_ends, "end_a long, end_b long, ends_sha256 string"))
    parents = nodes.select(F.col("id_a").alias("above_a"), F.col("id_b").alias("above_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    same = lambda a, b: (F.col("id_a") == F.col(a)) & (F.col("id_b") == F.col(b))
    above = (F.col("depth") > 0) & (F.col("parent_a") == F.col("above_a")) & (F.col("parent_b") == F.col("above_b"))
    return (nodes.join(sums, same("sum_a", "sum_b")).join(parents, above, "left")
            .join(ends, same("end_a", "end_b"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

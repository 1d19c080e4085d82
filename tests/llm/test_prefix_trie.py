"""Prefix trie against one built turn by turn, on conversations that the test makes up."""

import hashlib
import random
import zlib

import pytest

from trendkit.llm import jobs, prefix_trie


def plain_nodes(conversations):
    """Nodes by path, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(all(q[:len(p)] != p or q == p for q in members) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def found_nodes(df):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in df.collect()}


def made_up_rows(rng):
    """Conversations with few different turns, so that many starts agree; one is long, some turns are null."""
    rows = []
    for conv in [*range(70), 140, 141, 1_000_000]:
        for turn in range(90 if conv == 25 else rng.randrange(1, 7)):
            text = rng.choice([None, "", "yes", "no no", "a  longer\ttext"]) if turn else "hello there"
            rows.append((conv, turn or None, rng.choice([None, "user"]), text, "extra"))
    return [*rows, *rows[:3], (None, 1, "user", "no conversation", "extra")]


@pytest.mark.parametrize("shard,turns", [(2048, 64), (5, 2)])
def test_nodes_equal_a_plain_trie(spark, tmp_path, monkeypatch, shard, turns):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns)
    rows = made_up_rows(random.Random(3))
    schema = "conv_id long, turn int, role string, text string, position string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/conversations.parquet")
    own = {}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None),
                                            key=lambda r: (r[0], r[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {}
    for conv, said in own.items():
        shared = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = own.get(conv - conv % 20, [])[:shared] + said[shared:]
    assert found_nodes(jobs.conversation_prefixes(spark, str(tmp_path))) == plain_nodes(rebuilt)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.turn_keys(empty)).count() == 0

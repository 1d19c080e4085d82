"""MinHash groups against the similarity of all pairs, on texts that the test makes up."""

import random
import re

import pytest

from trendkit.llm import minhash
from trendkit.llm.minhash import minhash_groups

ODD = [None, "", " \t\n", "one", "One", "one two", "é ß 기차", "a b c d " * 4000, "A b c d " * 4001]


def shingles(text, n=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def edited(rng, text, most):
    words = text.split()
    for _ in range(rng.randrange(most)):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def plain_components(sets, percent):
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("region,block", [(4096, 1024), (50, 15)])  # small: deeper regions, several blocks
def test_components_equal_all_pairs(documents, monkeypatch, region, block):
    monkeypatch.setattr(minhash, "REGION_TEXTS", region)
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    rng = random.Random(2)
    prose = lambda n: " ".join(f"w{int(rng.random() ** 2 * 3000)}" for _ in range(n))
    base = [prose(rng.randrange(30, 300)) for _ in range(40)]
    texts = [*base, *base[:6], *ODD, *ODD, *[edited(rng, t, 12) for t in base for _ in range(4)],
             *[edited(rng, base[0], 5) for _ in range(80)]]
    rng.shuffle(texts)
    got = {r.doc_id: r for r in minhash_groups(documents(list(enumerate(texts, 3))), 3, 85).collect()}
    sets = {i: shingles(t) for i, t in enumerate(texts, 3)}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_components(sets, 85)


def test_repeated_rows_come_back_and_an_empty_table_is_empty(documents):
    rows = minhash_groups(documents([(7, "a b c d e"), (7, "a b c d e"), (9, None)]), 3, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(7, 3, 7), (7, 3, 7), (9, 0, 9)]
    assert minhash_groups(documents([])).count() == 0

"""Ranked search against scores computed for every document, on texts that the test makes up."""

import math
import random
import re

import pytest

from trendkit.llm import ranked_search
from trendkit.llm.ranked_search import ranked_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", "... !", "One", "ONE one", "é-ß 기차", "w1 " * 30_000]


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    held = {i: terms_of(t) for i, t in docs if terms_of(t)}
    n_docs, n_terms = len(held), sum(map(len, held.values()))
    counts = {i: {t: words.count(t) for t in set(words)} for i, words in held.items()}
    ranks = {}
    for item, text in items:
        scored = {i: 0 for i in held}
        for term in set(terms_of(text)):
            df = sum(term in c for c in counts.values())
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, words in held.items():
                tf, m = counts[i].get(term, 0), 10 + 90 * len(words) * n_docs // n_terms
                scored[i] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in scored.items() if s > 0)[:k]
        ranks |= {(item, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    return ranks


@pytest.mark.parametrize("portion,query_bytes", [(2_000_000, 8_000_000), (300, 200)])
def test_ranks_equal_scores_of_all_documents(spark, documents, monkeypatch, portion, query_bytes):
    monkeypatch.setattr(ranked_search, "PORTION_POSTINGS", portion)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{int(rng.random() ** 3 * 60)}" for _ in range(n))
    texts = [prose(rng.randrange(1, 60)) for _ in range(300)]
    docs = list(enumerate([*texts, *texts[:40], *ODD]))
    items = [(i, prose(rng.randrange(1, 25))) for i in range(20)] + [(50, "one, w1!"), (51, None), (52, "unseen"), (53, "")]
    queries = spark.createDataFrame([(*r, 0) for r in items + items[:2]], "item_id long, text string, score int")
    got = ranked_matches(documents(docs), queries, k=10).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == plain_ranks(docs, items, 10)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_empty_tables_give_no_ranks(spark, documents):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_matches(documents([]), queries).count() == 0
    assert ranked_matches(documents([(1, "a")]), queries.limit(0)).count() == 0

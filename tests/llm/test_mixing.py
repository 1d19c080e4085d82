from pyspark.sql import functions as F

from trendkit.llm import mixing
from trendkit.llm.mixing import mix_sources


def by_source(rows):
    out = {}
    for r in rows:
        words, taken, longest = out.get(r.source, (0, 0, 0))
        out[r.source] = (words + r.size, taken + r.size * r.copies, max(longest, r.size))
    return out


def test_sources_come_near_their_targets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 40)  # several levels of the reduction tree
    rows = [(i, "w " * (i * 37 % 90), None, s) for i, s in enumerate(["a"] * 2000 + ["b"] * 300 + ["c"] * 40 + [None] * 500)]
    docs = documents(rows)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    targets = {r.source: r.target for r in mixed}
    totals = by_source(mixed)
    assert abs(sum(targets.values()) - sum(t[0] for t in totals.values())) < 1e-3
    assert targets["c"] == 3 * totals["c"][0]  # stopped by its own size
    assert abs(targets["b"] - 3 * totals["b"][0]) < 1e-6
    assert targets["a"] == targets[None]  # first and fourth in line, weight 1 each
    for source, (_, taken, longest) in totals.items():
        assert abs(taken - targets[source]) <= longest
    again = mix_sources(docs.repartition(3, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_odd_rows(documents):
    assert mix_sources(documents([])).count() == 0
    rows = mix_sources(documents([(1, None, None, "a"), (2, "", None, "a"), (3, "x", None, None), (3, "x", None, None)])).collect()
    assert {(r.doc_id, r.size) for r in rows} == {(1, 0), (2, 0), (3, 1)} and len(rows) == 4
    assert mix_sources(documents([(1, None)])).select(F.sum("copies")).first()[0] == 0

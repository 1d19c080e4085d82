"""Ranked lexical search of a set of queries, term at a time with a limited set of accumulators.

Documents are indexed and searched where they lie, in bounded portions. A query's terms are taken
rarest first. Each adds its part to the accumulators of the documents that hold it, and opens new
ones only as long as the terms left could still lift a new document to the k-th best score so far.
After that, only the accumulators that can still reach that score are kept up, exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendkit.llm.storage import saved

# Bytes of ASCII that end a term become spaces, A-Z become a-z; all others belong to terms.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
QUERY_BYTES = 8_000_000  # query texts answered in one pass over the documents
PORTION_POSTINGS = 2_000_000  # (document, term) pairs indexed at a time


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(FOLDED).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every text with a term: all its terms counted, those of the
    vocabulary listed by number."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            rows = {"doc_id": [], "n": [], "terms": [], "counts": []}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                if words:
                    counted = Counter(map(numbers.get, words))
                    counted.pop(None, None)
                    for name, value in zip(rows, (doc_id, len(words), list(counted), list(counted.values()))):
                        rows[name].append(value)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows["doc_id"], pa.int64()), pa.array(rows["n"], pa.int64()),
                pa.array(rows["terms"], pa.list_(pa.int32())), pa.array(rows["counts"], pa.list_(pa.int64()))],
                names=list(rows))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(convert, "doc_id long, n long, terms array<int>, counts array<long>"))


class Portion:
    """Inverted index of some documents: per term its documents and what it adds to their scores."""

    def __init__(self, table: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = table["doc_id"].to_numpy()
        lists = table["terms"].combine_chunks()
        terms = lists.flatten().to_numpy()
        counts = table["counts"].combine_chunks().flatten().to_numpy()
        docs = np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy())
        length = 10 + 90 * table["n"].to_numpy() * n_docs // n_terms
        order = np.argsort(terms, kind="stable")
        terms, counts, self.docs = terms[order], counts[order], docs[order]
        self.parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.docs]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.totals = np.zeros(len(self.ids), np.int64)

    def best(self, terms: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the k best and reach ``least``."""
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms]
        most = [int(self.parts[s].max(initial=0)) for s in spans]
        left, added, totals, survivors = sum(most), 0, self.totals, None
        seen = [np.empty(0, np.int64)]
        for span, top in zip(spans, most):
            docs, parts = self.docs[span], self.parts[span]
            if survivors is None and left < max(added, least):
                held = np.unique(np.concatenate(seen))
                bar = least
                if len(held) >= k:
                    bar = max(bar, int(np.partition(totals[held], -k)[-k]))
                if left < bar:
                    survivors = held[totals[held] + left >= bar]
            if survivors is None:
                totals[docs] += parts
                seen.append(docs)
            elif len(docs):
                place = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
                hit = docs[place] == survivors
                totals[survivors[hit]] += parts[place[hit]]
            left, added = left - top, added + top
        held = np.unique(np.concatenate(seen))
        if survivors is None:
            survivors = held
        survivors = survivors[totals[survivors] >= max(least, 1)]
        ids, scores = self.ids[survivors], totals[survivors].copy()
        totals[held] = 0
        return ids, scores


def _search(vectors: DataFrame, queries: list[tuple[int, list[int]]], weights: np.ndarray, n_docs: int,
            n_terms: int, k: int) -> DataFrame:
    """The k best documents per query and task: (item, doc_id, score)."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item, _ in queries}
        waiting, postings = [], 0

        def search():
            portion = Portion(pa.Table.from_batches(waiting), weights, n_docs, n_terms)
            for item, terms in queries:
                ids, scores = best[item]
                found = portion.best(terms, k, int(scores[-1]) if len(scores) >= k else 0)
                ids, scores = np.concatenate((ids, found[0])), np.concatenate((scores, found[1]))
                order = np.lexsort((ids, -scores))[:k]
                best[item] = ids[order], scores[order]

        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= PORTION_POSTINGS:
                search()
                waiting, postings = [], 0
        if waiting:
            search()
        for item, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(convert, "item long, doc_id long, score long")


def ranked_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of each query: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``queries`` item_id and text. A term weighs
    floor(1000 * ln((2N + 2) / (2 df + 1))) over the N documents with a term; how often a document
    holds it counts with saturation, less in long documents. Equal scores rank by ascending doc_id;
    scores of 0 are left out. Null and empty texts hold no term, query rows that repeat count once,
    document rows that repeat rank each, and an empty table on either side gives an empty result.
    Queries are answered in blocks of ``QUERY_BYTES`` of text, each in its own pass.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    asked = saved(asked, "search-queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES) or 1
    schema = f"item_id {asked.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [(row["item_id"], sorted(set(terms_of(row["text"])))) for row in rows]
        numbers = {term: i for i, term in enumerate(sorted({t for _, terms in wanted for t in terms}))}
        vectors = saved(term_vectors(docs, numbers), "search-terms")
        n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        if not n_docs or not numbers:
            continue
        held = np.zeros(len(numbers), np.int64)
        for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = df
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        plans = [(i, sorted((numbers[t] for t in terms if held[numbers[t]]), key=held.__getitem__))
                 for i, (_, terms) in enumerate(wanted)]
        found = saved(_search(vectors, plans, weights, n_docs, n_terms, k), "search-found")
        items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)],
                                      f"number long, {schema.split(',')[0]}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        result = result.unionByName(top.join(F.broadcast(items), F.col("item") == F.col("number"))
                                    .select("item_id", "rank", "doc_id", "score"))
    return result

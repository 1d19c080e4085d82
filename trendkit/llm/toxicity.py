"""Toxicity scores from a classifier that is regularised with counterfactuals.

The classifier is a logistic regression over the words a text holds and their beginnings, which
stand for inflected forms that training did not see. In every training text that
mentions an identity group, the mention is also swapped for the other groups of its kind or left
out, and the squared change of the score is added to the loss. So the mention itself cannot carry the label,
and neutral texts about a group are not taken for toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}+")
# Terms that may stand in for each other without making a text more or less toxic.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
BEGINNINGS = (4, 5, 6)  # letters
TRAIN_DOCS = 4_000  # labelled documents of each class that are learned from, about
LEAST_DOCS = 4  # training documents that must hold a word for it to count
SWAP_WEIGHT = 5.0
SPARSITY = 1e-3
STEPS = 150


def _text_words(text: str | None) -> set[str]:
    """Distinct words of a text, and as ``begin*`` the beginnings of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*[{w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS])


def training_words(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[list, list]:
    """Labels and the frequent words of about ``train_docs`` documents of each class.

    ``labels`` is (doc_id, label 0 or 1); other labels are left out. The sample is chosen by a
    hash of doc_id and thereby bounds what is broadcast and what reaches the driver.
    """
    labels = labels.where(F.col("label").isin(0, 1))
    totals = labels.groupBy(F.col("label").alias("of")).agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) * F.col("n")
    sample = (labels.join(totals, F.col("label") == F.col("of")).where(chance < train_docs * 1_000_000)
              .select(F.col("doc_id").alias("id"), F.col("label").cast("int").alias("label")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(_text_words(t)) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words, pa.list_(pa.string()))],
                                             names=["id", "label", "words"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
            .select("id", "label", "text").mapInArrow(split, "id long, label int, words array<string>"))
    rows = rows.persist()
    frequent = (rows.select(F.explode("words").alias("word")).groupBy("word").count()
                .where(F.col("count") >= LEAST_DOCS))
    kept = (rows.select("id", "label", F.explode("words").alias("word")).join(frequent, "word")
            .groupBy("id", "label").agg(F.sort_array(F.collect_set("word")).alias("words")).orderBy("id"))
    none = rows.groupBy("label").count().collect()
    found = [(r["label"], r["words"]) for r in kept.toLocalIterator()]
    rows.unpersist()
    for label, n in sorted((r["label"], r["count"]) for r in none):  # texts without a frequent word
        found += [(label, [])] * (n - sum(1 for y, _ in found if y == label))
    return [y for y, _ in found], [w for _, w in found]


def swapped_mentions(words: list[str]) -> list[tuple[str, str]]:
    """(term, stand-in) for every identity term in a text, every other of its kind, and none at all.

    Leaving the mention out keeps a kind of terms from all taking the label of one. A swap replaces the term together with its beginnings.
    """
    held = set(words)
    return [(a, b) for kind in IDENTITY_TERMS for a in kind if a in held for b in (*kind, "") if b != a]


def fit_classifier(labels: list[int], texts: list[list[str]], swap_weight: float = SWAP_WEIGHT) -> dict:
    """Word weights and bias of the regularised classifier, both classes weighing the same.

    Minimises log loss + ``swap_weight`` * mean squared score change over swapped mentions
    + an absolute-value penalty that leaves uninformative words out. Without texts of both
    classes, every text scores the share of toxic ones.
    """
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return {"weights": {}, "bias": 4.0 if labels and labels[0] else -4.0}
    vocabulary = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}
                                                    | {w for kind in IDENTITY_TERMS for t in kind for w in _text_words(t)}))}
    cols = np.array([vocabulary[w] for t in texts for w in t], np.int64)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    swaps = [pair for t in texts for pair in swapped_mentions(t)]
    changes = [(i, vocabulary[w], sign) for i, pair in enumerate(swaps)
               for sign, term in zip((1, -1), pair) for w in _text_words(term)]
    swap, changed, sign = np.array(changes, np.int64).reshape(-1, 3).T
    strength = 2 * swap_weight / max(len(swaps), 1)
    most = max((sum(len(_text_words(w)) for w in pair) for pair in set(swaps)), default=0)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    size = len(vocabulary)
    weights, bias, ahead, ahead_bias = np.zeros(size), 0.0, np.zeros(size), 0.0
    # Words that many texts hold move slowly, rare ones fast: one step size per word.
    pace = 1 / (0.25 * np.bincount(cols, share[rows] * np.sqrt(np.bincount(rows, minlength=len(y)))[rows], size)
                + 1e-3 + strength * most * np.bincount(changed, minlength=size))
    for step in range(STEPS):
        logit = ahead_bias + np.bincount(rows, ahead[cols], len(y))
        wrong = share * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y)
        slope = np.bincount(cols, wrong[rows], size)
        if len(swaps):
            change = strength * np.bincount(swap, sign * ahead[changed], len(swaps))
            slope += np.bincount(changed, sign * change[swap], size)
        moved = ahead - pace * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - pace * SPARSITY, 0)
        moved_bias = ahead_bias - wrong.sum()
        momentum = step / (step + 3)
        ahead, ahead_bias = moved + momentum * (moved - weights), moved_bias + momentum * (moved_bias - bias)
        weights, bias = moved, moved_bias
    return {"weights": {w: float(weights[i]) for w, i in vocabulary.items() if weights[i]}, "bias": float(bias)}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score, predicted) of every whole text.

    ``score`` is the probability of the toxic class, ``predicted`` 1 from 0.5 on. Null and empty
    texts score by the bias alone. Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value["weights"], shared.value["bias"]
        for batch in batches:
            logits = np.array([bias + sum(weights[w] for w in sorted(weights.keys() & _text_words(t.as_py())))
                               for t in batch.column(1)], float)
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double, predicted int"))

"""Language identification by words first, then by ever shorter character n-grams.

Known words score by their log frequency in each language. An unseen word falls back to its
5-letter sequences (with marks for its start and end), and if none of them is known either, to
4 letters, and so on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}+")
LONGEST_GRAM = 5
TRAIN_DOCS = 3_000  # labelled documents per language that the frequencies are learned from, about
LEAST_COUNT = 3  # rarer words and n-grams are not learned
MAX_CACHED_WORDS = 400_000
UNKNOWN = "und"


def grams(word: str, n: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def learn_frequencies(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> dict:
    """Log frequencies of words and n-grams per language, from (doc_id, text, lang).

    Rows without a language are left out. A sample of about ``train_docs`` documents per
    language, chosen by a hash of doc_id, bounds the model; counts are summed by Spark.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    ids = labelled.select(F.col("doc_id").alias("id"), F.col("lang").alias("of"))
    totals = ids.groupBy("of").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000)) * F.col("n")
    chosen = ids.join(totals, "of").where(chance < train_docs * 1_000_000).select("id").distinct()
    sample = labelled.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words.update((lang, w) for w in WORD.findall((text or "").lower()))
        parts: Counter = Counter()
        for (lang, word), n in words.items():
            parts[lang, 0, word] += n
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    parts[lang, size, gram] += n
        keys = list(parts)
        for at in range(0, len(keys), 100_000):
            some = keys[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in some], pa.string()), pa.array([k[1] for k in some], pa.int32()),
                 pa.array([k[2] for k in some], pa.string()), pa.array([parts[k] for k in some], pa.int64())],
                names=["lang", "size", "part", "n"])

    counts = (sample.mapInArrow(count, "lang string, size int, part string, n long")
              .groupBy("lang", "size", "part").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= LEAST_COUNT).toPandas())
    langs = sorted(counts["lang"].unique())
    tables = []
    for size in range(LONGEST_GRAM + 1):
        own = counts[counts["size"] == size]
        parts = {p: i for i, p in enumerate(sorted(own["part"].unique()))}
        table = np.full((len(parts), len(langs)), 0.1, np.float32)
        table[own["part"].map(parts), own["lang"].map({x: i for i, x in enumerate(langs)})] += own["n"]
        tables.append((parts, np.log(table / table.sum(axis=0))))
    return {"langs": langs, "tables": tables}


class LanguageScorer:
    """Scores texts with learned frequencies, remembering the words seen before."""

    def __init__(self, model: dict):
        self.langs, (self.words, self.word_scores), *self.grams = model["langs"], *model["tables"]
        self._restart()

    def _restart(self) -> None:
        self.known = dict(self.words)
        self.scores = [self.word_scores]

    def _unseen(self, word: str) -> np.ndarray:
        for size in range(LONGEST_GRAM, 0, -1):
            parts, scores = self.grams[size - 1]
            found = [parts[g] for g in grams(word, size) if g in parts]
            if found:
                return scores[found].mean(axis=0)
        return np.zeros(len(self.langs), np.float32)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, probability) of each text; without a letter: ("und", 0.0)."""
        split = [WORD.findall((t or "").lower()) for t in texts]
        if not self.langs:
            return [(UNKNOWN, 0.0)] * len(texts)
        if len(self.known) > MAX_CACHED_WORDS + len(self.words):
            self._restart()
        new = list(set().union(*split) - self.known.keys())
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = [np.concatenate([*self.scores, np.array([self._unseen(w) for w in new])])]
        out = []
        for words in split:
            if not words:
                out.append((UNKNOWN, 0.0))
                continue
            total = self.scores[0][np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(
                axis=0, dtype=np.float64)
            best = int(total.argmax())
            out.append((self.langs[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def identify_languages(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; ``score`` is the probability, 0 to 1.

    A null text or one without a letter gets "und" and 0; ties go to the first language by name.
    Only doc_id and text are read. The model's size is bounded by its training sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                langs, scores = zip(*scorer.predict(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))

"""Benchmark decontamination by spaced-seed hashing.

A spaced seed is a fixed mask over consecutive tokens: the tokens at its 1s are hashed, those at
its 0s may differ. Every mask is hashed at every position of the benchmark items and of the
training texts; equal hashes are hits. Around each hit, the item and the text are laid over each
other and compared token by token, so passages are found although some words were substituted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wherever a fifth of the tokens of 10 to 25 is changed, one of these masks fits between the changes.
SEEDS = ("1111011", "110010111", "11011101", "1111000011", "10101111")
LONG = 10  # tokens from which on an item has these masks; shorter ones have masks by their length
PIECE = 1000  # positions of a text looked up as one row, which bounds the memory of long texts
COMPARED = 25  # tokens laid over each other around a hit, or the whole item if it is shorter
BEFORE = 8  # of them before the hit, where the item has so many
BLOCK_ROWS = 300_000  # benchmark seeds sent to every task at once, each with its compared tokens (about 100 MB)


def tokens(text: str) -> Column:
    """Lower-cased runs without ASCII white space; null gives none."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"),
                    lambda w: w != "")


def masked_hash(hashes: Column, at: Column, mask: str) -> Column:
    """Hash of the tokens that lie under the 1s of ``mask`` when it starts at ``at``."""
    return F.xxhash64(F.lit(int(mask, 2)), *[F.get(hashes, at + i) for i, c in enumerate(mask) if c == "1"])


def hashed_tokens(text: str) -> Column:
    return F.transform(tokens(text), lambda w: F.xxhash64(w))


def masks_for(length: int) -> tuple[str, ...]:
    """Masks for items of so many tokens; one fits wherever a fifth of the tokens is changed."""
    if length >= LONG:
        return SEEDS
    if length < 5:
        return ("1" * length,)
    run = 2 * length // 3
    side = length - run
    return "1" * run, "1" * side + "0" * (run - side) + "1" * side


def text_seeds(docs: DataFrame, masks: list[str]) -> DataFrame:
    """Every mask at every position of every text: (doc_id, words, at, seed).

    ``words`` holds the token hashes of a piece of the text and ``at`` is a place in it. Pieces
    overlap so that all a hit is compared with lies in one of them.
    """
    words, shared = F.col("all_words"), 2 * COMPARED
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shared - 1, F.lit(0)), F.lit(PIECE))
    pieces = (docs.select("doc_id", hashed_tokens("text").alias("all_words"))
              .select("doc_id", F.explode(F.transform(starts, lambda at: F.slice(words, at + 1, PIECE + shared))).alias("words")))
    # Hashing after the explode keeps it, and the join that follows, in generated code.
    return (pieces.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
            .select("doc_id", "words", "at",
                    F.explode(F.array(*[masked_hash(F.col("words"), F.col("at"), m) for m in masks])).alias("seed")))


def _seed_of(hashes: Column, mask: str):
    return lambda at: F.struct(masked_hash(hashes, at, mask).alias("seed"), at.alias("at"))


def item_seeds(words: str) -> Column:
    """Structs (seed, at) of an item's masks at every position where they fit."""
    def along(mask: str) -> Column:
        last = F.greatest(F.size(words) - len(mask), F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), _seed_of(F.col(words), mask))
    return F.array_distinct(F.flatten(F.array(*[
        F.when(F.least(F.size(words), F.lit(LONG)) == n, F.concat(*map(along, masks_for(n)))).otherwise(F.array())
        for n in range(1, LONG + 1)])))


def _covered(starts: Column, width: Column) -> Column:
    """Tokens covered by stretches of ``width`` that begin at ``starts``."""
    begin = F.struct(F.lit(0).alias("tokens"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(starts), begin, lambda acc, at: F.struct(
        (acc["tokens"] + at + width - F.greatest(at, acc["end"])).alias("tokens"), (at + width).alias("end")),
        lambda acc: acc["tokens"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """Benchmark items found in training texts, one row per pair of a text and an item.

    Columns: doc_id, item_id, share, matched_words, item_share. ``share`` is the largest share of
    equal tokens among the ``COMPARED`` laid over each other around a hit; pairs below
    ``least_share`` are dropped. ``matched_words`` counts the item's words inside all stretches that
    reach it, and ``item_share`` is their part of the whole item, so that a long item found whole
    and one sharing a sentence are told apart.

    Every position of every whole text is looked up; items of up to ``COMPARED`` words that reach a
    share of 0.8 are always hit. The benchmark's seeds are broadcast in blocks of at most
    ``BLOCK_ROWS``, each of which reads the texts once, so an item list of any size works. Null or
    empty texts and items match nothing; items of one word are found wherever it occurs; items
    with equal text are all reported; repeated rows change nothing; an empty table gives an empty
    result; other columns are ignored.
    """
    size, at = F.size("item_words"), F.col("s.at")
    items = (benchmark.select(F.col("item_id").alias("item"), hashed_tokens("text").alias("item_words"))
             .where(size > 0))
    lengths = [n for n, in items.select(F.least(size, F.lit(LONG))).distinct().collect()]
    masks = sorted({mask for n in lengths or [LONG] for mask in masks_for(n)})
    first = F.least(F.greatest(at - BEFORE, F.lit(0)), F.greatest(size - COMPARED, F.lit(0)))
    # A seed carries the tokens around it, not its whole item, so long items cost no more per seed.
    seeds = (items.select("item", "item_words", F.explode(item_seeds("item_words")).alias("s"))
             .select("item", size.alias("item_size"), F.col("s.seed").alias("item_seed"), first.alias("first"),
                     (at - first).alias("before"), F.slice("item_words", first + 1, COMPARED).alias("compared")))
    blocks = max(1, -(-seeds.count() // BLOCK_ROWS))
    texts = text_seeds(docs, masks)

    # What would lie before the text is not equal.
    width, start = F.size("compared"), F.col("at") - F.col("before")
    missing = F.greatest(-start, F.lit(0))
    theirs = F.slice("compared", missing + 1, width - missing)
    ours = F.slice("words", start + missing + 1, width - missing)
    equal = F.zip_with("theirs", "ours", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    share = F.aggregate(equal, F.lit(0), lambda total, same: total + same) / F.col("width")

    def found(block: int) -> DataFrame:
        own = seeds.where(F.pmod(F.xxhash64("item_seed"), F.lit(blocks)) == block) if blocks > 1 else seeds
        hits = (texts.join(F.broadcast(own), F.col("seed") == F.col("item_seed"))
                .select("doc_id", F.col("item").alias("item_id"), "item_size", "first", width.alias("width"),
                        theirs.alias("theirs"), ours.alias("ours")))
        # The explode keeps the comparison out of the join's condition, where it would slow every lookup.
        return (hits.select("doc_id", "item_id", "item_size", "first", F.explode(F.array(share)).alias("share"))
                .where(F.col("share") >= least_share))

    matched = _covered(F.col("starts"), F.least("item_size", F.lit(COMPARED)))
    return (reduce(DataFrame.unionByName, map(found, range(blocks)))
            .groupBy("doc_id", "item_id", "item_size")
            .agg(F.max("share").alias("share"), F.collect_set("first").alias("starts"))
            .select("doc_id", "item_id", "share", matched.alias("matched_words"), "item_size")
            .withColumn("item_share", F.col("matched_words") / F.col("item_size")).drop("item_size"))

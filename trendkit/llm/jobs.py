"""Corpus jobs over a folder of tables, one function ``(spark, data_dir) -> DataFrame`` each.

Tables: documents (doc_id, text, lang, source), labels (doc_id, toxic), pages (page_id, url,
html), benchmark (item_id, text) and conversations (conv_id, turn, role, text), each at
``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendkit.llm.decontamination import benchmark_overlaps
from trendkit.llm.html_extraction import extract_main_text
from trendkit.llm.language import identify_languages, learn_frequencies
from trendkit.llm.minhash import minhash_groups
from trendkit.llm.mixing import mix_sources
from trendkit.llm.prefix_trie import prefix_trie, turn_keys
from trendkit.llm.quality import quality_verdicts
from trendkit.llm.ranked_search import ranked_matches
from trendkit.llm.simhash import simhash_groups
from trendkit.llm.storage import read_table, saved
from trendkit.llm.substrings import remove_repeats
from trendkit.llm.token_records import read_token_records, write_token_records
from trendkit.llm.toxicity import fit_classifier, score_toxicity, training_words
from trendkit.scratch import run_folder

END_ID = 2


def in_fold(folds: int, fold: int) -> Column:
    """True for the documents held out of training: CRC-32 of the id's digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_classifier(*training_words(docs, labels.where(~in_fold(5, 0))))
    return score_toxicity(docs, model).select("doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group those within 3 differing bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 by source takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because 35 in a row occur elsewhere, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of equal words."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with frequencies learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_frequencies(docs.where(~in_fold(4, 2)))
    return identify_languages(docs, model).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document as token ids to record files and list what the files hold."""
    folder = run_folder(spark, "tokens")
    index = write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer_path(), END_ID)
    return read_token_records(index, folder)


def with_shared_starts(turns: DataFrame) -> DataFrame:
    """Let conversations share their starts, as those with one system prompt or restarted ones do.

    The first turns of a conversation, up to three by a hash of its id, are replaced by those of the
    first one of its block of twenty ids (by none if there is no such conversation). Adds the row
    with position 0 that stands for the conversation itself.
    """
    conv, turn = F.col("conv_id"), F.struct("position", "key_a", "key_b", "words")
    starts = (turns.where((conv % 20 == 0) & (F.col("position") <= 3)).groupBy(conv.alias("block"))
              .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    none = F.array(F.struct(F.lit(0).cast("long").alias("position"), *[
        F.lit(0).cast("long").alias(c) for c in ("key_a", "key_b", "words")]))
    taken = F.crc32(conv.cast("string")) % 4
    shared = saved(turns.where("position = 1").select(conv.alias("of_conv"), taken.cast("int").alias("taken"))
                   .join(starts, F.col("of_conv") - F.col("of_conv") % 20 == F.col("block"), "left")
                   .select("of_conv", "taken", F.concat(none, F.when(F.col("turns").isNotNull(), F.slice("turns", 1, F.col("taken")))
                                                        .otherwise(F.slice(none, 1, 0))).alias("turns")), "shared-starts")
    own = (turns.join(shared, conv == F.col("of_conv")).where(F.col("position") > F.col("taken"))
           .select("conv_id", (F.col("position") - F.col("taken") + F.size("turns") - 1).alias("position"),
                   "key_a", "key_b", "words"))
    return shared.select(F.col("of_conv").alias("conv_id"), F.inline("turns")).unionByName(own)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of the conversations with shared starts, and the words that a prefix cache would save."""
    return prefix_trie(with_shared_starts(saved(turn_keys(read_table(spark, data_dir, "conversations")), "turns")))


def benchmark_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return ranked_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % of their 3-word shingles, and keep the first of each group."""
    groups = minhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

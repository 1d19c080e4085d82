"""A text corpus from raw documents to token files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's documents. ``run`` applies them all to a folder's documents.

Null texts count as empty, and the quality rules drop both. Repeated rows are judged alike, and the
near-duplicate stage keeps one row of each doc_id. An empty table passes through every stage. Other
columns of the documents are kept up to the token records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendkit.llm.decontamination import benchmark_overlaps
from trendkit.llm.jobs import END_ID, tokenizer_path
from trendkit.llm.mixing import mix_sources
from trendkit.llm.quality import quality_verdicts
from trendkit.llm.simhash import simhash_groups
from trendkit.llm.storage import read_table, saved
from trendkit.llm.token_records import read_token_records, write_token_records
from trendkit.scratch import run_folder

# Fewer matching words than this are common phrases, also where a benchmark item is no longer.
LEAST_LEAK_WORDS = 8


def _chosen(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("_chosen_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_chosen_id"], how)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _chosen(docs, saved(quality_verdicts(docs).where(~F.col("kept")), "rejected"), "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat a doc_id, only one stays.
    """
    groups = saved(simhash_groups(docs, shingle_words=3, max_bits=3), "groups")
    copies = groups.where("doc_id <> component_id").select("doc_id")
    repeated = saved(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1"), "repeated")
    single = _chosen(docs, saved(copies.unionByName(repeated.select("doc_id")), "copies"), "left_anti")
    return single.unionByName(_chosen(docs, repeated).dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ``LEAST_LEAK_WORDS`` or more with a benchmark item."""
    found = benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return _chosen(docs, saved(found.where(F.col("matched_words") >= LEAST_LEAK_WORDS), "leaks"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, which may be never.

    Most documents get copies, so texts and copies meet by a sorted join at every size.
    """
    copies = saved(mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_mixed_id"))
                   .agg(F.max("copies").alias("_copies")), "copies-taken")
    return (docs.join(copies.hint("merge"), docs["doc_id"] == copies["_mixed_id"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token record files of the mixed documents, listed by document."""
    folder = run_folder(spark, "corpus-tokens")
    return read_token_records(write_token_records(docs, folder, tokenizer_path(), END_ID), folder)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one lists."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

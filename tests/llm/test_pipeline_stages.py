"""Stages of the corpus pipeline on small rows that the tests make up."""

import corpus_pipeline as pipeline

TEXT = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"term{i}" for i in range(40))


def test_one_row_stays_of_each_group_and_of_repeated_rows(spark, documents):
    docs = documents([(1, TEXT), (1, TEXT), (2, TEXT), (3, OTHER), (4, None), (5, ""), (6, OTHER + " end"), (6, OTHER + " end")])
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    groups = pipeline.simhash_groups(docs).collect()
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups})
    assert pipeline.keep_one_of_each_group(spark, documents([]), "").count() == 0


def test_mixed_rows_are_whole_copies(spark, documents):
    docs = documents([(i, f"{TEXT} {i}", None, source) for i, source in enumerate(["a", "b", "c", None] * 10)] + [(99, None)])
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixed.join(docs, ["doc_id", "text"], "left_anti").count() == 0
    assert mixed.groupBy("doc_id").count().where("count > 3").count() == 0


def test_short_and_repetitive_texts_go(spark, documents):
    docs = documents([(1, TEXT), (2, OTHER), (2, OTHER), (3, "too short"), (4, None), (5, ""), (6, "over and over again " * 50)])
    kept = pipeline.keep_good_texts(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 2]
    assert pipeline.keep_good_texts(spark, documents([]), "").count() == 0


def test_texts_with_benchmark_passages_go_but_a_common_word_is_no_leak(spark, documents, tmp_path):
    items = [(1, " ".join(TEXT.split()[20:40])), (2, "term7"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents([(1, TEXT), (2, OTHER), (3, None), (4, ""), (5, TEXT), (5, TEXT)])
    kept = pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert pipeline.drop_benchmark_leaks(spark, documents([]), str(tmp_path)).count() == 0


def test_every_row_gets_a_token_record(spark, documents):
    docs = documents([(1, TEXT), (1, TEXT), (2, None), (3, "")])
    got = sorted((r.doc_id, r.n_tokens) for r in pipeline.write_tokens(spark, docs, "").collect())
    assert [i for i, _ in got] == [1, 1, 2, 3] and got[0] == got[1] and [n for _, n in got[2:]] == [1, 1]

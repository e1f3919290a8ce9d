"""Stages of the corpus pipeline on small made-up tables whose ids repeat or are missing."""

import numpy as np

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    """Invented text."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "mel", "son"], 3)) for _ in range(words))


def test_one_row_of_each_group_stays_and_test_items_go_whatever_the_ids(spark, scratch):
    item = prose(9, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, prose(1, 60))] * 5 + [(4, prose(1, 60)), (None, prose(2, 60)), (None, prose(2, 60)), (7, prose(2, 60)),
            (None, prose(3, 60)), (None, prose(3, 60)), (None, f"{prose(4, 20)} {item}"), (8, prose(5, 60)), (8, prose(6, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    single = corpus_pipeline.one_of_each(spark, docs, scratch)
    clean = corpus_pipeline.without_test_items(spark, single, scratch)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [(1, prose(1, 60)), (7, prose(2, 60)), (None, prose(3, 60)), (8, prose(5, 60)), (8, prose(6, 60))], key=str)


def test_only_the_list_of_dropped_rows_meets_the_texts(spark, scratch, monkeypatch):
    lists = {}
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, purpose, f=corpus_pipeline.stored: lists.setdefault(purpose, f(df, purpose)))
    rows = [(i, prose(i, 60)) for i in range(40)] + [(50, prose(3, 60)), (51, prose(3, 60))]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert {r.doc_id for r in kept.collect()} == set(range(40))
    assert [df.count() for df in lists.values() if df.columns == [corpus_pipeline.ROW]] == [2]


DOCS = "doc_id long, text string, lang string, source string, n_chars int, score double"


def junk(seed: int, words: int) -> str:
    """Text that looks damaged, invented for the test."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("#$%|<>&0~qxz"), 7)) for _ in range(words))


def labelled(spark, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(i, junk(i, 40) if i % 2 else prose(i, 40), "en", "web", 1, 0.5) for i in range(40)] + [(None, prose(99, 40), None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_documents_like_poor_ones_go(spark, scratch):
    docs = labelled(spark, scratch, [(i, 1 - i % 2, 0) for i in range(20)] + [(None, 1, None), (3, None, None)])
    kept = corpus_pipeline.good_quality(spark, docs, scratch)
    assert {r.doc_id for r in kept.collect()} == {None, *range(0, 40, 2)}
    assert kept.drop(corpus_pipeline.ROW).columns == docs.columns


def test_without_labels_of_both_kinds_all_documents_stay(spark, scratch):
    for k, labels in enumerate(([], [(1, 0, 0)], [(2, 1, 0)])):
        docs = labelled(spark, f"{scratch}/{k}", labels)
        assert corpus_pipeline.good_quality(spark, docs, f"{scratch}/{k}").count() == 41


def test_secrets_are_masked_and_documents_stay(spark, scratch):
    """The credential is made up for this test."""
    rows = [(1, 'set api_key = "q9Zx7Lw2Kd81mB4s" here', "en", "web", 41, 0.1), (1, "plain words", None, None, 11, None), (None, None, "en", "web", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    clean = corpus_pipeline.without_secrets(spark, docs, scratch)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [(1, 'set api_key = "[secret]" here', "en", "web", 29, 0.1), *rows[1:]], key=str)


def test_all_stages_together(spark, scratch):
    docs = labelled(spark, scratch, [(i, 1 - i % 2, 0) for i in range(20)])
    item = prose(500, 30)
    docs.union(docs.filter("doc_id = 4").selectExpr("77L", *docs.columns[1:])).union(
        spark.createDataFrame([(80, f"{prose(80, 9)} {item}", "en", "web", 1, 0.0)], DOCS)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {None, *range(0, 40, 2)}  # no poor, repeated or leaked documents

"""Stages of the corpus pipeline on made-up documents and labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, sentence


@pytest.mark.parametrize("labels", [[], [(0, None), (1, None)], [(900, 1), (901, 0)], [(0, 0), (1, 0)]],
                         ids=["none", "null", "of other documents", "of one kind"])
def test_all_documents_stay_when_labels_teach_nothing(spark, scratch, labels):
    rng = random.Random(7)
    docs = documents(spark, [sentence(rng, 30) for _ in range(20)])
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_high_quality(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())


def test_repeated_rows_stay_once_and_other_texts_of_their_id_stay(spark):
    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (2, c), (3, f"{c} end"), (4, f"{a} end"), (4, d), (5, None), (5, None), (None, "x")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 6 and set(found) == {(1, a), (2, b), (2, c), (4, d), (5, None), (None, "x")}


def test_every_stage_works_with_clashing_column_names(spark, scratch):
    rng = random.Random(11)
    texts = [sentence(rng, 60) for _ in range(30)]
    clashes = ["_quality_score", "quality_score", "_removed", "removed", "_dedup_id", "_dedup_units", "version", "id", "_id", "host", "_0"]
    docs = documents(spark, [*texts, texts[0] + " end", None, " " * 1_200_000]).toDF("doc_id", "text", "lang", "source", "n_chars", "digest", "unit")
    for name in clashes:
        docs = docs.withColumn(name, F.lit(1))
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(30)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    assert stage(spark, docs, scratch).count() == docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, scratch)
    assert packed.select("doc_id").distinct().count() == docs.count()

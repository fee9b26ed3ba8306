"""From raw documents to packed training sequences, in stages that are written and read again.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one before kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import host_rules, near_duplicates, packing, passage_dedup, quality_classifier
from ridepulse.llm.queries import DECISION, table, vocabulary
from ridepulse.session import job_folder


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``docs``."""
    while name in docs.columns:
        name = "_" + name
    return name


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects; it learns from all labels of the folder.

    All documents stay if the labels teach it nothing: if there are none for these documents, or of one kind only.
    """
    model = quality_classifier.fit_quality_model(docs, table(spark, sf_dir, "labels"))
    if model.constant:
        return docs
    score = unused_name(docs, "quality_score")
    return quality_classifier.score_quality(docs, model, score_col=score).where(F.col(score) >= DECISION).drop(score)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules their host is held to."""
    return host_rules.keep_good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, and one of all rows with the same id and text.

    Rows that share an id but not the text are documents of their own.
    """
    columns, key = docs.columns, "doc_id"
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        key = unused_name(docs, "version")
        docs = docs.dropDuplicates(["doc_id", "text"]).withColumn(
            key, F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text"))))
    groups = near_duplicates.near_duplicate_groups(docs, id_col=key)
    return docs.join(groups.where(~F.col("kept")).select(key), key, "left_anti").select(columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; every document stays, with its new length."""
    removed = unused_name(docs, "removed")
    return passage_dedup.remove_repeated_passages(docs, removed_col=removed).drop(removed).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", keep_high_quality),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result stays in a new folder of its own."""
    folder = job_folder(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The corpus operators over a folder of tables, with production settings.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``<name>.parquet`` tables,
works on all rows of its table, and returns one row per document, page, piece or match.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import (collocations, host_rules, inner_product_search, language_id, near_duplicates, packing, passage_dedup,
                           piece_codec, quality_classifier, token_counts, toxicity, warc)
from ridepulse.session import job_folder

#: From this score on, a document counts as label 1.
DECISION = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file of the tokenizer folder that every executor has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that training never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision per document, from labels outside the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(4, 2)
    model = quality_classifier.fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out))
    return _decided(quality_classifier.score_quality(docs, model), held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision per document, from labels outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(3, 1)
    model = toxicity.fit_toxicity_model(docs, table(spark, data_dir, "labels").where(~held_out))
    return _decided(toxicity.score_toxicity(docs, model), held_out)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document, learned from the languages of the documents not held out."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = language_id.fit_language_model(docs.where(~held_out))
    return (language_id.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict per document under the host-aware quality rules."""
    judged = host_rules.judge_documents(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed", "strict_host")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector over all other vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return inner_product_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has, and what was removed."""
    return passage_dedup.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into new web archives, read those back, and describe each page's record."""
    folder = job_folder(spark, "web_archives", uuid.uuid4().hex)
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1).cast("long")
    return warc.read_archives(spark, folder, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"),
                                  vocabulary("byte_bpe_50k.json"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of SentencePiece ids, the ids, and whether they decode to the text."""
    encoded = piece_codec.encode_pieces(table(spark, data_dir, "documents"),
                                        vocabulary("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under links of 85 % shared three-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), width=3, percent=85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations.collocations(table(spark, data_dir, "documents"))

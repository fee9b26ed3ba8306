"""Quality rules that listen to the host: lenient where a host's documents fail less often than usual.

Each document is measured against fixed rules. The failures are added up by host, and each
host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted to the
hosts themselves, so a host with few documents is not judged by chance. A host whose shrunk
rate is well below that of the whole corpus is trusted: there only the base rules remove a
document. On all others, failing any rule does. A document that passes every rule is always kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.text_blocks import CONTINUATION, SPACES, TextBlock, byte_set, mix, shingles, text_slices
from ridepulse.session import work_root

SYMBOLS = byte_set(b"#*$%&|<>")
WINDOW_WORDS = 8
BLANKS = " \t\n\v\f\r"

LEAST_WORDS = 20
MOST_REPEATED_WORDS = 0.3
MOST_SYMBOLS_PER_WORD = 0.1
MOST_DUPLICATE_LINES = 0.3
WORD_CHARS = (3.0, 10.0)
#: A host is trusted if its failure rate is below this share of the corpus's.
TRUSTED = 0.75
#: Hosts that are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 100_000


def repeated_words(row: np.ndarray, code: np.ndarray, rows: int, width: int = WINDOW_WORDS) -> np.ndarray:
    """Per row, the words that lie in a run of ``width`` words found twice or more in that row."""
    first, run = shingles(row, code, width)
    keyed = mix(run + row[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed)
    same = np.append(False, keyed[order][1:] == keyed[order][:-1])
    again = first[order[same | np.append(same[1:], False)]] if len(order) else first
    cover = np.zeros(len(code) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + width, -1)
    return np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=rows)


def repeated_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measures_of(texts: pa.Array) -> list[pa.Array]:
    """The MEASURES of whole texts, in their order; all 0 for NULL."""
    block = TextBlock(texts)
    words = block.words()
    held = texts.to_pylist()
    found = (np.bincount(words.row, minlength=block.rows), block.per_row(~(SPACES | CONTINUATION)[block.data]),
             block.per_row(SYMBOLS[block.data]),
             [sum(1 for line in (t or "").split("\n") if line.strip(BLANKS)) for t in held],
             [repeated_lines(t) for t in held], repeated_words(words.row, words.code, block.rows))
    return [pa.array(x, pa.int64()) for x in found]


def breaks_base_rules() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words")
                                               > int(100 * MOST_REPEATED_WORDS) * F.col("n_words"))


def breaks_any_rule() -> Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (breaks_base_rules() | (F.col("n_symbols") > MOST_SYMBOLS_PER_WORD * words)
            | (F.col("n_dup_lines") > MOST_DUPLICATE_LINES * F.greatest(F.col("n_lines"), F.lit(1)))
            | ~(F.col("word_chars") / words).between(*WORD_CHARS))


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source") -> DataFrame:
    """One row per document: ``id``, ``host``, the MEASURES, and the columns ``base_failed`` and ``failed``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["id"], part["host"], *measures_of(part["text"])],
                                             names=["id", "host", *MEASURES])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(host_col).cast("string").alias("host"))
            .mapInArrow(measure, f"id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))
            .withColumn("base_failed", breaks_base_rules()).withColumn("failed", breaks_any_rule()))


def host_verdicts(measured: DataFrame, trusted: float = TRUSTED) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate, and whether the host is held to every rule.

    ``measured`` has ``host`` and ``failed``. The prior's mean is the mean of the hosts' rates and its
    weight follows from their variance (method of moments), between 2 and 1000 documents. Hosts are compared with
    the failure rate of all documents together, so the verdict adapts to the corpus.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    found = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
                      (F.sum("n_failed") / F.sum("n_docs")).alias("usual")).first()
    mean, spread = found["mean"] or 0.0, found["spread"] or 0.0
    weight = min(1000.0, max(2.0, mean * (1 - mean) / spread - 1)) if spread > 0 else 1000.0
    shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("failure_rate", shrunk).withColumn("strict", F.col("failure_rate") >= trusted * (found["usual"] or 0.0))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    trusted: float = TRUSTED) -> DataFrame:
    """Measures and verdict of every document: ``base_failed``, ``failed`` (any rule), ``strict_host``, ``kept``.

    ``kept`` documents pass the base rules, and all rules unless their host is trusted.
    Documents without a host form one group. An id that occurs on several rows has as many rows in the result.
    """
    work_root(docs.sparkSession)
    measured = measure_texts(docs, id_col, text_col, host_col).checkpoint()
    verdicts = host_verdicts(measured, trusted).select(F.col("host").alias("_host"), F.col("strict"))
    return (measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("strict_host", F.coalesce("strict", F.lit(False))).drop("strict")
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("strict_host") & F.col("failed")))
            .withColumnRenamed("id", id_col))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        trusted: float = TRUSTED) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns.

    The texts are measured once for the hosts and once more for the decision, which costs less than
    moving them to a join. The strict hosts are broadcast up to MOST_BROADCAST of them.
    """
    measured = measure_texts(docs, id_col, text_col, host_col)
    strict = host_verdicts(measured, trusted).where("strict").select(F.col("host").alias("_strict")).checkpoint()
    if strict.count() <= MOST_BROADCAST:
        strict = F.broadcast(strict)
    fields = [T.StructField(f"_{i}", f.dataType) for i, f in enumerate(docs.schema.fields)]
    text, width = f"_{docs.columns.index(text_col)}", len(fields)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, *measures_of(part[text])],
                                             names=[*part.schema.names, *MEASURES])

    rows = docs.toDF(*[f.name for f in fields]).mapInArrow(
        measure, T.StructType([*fields, *(T.StructField(m, T.LongType()) for m in MEASURES)]))
    host = F.col(f"_{docs.columns.index(host_col)}").cast("string")
    return (rows.where(~breaks_base_rules()).withColumn("failed", breaks_any_rule())
            .join(strict, host.eqNullSafe(F.col("_strict")) & F.col("failed"), "left_anti")
            .select(*[F.col(f"_{i}").alias(name) for i, name in enumerate(docs.columns)]))

"""Removal of passages that occur before: hash units of text, keep each unit's first occurrence.

A unit is a sentence or a line, whichever ends first, in lower case and with single spaces.
Of all units with one digest, the one in the document with the smallest id, and there the
first, is the original. Units that repeat an original are removed where they form runs of
enough words, so short sentences that people write independently stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.text_blocks import text_slices
from ridepulse.session import work_root

UNIT = re.compile(r"[^.!?\n]*[.!?]+|[^.!?\n]*\n|[^.!?\n]+")


def text_units(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each unit; together the units cover the text."""
    for found in UNIT.finditer(text):
        yield found.start(), found.end(), found.group().lower().split()


def repeated_spans(text: str, repeated: dict[int, object], min_words: int) -> list[tuple[int, int, object]]:
    """Runs of repeated units with ``min_words`` words or more: start, end, and the first unit's original.

    ``repeated`` maps the numbers of repeated units to the documents of their originals. Units
    without words neither end a run nor start one.
    """
    spans: list[tuple[int, int, object]] = []
    begin, finish, words, origin = 0, 0, 0, None
    for number, (start, end, found) in enumerate(text_units(text)):
        if number in repeated:
            if not words:
                begin, origin = start, repeated[number]
            finish, words = end, words + len(found)
        elif found:
            if words >= min_words:
                spans.append((begin, finish, origin))
            words = 0
    if words >= min_words:
        spans.append((begin, finish, origin))
    return spans


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10,
                             removed_col: str = "removed") -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut from the text.

    ``removed_col`` lists what was cut: ``start`` and ``end`` in characters of the original text, and
    ``first_id``, the document that keeps the passage. A document that only repeats others keeps its row
    with an empty text. A NULL text stays NULL; rows that share id and text count as one document, rows
    that share only the id as several; rows without an id stay whole.
    """
    if removed_col in docs.columns:
        raise ValueError(f"docs already has a column {removed_col}")
    work_root(docs.sparkSession)
    own = "_dedup"  # begins the names of joined columns, and of none of the given ones
    while any(name.startswith(own) for name in docs.columns):
        own = "_" + own
    id_type = docs.schema[id_col].dataType

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows, numbers, digests = [], [], []
            for row, text in enumerate(part["text"].to_pylist()):
                for number, (_, _, words) in enumerate(text_units(text)):
                    if words:
                        rows.append(row)
                        numbers.append(number)
                        digests.append(blake2b(" ".join(words).encode(), digest_size=16).digest())
            at = pa.array(rows, pa.int32())
            yield pa.record_batch({"id": part["id"].take(at), "version": part["version"].take(at),
                                   "unit": pa.array(numbers, pa.int32()), "digest": pa.array(digests, pa.binary())})

    version = F.xxhash64(text_col)  # tells apart the texts of rows that share an id
    units = (docs.select(F.col(id_col).alias("id"), version.alias("version"), F.col(text_col).alias("text"))
             .where("id is not null and text is not null")
             .mapInArrow(digest, T.StructType([T.StructField("id", id_type), T.StructField("version", T.LongType()),
                                               T.StructField("unit", T.IntegerType()), T.StructField("digest", T.BinaryType())])))
    originals = (units.groupBy("digest").agg(F.min(F.struct("id", "version", "unit")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select(F.col("digest").alias("_digest"), "first").checkpoint())
    repeated = (units.join(originals, F.col("digest") == F.col("_digest")).where(F.struct("id", "version", "unit") != F.col("first"))
                .groupBy(F.col("id").alias(f"{own}_id"), F.col("version").alias(f"{own}_version"))
                .agg(F.collect_list(F.struct("unit", F.col("first.id").alias("first_id"))).alias(f"{own}_units")))
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                         T.StructField("first_id", id_type)])
    schema = T.StructType([*docs.schema.fields, T.StructField(removed_col, T.ArrayType(span))])
    place, width = docs.columns.index(text_col), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            texts, removed = part[text_col].to_pylist(), []
            for i, found in enumerate(part[f"{own}_units"].to_pylist()):
                spans = repeated_spans(texts[i], {u["unit"]: u["first_id"] for u in found}, min_words) if found else []
                removed.append([dict(zip(("start", "end", "first_id"), s)) for s in spans])
                if spans:
                    edges = [0, *(x for a, b, _ in spans for x in (a, b)), len(texts[i])]
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
            columns = part.columns[:width]
            columns[place] = pa.array(texts, pa.string())
            arrow_span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_id", part[id_col].type)])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.list_(arrow_span))], names=schema.names)

    same_row = (F.col(id_col) == F.col(f"{own}_id")) & (version == F.col(f"{own}_version"))
    return docs.join(repeated, same_row, "left").drop(f"{own}_id", f"{own}_version").mapInArrow(cut, schema)

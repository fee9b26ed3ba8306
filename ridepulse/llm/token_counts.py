"""Exact token counts of texts of any length, with memory for one chunk at a time.

A long text is encoded in overlapping chunks. Where two chunks overlap, both give token boundaries; the count
changes from one chunk to the next at a boundary that both have and that no context can move. If the overlap
holds none, as within a very long word or run of spaces, it is widened until there is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.text_blocks import text_slices
from ridepulse.llm.token_ids import TextEncoder

CHUNK = 1 << 15
OVERLAP = 256
#: Places that always part two tokens of a byte-level vocabulary, whatever stands around them.
STABLE = regex.compile(r"(?<=\S)(?=[ \n])|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")


def boundaries(encoder: TextEncoder, data: bytes, start: int, end: int) -> np.ndarray:
    """Where the tokens of ``data[start:end]`` begin and end, as places in ``data``."""
    ids = encoder.encode(data[start:end].decode())
    return start + np.concatenate(([0], np.cumsum(encoder.token_bytes[ids])))


def at_character(data: bytes, place: int) -> int:
    """``place``, or the start of the character around it."""
    while 0 < place < len(data) and data[place] & 0xC0 == 0x80:
        place -= 1
    return place


def common_boundary(data: bytes, left: np.ndarray, right: np.ndarray) -> int | None:
    """The first stable place strictly within the overlap where both chunks have a token boundary."""
    shared = np.intersect1d(left[left > right[0]], right[right < left[-1]])
    if not len(shared):
        return None
    start = int(right[0])
    overlap = data[start:int(left[-1])].decode()
    byte, char = start, 0
    places = set(shared.tolist())
    for match in STABLE.finditer(overlap):
        byte, char = byte + len(overlap[char:match.start()].encode()), match.start()
        if byte in places:
            return byte
    return None


def count_in_chunks(encoder: TextEncoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, equal to that of encoding it at once.

    ``overlap`` must be at least twice as long as any special token.
    """
    data = text.encode()
    counted, done, size = 0, 0, chunk  # tokens before ``done``, a proven boundary
    left = boundaries(encoder, data, 0, at_character(data, chunk))
    while left[-1] < len(data):
        end, width, place = int(left[-1]), overlap, None
        while place is None and end - width > done:
            start = at_character(data, end - width)
            right = boundaries(encoder, data, start, at_character(data, start + width + chunk))
            place, width = common_boundary(data, left, right), 4 * width
        if place is None:  # nothing stable since the last one: encode on from there, twice as far
            size *= 2
            left = boundaries(encoder, data, done, at_character(data, done + size))
            continue
        counted += int(np.searchsorted(left, place) - np.searchsorted(left, done))
        done, left, size = place, right, chunk
    return counted + len(left) - 1 - int(np.searchsorted(left, done))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Columns ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text; 0 for NULL and empty ones.

    Tokens are those of the tokenizers library with its own settings, special tokens within the text included, but
    without any that it would add. Repeated rows stay; other columns are ignored. ``tokenizer_file`` is a byte-level
    ``tokenizer.json`` that every executor has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file, special_tokens=True)
        for part in text_slices(batches, "text"):
            sizes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            tokens = [count_in_chunks(encoder, text, chunk, overlap) if size > chunk else len(encoder.encode(text))
                      for text, size in zip(part["text"].to_pylist(), sizes.to_pylist())]
            yield pa.record_batch({"id": part["id"], "n_bytes": sizes, "n_tokens": pa.array(tokens, pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col))

"""Whole texts inside Arrow batches: slices of bounded size, per-row tallies and coded words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def byte_set(members: bytes) -> np.ndarray:
    """A table over byte values that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACES = byte_set(b" \t\n\v\f\r")
UPPER = byte_set(bytes(range(65, 91)))
LOWER = byte_set(bytes(range(97, 123)))
DIGITS = byte_set(bytes(range(48, 58)))
CONTINUATION = byte_set(bytes(range(128, 192)))
NON_ASCII = byte_set(bytes(range(128, 256)))
#: Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = ~(UPPER | LOWER | DIGITS | NON_ASCII)

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Powers of the base and of its inverse modulo 2**64, for the places within a stretch of text.
_STRETCH = 1 << 15
_POWERS = np.cumprod(np.full(_STRETCH, _BASE))
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_INVERSES = np.append(np.uint64(1), np.cumprod(np.full(_STRETCH, _INVERSE)))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit codes over all their bits."""
    codes = codes ^ (codes >> np.uint64(31))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    codes = codes ^ (codes >> np.uint64(29))
    codes = codes * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(32))


class Words(NamedTuple):
    """The words of a block in text order; equal words have equal 64-bit codes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


class TextBlock:
    """The texts of some rows as one UTF-8 buffer. NULL counts as an empty text."""

    def __init__(self, texts: pa.Array):
        filled = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = filled.buffers()
        self.rows = len(filled)
        bounds = np.zeros(1, np.int64)
        if self.rows:
            bounds = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + self.rows + 1]
        self.data = np.zeros(0, np.uint8)
        if bounds[-1] > bounds[0]:
            self.data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of each row's bytes have a true flag."""
        running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return running[self.bounds[1:]] - running[self.bounds[:-1]]

    def words(self, breaks: np.ndarray = SPACES, fold_case: bool = False, prefix: int | None = None) -> Words:
        """Maximal runs of bytes outside ``breaks``.

        ``fold_case`` gives words that differ only in the case of A to Z the same code;
        with ``prefix``, words that agree in so many leading bytes have the same code.
        """
        size = len(self.data)
        inside = ~breaks[self.data]
        edge = np.zeros(size + 1, bool)
        edge[self.bounds] = True
        joined = np.zeros(size + 1, bool)  # the byte before and this one belong to one word
        joined[1:size] = inside[1:] & inside[:-1] & ~edge[1:size]
        start = np.flatnonzero(inside & ~joined[:-1])
        end = np.flatnonzero(inside & ~joined[1:]) + 1
        row = np.repeat(np.arange(self.rows), np.diff(np.searchsorted(start, self.bounds)))
        if not len(start):
            return Words(row, start, end, np.zeros(0, np.uint64))
        values = np.where(breaks, np.uint64(0), _FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        if prefix is not None:
            values[np.arange(size) - np.repeat(np.append(0, start), np.diff(np.concatenate(([0], start, [size])))) >= prefix] = 0
        # Bytes are weighted by their place in the block, then each word is shifted to its own start.
        shifts = np.cumprod(np.append(np.uint64(1), np.full(size // _STRETCH, _INVERSES[-1])))
        for k in range(len(shifts)):
            stretch = values[k * _STRETCH:(k + 1) * _STRETCH]
            stretch *= _POWERS[:len(stretch)]
            stretch *= np.uint64(pow(int(_BASE), k * _STRETCH, 2**64))
        return Words(row, start, end, mix(np.add.reduceat(values, start) * _INVERSES[start % _STRETCH] * shifts[start // _STRETCH]))


def shingles(row: np.ndarray, code: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and code of every run of ``width`` words within a row."""
    count = max(0, len(code) - width + 1)
    first = np.flatnonzero(row[:count] == row[width - 1:]) if count else np.zeros(0, np.int64)
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        total = total * _BASE + code[first + k]
    return first, mix(total)


def text_slices(batches: Iterator[pa.RecordBatch], text: str,
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)

"""Toxicity from a sparse logistic regression over hashed words, word pairs and skip-pairs.

The model is fitted by FTRL-proximal: every coordinate has a learning rate of its own,
and the L1 term keeps at zero whatever the labels give no steady reason to move, so the
finished weights are few and go to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridepulse.llm.sampling import labelled_texts
from ridepulse.llm.text_blocks import NOT_ALPHANUMERIC, TextBlock, mix, text_slices

FEATURE_BITS = 22
#: Leading bytes that stand for a word's stem, so that inflected forms share a feature.
STEM_BYTES = (4, 5, 6)
#: Bytes of text whose features are listed at once; the lists take many times that memory.
HASHED_BYTES = 1 << 19


def hashed_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of each text's distinct features, sorted by row; only those ``wanted``, if given."""
    block = TextBlock(texts)
    words = block.words(NOT_ALPHANUMERIC, fold_case=True)
    code, row = words.code, words.row
    found = [(row, code)]
    for size in STEM_BYTES:
        found.append((row, mix(block.words(NOT_ALPHANUMERIC, True, size).code + np.uint64(size))))
    for gap in (1, 2):  # neighbours, and pairs that skip a word
        same = row[gap:] == row[:-gap]
        found.append((row[gap:][same], mix(code[:-gap][same] * np.uint64(2 * gap + 1) + code[gap:][same])))
    rows = np.concatenate([r for r, _ in found]).astype(np.int64)
    numbers = (np.concatenate([c for _, c in found]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    if wanted is not None:
        held = wanted[numbers]
        rows, numbers = rows[held], numbers[held]
    keyed = np.unique((rows << FEATURE_BITS) | numbers)
    return keyed >> FEATURE_BITS, keyed & ((1 << FEATURE_BITS) - 1)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, size: int, alpha: float, beta: float, l1: float, l2: float,
         epochs: int) -> np.ndarray:
    """Weights after ``epochs`` passes; an example lists the coordinates that are 1 in it, besides coordinate 0."""
    z, n = np.zeros(size), np.zeros(size)

    def weight(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at] - np.sign(z[at]) * l1
        return np.where(np.abs(z[at]) > l1, -pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(0, examples[i])
            w = weight(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weight(slice(None))


class Examples:
    """Training examples in one array of numbers per batch, which is all the memory that they take."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.numbers, self.sizes, labels = [], [], [np.zeros(0)]
        for batch in batches:
            texts = batch["x"]
            bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] // 4
            held = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            self.numbers.append(held[:len(held) // 4 * 4].view(np.int32)[bounds[0]:bounds[-1]])
            self.sizes.append(np.diff(bounds))
            labels.append(batch["y"].to_numpy())
        self.labels = np.concatenate(labels)

    def renumber(self, place: np.ndarray) -> None:
        """Give every number its ``place``; those without one, where it is 0, are left out."""
        for i, numbers in enumerate(self.numbers):
            placed = place[numbers]
            kept = np.append(0, np.cumsum(placed > 0))
            ends = np.cumsum(self.sizes[i])
            self.numbers[i], self.sizes[i] = placed[placed > 0], kept[ends] - kept[ends - self.sizes[i]]

    def each(self) -> list[np.ndarray]:
        """The numbers of every example, as views."""
        return [numbers[end - size:end] for numbers, sizes in zip(self.numbers, self.sizes)
                for size, end in zip(sizes, np.cumsum(sizes))]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                       text_col: str = "text", max_rows: int = 30_000, least_rows: int = 3, alpha: float = 0.3,
                       beta: float = 1.0, l1: float = 2.0, l2: float = 1.0,
                       epochs: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most about ``max_rows`` labelled documents; returns feature numbers and their weights.

    The first weight belongs to feature -1, the constant. Features of fewer than ``least_rows``
    training texts are left out. Without labels the model is empty and scores 0.5. Passes over
    the sample follow one another, so one task makes them; the bound keeps it small.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", HASHED_BYTES):
            row, number = hashed_features(part["text"])
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            yield pa.record_batch({"x": pa.array([number[a:b].astype(np.int32).tobytes()
                                                  for a, b in zip(cuts, cuts[1:])], pa.binary()), "y": part["label"]})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = Examples(batches)
        if not len(examples.labels):
            return
        size = 1 << FEATURE_BITS
        rows_with = np.zeros(size, np.int32)
        for x in examples.each():
            rows_with[x] += 1
        used = np.flatnonzero(rows_with >= least_rows)
        place = np.zeros(size, np.int32)
        place[used] = np.arange(1, len(used) + 1)
        examples.renumber(place)
        w = ftrl(examples.each(), examples.labels, len(used) + 1, alpha, beta, l1, l2, epochs)
        filled = np.flatnonzero(w)
        yield pa.record_batch({"feature": pa.array(np.append(-1, used)[filled].astype(np.int32)),
                               "weight": pa.array(w[filled])})

    rows = labelled_texts(docs, labels, label, max_rows, id_col, text_col).mapInArrow(hashed, "x binary, y double")
    table = rows.repartition(1).mapInArrow(train, "feature int, weight double").toPandas().sort_values("feature")
    return table.feature.to_numpy(), table.weight.to_numpy()


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` and the chance, 0 to 1, that each whole text is toxic.

    NULL scores as an empty text. ``score_col`` must not be a column of ``docs``.
    """
    if score_col in docs.columns:
        raise ValueError(f"docs already has a column {score_col}")
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights = sent.value
        dense = np.zeros(1 << FEATURE_BITS)
        dense[features[features >= 0]] = weights[features >= 0]
        constant, weighted = weights[features < 0].sum(), dense != 0
        for part in text_slices(batches, text_col, HASHED_BYTES):
            row, number = hashed_features(part[text_col], weighted)
            total = np.bincount(row, dense[number], part.num_rows) + constant
            chance = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance)], names=schema.names)

    return docs.mapInArrow(score, schema)

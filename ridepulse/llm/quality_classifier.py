"""Document quality from a kernel ridge model on text statistics.

Random Fourier features stand in for a Gaussian kernel over a dozen statistics of
each text. Every partition of the training rows sums its part of the normal equations,
the sums are solved once, and isotonic regression turns the fitted values into
probabilities. The equations are kept by fold, so the calibration sees every training
row through a model that was fitted without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.sampling import labelled_texts
from ridepulse.llm.text_blocks import (
    CONTINUATION,
    DIGITS,
    LOWER,
    NON_ASCII,
    SPACES,
    UPPER,
    TextBlock,
    byte_set,
    mix,
    text_slices,
)
from ridepulse.session import work_root

SYMBOLS = byte_set(b"#*$%&<>{}[]=+~^_@\\/")
EXCLAMATIONS = byte_set(b"!?")
STOPS = byte_set(b".,;:")
PIPES = byte_set(b"|")
NEWLINES = byte_set(b"\n")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty or NULL text has all zeros."""
    block = TextBlock(texts)
    tally = lambda table: block.per_row(table[block.data]).astype(float)
    words = block.words(fold_case=True)
    n = np.bincount(words.row, minlength=block.rows).astype(float)
    letters, size = tally(UPPER | LOWER), np.maximum(np.diff(block.bounds), 1)
    keyed = mix(words.code + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keyed, return_index=True)
    distinct = np.bincount(words.row[first], minlength=block.rows)
    again = np.flatnonzero((words.code[1:] == words.code[:-1]) & (words.row[1:] == words.row[:-1])) + 1
    repeats = np.bincount(words.row[again], minlength=block.rows)
    spread = np.bincount(words.row, (words.end - words.start) ** 2.0, block.rows)
    length = np.bincount(words.row, words.end - words.start, block.rows)
    some = np.maximum(n, 1)
    return np.column_stack([
        np.log1p(np.diff(block.bounds) - tally(CONTINUATION)), np.log1p(tally(NEWLINES)),
        tally(UPPER) / np.maximum(letters, 1), tally(DIGITS) / size, tally(NON_ASCII) / size, tally(SPACES) / size,
        np.sqrt(tally(SYMBOLS) / some), np.sqrt(tally(EXCLAMATIONS) / some), np.sqrt(tally(PIPES) / some),
        np.sqrt(tally(STOPS) / some), np.log1p(length / some),
        np.log1p(np.sqrt(np.maximum(spread / some - (length / some) ** 2, 0))), distinct / some, repeats / some])


@dataclass
class QualityModel:
    """Everything that scoring needs; a few hundred kB whatever the size of the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    fitted: np.ndarray
    probability: np.ndarray

    @property
    def constant(self) -> bool:
        """Whether all texts get the same score, as nothing was learned that tells them apart."""
        return len(self.probability) == 1

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.frequency + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack([np.ones(len(x)), waves])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of label 1 for each text, from 0 to 1."""
        return np.interp(self.features(text_statistics(texts)) @ self.weights, self.fitted, self.probability)


def isotonic(x: np.ndarray, total: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing share of positives over groups sorted by ``x``: mean x and share of each pooled block."""
    blocks: list[list[float]] = []
    for at, n, p in zip(x, total, positive):
        blocks.append([at * n, n, p])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 1], table[:, 2] / table[:, 1]


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                      text_col: str = "text", max_rows: int = 30_000, waves: int = 256, width: float = 0.25,
                      ridge: float = 1e-3, folds: int = 3, tasks: int = 12) -> QualityModel:
    """Fit on at most about ``max_rows`` of the labelled documents.

    ``width`` is the inverse kernel width in standard deviations. Labels of one kind only,
    or none, give a model whose scores are constant (0.5 without labels). NULL labels and
    labels without a document are left out.
    """
    work_root(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = text_statistics(part["text"])
            yield pa.record_batch({"x": pa.array(list(rows), pa.list_(pa.float64())), "y": part["label"]})

    rows = (labelled_texts(docs, labels, label, max_rows, id_col, text_col)
            .mapInArrow(describe, "x array<double>, y double").repartition(tasks).checkpoint())
    width_of_x = text_statistics(pa.array([""])).shape[1]
    at = [F.col("x")[i] for i in range(width_of_x)]
    moments = rows.select(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(at)],
                          *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(at)]).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(width_of_x)])
    scale = np.array([moments[f"s{i}"] or 0.0 for i in range(width_of_x)])
    rng = np.random.default_rng(7)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), rng.normal(0, width, (width_of_x, waves)),
                         rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.zeros(1), np.full(1, 0.5))

    def fold_of(x: np.ndarray) -> np.ndarray:
        return (np.abs(x).sum(1) * 1e6).astype(np.int64) % folds  # copies share a fold

    def design(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.array(batch["x"].to_pylist()).reshape(batch.num_rows, width_of_x)
        return model.features(x), batch["y"].to_numpy(zero_copy_only=False), fold_of(x)

    def sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = waves + 1
        sums = np.zeros((folds, size, size + 1))
        for batch in batches:
            z, y, fold = design(batch)
            for k in range(folds):
                sums[k] += z[fold == k].T @ np.column_stack([z, y])[fold == k]
        yield pa.record_batch({"sums": pa.array([sums.tobytes()], pa.binary())})

    parts = [np.frombuffer(r.sums) for r in rows.mapInArrow(sum_equations, "sums binary").toLocalIterator()]
    sums = np.sum(parts, axis=0).reshape(folds, waves + 1, waves + 2) if parts else None
    if sums is None or not sums[:, 0, 0].sum():
        return model

    def solve(equations: np.ndarray) -> np.ndarray:
        penalty = ridge * max(equations[0, 0], 1) / waves * np.eye(waves + 1)
        penalty[0, 0] = 1e-9
        return np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])

    whole = sums.sum(0)
    model.weights = solve(whole)
    apart = [solve(whole - part) if whole[0, 0] > part[0, 0] else model.weights for part in sums]

    def fitted_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z, y, fold = design(batch)
            yield pa.record_batch({"v": pa.array((z * np.array(apart)[fold]).sum(1)), "y": pa.array(y)})

    steps = (rows.mapInArrow(fitted_values, "v double, y double")
             .groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "v")), 3).alias("v"))
             .agg(F.count("*").alias("n"), F.sum("y").alias("p")).orderBy("v").collect())  # 3001 steps at most
    model.fitted, model.probability = isotonic(*np.array([(r.v, r.n, r.p) for r in steps]).T)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` and the score of each whole text (NULL scores as an empty text).

    ``score_col`` must not be a column of ``docs``; other columns may have any names.
    """
    if score_col in docs.columns:
        raise ValueError(f"docs already has a column {score_col}")
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part[text_col]))], names=schema.names)

    return docs.mapInArrow(score, schema)

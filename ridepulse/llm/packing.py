"""Packing documents into sequences of fixed length with as little room left as possible.

Lengths are whole numbers up to the sequence length, so a table of how many pieces have
each length describes the problem whatever the size of the corpus. ``plan_sequences``
solves it on that table; the pieces then find their places by their rank among the
pieces of equal length, which needs no more than two shuffles of narrow rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.text_blocks import text_slices
from ridepulse.llm.token_ids import TextEncoder
from ridepulse.session import work_root


class Run(NamedTuple):
    """``count`` sequences alike: what lies in each, as (length, copies) in order, and the room left."""

    count: int
    parts: tuple[tuple[int, int], ...]
    free: int


def fullest_pattern(sizes: np.ndarray, left: np.ndarray, room: int) -> dict[int, int]:
    """Copies of each group, within those left, whose sizes fill ``room`` best."""
    reached = np.full(room + 1, -1)  # the group that last reached a sum
    reached[0] = len(sizes)
    before = np.zeros(room + 1, np.int64)
    for group, size in enumerate(sizes):
        for _ in range(min(int(left[group]), room // int(size))):
            new = np.flatnonzero((reached[:-size] >= 0) & (reached[size:] < 0)) + size
            if not len(new):
                break
            reached[new], before[new] = group, new - size
    at, pattern = int(np.flatnonzero(reached >= 0)[-1]), defaultdict(int)
    while at:
        pattern[int(reached[at])] += 1
        at = int(before[at])
    return pattern


def plan_sequences(counts: np.ndarray, groups: int = 512, small: int = 3) -> list[Run]:
    """Runs of sequences that hold ``counts[n]`` pieces of each length n, up to ``len(counts) - 1``.

    Linear grouping: pieces longer than a ``small``-th of a sequence are sorted and cut into groups of
    equal cardinality, every piece counts as long as the longest of its group, and sequences are composed
    of those few sizes. Then actual lengths take their places, and the shorter pieces go, longest first,
    where they fit best.
    """
    capacity = len(counts) - 1
    supply: list[list[list[int]]] = []  # per group: [length, pieces left], longest first
    share = max(1, -(-int(counts[capacity // small + 1:].sum()) // groups))
    open_places = 0
    for length in range(capacity, capacity // small, -1):
        left = int(counts[length])
        while left:
            if not open_places:
                supply.append([])
                open_places = share
            taken = min(left, open_places)
            supply[-1].append([length, taken])
            left, open_places = left - taken, open_places - taken
    sizes = np.array([group[0][0] for group in supply], np.int64)
    remaining = np.array([sum(n for _, n in group) for group in supply], np.int64)

    def take(group: int, pieces: int) -> list[tuple[int, int]]:
        taken = []
        while pieces:
            length, left = supply[group][0]
            n = min(left, pieces)
            taken.append((length, n))
            pieces -= n
            supply[group][0][1] -= n
            if n == left:
                supply[group].pop(0)
        return taken

    rooms: dict[int, list[Run]] = defaultdict(list)
    while remaining.any():
        largest = int(np.flatnonzero(remaining)[0])
        remaining[largest] -= 1
        pattern = fullest_pattern(sizes, remaining, capacity - int(sizes[largest]))
        remaining[largest] += 1
        pattern[largest] += 1
        times = min(int(remaining[g]) // n for g, n in pattern.items())
        slots = [take(g, times) for g, n in pattern.items() for _ in range(n)]
        for g, n in pattern.items():
            remaining[g] -= times * n
        while times:  # cut into runs within which no slot changes its length
            n = min(slot[0][1] for slot in slots)
            lengths = [slot[0][0] for slot in slots]
            rooms[capacity - sum(lengths)].append(Run(n, tuple((x, 1) for x in lengths), capacity - sum(lengths)))
            slots = [[(slot[0][0], slot[0][1] - n), *slot[1:]] if slot[0][1] > n else slot[1:] for slot in slots]
            times -= n
    for length in range(capacity // small, 0, -1):
        left = int(counts[length])
        fitting = iter(sorted(free for free in rooms if free >= length and rooms[free]))
        while left:
            free = next(fitting, capacity)
            runs = rooms.pop(free, []) or [Run(-(-left // (capacity // length)), (), capacity)]
            while runs and left:
                run = runs.pop()
                each = run.free // length
                full = min(run.count, left // each)
                rest = left - full * each if full < run.count else 0
                for n, copies in ((full, each), (1 if rest else 0, rest), (run.count - full - bool(rest), 0)):
                    if n:
                        parts = (*run.parts, (length, copies)) if copies else run.parts
                        rooms[run.free - copies * length].append(Run(n, parts, run.free - copies * length))
                left -= full * each + rest
            rooms[free] += runs
    return [run for runs in rooms.values() for run in runs if run.parts]


def piece_places(runs: list[Run]) -> np.ndarray:
    """Rows of length, rank of the first piece, first sequence, copies in a sequence, and offset, sorted."""
    rows, first_sequence = [], 0
    used: dict[int, int] = defaultdict(int)
    for run in runs:
        offset = 0
        for length, copies in run.parts:
            rows.append((length, used[length], first_sequence, copies, offset))
            used[length] += run.count * copies
            offset += length * copies
        first_sequence += run.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is the ids of its text (none for NULL) and ``end_id``. One longer than a sequence is cut so
    that only its first piece is shorter than ``capacity``. Columns: the id, ``piece``, ``start``, ``length``,
    ``ids_crc32`` over little-endian 32-bit ids, ``sequence_id``, ``offset``, and with ``keep_ids`` the ``ids``.
    """
    work_root(docs.sparkSession)
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = TextEncoder(tokenizer_file), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for part in text_slices(batches, "text"):
            rows, pieces, starts, lengths, sums, ranks, ids = [], [], [], [], [], [], []
            for row, text in enumerate(part["text"].to_pylist()):
                encoded = np.append(encoder.encode(text), end)
                total = len(encoded)
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(encoded[a:b]))
                    ranks.append(seen[b - a])
                    seen[b - a] += 1
                    if keep_ids:
                        ids.append(encoded[a:b].astype(np.int32))
            columns = {"id": part["id"].take(pa.array(rows, pa.int32())), "piece": pa.array(pieces, pa.int32())}
            columns |= {n: pa.array(v, pa.int64()) for n, v in
                        (("start", starts), ("length", lengths), ("ids_crc32", sums), ("place", ranks))}
            columns["task"] = pa.array([task] * len(rows), pa.int32())
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    held = ", ids array<int>" if keep_ids else ""
    pieces = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, place long, task int{held}")
              .checkpoint())
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row.length] = row.n
    places = docs.sparkSession.sparkContext.broadcast(piece_places(plan_sequences(counts)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select(F.col("length").alias("_length"), F.col("task").alias("_task"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first_rank, sequence, copies, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            index = rank - first_rank
            keep = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in keep), pa.array(sequence + index // copies),
                                              pa.array(offset + index % copies * length)],
                                             names=[*keep, "sequence_id", "offset"])

    ranked = (pieces.join(before, (F.col("length") == F.col("_length")) & (F.col("task") == F.col("_task")))
              .withColumn("rank", F.col("before") + F.col("place"))
              .drop("_length", "_task", "task", "place", "before"))
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long{held}, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema).withColumnRenamed("id", id_col)

"""Phrases whose words belong together, per language, by exact counts over the whole corpus.

The frequent phrases are found level by level: tasks count 64-bit codes of word runs, and longer runs are only
counted where all word pairs in them are frequent. The runs that are left are then counted by their whole codes, and
one text that has a run, the same for all tasks, gives its words. So a phrase is handed on about once, however many
tasks meet it.
Kept sorted by first words and by last words, these counts are joined as merging streams, which gives each
phrase the counts of its beginnings, its endings and its extensions by a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.text_blocks import SPACES, UPPER, TextBlock, byte_set, mix, shingles, text_slices
from ridepulse.session import work_root

SPLITS = byte_set(b".,;:!?\n\v\f\r")
#: Size of the filter of frequent codes, in bits. More codes than fit make it let more through, never less.
FILTER_BITS = 1 << 27
#: Where the high digits of a shortened code begin, which have a bit of their own in the filter.
HIGH_DIGITS = 16
#: Runs of words that a task counts at once.
COUNTED_AT_ONCE = 1 << 22
#: Different runs that a task adds up before it hands their counts on.
HELD_RUNS = 1 << 20
#: Bytes of text whose phrases are counted at once.
COUNTED_BYTES = 4 << 20
#: Bytes of text per range of codes; the counts of one range are added up at once.
RANGE_BYTES = 4 << 20


class Pieces:
    """The words of a slice, with the piece that each lies in; words of different languages have different codes."""

    def __init__(self, batch: pa.RecordBatch):
        block = TextBlock(batch["text"])
        words = block.words(SPACES | SPLITS, fold_case=True)
        splits = np.searchsorted(words.start, np.flatnonzero(SPLITS[block.data]))
        self.lang = batch["lang_code"].to_numpy().view(np.uint64)[words.row]
        self.piece = words.row + np.cumsum(np.bincount(splits, minlength=len(words.row) + 1)[:len(words.row)])
        self.code = mix(words.code + self.lang)
        self.row, self.start, self.end, self.data = words.row, words.start, words.end, block.data

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and code of every run of ``width`` words within a piece."""
        return shingles(self.piece, self.code, width)

    def phrases(self, first: np.ndarray, width: int) -> pa.Array:
        """The text of the runs that start at the words ``first``, in lower case, joined by single spaces."""
        lower = self.data + np.uint8(32) * UPPER[self.data]
        columns = []
        for k in range(width):
            start, size = self.start[first + k], self.end[first + k] - self.start[first + k]
            ends = np.cumsum(size)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)
            offsets = np.append(0, ends).astype(np.int64)
            columns.append(pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(lower[places])))
        return pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())).cast(pa.string())


class Codes(NamedTuple):
    """How codes of word runs are shortened: to a range of ``range_bits`` and 32 bits within it.

    Runs that share a shortened code are taken for one while the frequent ones are searched. That lets a few
    rare ones through and drops none.
    """

    range_bits: int
    filter_bits: int

    def short(self, codes: np.ndarray) -> np.ndarray:
        return codes >> np.uint64(32 - self.range_bits)

    def passing(self, filled: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Whether each code may be frequent by the filter, which has a bit for each code's low and high digits."""
        found = np.ones(len(codes), bool)
        for digits in (self.short(codes), self.short(codes) >> np.uint64(HIGH_DIGITS)):
            bit = digits & np.uint64(self.filter_bits - 1)
            found &= (filled[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def packed_counts(codes: np.ndarray) -> pa.RecordBatch:
    """Counts of shortened codes, one row per range."""
    codes, n = np.unique(codes, return_counts=True)
    ranges, starts = np.unique(codes >> np.uint64(32), return_index=True)
    offsets = pa.py_buffer((4 * np.append(starts, len(codes))).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(ranges), [None, offsets, pa.py_buffer(values.astype(np.uint32))])
              for values in (codes & np.uint64(0xFFFFFFFF), n)]
    return pa.record_batch([pa.array(ranges.astype(np.int64)), *packed], names=["range", "codes", "n"])


def frequent_runs(texts: DataFrame, widths: tuple[int, ...], least: int, coding: Codes, pairs: Broadcast | None = None) -> DataFrame:
    """Shortened codes, as ``code``, that occur ``least`` times; with ``pairs``, only of runs whose word pairs all pass it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches, "text"):
            pieces = Pieces(part)
            if pairs is not None:
                first, code = pieces.runs(2)
                frequent = np.zeros(len(pieces.code) + 1, np.int64)
                frequent[first + 1] = coding.passing(pairs.value, code)
                before = np.cumsum(frequent)  # frequent pairs that end at a word or earlier
            for width in widths:
                first, code = pieces.runs(width)
                if pairs is not None:
                    code = code[before[first + width - 1] - before[first] == width - 1]
                held.append(coding.short(code))
                size += len(code)
            if size > COUNTED_AT_ONCE:
                yield packed_counts(np.concatenate(held))
                held, size = [], 0
        if size:
            yield packed_counts(np.concatenate(held))

    def add_up(table: pa.Table) -> pa.Table:
        codes, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("codes", "n"))
        order = np.argsort(codes)
        codes = codes[order]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        kept = codes[starts][np.add.reduceat(n[order], starts, dtype=np.int64) >= least]
        return pa.table({"code": kept.astype(np.int64) + (table["range"][0].as_py() << 32)})

    return texts.mapInArrow(count, "range long, codes binary, n binary").groupBy("range").applyInArrow(add_up, "code long")


def code_filter(codes: DataFrame, bits: int) -> np.ndarray:
    """Two bits per code, by its low and its high digits; of fixed size, however many codes there are."""
    digits = codes.select(F.explode(F.array("code", F.shiftright("code", HIGH_DIGITS))).alias("code"))
    bit = F.col("code").bitwiseAND(bits - 1)
    words = (digits.groupBy(F.shiftright(bit, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow())
    packed = np.zeros(bits // 64, np.int64)
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    return packed.view(np.uint8)


def frequent_by_width(pieces: Pieces, frequent: np.ndarray, longest: int, coding: Codes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every width with the first words and codes of the runs that may be frequent, as all their parts may be."""
    may = np.ones(len(pieces.code) + 1, bool)  # whether the run of one word less that starts here may be frequent
    for width in range(1, longest + 1):
        first, code = pieces.runs(width)
        parts = may[first] & may[first + 1] if width > 1 else may[first]
        first, code = first[parts], code[parts]
        kept = coding.passing(frequent, code)
        first, code = first[kept], code[kept]
        may[:] = False
        may[first] = True
        yield width, first, code


def added_up(code: np.ndarray, source: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different codes in order, each with its lowest source and the sum of its counts."""
    order = np.lexsort((source, code))
    code = code[order]
    starts = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
    return code[starts], source[order][starts], np.add.reduceat(n[order], starts) if len(starts) else n


def run_counts(texts: DataFrame, frequent: Broadcast, longest: int, least: int, coding: Codes) -> DataFrame:
    """Columns ``code``, ``n`` and ``mark`` of the runs that occur ``least`` times; ``mark`` tells the text that names the run.

    ``texts`` has a hash of each text as ``source``; the lowest one that has the run names it.
    """
    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = added_up(*(np.concatenate(c) for c in zip(*held)))
        ranges, starts = np.unique(coding.short(columns[0]) >> np.uint64(32), return_index=True)
        bounds = np.append(starts, len(columns[0]))
        return pa.record_batch([pa.array(ranges.astype(np.int64)), *(
            pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer((c.itemsize * bounds).astype(np.int32)), pa.py_buffer(c)])
            for c in columns)], names=["range", "codes", "sources", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in text_slices(batches, "text", COUNTED_BYTES):
            # With the texts in the order of their hashes, the first of equal codes has the lowest one.
            part = part.take(pc.sort_indices(part["source"]))
            pieces, source = Pieces(part), part["source"].to_numpy().astype(np.uint32)
            for _, first, code in frequent_by_width(pieces, frequent.value, longest, coding):
                code, index, n = np.unique(code, return_index=True, return_counts=True)
                held.append((code, source[pieces.row[first[index]]], n.astype(np.int64)))
            if sum(len(code) for code, _, _ in held) > HELD_RUNS:
                held = [added_up(*(np.concatenate(c) for c in zip(*held)))]
                if len(held[0][0]) > HELD_RUNS // 2:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def add_up(table: pa.Table) -> pa.Table:
        code, source, n = added_up(*(np.frombuffer(b"".join(table[c].to_pylist()), kind)
                                     for c, kind in (("codes", np.uint64), ("sources", np.uint32), ("n", np.int64))))
        kept = n >= least
        return pa.table({"code": code[kept].view(np.int64), "n": n[kept],
                         "mark": coding.short(marks(code[kept], source[kept])).view(np.int64)})

    return (texts.mapInArrow(count, "range long, codes binary, sources binary, n binary")
            .groupBy("range").applyInArrow(add_up, "code long, n long, mark long"))


def marks(code: np.ndarray, source: np.ndarray) -> np.ndarray:
    """One code for a run and a text together."""
    return mix(code + mix(source.astype(np.uint64) + np.uint64(1)))


def named_runs(texts: DataFrame, frequent: Broadcast, naming: Broadcast, longest: int, coding: Codes) -> DataFrame:
    """Columns ``code``, ``lang``, ``phrase``, ``words`` and ``n``: the runs whose marks pass ``naming``, from the texts that name them.

    Rows without a phrase count words of their language in ``n``.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", COUNTED_BYTES):
            pieces, source = Pieces(part), part["source"].to_numpy().astype(np.uint32)
            words = pa.table({"lang": part["lang"], "n": np.bincount(pieces.row, minlength=part.num_rows).astype(np.int64)})
            totals = words.group_by("lang").aggregate([("n", "sum")]).combine_chunks()
            rows = totals.num_rows
            yield from pa.table({"code": np.zeros(rows, np.int64), "lang": totals["lang"], "phrase": pa.array([""] * rows),
                                 "words": np.zeros(rows, np.int32), "n": totals["n_sum"]}).to_batches()
            for width, first, code in frequent_by_width(pieces, frequent.value, longest, coding):
                here = coding.passing(naming.value, marks(code, source[pieces.row[first]]))
                code, index = np.unique(code[here], return_index=True)
                first = first[here][index]
                yield pa.record_batch({"code": code.view(np.int64), "lang": part["lang"].take(pa.array(pieces.row[first])),
                                       "phrase": pieces.phrases(first, width), "words": np.full(len(first), width, np.int32),
                                       "n": np.zeros(len(first), np.int64)})

    return texts.mapInArrow(name, "code long, lang string, phrase string, words int, n long")


def phrase_counts(texts: DataFrame, frequent: Broadcast, longest: int, coding: Codes, least: int = 1) -> DataFrame:
    """Columns ``lang``, ``phrase``, ``words`` and ``n``: the runs that occur ``least`` times, of those that may be frequent.

    The row without a phrase counts all words of its language.
    """
    texts = texts.withColumn("source", F.xxhash64("text").bitwiseAND(0xFFFFFFFF))
    counts = run_counts(texts, frequent, longest, least, coding).checkpoint()
    naming = texts.sparkSession.sparkContext.broadcast(code_filter(counts.select(F.col("mark").alias("code")), coding.filter_bits))
    named = (named_runs(texts, frequent, naming, longest, coding).groupBy("code", "lang", "phrase", "words")
             .agg(F.sum("n").alias("total")))
    return (named.join(counts.select("code", "n"), "code", "left").where("words = 0 or n is not null")
            .select("lang", "phrase", "words", F.when(F.col("words") == 0, F.col("total")).otherwise(F.col("n")).alias("n")))


def scored_phrases(counts: DataFrame, covered_percent: int) -> DataFrame:
    """Score every phrase of two or more words by its weakest cut; phrases that live inside a longer one go.

    ``counts`` has ``lang``, ``phrase``, ``words`` and ``n`` and holds every part of its phrases.
    """
    held = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(held, start, size), " ")
    k = F.col("k")
    cuts = (counts.where("words > 1").withColumnRenamed("n", "a")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("head", part(F.lit(1), k)).withColumn("tail", part(k + 1, F.col("words") - k)))
    stream = lambda key, count: counts.where("words > 0").select("lang", F.col("phrase").alias(key), F.col("n").alias(count)).hint("merge")
    both = cuts.join(stream("head", "l"), ["lang", "head"]).join(stream("tail", "r"), ["lang", "tail"])
    score = F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)")
    weakest = both.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    one_shorter = cuts.where("k = 1").select("lang", F.col("tail").alias("phrase"), "a").unionByName(
        cuts.where("k = words - 1").select("lang", F.col("head").alias("phrase"), "a"))
    # A longer phrase covers this one only if one that is a single word longer does so too.
    extensions = one_shorter.groupBy("lang", "phrase").agg(F.max("a").alias("extension"))
    covered = F.lit(100).cast("decimal(20)") * F.col("extension") >= F.lit(covered_percent).cast("decimal(20)") * F.col("a")
    return (weakest.join(extensions.hint("merge"), ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered_percent: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang", filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of every language whose words occur together far more often than apart.

    Texts are lower-cased from A to Z and cut at ``. , ; : ! ?`` and line ends; spaces and tabs part words. A phrase
    has 2 to ``longest`` words and occurs at least ``least`` times. Cut in two, its score is 2,000,000 times its count
    ``a`` over the sum of the counts ``l`` and ``r`` of its parts, rounded down: a million if they only occur together.
    The cut with the lowest score holds, the first of equal ones. Phrases whose occurrences lie to ``covered_percent`` or more in one longer phrase are left out.
    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.

    NULL texts count as empty, a NULL language as ``und``; repeated rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_code"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    coding = Codes(min(32, (size // RANGE_BYTES).bit_length()), filter_bits)
    short = frequent_runs(texts, (1, 2), least, coding).checkpoint()
    pairs = spark.sparkContext.broadcast(code_filter(short, filter_bits))
    long = frequent_runs(texts, tuple(range(3, longest + 1)), least, coding, pairs)
    frequent = spark.sparkContext.broadcast(code_filter(short.unionByName(long), filter_bits))
    counts = phrase_counts(texts, frequent, longest, coding, least).checkpoint()
    totals = counts.where("words = 0").select("lang", "n")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored_phrases(counts, covered_percent).withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

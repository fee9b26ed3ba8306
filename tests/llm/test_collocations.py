"""Collocations against plain counting in Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.llm.collocations import Codes, code_filter, collocations, named_runs, phrase_counts, run_counts


def brute_force(rows, least=30, longest=4, percent=80, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for m in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for q, b in candidates.items():
            for m in range(2, len(q)):
                covered |= {q[i:i + m] for i in range(len(q) - m + 1) if 100 * b >= percent * f[q[i:i + m]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    words = ["New", "york", "city", "é", "L'eau", "a", "b", "x y", "日本", "of", "the", "THE"]
    joins = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\v", " ; ", "?!"]
    rows = [("".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"]))
            for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" \n ", "de"), ("new york city of the " * 2000, "en"), ("w" * 40_000, "en")]


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_phrases_equal_brute_force(spark, filter_bits):
    rows = made_up_rows(filter_bits)
    docs = spark.createDataFrame([(*r, 7, "c") for r in rows], "text string, lang string, n long, code string").repartition(4)
    found = collocations(docs, least=5, top=40, filter_bits=filter_bits).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least=5, top=40)
    assert {r.lang for r in found} == {"en", "fr", "und"}


def test_phrases_of_the_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == brute_force(rows)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_task_hands_on_each_phrase_once(spark):
    texts = spark.range(0, 6, 1, 1).select(F.repeat(F.lit("New york city. "), 200_000).alias("text"), F.lit("en").alias("lang"), F.lit(5).cast("long").alias("lang_code"))
    everything = spark.sparkContext.broadcast(np.full(1 << 10, 255, np.uint8))
    found = phrase_counts(texts, everything, 3, Codes(4, 1 << 13)).where("words > 0").collect()
    phrases = ["new", "york", "city", "new york", "york city", "new york city"]
    assert sorted(map(tuple, found)) == sorted(("en", p, len(p.split()), 1_200_000) for p in phrases)


def test_tasks_together_hand_on_each_phrase_once(spark):
    texts = spark.range(0, 80, 1, 8).select(
        F.concat(F.lit("New york city. "), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"),
        F.lit(5).cast("long").alias("lang_code"), F.col("id").alias("source"))
    everything, coding = spark.sparkContext.broadcast(np.full(1 << 17, 255, np.uint8)), Codes(4, 1 << 20)
    counts = run_counts(texts, everything, 3, 30, coding)
    assert [r.n for r in counts.collect()] == [80] * 6
    naming = spark.sparkContext.broadcast(code_filter(counts.select(F.col("mark").alias("code")), coding.filter_bits))
    found = named_runs(texts, everything, naming, 3, coding).where("words > 0").collect()
    assert sorted(r.phrase for r in found) == ["city", "new", "new york", "new york city", "york", "york city"]
    whole = phrase_counts(texts.drop("source"), everything, 3, coding, 30).collect()
    assert {(r.phrase, r.n) for r in whole} == {("", 320), *((r.phrase, 80) for r in found)} and len(whole) == 7

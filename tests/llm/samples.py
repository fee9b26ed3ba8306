"""Small document tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, unit int"


def sentence(rng: random.Random, words: int = 12) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def documents(spark, texts: list[str | None]):
    """One row per text; the extra columns have names that an operator might use itself."""
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"host{i % 3}", len(t or ""), "x", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """NULL, empty and blank texts, one word, punctuation, other scripts, copies, and a very long text."""
    rng = random.Random(1)
    return [None, "", " \n\t ", "word", "!?", "naïve — 日本語 😀", "same text here", "same text here",
            "a" * 50_000, " ".join(sentence(rng) for _ in range(3_000)), "tab\tand\rreturn\v\f end"]

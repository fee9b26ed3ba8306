"""Token counts in overlapping chunks against the tokenizers library on the whole text."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from ridepulse.llm.token_counts import count_in_chunks, count_tokens
from ridepulse.llm.token_ids import TextEncoder
from tests.llm.samples import documents, odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up fragments that make chunk borders hard: contractions, special tokens, long runs, other scripts.
PARTS = ["don't we'll 'r", "<|endoftext|>", "<|endof", "|>", " " * 70, "\n\n \t", "x" * 90, "日本語の文章。", "½1 x² 12345", "'" * 5, "a1b2", ". ", "é", "😀", " of the "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_chunks_give_the_count_of_the_whole_text(library):
    rng, encoder = random.Random(5), TextEncoder(FILE, special_tokens=True)
    for _ in range(1500):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 60)))
        assert count_in_chunks(encoder, text, chunk=rng.randint(40, 200), overlap=32) == len(library.encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("text", ["word " * 30_000, "a" * 300_000, "x" + " " * 2_000_000 + "y", "日本" * 50_000, "<|endoftext|>" * 9_000])
def test_very_long_texts(library, text):
    assert count_in_chunks(TextEncoder(FILE, special_tokens=True), text) == len(library.encode(text, add_special_tokens=False).ids)


def test_every_row_is_counted(spark, library):
    docs = documents(spark, odd_texts() + ["see <|endoftext|> here"])
    docs = docs.unionByName(docs.where("doc_id = 4"))
    found = sorted(map(tuple, count_tokens(docs, FILE).collect()))
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert found == sorted(want)
    assert count_tokens(docs.limit(0), FILE).collect() == []

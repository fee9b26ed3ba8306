"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How this family of vocabularies splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes in order for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with the vocabulary of a ``tokenizer.json`` file whose ids follow the order of its merges.

    The ids are those that the tokenizers library gives without adding special tokens. By default the strings of
    special tokens count as ordinary text; with ``special_tokens`` they stand for those tokens. This implementation
    takes a fifth of that library's time, but its split pattern fails on about a million white-space characters
    in a row, so such texts go to the library.
    """

    def __init__(self, tokenizer_file: str, special_tokens: bool = False):
        held = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        letters, special = byte_letters(), {t["content"]: t["id"] for t in held["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
        self.file = tokenizer_file
        self.special = special if special_tokens else {}
        self.encoding = tiktoken.Encoding(Path(tokenizer_file).stem, pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=self.special)
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((text.encode(), i) for text, i in special.items())]:
            self.token_bytes[i] = len(token)

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for NULL."""
        try:
            ids = self.encoding.encode_to_numpy(text or "", allowed_special=set(self.special), disallowed_special=())
        except ValueError:
            ids = np.array(self.library.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False)

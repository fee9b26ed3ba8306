"""SentencePiece BPE encoding by piece occurrences, and decoding.

The distinct words of a batch are joined into one text with a suffix array. A binary search
finds the range of suffixes that start with each piece, which gives every occurrence of every
piece: the edges of a graph over text positions. Sorted by where they end, the edges are
relaxed once. In a byte-pair encoding the last piece of each prefix is unique: it is the one
edge whose piece would not have merged with the piece before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridepulse.llm.text_blocks import text_slices

SPACE = "▁"
MARKS = re.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
LETTERS = "0-9A-Za-zÀ-ɏ"
#: No piece goes on with a space mark, or with one of MARKS after one of LETTERS, so text is encoded in these units.
WORD = re.compile(f"{SPACE}*[^{SPACE}](?:[^{SPACE}{MARKS}]+|(?<![{LETTERS}])[{MARKS}])*|{SPACE}+")
INSIDE = re.compile(f"[^{SPACE}]{SPACE}|[{LETTERS}][{MARKS}]")
MOST_KNOWN = 400_000
#: Characters that are indexed at once.
BATCH_CHARS = 1_000_000
#: Up to this place, all words are encoded at once, one character after the other; the rest of longer words follows alone.
ALL_AT_ONCE = 256


class PieceCodec:
    """Encodes and decodes like the library, for BPE models with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.bytes_to_id = {int(texts[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        ids = {texts[i]: i for i in plain}
        if any(map(INSIDE.search, ids)) or len(self.bytes_to_id) != 256:
            raise ValueError("the model's pieces cross words or it has no byte fallback")
        self.output = [b""] * size
        for i in plain:
            self.output[i] = texts[i].replace(SPACE, " ").encode()
        for byte, i in self.bytes_to_id.items():
            self.output[i] = bytes([byte])
        self.spaces = {len(t): i for t, i in ids.items() if not t.strip(SPACE)}
        # Rank 0 merges first. Runs of spaces have the lowest score and are encoded apart.
        words = sorted((t for t in ids if t.strip(SPACE) or len(t) == 1), key=lambda t: -model.get_score(ids[t]))
        self.piece_ids = np.array([ids[t] for t in words], np.int64)
        self.lengths = np.array([len(t) for t in words], np.int64)
        self.longest = int(self.lengths.max())
        self.patterns = np.zeros((len(words), self.longest), np.int64)
        for k, t in enumerate(words):
            self.patterns[k, :len(t)] = [ord(c) for c in t]
        rank = {t: k for k, t in enumerate(words)}
        # The two pieces that merge into each piece, and every pair of pieces that is a piece.
        self.left, self.right = np.arange(len(words)), np.arange(len(words))
        pairs = []
        for k, t in enumerate(words):
            halves = [(rank[t[:i]], rank[t[i:]]) for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank]
            pairs += [(a, b, k) for a, b in halves]
            if halves:
                self.left[k], self.right[k] = self._last_merge(t, rank)
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        self.pair_keys, self.pair_ranks = table[:, 0] << 32 | table[:, 1], table[:, 2]
        self.known: dict[str, bytes] = {}
        self.runs: dict[int, list[int]] = {}

    @staticmethod
    def _last_merge(text: str, rank: dict[str, int]) -> tuple[int, int]:
        """The two pieces that remain before the merge that completes ``text``."""
        parts = list(text)
        while len(parts) > 2:
            found = min((rank.get(a + b, len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if found[0] == len(rank):
                raise ValueError(f"piece {text!r} cannot be reached by merges")
            parts[found[1]:found[1] + 2] = [parts[found[1]] + parts[found[1] + 1]]
        return rank[parts[0]], rank[parts[1]]

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the encoding of each two pieces' joined text is these two pieces.

        Both pieces are taken apart in the reverse order of their merges. At each step, the parts that
        face each other must not form a piece that would have merged earlier.
        """
        apart = np.ones(len(first), bool)
        at, first, second = np.arange(len(first)), first.copy(), second.copy()
        limit = np.full(len(first), len(self.lengths))
        while len(at):
            key = first << 32 | second
            place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            merged = (self.pair_keys[place] == key) & (self.pair_ranks[place] < limit)
            apart[at[merged]] = False
            # Undo the later merge. A tie, the same piece twice, merges on the left first, so the right is undone.
            inner_first, inner_second = self.right[first], self.left[second]
            whole_first, whole_second = inner_first == first, inner_second == second
            undo_first = ~whole_first & (whole_second | (first > second))
            limit = np.where(undo_first, first, second + 1)
            going = ~merged & ~(whole_first & whole_second)
            first, second = np.where(undo_first, inner_first, first), np.where(undo_first, second, inner_second)
            at, first, second, limit = at[going], first[going], second[going], limit[going]
        return apart

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))

    def _pair_stays(self, first: int, second: int) -> bool:
        """``stay_apart`` for one pair."""
        limit = len(self.lengths)
        while self._merges.get(first << 32 | second, limit) >= limit:
            inner_first, inner_second = int(self.right[first]), int(self.left[second])
            if inner_first == first and inner_second == second:
                return True
            if inner_first != first and (inner_second == second or first > second):
                first, limit = inner_first, first
            else:
                second, limit = inner_second, second + 1
        return False

    def _relax(self, last: np.ndarray, start: np.ndarray, piece: np.ndarray) -> None:
        """Fill ``last`` from edges sorted by their end, one by one: the far ends of the few long words."""
        held, lengths, known = last.tolist(), self.lengths.tolist(), {}
        for at, new in zip(start.tolist(), piece.tolist()):
            previous = held[at]
            if previous >= 0:
                pair = previous << 32 | new
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self._pair_stays(previous, new)
                if not fits:
                    continue
            held[at + lengths[new]] = new
        last[:] = held

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence, by binary search in the suffix array of ``text``."""
        # Order the suffixes by their first three characters, then by 6, 12, 24.
        shifted = np.append(text + 2, [0, 0])
        keys, width = (shifted[:-2] << 42) | (shifted[1:-1] << 21) | shifted[2:], 3
        while width < self.longest:
            _, order = np.unique(keys, return_inverse=True)
            later = np.zeros_like(order)
            later[:-width] = order[width:] + 1
            keys, width = order * (len(text) + 1) + later, 2 * width
        suffixes = np.argsort(keys)
        padded = np.append(text, np.full(self.longest, -1))
        offsets, inside = np.arange(self.longest), np.arange(self.longest) < self.lengths[:, None]

        def search(after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), len(text))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(text) - 1)
                difference = np.where(inside, padded[suffixes[middle][:, None] + offsets] - self.patterns, 0)
                first = difference[np.arange(len(low)), (difference != 0).argmax(1)]
                right, open_ = (first <= 0 if after else first < 0), low < high
                low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
            return low

        begin, end = search(False), search(True)
        count = end - begin
        piece = np.repeat(np.arange(len(count)), count)
        return suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + begin[piece]], piece

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that have at most one space mark, all at once, as little-endian 32-bit numbers."""
        text = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.array([len(w) for w in words])
        begins = np.cumsum(lengths + 1) - lengths - 1
        text[begins + lengths] = -2  # between words, and in no piece
        start, piece = self.occurrences(text)
        place = np.arange(len(text)) - np.repeat(begins, lengths + 1)
        end = place[start] + self.lengths[piece]
        narrow = np.uint16 if lengths.max(initial=0) < 65_536 else np.int64  # sorts much faster
        order = np.argsort(end.astype(narrow), kind="stable")
        start, piece, end = start[order], piece[order], end[order]
        cuts = np.searchsorted(end, np.arange(1, int(lengths.max(initial=0)) + 2))
        # The last piece of the text up to each position. A word starts afresh, and so does what follows a
        # character that no piece holds.
        last = np.full(len(text) + 1, -1)
        for a, b in zip(cuts[:ALL_AT_ONCE + 1], cuts[1:ALL_AT_ONCE + 1]):
            previous, new = last[start[a:b]], piece[a:b]
            fits = previous < 0
            fits[~fits] = self.stay_apart(previous[~fits], new[~fits])
            last[start[a:b][fits] + self.lengths[new[fits]]] = new[fits]
        if len(cuts) > ALL_AT_ONCE + 1:
            self._relax(last, start[cuts[ALL_AT_ONCE]:], piece[cuts[ALL_AT_ONCE]:])
        # Walk back from the end of every word at once; ``used`` marks where the pieces of its encoding end.
        used, at, first = np.zeros(len(text) + 1, bool), begins + lengths, begins
        while len(at):
            going = at > first
            at, first = at[going], first[going]
            used[at] = True
            at = at - np.where(last[at] < 0, 1, self.lengths[last[at]])
        stops = np.flatnonzero(used)
        found = last[stops]
        bounds = np.searchsorted(stops, np.append(begins, len(text)) + 1)
        ids = self.piece_ids[found].astype("<u4").tobytes()
        encoded = [ids[4 * a:4 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        for word in np.unique(np.searchsorted(begins + 1, stops[found < 0], "right") - 1).tolist():
            parts = []  # characters without a piece become the ids of their bytes
            for stop, piece in zip(stops[bounds[word]:bounds[word + 1]] - begins[word], found[bounds[word]:bounds[word + 1]]):
                parts += ([self.piece_ids[piece]] if piece >= 0 else
                          [self.bytes_to_id[b] for b in words[word][stop - 1].encode()])
            encoded[word] = array("I", parts).tobytes()
        return encoded

    def encode_spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces: pairs merge from the left while a run of their length is a piece."""
        if count not in self.runs:
            parts: list[int] = []
            for _ in range(count):  # no two neighbours in ``parts`` merge, so only the last can
                part = 1
                while parts and parts[-1] + part in self.spaces:
                    part += parts.pop()
                parts.append(part)
            self.runs[count] = [self.spaces[n] for n in parts]
        return self.runs[count]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for an empty or NULL text."""
        parts = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        needed = set().union(*parts)
        new = needed - self.known.keys()
        if len(self.known) + len(new) > MOST_KNOWN:
            self.known.clear()
            new = needed
        spaced = {w: w.lstrip(SPACE) for w in new if w.startswith(2 * SPACE) or w == SPACE}
        words = [*(new - spaced.keys()), *({SPACE + rest for rest in spaced.values() if rest} - self.known.keys() - new)]
        begin, size = 0, 0
        for end, word in enumerate(words, 1):
            size += len(word) + 1
            if size > BATCH_CHARS or end == len(words):
                self.known.update(zip(words[begin:end], self.encode_words(words[begin:end])))
                begin, size = end, 0
        for word, rest in spaced.items():
            found = np.frombuffer(self.known[SPACE + rest], "<u4").tolist() if rest else [self.spaces[1]]
            # The space next to the word joins the others if it did not merge with the word.
            alone = found[0] == self.spaces[1]
            spaces = self.encode_spaces(len(word) - len(rest) - (not alone))
            self.known[word] = array("I", spaces + found[alone:]).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")[1 if len(ids) else 0:]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` of the whole text, and whether they decode to the same text.

    NULL has no ids and counts as an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for part in text_slices(batches, "text", 8 << 20):
            texts = part["text"].to_pylist()
            ids = codec.encode(texts)
            same = [codec.decode(found) == (text or "") for found, text in zip(ids, texts)]
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)
            yield pa.record_batch({"id": part["id"], "ids": pa.ListArray.from_arrays(ends.astype(np.int32), flat),
                                   "restored": pa.array(same)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {kind}, ids array<int>, restored boolean").withColumnRenamed("id", id_col))

"""Language identification: whole words first, shorter and shorter character n-grams for the rest.

A known word adds its log frequency in every language. An unseen word is judged by its
longest n-grams that the model knows: first those of four characters, then three, two and
one. Word ends count as characters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.sampling import bounded_sample
from ridepulse.llm.text_blocks import LOWER, NOT_ALPHANUMERIC, DIGITS, UPPER, TextBlock, text_slices

LONGEST_GRAM = 4
UNDETERMINED = "und"
NOT_LETTER = NOT_ALPHANUMERIC | DIGITS
WORD = re.compile(r"[^\x00-@\[-`{-\x7f]+")


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between its end marks; a word shorter than that has none."""
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, one column per language.

    ``words`` holds the sorted codes of the known words, ``grams`` the row of each known n-gram.
    """

    languages: list[str]
    words: np.ndarray
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def unseen_word(self, word: str) -> np.ndarray:
        """Scores of a lower-case word that is not known, by its longest n-grams that are."""
        for size in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[g] for g in grams(word, size) if g in self.grams]
            if found:
                return self.gram_scores[found].mean(0)
        return np.zeros(len(self.languages))

    def score_words(self, words: list[str], codes: np.ndarray) -> np.ndarray:
        """One row of scores per word; ``codes`` are the words' codes."""
        scores = np.zeros((len(codes), len(self.languages)))
        at = np.minimum(np.searchsorted(self.words, codes), max(len(self.words) - 1, 0))
        known = self.words[at] == codes if len(self.words) else np.zeros(len(codes), bool)
        scores[known] = self.word_scores[at[known]]
        for i in np.flatnonzero(~known):
            scores[i] = self.unseen_word(words[i])
        return scores


def fit_language_model(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                       max_rows: int = 20_000, max_bytes: int = 32 << 20) -> LanguageModel:
    """Learn from the whole texts and non-NULL languages of a sample of documents.

    The sample holds at most about ``max_rows`` documents and ``max_bytes`` of text, which bounds the model: it keeps
    every word of the sample, as a 64-bit code, and every n-gram that a language has more than once. Counts are summed
    by task before they are shuffled.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    sample = bounded_sample(known, "id", max_rows, text_col="text", max_bytes=max_bytes).select("text", "lang")

    def counted(lang: str, codes: pa.Array, pieces: pa.Array, counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"lang": pa.array([lang] * len(counts), pa.string()), "word": codes, "gram": pieces,
                                "n": pa.array(list(counts.values()), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            words: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(pc.utf8_lower(part["text"]).to_pylist(), part["lang"].to_pylist()):
                words[lang].update(WORD.findall(text))
            for lang, found in words.items():
                pieces: Counter = Counter()
                for word, n in found.items():
                    for size in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, size):
                            pieces[gram] += n
                codes = TextBlock(pa.array(list(found), pa.string())).words(NOT_LETTER).code
                yield counted(lang, pa.array(codes.view(np.int64)), pa.nulls(len(found), pa.string()), found)
                yield counted(lang, pa.nulls(len(pieces), pa.int64()), pa.array(list(pieces), pa.string()), pieces)

    table = (sample.mapInArrow(count, "lang string, word long, gram string, n long")
             .groupBy("lang", "word", "gram").agg(F.sum("n").alias("n")).where("gram is null or n > 1").toArrow())
    languages = sorted(pc.unique(table["lang"]).to_pylist())

    def log_frequencies(key: str) -> tuple[np.ndarray, np.ndarray]:
        rows = table.filter(pc.is_valid(table[key]))
        units = rows[key].to_numpy()
        units, place = np.unique(units.view(np.uint64) if key == "word" else units, return_inverse=True)
        counts = np.zeros((len(units), len(languages)), np.float32)
        counts[place, pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()] = rows["n"].to_numpy()
        total = counts.sum(0, dtype=float) + 1
        return units, np.log((counts + np.float32(0.1)) / total.astype(np.float32))

    words, word_scores = log_frequencies("word")
    pieces, gram_scores = log_frequencies("gram")
    return LanguageModel(languages, words, word_scores, {g: i for i, g in enumerate(pieces)}, gram_scores)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                      score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the likeliest language of the whole text and its probability.

    A text that is NULL or has no letters is ``und`` with score 0, and so is every text if nothing was
    learned. Ties go to the language that sorts first. The new names must not be columns of ``docs``.
    """
    if {lang_col, score_col} & set(docs.columns):
        raise ValueError(f"docs already has a column {lang_col} or {score_col}")
    schema = T.StructType([*docs.schema.fields, T.StructField(lang_col, T.StringType()),
                           T.StructField(score_col, T.DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for part in text_slices(batches, text_col, 8 << 20):
            block = TextBlock(pc.utf8_lower(part[text_col]))
            letters = block.per_row((LOWER | UPPER)[block.data]) > 0
            for i in np.flatnonzero(~letters & (np.diff(block.bounds) > 0)):
                letters[i] = any(map(str.isalpha, part[text_col][int(i)].as_py()))
            width = len(model.languages)
            if not width:
                letters[:] = False
            words = block.words(NOT_LETTER)
            codes, first, which = np.unique(words.code, return_index=True, return_inverse=True)
            data = block.data.tobytes()
            scores = model.score_words([data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())], codes)
            total = np.column_stack([np.bincount(words.row, scores[which, k], part.num_rows) for k in range(width)]
                                    or [np.zeros(part.num_rows)])
            best = total.argmax(1)
            chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            names = np.array(model.languages or [UNDETERMINED], object)[best]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.where(letters, names, UNDETERMINED), pa.string()),
                 pa.array(np.where(letters, chance, 0.0))], names=schema.names)

    return docs.mapInArrow(identify, schema)

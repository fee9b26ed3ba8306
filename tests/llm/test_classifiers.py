"""Quality, toxicity and language models on made-up texts: accuracy on unseen rows, and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm import language_id, quality_classifier, toxicity
from tests.llm.samples import documents, odd_texts, sentence


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: junk is in capitals with exclamation marks; insults are the word "blorg"."""
    rng, texts, labels = random.Random(2), [], []
    for i in range(600):
        words = sentence(rng, rng.randint(15, 60))
        junk, rude = i % 4 == 0, i % 3 == 0
        text = words.upper().replace(" ", "!! ") if junk else words
        texts.append(f"{text} You blorg, {sentence(rng)}" if rude else text)
        labels.append((i, int(not junk), int(rude)))
    labels += [(10_000, 1, 1), (5, None, None)]
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_unseen_documents_are_classified(labelled, label):
    docs, labels = labelled
    seen = labels.where("doc_id < 400 or doc_id > 9999")
    if label == "quality":
        scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, seen))
    else:
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, seen))
    assert scored.columns == [*docs.columns, "score"]
    rows = scored.join(labels.where(f"{label} is not null"), "doc_id").where("doc_id between 400 and 600").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == r[label] for r in rows]) > 0.97


def test_odd_texts_get_scores_without_labels_and_with_them(spark, labelled):
    odd, (docs, labels) = documents(spark, odd_texts()), labelled
    for some in (labels, labels.limit(0), labels.where("quality = 1 and toxic = 1")):
        quality = quality_classifier.score_quality(odd, quality_classifier.fit_quality_model(docs, some)).collect()
        toxic = toxicity.score_toxicity(odd, toxicity.fit_toxicity_model(docs, some)).collect()
        assert len(quality) == len(toxic) == odd.count()
        assert all(0 <= r.score <= 1 for r in [*quality, *toxic])
    with pytest.raises(ValueError):
        quality_classifier.score_quality(docs.withColumnRenamed("unit", "score"), quality_classifier.QualityModel(*[None] * 7))


def test_training_examples_are_held_once():
    rows = [np.arange(i % 7, 4000 + i % 5, dtype=np.int32) for i in range(2000)] + [np.zeros(0, np.int32)]
    batch = pa.record_batch({"x": pa.array([x.tobytes() for x in rows], pa.binary()), "y": np.arange(len(rows)) % 2.0})
    place = np.where(np.arange(5000) % 3, np.arange(5000), 0).astype(np.int32)
    tracemalloc.start()
    examples = toxicity.Examples(iter([batch.slice(0, 700), batch.slice(700)]))
    examples.renumber(place)
    found, held = examples.each(), tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert all(np.array_equal(x, place[row][place[row] > 0]) for x, row in zip(found, rows, strict=True))
    assert examples.labels.tolist() == batch["y"].to_pylist()
    assert held < 1.1 * sum(row.nbytes for row in rows)


def test_isotonic_scores_never_fall():
    x, share = quality_classifier.isotonic(np.arange(6), np.ones(6), np.array([0, 1, 0, 1, 0, 1]))
    assert (np.diff(share) >= 0).all() and (np.diff(x) > 0).all() and share[-1] == 1


def test_language_by_words_and_by_unseen_words(spark):
    rng = random.Random(3)
    alphabets = {"aa": "abcde", "zz": "vwxyz"}
    word = lambda lang: "".join(rng.choices(alphabets[lang], k=6))
    rows = [(i, " ".join(word(lang) for _ in range(30)), lang) for i, lang in enumerate(["aa", "zz"] * 50)]
    docs = spark.createDataFrame([*rows, (998, "abcde", None), (999, None, "aa")], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 60 or doc_id > 990"))
    found = language_id.identify_language(docs.where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 990)
    odd = {r.text: (r.lang_pred, r.score) for r in language_id.identify_language(documents(spark, odd_texts()), model).collect()}
    assert odd[None] == odd[""] == odd["!?"] == ("und", 0.0) and odd["word"][0] in alphabets
    nothing = language_id.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}

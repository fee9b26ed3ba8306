"""The classifiers over whole tables: which rows are held out, what they return, and how often they are right there."""

from __future__ import annotations

import os
import zlib

import pytest

from ridepulse.llm import queries


@pytest.mark.parametrize("query, label, folds, fold, recall", [
    (queries.document_quality, "quality", 4, 2, 0.95), (queries.document_toxicity, "toxic", 3, 1, 0.4)], ids=["quality", "toxicity"])
def test_scores_of_held_out_documents(spark, medium_dir, query, label, folds, fold, recall):
    found = query(spark, medium_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == queries.table(spark, medium_dir, "documents").count()
    for r in rows.values():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    labels = {r.doc_id: r[label] for r in queries.table(spark, medium_dir, "labels").collect() if r[label] is not None}
    predicted = {value: [r.predicted for i, r in rows.items() if r.held_out and labels.get(i) == value] for value in (0, 1)}
    assert sum(predicted[1]) >= recall * len(predicted[1]) > 0
    assert sum(predicted[0]) <= 0.05 * len(predicted[0])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_languages_of_held_out_documents(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    found = queries.document_language(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    known = {r.doc_id: r for r in queries.table(spark, folder, "documents").collect()}
    rows = found.collect()
    assert len(rows) == len(known)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == known[r.doc_id].lang for r in rows
             if r.held_out and known[r.doc_id].lang and any(map(str.isalpha, known[r.doc_id].text or ""))]
    assert sum(right) >= 0.97 * len(right) > 0

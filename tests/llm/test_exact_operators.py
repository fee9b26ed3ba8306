"""Archives, vector search, packing and piece ids: round trips and comparisons with the plain way."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridepulse.llm import inner_product_search, packing, warc
from ridepulse.llm.piece_codec import PieceCodec, encode_pieces
from ridepulse.llm.token_ids import TextEncoder
from tests.llm.samples import documents, odd_texts

TRICKY = ["don't we'll ''tis __x_ 's", "  a   b \n\n c\t", "½1 x² ², “.", "<|endoftext|> <s>", " " * 37 + "x", "日本語。a", ",'d -'re \x00"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>é</p>" * 40
    pages = [(1, "http://a.example/ä b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
             (6, "u\r\nx", "<html>" * 30_000), *[(i, "u", f"<p>{i}</p>" * i) for i in range(7, 120)]]
    folder = os.path.join(scratch, "archives")
    assert warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder) == len(pages)
    rows = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, folder).collect()}
    for page, _, html in pages:
        body = (html or "").encode()
        assert (rows[page].payload_digest, rows[page].payload_bytes) == (sha256(body).hexdigest(), len(body))
        assert rows[page].payload == (b"" if page == 2 else body)
    assert [p for p in rows if rows[p].record_type == "revisit"] == [2] and rows[2].refers_to.endswith(":1")


def test_damaged_archives_are_refused():
    record = warc.warc_record(1, "u", "2025-01-01T00:00:00Z", b"x" * 200, sha256(b"x" * 200).hexdigest(), None)
    assert warc.parse_record(record)["payload"] == b"x" * 200
    for bad in (record[:-5], record.replace(b"xxx", b"xyx", 1), b"junk", record.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = warc.zstandard.ZstdCompressor().compress(record)
    assert [r for _, r in warc.archive_frames(frame * 3)] == [record] * 3
    with pytest.raises(ValueError):
        list(warc.archive_frames(frame[:-3]))


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_product_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(inner_product_search, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(1)
    vectors = np.where(rng.random((200, 6)) < 0.5, 0, rng.normal(size=(200, 6))).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (905, [1.0, None]), (910, [float("nan")] * 6), (915, [])]
    found = inner_product_search.top_inner_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, k=10).collect()
    whole = np.vstack([np.floor(64 * vectors), np.zeros(6)]).astype(int)
    ids = np.append(np.arange(200), 915)
    want = []
    for q, v in zip(ids, whole):
        if q % 5 == 0:
            best = sorted((-int(s), int(i)) for i, s in zip(ids, whole @ v) if i != q)[:10]
            want += [(int(q), rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_search_ranks_an_id_with_several_rows_once(spark, monkeypatch):
    monkeypatch.setattr(inner_product_search, "QUERY_ROWS", 2)
    vectors = np.random.default_rng(2).integers(-9, 9, (60, 4)).astype(float)
    ids = np.array([*range(40), *[0] * 8, *range(12)])  # copies of some ids with other vectors
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)] * 2  # and every row twice
    found = inner_product_search.top_inner_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, k=10, scale=1).collect()
    want = []
    for q in range(0, 40, 5):
        scores = (vectors[ids == q] @ vectors.T).max(0)
        best = sorted((-int(scores[ids == i].max()), i) for i in range(40) if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_search_scores_huge_components(spark):
    """Sums beyond 64 bits end at the range of a long; those that cancel out stay exact."""
    limit = 2**63 - 1
    vectors = {0: [1e18, 1.0], 1: [1e18, 0.0], 2: [-1e18, 3.0], 3: [0.0, 7.0], 4: [3.0, -1e300], 5: [2.0**40, 2.0**40], 10: [2.0**40, 5 - 2.0**40]}
    found = inner_product_search.top_inner_products(
        spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, k=9, scale=1).collect()
    whole = {i: [max(-limit - 1, min(limit, int(x))) for x in v] for i, v in vectors.items()}
    want = []
    for q in (0, 5, 10):
        scores = {i: max(-limit, min(limit, sum(a * b for a, b in zip(whole[q], v)))) for i, v in whole.items() if i != q}
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i)), 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert (5, 10, 5 * 2**40) in {(q, i, score) for q, _, i, score in want}


def test_packing_places_every_token_once(spark):
    docs = documents(spark, odd_texts() + ["three short words"] * 30)
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=64, keep_ids=True).collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == [*library.encode(text, add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in pieces[1:]) and [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces)])[:-1])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(ends.values()) / 64 + 1


def test_tokenizer_and_piece_ids_equal_the_libraries():
    texts = [t or "" for t in odd_texts()] + TRICKY
    library, own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), TextEncoder(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    assert all(own.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)
    pieces, codec = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model")), PieceCodec(vocabulary("piece_bpe_32k.model"))
    encoded = codec.encode(texts)
    assert [e.tolist() for e in encoded] == pieces.encode(texts)
    assert [codec.decode(e) for e in encoded] == texts


def test_very_long_words_and_runs_of_spaces():
    rng = random.Random(2)
    pieces, codec = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model")), PieceCodec(vocabulary("piece_bpe_32k.model"))
    texts = ["a" * 300_000, "".join(rng.choices("etaoinshr", k=300_000)), "x" + " " * 300_000 + "y", " " * 1001, "abc日本" * 3000]
    assert [e.tolist() for e in codec.encode(texts)] == pieces.encode(texts)
    library, own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), TextEncoder(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    spaces = "x" + " " * 2_000_000 + "y <|endoftext|>"
    assert own.encode(spaces).tolist() == library.encode(spaces, add_special_tokens=False).ids


def test_pieces_of_odd_rows(spark):
    docs = documents(spark, odd_texts())
    rows = {r.doc_id: r for r in encode_pieces(docs, vocabulary("piece_bpe_32k.model")).collect()}
    assert len(rows) == docs.count() and all(r.restored for r in rows.values()) and rows[0].ids == []

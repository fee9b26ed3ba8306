"""Near-duplicates, repeated passages, host rules and components against plain Python versions."""

from __future__ import annotations

import random

from ridepulse.llm import host_rules, near_duplicates, passage_dedup
from ridepulse.llm.components import connected_components
from tests.llm.samples import documents, odd_texts, sentence


def brute_groups(texts: list[str | None], width: int, percent: int) -> dict[int, int]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # so that large groups are compared in several blocks
    rng, texts = random.Random(4), odd_texts()
    for edits in (0, 1, 2, 4, 8):
        base = sentence(rng, 60).split()
        for _ in range(25):
            words = list(base)
            for at in rng.sample(range(60), edits):
                words[at] = sentence(rng, 1)
            texts.append(" ".join(words))
    for width, percent in ((3, 85), (5, 80)):
        rows = near_duplicates.near_duplicate_groups(documents(spark, texts), width, percent).collect()
        want = brute_groups(texts, width, percent)
        assert {r.doc_id: r.component_id for r in rows} == want
        assert all(r.kept == (r.doc_id == want[r.doc_id]) for r in rows)
    assert near_duplicates.near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_large_groups_are_copied_no_more_often_than_they_have_members(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    compared = spark.sparkContext.accumulator(0)
    forest = near_duplicates.forest_of_links
    monkeypatch.setattr(near_duplicates, "forest_of_links", lambda cell, *rest: compared.add(len(cell)) or forest(cell, *rest))
    words = sentence(random.Random(9), 200).split()
    texts = [" ".join([*words, f"copy{i}"]) for i in range(320)]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}
    assert len(texts) <= compared.value < 1.2 * len(texts)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_repeated_passage_stays_once_and_spans_point_into_the_original(spark):
    rng = random.Random(5)
    passage = " ".join(sentence(rng) for _ in range(5))
    own = [sentence(rng, 20) for _ in range(3)]
    texts = [own[0] + " " + passage + "\n" + own[1], own[2] + "\n" + passage.upper() + "\nShort one.", "Short one.", None, ""]
    rows = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == "Short one." and rows[3].text is None
    assert rows[1].text.startswith(own[2]) and passage.upper() not in rows[1].text
    (span,) = rows[1].removed
    assert span.first_id == 0 and texts[1][:span.start] + texts[1][span.end:] == rows[1].text


def test_rows_that_share_an_id_lose_only_their_own_repeated_passages(spark):
    rng = random.Random(8)
    first, *own = [sentence(rng, 20) for _ in range(5)]
    texts = [first, f"{own[0]} {first}", f"{own[1]} {own[2]} {own[3]}", f"{own[3]} {first}"]
    docs = spark.createDataFrame(list(zip([1, 2, 2, 3], texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.text.strip()) for r in passage_dedup.remove_repeated_passages(docs).collect())
    assert found == sorted([(1, first), (2, own[0]), (2, texts[2]), (3, "")])


def test_odd_texts_survive_passage_removal(spark):
    docs = documents(spark, odd_texts())
    rows = passage_dedup.remove_repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))


def test_measures_equal_plain_counts_and_equal_documents_depend_on_their_host(spark):
    rng = random.Random(6)
    line = sentence(rng, 9)
    texts = [t for t in odd_texts() if len(t or "") < 1000] + [f"{line}\n{line}\nx # y\n", " ".join([line] * 3), "a b " * 20]
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in host_rules.judge_documents(documents(spark, texts)).collect():
        assert tuple(r[m] for m in measures) == plain_measures(texts[r.doc_id])
    good, symbols = sentence(rng, 40), sentence(rng, 40).replace(" ", " ### ")
    rows = [(i, f"{symbols} {i}" if i < 60 or i == 100 else f"{good} {i}", "bad" if i < 80 else "fine") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_rules.judge_documents(docs).where("kept").collect()}
    assert kept == set(range(60, 200))  # 100 has the text of those that go, on the host where few documents fail
    assert {r.doc_id for r in host_rules.keep_good_documents(docs).collect()} == kept

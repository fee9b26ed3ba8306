"""Rank-end selections against brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridepulse.operators import group_extremes, mark_rank_ends, top_per_group


def dense_ends(values, top, bottom):
    """Brute force: NULL is lowest; rank distinct values in both directions."""
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    desc = distinct + ([None] if None in values else [])
    asc = ([None] if None in values else []) + sorted(distinct)
    return set(desc[:top]), set(asc[:bottom])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(1, 4), st.integers(1, 4))
def test_mark_rank_ends_matches_dense_rank(spark, values, top, bottom):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: (r["is_top"], r["is_bottom"]) for r in mark_rank_ends(df, F.col("v"), top, bottom).collect()}
    hi, lo = dense_ends(values, top, bottom)
    assert len(got) == len(values)
    for i, v in enumerate(values):
        assert got[i] == (v in hi, v in lo)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 4))), min_size=1, max_size=30))
def test_group_extremes_and_top_per_group(spark, pairs):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(pairs)], "id int, g string, v int")
    flags = {r["id"]: (r["is_high"], r["is_low"])
             for r in group_extremes(df, ["g"], F.col("v")).collect()}
    top2 = {r["id"] for r in top_per_group(df, ["g"], F.col("v"), 2).collect()}
    for i, (g, v) in enumerate(pairs):
        members = [w for h, w in pairs if h == g]
        hi, lo = dense_ends(members, 1, 1)
        assert flags[i] == (v in hi, v in lo)
        assert (i in top2) == (v in dense_ends(members, 2, 1)[0])

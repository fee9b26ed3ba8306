"""Exact top-k search by integer inner product, one term at a time.

A term is a position of the vector. The candidates of a block keep a posting list per term;
a query walks the terms in which it is not zero and adds weight times posting to its row of a
dense score table. Each block pair keeps its k best per query, and those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates; a task holds one pair of blocks at a time.
QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 16_384
#: Queries and candidates whose scores are in the processor's cache together.
QUERY_ROWS, SCORE_COLUMNS = 32, 2_048
#: Scores reach from minus this to this.
LARGEST = 2**63 - 1


def quantised(vector: str, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component as long; NULL for a vector with a component that is no finite number."""
    wide = F.transform(F.col(vector), lambda x: x.cast("double"))
    odd = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def wide_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores whose sums may pass 64 bits; those beyond the range of a long become its nearest end.

    64-bit sums are exact modulo 2**64, so only scores that may lie outside the range are summed again without a limit.
    """
    scores = queries @ candidates.T
    left, right = queries.astype(float), candidates.T.astype(float)
    reach = np.abs(left @ right) + np.abs(left) @ np.abs(right) * 2.0**-40  # the second part covers rounding
    for i, j in zip(*np.nonzero(reach >= 2.0**63)):
        exact = sum(a * b for a, b in zip(queries[i].tolist(), candidates[j].tolist()))
        scores[i, j] = max(-LARGEST, min(LARGEST, exact))
    return scores


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates (columns) for all queries (rows), summed term by term.

    Postings that cover most candidates are added as whole rows, sparse ones are scattered.
    """
    most = np.abs(queries.astype(float)).sum(1).max(initial=0) * np.abs(candidates.astype(float)).max(initial=0)
    if most >= 2.0**62:
        return wide_scores(queries, candidates)
    kind = np.int32 if most < 2**31 else np.int64
    queries, postings = queries.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
    scores = np.zeros((len(queries), len(candidates)), kind)
    product = np.empty_like(scores)
    for term in np.flatnonzero(queries.any(0)):
        weight, posting = queries[:, term, None], postings[term]
        filled = np.flatnonzero(posting)
        if 4 * len(filled) > len(posting):
            np.multiply(weight, posting, out=product)
            scores += product
        else:
            scores[:, filled] += weight * posting[filled]
    return scores


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query but itself, ties to the smaller id: query id, id, score.

    Of rows that share an id, on either side, the highest score counts; a query id with several rows may get more than k.
    """
    order = np.argsort(ids, kind="stable")
    candidates = candidates[order]
    ids, begin = np.unique(ids[order], return_index=True)
    found = []
    for a in range(0, len(queries), QUERY_ROWS):
        rows = [accumulate(queries[a:a + QUERY_ROWS], candidates[b:b + SCORE_COLUMNS])
                for b in range(0, len(candidates), SCORE_COLUMNS)]
        scores = np.concatenate(rows, axis=1)
        if len(ids) < len(candidates):
            scores = np.maximum.reduceat(scores, begin, axis=1)
        for query_id, score in zip(query_ids[a:a + QUERY_ROWS], scores):
            allowed = ids != query_id
            if k < len(ids) - 1:
                # One more than k, as the query itself may be among them.
                bound = np.partition(score, len(score) - k - 1)[len(score) - k - 1]
                allowed &= score >= bound
            at = np.flatnonzero(allowed)
            at = at[np.argsort(-score[at].astype(np.int64), kind="stable")][:k]
            found.append((np.full(len(at), query_id), ids[at], score[at].astype(np.int64)))
    query, partner, score = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((-score, partner, query))
    query, partner, score = query[order], partner[order], score[order]
    highest = np.ones(len(query), bool)
    highest[1:] = (query[1:] != query[:-1]) | (partner[1:] != partner[:-1])
    return query[highest], partner[highest], score[highest]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """Each query's ``k`` highest scores over all other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors that are NULL or hold a NULL or non-finite component take no part; a shorter vector
    counts as 0 in the positions it lacks. Rows with the query's own id are never its candidates.
    Rows that share an id are one query and one candidate, whose score is the highest of any of its rows.
    Components (after ``scale``) and scores beyond the range of a long count as its nearest end.
    Queries and candidates meet in blocks of bounded size, so neither side is collected anywhere.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), quantised(vector_col, scale).alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query")).where("v is not null and id is not null"))
    sizes = rows.agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("long")).alias("q"),
                     F.max(F.size("v")).alias("width")).first()
    query_blocks = max(1, -(-(sizes["q"] or 0) // QUERY_BLOCK))
    blocks = max(1, -(-sizes["n"] // CANDIDATE_BLOCK))
    width = sizes["width"] or 0

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("is_query").select("id", "v", block(query_blocks, 1).alias("q"), every(blocks).alias("c"))
    candidates = rows.select("id", "v", every(query_blocks).alias("q"), block(blocks, 2).alias("c"))

    def matrix(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = part["v"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        table = np.zeros((len(lists), width), np.int64)
        table[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        return part["id"].to_numpy(), table

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        query_id, vec_id, score = best_of_block(*matrix(left), *matrix(right), k)
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    found = (queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

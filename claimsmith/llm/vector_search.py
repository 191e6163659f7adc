"""Exact top-k search by inner product, one term at a time.

A vector is a sparse row of weighted terms, its components. Candidates are
turned into postings: for each term, who has it and with what weight. Every
query row then adds its terms' postings, one after the other, to an array with
a score for each candidate, and the highest are selected. Blocks of queries
meet blocks of candidates in separate tasks; their selections are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.common import stored
from claimsmith.llm.ranking import highest, ranked

#: Components in a block of candidates or queries, at most (32 MB).
BLOCK_COMPONENTS = 4_000_000


class Postings:
    """For each term the places and weights of the vectors that have it."""

    def __init__(self, vectors: list[np.ndarray], dtype: type):
        self.size = len(vectors)
        lengths = np.array([len(v) for v in vectors], np.int64)
        terms = np.concatenate([np.arange(n) for n in lengths] or [np.zeros(0, np.int64)])
        places = np.repeat(np.arange(self.size), lengths)
        weights = np.concatenate(vectors or [np.zeros(0)]).astype(dtype)
        order = np.argsort(terms, kind="stable")
        order = order[weights[order] != 0]
        starts = np.searchsorted(terms[order], np.arange(lengths.max(initial=0) + 1))
        self._lists = []
        for a, b in zip(starts, starts[1:]):
            own, weight = places[order[a:b]], weights[order[a:b]]
            if 2 * len(own) > self.size:  # a list of most vectors is kept without places
                weight = np.zeros(self.size, dtype)
                weight[own], own = weights[order[a:b]], None
            self._lists.append((own, weight))
        self._scores, self._added = np.zeros(self.size, dtype), np.zeros(self.size, dtype)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Inner product of ``query`` with every vector; valid until the next call."""
        scores, added = self._scores, self._added
        scores[:] = 0
        for weight, (own, weights) in zip(query.astype(scores.dtype), self._lists):
            if weight and own is None:
                np.multiply(weights, weight, out=added)
                np.add(scores, added, out=scores)
            elif weight:
                scores[own] += weights * weight
        return scores


def _number_type(queries: list[np.ndarray], vectors: list[np.ndarray]) -> type:
    """The smallest type that holds every score."""
    largest = [max((np.abs(v).max(initial=0) for v in side), default=0) for side in (queries, vectors)]
    bound = max(map(len, vectors), default=0) * max(1, largest[0]) * max(1, largest[1])
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**62 else np.float64


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of each query; its own row is none."""
    candidates = candidates.sort_by([("number", "ascending"), ("row", "ascending")])
    asked, vectors = ([np.asarray(v, np.float64) for v in t.column("weights").to_pylist()] for t in (queries, candidates))
    postings = Postings(vectors, _number_type(asked, vectors))
    rows, numbers = candidates.column("row").to_numpy(), candidates.column("number")
    found: list[tuple] = []
    for row, query in zip(queries.column("row").to_numpy(), asked):
        scores = postings.scores(query)
        best = np.sort(highest(scores, k + 1))
        best = best[rows[best] != row]
        best = best[highest(scores[best], k)] if len(best) > k else best
        found.append((np.full(len(best), row), best, scores[best]))
    query, place, score = map(np.concatenate, zip(*found))
    if score.dtype == np.float64:
        score = np.clip(score, -2.0**63, 2.0**63 - 1024).astype(np.int64)
    return pa.table({"query": pa.array(query, pa.int64()), "number": numbers.take(pa.array(place)),
                     "score": pa.array(score, pa.int64())})


def top_matches(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 64, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where
    ``is_query`` holds: query_id, rank (from 1), ``id_col`` and score.

    Components are first multiplied by ``scale`` and rounded down, so scores
    are exact integers. All rows but the query's own are candidates, also
    equal vectors and rows of the same number; of equal scores the smaller
    number comes first, rows without a number last. Missing components of
    shorter vectors count as 0. Vectors that are null or hold a null, NaN or
    infinite component take no part. Scores beyond 64 bits are
    clipped to that range. Other columns are not read; an empty table gives
    no rows.
    """
    number_type = vectors.schema[id_col].dataType.simpleString()
    weights = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).alias("number"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), weights.alias("weights")), "weighted_terms")
    size = rows.agg(F.count("*").alias("all"), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0)).alias("asking"),
                    F.coalesce(F.max(F.size("weights")), F.lit(1)).alias("terms")).first()

    per_block = max(1, BLOCK_COMPONENTS // max(1, size.terms))
    query_blocks = -(-size.asking // per_block) or 1
    blocks = max(-(-size.all // per_block), 2 * vectors.sparkSession.sparkContext.defaultParallelism // query_blocks, 1)
    block_of = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").select("row", "weights", block_of(query_blocks).alias("asking"), every(blocks).alias("block"))
    candidates = rows.select("number", "row", "weights", block_of(blocks).alias("block"), every(query_blocks).alias("asking"))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        from claimsmith.llm import vector_search

        if not asked.num_rows or not block.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "number": block.column("number").slice(0, 0),
                             "score": pa.array([], pa.int64())})
        return vector_search.search_block(asked, block, k)

    found = (queries.groupBy("block", "asking").cogroup(candidates.groupBy("block", "asking"))
             .applyInArrow(search, f"query long, number {number_type}, score long"))
    names = rows.where("asks").select(F.col("row").alias("query"), F.col("number").alias("query_id"))
    return ranked(found, "query", "number", k).join(names, "query").select(
        "query_id", "rank", F.col("number").alias(id_col), "score")

"""Exact top-k search by inner product, one term at a time.

A vector is a sparse row of (component, weight) terms.  Queries and candidates
are dealt into blocks of bounded size; each pair of blocks is one group of a
task.  There the candidates' postings of each component, scaled by the queries'
weights, are added to dense score arrays; each query's best are selected
from its array, and the selections of all blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 4096
QUERIES_AT_ONCE = 32


def _terms(vectors: pd.Series) -> np.ndarray:
    """Weights by row and component; components that a row lacks weigh 0."""
    weights = np.zeros((len(vectors), max((len(v) for v in vectors), default=0)), np.int64)
    for row, vector in enumerate(vectors):
        weights[row, :len(vector)] = vector
    return weights


def block_top_k(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` best candidates of one block for each query of another."""

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            ids = candidates["id"].to_numpy()
            query_ids = queries["id"].to_numpy()
            wanted, weights = _terms(queries["terms"]), _terms(candidates["terms"])
            postings = []
            for term in range(min(wanted.shape[1], weights.shape[1])):
                rows = np.flatnonzero(weights[:, term])
                dense = 2 * len(rows) > len(ids)  # then zeros cost less than an index
                postings.append((slice(None) if dense else rows,
                                 np.ascontiguousarray(weights[:, term] if dense else weights[rows, term])))
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                part = wanted[start:start + QUERIES_AT_ONCE]
                scores = np.zeros((len(part), len(ids)), np.int64)
                for term, (rows, values) in enumerate(postings):
                    scores[:, rows] += part[:, term, None] * values
                for row, query_id in enumerate(query_ids[start:start + QUERIES_AT_ONCE]):
                    found.append(_best(query_id, ids, scores[row], k))
        if not found:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        return pd.concat(found, ignore_index=True)

    return search


def _best(query_id: int, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest scores, ties to smaller ids, without the query's own id."""
    others = ids != query_id
    ids, scores = ids[others], scores[others]
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return pd.DataFrame({"query_id": query_id, "id": ids[order], "score": scores[order]})


def search(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
           vector_col: str = "embedding", levels: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Returns ``query_id, rank, <id_col>, score``; ranks start at 1 and ties go to
    smaller ids.  Each component x counts as ``floor(levels * x)``, which makes
    scores exact integers.  All rows but the query's own id are candidates.
    Vectors that are NULL or hold a NULL, NaN or infinite component take no
    part, nor do rows without identifier; an empty vector scores 0 with all, and shorter vectors lack the
    later components.  Scores must fit 64 bits.  A query with fewer than ``k``
    candidates gets them all.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
        F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(levels))).cast("long")).alias("terms"))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    query_blocks = max(1, math.ceil(asked / QUERY_BLOCK))
    blocks = max(1, math.ceil(total / CANDIDATE_BLOCK))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.where("asks").select("id", "terms", dealt(query_blocks).alias("q"), every(blocks).alias("c"))
    candidates = rows.select("id", "terms", dealt(blocks).alias("c"), every(query_blocks).alias("q"))
    found = (queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
             .applyInPandas(block_top_k(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

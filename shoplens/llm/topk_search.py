"""Exact top-k search by inner product.

Vectors are processed by descending length.  Both sides are rotated so that
the first components hold most of the candidates' weight; products are then
added up part by part, and what a Cauchy-Schwarz bound on the rest shows to be
too small is dropped.  Once even the longest vector left can't reach a query's
k-th best score, that query is done.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import corpus_table
from shoplens.llm.vectors import Best, inner_products, search_blocks, usable_vectors

RUN = 512  # candidates taken at a time


def search_by_length(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The exact k best rows for each query."""
    best = Best(len(queries), k)
    if not len(queries) or not len(rows):
        return best
    length = np.linalg.norm(rows, axis=1)
    order = np.argsort(-length, kind="stable")
    rows, ids, length = rows[order], ids[order], length[order]
    _, axes = np.linalg.eigh(rows.T @ rows)
    axes = axes[:, ::-1]
    turned, asked = rows @ axes, queries @ axes
    asked_length = np.linalg.norm(queries, axis=1)
    width = rows.shape[1]
    cuts = sorted({0, width // 2, width * 7 // 8, width})
    rest = lambda x, at: np.sqrt((x[:, at:] ** 2).sum(axis=1))
    asked_rest = {at: rest(asked, at) for at in cuts}
    for start in range(0, len(rows), RUN):
        end = min(start + RUN, len(rows))
        slack = 1e-9 * (1 + asked_length * length[start])  # for rounding in the rotated sums
        q = np.flatnonzero(asked_length * length[start] + slack >= best.least)
        if not len(q):
            break
        c = np.arange(start, end)
        sums = np.zeros((len(q), len(c)))
        for a, b in zip(cuts, cuts[1:]):
            sums += asked[q, a:b] @ turned[c, a:b].T
            reach = sums + np.outer(asked_rest[b][q], rest(turned[c], b)) >= (best.least - slack)[q, None]
            some_q, some_c = reach.any(axis=1), reach.any(axis=0)
            q, c, sums, reach = q[some_q], c[some_c], sums[some_q][:, some_c], reach[some_q][:, some_c]
        i, j = np.nonzero(reach)
        i, j = q[i], c[j]
        other = query_ids[i] != ids[j]
        i, j = i[other], j[other]
        best.add(i, ids[j], inner_products(queries, rows, i, j))
    return best


def top_inner_products(table: DataFrame, asked: Column, k: int, id_col: str = "vec_id",
                       vector: Column | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k greatest inner products, ties to smaller ids.

    ``asked`` is a condition on ``id``.  Null vectors, and those with null or
    non-finite components, take no part; neither do those of an unusual
    length.  Fewer than k other vectors are all returned.
    """
    vectors = usable_vectors(table, id_col, F.col("embedding") if vector is None else vector)
    return search_blocks(vectors, asked, k, search_by_length)


def closest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in whole steps of 1/256."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(x * 256).cast("double")))
    found = top_inner_products(corpus_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0, 5, vector=steps)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))

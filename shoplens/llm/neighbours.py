"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions by Gaussian (2-stable) weights: a
projected squared distance, divided by the true one, follows a chi-square
distribution.  A kd-tree over the projections hands a query its candidates
leaf by leaf, the nearest leaf first.  A candidate is verified on the original
vectors only while the distribution allows that it beats the k-th best so far:
beyond a projected distance, anything nearer than that would almost surely have
shown up before, and neither the candidate nor its leaf is looked at.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import corpus_table
from shoplens.llm.vectors import Best, inner_products, search_blocks, usable_vectors

DIMENSIONS = 16  # even, which gives the chi-square distribution a closed form
LEAF = 128
CERTAINTY = 0.95
PAIRS = 1 << 14  # verified at once


def chi_square(x: float, freedom: int = DIMENSIONS) -> float:
    """The probability of at most x for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def stopping_ratio(certainty: float = CERTAINTY) -> float:
    """How many times the true squared distance a projected one exceeds only with probability 1 - certainty."""
    low, high = 0.0, 100.0 * DIMENSIONS
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < certainty else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """The points' positions by leaf: each node is halved across its widest side."""
    open_, leaves = [np.arange(len(points))], []
    while open_:
        node = open_.pop()
        if len(node) <= LEAF:
            leaves.append(node)
            continue
        side = np.ptp(points[node], axis=0).argmax()
        split = np.argpartition(points[node, side], len(node) // 2)
        open_ += [node[split[:len(node) // 2]], node[split[len(node) // 2:]]]
    return leaves


def search_projected(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """About the k largest inner products of each query; scores are exact."""
    best = Best(len(queries), k)
    if not len(queries) or not len(rows):
        return best
    # One more component gives all rows one length, so that the largest inner product is the least distance.
    square = (rows ** 2).sum(axis=1)
    longest = math.sqrt(square.max())
    level = np.column_stack([rows, np.sqrt(np.maximum(0, square.max() - square))])
    asked_length = np.linalg.norm(queries, axis=1)
    weights = np.random.default_rng(11).standard_normal((level.shape[1], DIMENSIONS))
    points = level @ weights
    asked = (queries * (longest / asked_length)[:, None]) @ weights[:-1]
    leaves = kd_leaves(points)
    low, high = (np.array([side(points[leaf], axis=0) for leaf in leaves]) for side in (np.min, np.max))
    away = np.zeros((len(queries), len(leaves)))
    for d in range(DIMENSIONS):
        away += np.maximum(0, np.maximum(low[:, d] - asked[:, d, None], asked[:, d, None] - high[:, d])) ** 2
    turn = np.argsort(away, axis=1, kind="stable")
    ratio, going = stopping_ratio(), np.arange(len(queries))
    # Single precision tells who may reach the k-th best; the scores of those are exact.
    short_queries, short_rows = queries.astype(np.float32), rows.astype(np.float32)
    for step in range(len(leaves)):
        leaf_of = turn[going, step]
        # Up to this projected distance, a candidate may still beat the k-th best.
        reach = ratio * np.maximum(0, 2 * longest ** 2 - 2 * best.least[going] * longest / asked_length[going]) + 1e-9 * longest ** 2
        open_ = away[going, leaf_of] <= reach
        going, leaf_of, reach = going[open_], leaf_of[open_], reach[open_]
        if not len(going):
            break
        found = []
        for leaf in np.unique(leaf_of):
            here, c = leaf_of == leaf, leaves[leaf]
            q = going[here]
            apart = (asked[q] ** 2).sum(axis=1)[:, None] + (points[c] ** 2).sum(axis=1) - 2 * asked[q] @ points[c].T
            i, j = np.nonzero((apart <= reach[here][:, None]) & (query_ids[q][:, None] != ids[c]))
            best.verified += len(i)
            for k0 in range(0, len(i), PAIRS):
                qi, cj = q[i[k0:k0 + PAIRS]], c[j[k0:k0 + PAIRS]]
                near = np.einsum("ij,ij->i", short_queries[qi], short_rows[cj]) >= best.least[qi] - 1e-4 * asked_length[qi] * longest
                found.append((qi[near], cj[near]))
        if found:
            i, j = (np.concatenate(x) for x in zip(*found))
            best.add(i, ids[j], inner_products(queries, rows, i, j))
    return best


def nearest_vectors(table: DataFrame, asked: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): about the k nearest vectors of each query by inner product.

    ``asked`` is a condition on ``id``.  Every vector is indexed.  Null and
    zero vectors, and those with null or non-finite components, take no part.
    All others must have one length.  Ties go to smaller ids; fewer than
    k other vectors are all returned.
    """
    vectors = usable_vectors(table, id_col, F.col(vector_col), zero=False)
    return search_blocks(vectors, asked, k, search_projected)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(corpus_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, 20)

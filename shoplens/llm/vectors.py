"""Searches of a query set against all vectors, in blocks.

Queries and candidates are dealt into blocks of bounded size, and every pair
of blocks is searched by one task.  A search hands over its best few rows for
each query, never its pairs; the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 4096, 2048  # vectors in a block, about

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], "Best"]


class Best:
    """The k best candidates of each query so far: higher scores first, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id = np.empty(0, np.int64), np.empty(0, np.int64)
        self.score = np.empty(0)
        self.least = np.full(queries, -np.inf)  # the score to reach: a query's k-th best
        self.verified = 0  # pairs compared on their original vectors, if the search counts them

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        kept = rank < self.k
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]


def inner_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """a[i] times b[j], pair by pair, added up from the first component to the last.

    Unlike a matrix product, equal vectors give equal scores wherever they stand.
    """
    total = np.zeros(len(i))
    for x, y in zip(a.T, b.T):
        total += x[i] * y[j]
    return total


def usable_vectors(table: DataFrame, id_col: str, vector: Column, zero: bool = True) -> DataFrame:
    """(id, vector) of the rows whose vector is neither null nor empty and has only finite components.

    Without ``zero``, vectors of zeros are left out too.  Vectors of different
    lengths can't be compared: they raise an error.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    if not zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} components")
    return rows


def search_blocks(vectors: DataFrame, asked: Column, k: int, search: Search) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best candidates of each row that is asked.

    A row is no candidate for queries with its own id.  A repeated query id is
    asked once, with the greatest of its vectors; as candidates, repeated rows
    count each.
    """
    queries = vectors.filter(asked).groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = [max(1, -(-n // size)) for n, size in ((vectors.count(), CANDIDATES), (queries.count(), QUERIES))]
    deal = lambda own, other: (F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int"),
                               F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))))
    part, asks = deal(0, 1)
    candidates = vectors.select(part.alias("part"), asks.alias("asks"), F.lit(False).alias("asking"), "id", "vector")
    asks, part = deal(1, 0)
    asking = queries.select(part.alias("part"), asks.alias("asks"), F.lit(True).alias("asking"), "id", "vector")

    def best(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, asked_here = block["id"].to_numpy(), block["asking"].to_numpy()
        rows = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        query_ids = ids[asked_here]
        found = search(rows[asked_here], query_ids, rows[~asked_here], ids[~asked_here], k)
        return pa.table({"query_id": query_ids[found.query], "vec_id": found.id, "score": found.score})

    found = (candidates.union(asking.select(*candidates.columns)).groupBy("part", "asks")
             .applyInArrow(best, "query_id long, vec_id long, score double"))
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  Each shard owns the cells before its
virtual nodes; a document falls into the cell of its id's hash.  A shard takes
what its share allows, and what overflows goes on clockwise to the next shard
with room.  Only the number of documents per cell is gathered: it settles
which ranks of a cell go to which shard, so a document needs nothing but its
rank within its small cell.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.staging import corpus_table

RING_BITS = 14
VIRTUAL_NODES = 64


def virtual_nodes(shards: int, copies: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; a shard's nodes do not depend on the number of shards."""
    def cell(shard: int, copy: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - RING_BITS)
    return sorted((cell(s, c), s) for s in range(shards) for c in range(copies))


def deal_cells(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Which ranks of each cell go where: (cell, first rank, shard, slot of that rank in the shard).

    Shares differ by one document at most and add up to all documents, so
    every shard ends exactly full.
    """
    nodes = virtual_nodes(shards)
    cells = [c for c, _ in nodes]
    each, more = divmod(sum(counts.values()), shards)
    room = [each + (s < more) for s in range(shards)]
    used = [0] * shards
    runs: list[tuple[int, int, int, int]] = []

    def put(cell: int, rank: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n:
            runs.append((cell, rank, shard, used[shard]))
            used[shard] += n
        return n

    overflow = []
    for cell in sorted(counts):
        at = bisect.bisect_left(cells, cell) % len(nodes)
        taken = put(cell, 0, counts[cell], nodes[at][1])
        if taken < counts[cell]:
            overflow.append((cell, taken, at))
    for cell, rank, at in overflow:
        while rank < counts[cell]:
            at = (at + 1) % len(nodes)
            rank += put(cell, rank, counts[cell] - rank, nodes[at][1])
    return runs


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id, size, text_crc32, shard and its slot in that shard.

    The numbers of documents in any two shards differ by one at most.  ``size``
    is the text's UTF-8 bytes plus 1; a null text counts as empty.  Repeated
    rows are placed one by one, side by side as far as shares allow.  An
    empty table gives an empty result.  Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ring = F.xxhash64(F.col(id_col))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), ring.alias("spot"),
                       F.shiftrightunsigned(ring, 64 - RING_BITS).cast("int").alias("cell"))
    # Bounded by the ring: one row for each cell.
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    by_cell: dict[int, list] = {}
    for cell, first, shard, slot in deal_cells(counts, shards):
        by_cell.setdefault(cell, []).append((first, shard, slot))
    runs = docs.sparkSession.createDataFrame(
        list(by_cell.items()), "cell int, runs array<struct<first:long,shard:int,slot:long>>")
    ranked = rows.withColumn("rank", F.row_number().over(
        W.partitionBy("cell").orderBy("spot", "id", "text_crc32", "size")) - 1)
    placed = ranked.join(F.broadcast(runs), "cell").withColumn(
        "run", F.element_at(F.array_sort(F.filter("runs", lambda r: r["first"] <= F.col("rank"))), -1))
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", F.col("run.shard").alias("shard"),
                         (F.col("run.slot") + F.col("rank") - F.col("run.first")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards whose row counts differ by one at most."""
    dealt = assign_shards(corpus_table(spark, tables_dir, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))

"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of each group (a language, say) are the leaves of a tree, in the
order of their ids.  Runs of FANOUT neighbours are hashed into one node, level
by level, up to the group's root; the groups' roots are the leaves of one more
tree, whose root stands for the whole dataset.

Only every few levels are stored.  The nodes between two stored levels form
aligned subtrees of bounded size.  Whenever proofs need their inner nodes, one
task works a subtree out anew from its stored lowest nodes, reads the siblings
off and forgets it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.staging import stage

FANOUT = 8
STEP = 4  # levels from one stored level to the next, so a subtree has at most FANOUT ** STEP lowest nodes
PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
PROVEN = "proof array<struct<left:string,right:string>>, subroot string, root string"


def row_digest(*fields: Column) -> Column:
    """Hex SHA-256 of the fields' values, each after its length in bytes; nulls differ from all values."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def subtree_levels(digests: list[str], height: int) -> list[list[str]]:
    """The nodes of a subtree, from the given lowest ones up to ``height`` levels higher."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[k:k + FANOUT]).encode()).hexdigest() for k in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[dict[str, str]]:
    """What stands left and right of a lowest node and of each of its ancestors below the top."""
    found = []
    for level in levels[:-1]:
        run = place - place % FANOUT
        found.append({"left": "".join(level[run:place]), "right": "".join(level[place + 1:run + FANOUT])})
        place //= FANOUT
    return found


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to by its proof: the dataset's own, if the row is unchanged."""
    return F.aggregate(proof, digest, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def _depth(leaves: Column) -> Column:
    """How many levels a tree has above its leaves."""
    return sum(((leaves > FANOUT ** k).cast("int") for k in range(1, 21)), (leaves > 1).cast("int"))


def _planted(rows: DataFrame, group_col: str, order: list[str]) -> DataFrame:
    """rows with their tree (groups in ascending order, null first), position in it, and its depth.

    Rows are sorted in ranges, so no task holds a whole group.  What one task
    adds up is one row for each group and each range.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group_col, *order)]
    laid = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("at", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("at", 33)
    runs = laid.groupBy(F.col(group_col).alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    in_group = W.partitionBy("of")
    before = F.sum("n").over(in_group.orderBy("part")) - F.col("n")
    runs = stage(runs.select("of", "part", (F.col("first") - before).alias("shift"), _depth(F.sum("n").over(in_group)).alias("depth"),
                             (F.dense_rank().over(W.orderBy(F.col("of").asc_nulls_first())) - 1).cast("long").alias("tree")), "merkle-runs")
    return laid.join(runs, F.col(group_col).eqNullSafe(F.col("of")) & (part == F.col("part"))).withColumn(
        "pos", F.col("at") - F.col("shift")).drop("of", "part", "shift", "at")


def _under_tops(nodes: DataFrame) -> DataFrame:
    """nodes with the position of the next stored node above."""
    return nodes.withColumn("top", F.floor(F.col("pos") / FANOUT ** STEP))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to the roots; ``depth`` counts the levels above a node."""
    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        depth = block["depth"][0].as_py()
        height = min(STEP, depth)
        return pa.table({"tree": block["tree"][:1], "pos": block["top"][:1], "depth": pa.array([depth - height], pa.int32()),
                         "digest": subtree_levels(block["digest"].to_pylist(), height)[-1]})

    levels = [leaves]
    while len(levels) == 1 or not levels[-1].filter("depth > 0").isEmpty():
        nodes = _under_tops(levels[-1].select("tree", "pos", "depth", "digest"))
        levels.append(stage(nodes.groupBy("tree", "top").applyInArrow(climb, "tree long, pos long, depth int, digest string"), "merkle-nodes"))
    return levels


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs, handed down from the trees' roots: tops (tree, pos, proof, subroot, root)."""
    def hand_down(top: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        inner = subtree_levels(block["digest"].to_pylist(), min(STEP, block["depth"][0].as_py()))
        above = top["proof"][0].as_py()
        proofs = pa.array([siblings(inner, k) + above for k in range(len(block))], PROOF)
        same = lambda name: pa.array([top[name][0].as_py()] * len(block), pa.string())
        return (block.drop_columns(["top"]).append_column("proof", proofs)
                .append_column("subroot", same("subroot")).append_column("root", same("root")))

    for level in reversed(levels[:-1]):
        schema = StructType([*level.schema.fields, *StructType.fromDDL(PROVEN).fields])
        tops = (tops.select("tree", F.col("pos").alias("top"), "proof", "subroot", "root").groupBy("tree", "top")
                .cogroup(_under_tops(level).groupBy("tree", "top")).applyInArrow(hand_down, schema))
    return tops


def merkle_proofs(rows: DataFrame, group_col: str, id_col: str, digest_col: str) -> DataFrame:
    """Every row with the proof that it belongs to the dataset.

    Adds ``subroot`` (its group's root), ``root`` (the dataset's) and
    ``proof``: for each level from the leaves to the root, the digests left
    and right of the row's ancestor.  fold_proof leads from the row's digest to
    the root.  A null group is a group of its own, before all others; null ids
    come first.  Repeated rows are leaves of their own.  Rows that share an id
    are ordered by digest, so the manifest doesn't depend on how the table is
    stored.  An empty table gives an empty result.  Other columns pass through,
    except for columns named like the added ones, which are replaced.
    """
    kept = [rows[c] for c in rows.columns if c.lower() not in ("proof", "subroot", "root")]
    held = rows.select(rows[group_col].alias("group"), rows[id_col].alias("id"), rows[digest_col].alias("digest"), F.struct(*kept).alias("row"))
    levels = _stored_levels(_planted(held, "group", ["id", "digest"]).select("tree", "pos", "depth", "digest", "row"))

    subroots = levels[-1]
    tree_tops = _stored_levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                               _depth(F.lit(subroots.count())).alias("depth"), "digest"))
    unproven = F.from_json(F.lit("[]"), "array<struct<left:string,right:string>>")
    root = tree_tops[-1].select("tree", "pos", unproven.alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    tops = _prove(tree_tops, root).select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof",
                                          F.col("digest").alias("subroot"), "root")
    return _prove(levels, tops).select("row.*", "subroot", "root", "proof")


def verify_documents(docs: DataFrame, found_text_col: str) -> DataFrame:
    """Whether each document's text, as found now, is still the one that the manifest of docs was made from.

    One row for each document: doc_id, leaf, subroot, root, proof_sha256 (of
    all siblings in order), folded_root (where the found text leads) and
    verified.  Nulls are values of their own: a null text that became empty is
    a change.  Repeated rows are verified one by one; an empty table gives an
    empty result.
    """
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))
    leaves = docs.select("doc_id", "lang", digest("text").alias("leaf"), digest(found_text_col).alias("found"))
    proven = merkle_proofs(leaves, "lang", "doc_id", "leaf")
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    folded = fold_proof(F.col("found"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
